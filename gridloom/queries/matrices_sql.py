"""DuckDB reference SQL for the exact queries in `matrices`."""

from __future__ import annotations

from gridloom.queries.shared_sql import MATRICES, product


def _profile_sql(operand: str, unmatched_filter: str) -> str:
    matrix = operand.lower()
    return f"""
        SELECT '{operand}' AS operand, (SELECT count(*) FROM matrix_{matrix}) AS entries,
            (SELECT count(*) FROM matrix_{matrix}
             WHERE i IS NULL OR j IS NULL OR v IS NULL OR NOT isfinite(v)) AS ignored,
            count(*) AS cells, count(*) FILTER (v = 0) AS zero_cells,
            count(DISTINCT i) AS used_rows, count(DISTINCT j) AS used_cols,
            max(i) AS max_i, max(j) AS max_j,
            (SELECT max(size) FROM (SELECT count(*) AS size FROM {matrix} GROUP BY i))
                AS widest_row,
            (SELECT max(size) FROM (SELECT count(*) AS size FROM {matrix} GROUP BY j))
                AS tallest_col,
            sqrt(coalesce(sum(v * v), 0)) AS norm, count(*) FILTER ({unmatched_filter}) AS unmatched
        FROM {matrix}"""


def _matrix_vector_product_sql(vector_cte: str) -> str:
    return f"(SELECT i, sum(v * weight) AS u FROM m JOIN {vector_cte} USING (j) GROUP BY i)"


def _power_iteration_sql(number: int) -> str:
    return f"""
        w{number} AS MATERIALIZED (
            SELECT j,
                coalesce(sum(v * u) / nullif(sqrt(sum(sum(v * u) ^ 2) OVER ()), 0), 0) AS weight
            FROM m JOIN {_matrix_vector_product_sql(f"w{number - 1}")} USING (i) GROUP BY j)"""


def _row_kmeans_step_sql(step: int) -> str:
    return f"""
        c{step} AS MATERIALIZED (
            SELECT cid, j, sum(v) / size AS centre
            FROM m JOIN (SELECT *, count(*) OVER (PARTITION BY cid) AS size FROM a{step}) USING (i)
            GROUP BY cid, j, size),
        a{step + 1} AS MATERIALIZED (
            SELECT i, cid,
                sum((v - coalesce(centre, 0)) ^ 2)
                    + (squares - coalesce(sum(centre ^ 2), 0)) AS cost
            FROM m JOIN (SELECT cid, sum(centre ^ 2) AS squares FROM c{step} GROUP BY cid) ON true
            LEFT JOIN c{step} USING (cid, j) GROUP BY i, cid, squares
            QUALIFY row_number() OVER (PARTITION BY i ORDER BY cost, cid) = 1)"""


def _valid_entries_sql(table: str) -> str:
    return f"(FROM {table} WHERE i IS NOT NULL AND j IS NOT NULL AND isfinite(v))"


PARTIAL_PRODUCTS = """
    SELECT m.i, m.j AS k, n.j, m.v AS mv, n.v AS nv, m.v * n.v AS v
    FROM matrix_m m JOIN matrix_n n ON m.j = n.i"""

MATRIX_PROFILE = f"""
    WITH {MATRICES}
    {_profile_sql("M", "j NOT IN (SELECT i FROM n)")}
    UNION ALL
    {_profile_sql("N", "i NOT IN (SELECT j FROM m)")}"""

MATRIX_SYMMETRIZE = f"""
    WITH {MATRICES}
    SELECT i, j, sum(v) / 2 AS v FROM (FROM n UNION ALL SELECT j, i, v FROM n) GROUP BY i, j"""

MATRIX_VECTOR_PRODUCT = f"""
    WITH {MATRICES}
    SELECT m.i, coalesce(sum(m.v * n.v), 0) AS v FROM m LEFT JOIN n ON m.j = n.i GROUP BY m.i"""

MATRIX_GRAM = f"""
    WITH {MATRICES}
    SELECT l.j AS a, r.j AS b, sum(l.v * r.v) AS v, count(*) AS shared_rows
    FROM m l JOIN m r ON l.i = r.i AND l.j <= r.j GROUP BY l.j, r.j"""

COLUMN_SIMILARITY = f"""
    WITH {MATRICES},
        measured AS (SELECT *, sqrt(sum(v * v) OVER (PARTITION BY j)) AS size FROM m),
        cosines AS (
            SELECT l.j, r.j AS other, sum(l.v * r.v) / max(l.size * r.size) AS cosine
            FROM measured l JOIN measured r ON l.i = r.i AND l.j <> r.j
            GROUP BY l.j, r.j HAVING sum(l.v * r.v) > 0)
    SELECT j,
        row_number() OVER (PARTITION BY j ORDER BY round(cosine, 9) DESC, other)::INT AS place,
        other, cosine
    FROM cosines QUALIFY place <= 5"""

MATRIX_CHAIN_PRODUCT = f"WITH {MATRICES} FROM {product(product('m', 'n'), 'n')}"

MATRIX_PRODUCT_TOP_K = f"""
    WITH {MATRICES}
    SELECT i, row_number() OVER (PARTITION BY i ORDER BY v DESC, j)::INT AS place, j, v
    FROM {product("m", "n")} QUALIFY place <= 5"""

MATRIX_MASKED_PRODUCT = f"""
    WITH {MATRICES}, pairs AS (SELECT m.i, n.j, m.v * n.v AS term FROM m JOIN n ON m.j = n.i)
    SELECT i, j, m.v AS mv, count(term) AS terms, coalesce(sum(term), 0) AS v
    FROM m LEFT JOIN pairs USING (i, j) GROUP BY i, j, m.v"""

MATRIX_MIN_PLUS = f"""
    SELECT m.i, n.j, m.v + n.v AS v, m.j AS via
    FROM {_valid_entries_sql("matrix_m")} m JOIN {_valid_entries_sql("matrix_n")} n ON m.j = n.i
    QUALIFY row_number() OVER (PARTITION BY m.i, n.j ORDER BY m.v + n.v, via) = 1"""

MATRIX_POWER_ITERATION = f"""
    WITH {MATRICES},
        w0 AS (SELECT DISTINCT j, 1::DOUBLE AS weight FROM m),
        {",".join(map(_power_iteration_sql, range(1, 11)))}
    SELECT j, weight, (SELECT sqrt(sum(u * u)) FROM {_matrix_vector_product_sql("w10")}) AS sigma FROM w10"""

MATRIX_ROW_KMEANS = f"""
    WITH {MATRICES},
        a0 AS (SELECT i, row_number() OVER (ORDER BY i) - 1 AS cid
            FROM m GROUP BY i QUALIFY cid < 8),
        {",".join(map(_row_kmeans_step_sql, range(6)))}
    FROM a6"""
