"""DuckDB SQL fragments shared by the `*_sql` modules. They favor readability over speed."""

from __future__ import annotations

_INTEGER_PATTERN = r"[ \t]*[+-]?[0-9]+[ \t]*"
_DECIMAL_PATTERN = r"[ \t]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"


def parse_field_sql(position: int, sql_type: str) -> str:
    """Build SQL to parse a line's field (1-based) as BIGINT or finite DOUBLE; null if invalid."""
    raw_field = f"split_part(line, ',', {position})"
    value = f"try_cast(trim({raw_field}, ' ' || chr(9)) AS {sql_type})"
    pattern = _INTEGER_PATTERN if sql_type == "BIGINT" else _DECIMAL_PATTERN
    is_valid = (
        f"regexp_full_match({raw_field}, '{pattern}') AND isfinite({value}::DOUBLE)"
    )
    return f"CASE WHEN {is_valid} THEN {value} END"


def nearest(centroids: str, model_col: str | None = None) -> str:
    """Build a subquery that assigns each point in `p` to its nearest centroid.

    Adds `cid`, `cx`, `cy` and `distance`. If `model_col` is given, points are only compared
    with centroids of the same model.
    """
    distance = "sqrt((p.x - c.x) * (p.x - c.x) + (p.y - c.y) * (p.y - c.y))"
    return f"""(
        SELECT * EXCLUDE (best), best.distance, best.cid, best.cx, best.cy FROM (
            SELECT p.*, min({{distance: {distance}, cid: c.cid, cx: c.x, cy: c.y}}) AS best
            FROM p JOIN {centroids} c ON {f"p.{model_col} = c.{model_col}" if model_col else "true"}
            GROUP BY ALL))"""


def kmeans_steps_sql(num_steps: int, model_col: str | None = None) -> str:
    """Build CTEs for each step's assignments `a<n>` and centroids `c<n>`, from `p` and `c0`."""
    return ",".join(f"""
        a{step} AS MATERIALIZED {nearest(f"c{step - 1}", model_col)},
        c{step} AS MATERIALIZED (
            SELECT {f"{model_col}," if model_col else ""} cid, cx, cy,
                avg(x) AS x, avg(y) AS y, count(*) AS n
            FROM a{step} GROUP BY ALL)""" for step in range(1, num_steps + 1))


def kmeans_inputs_sql(set_name: str) -> str:
    """Build CTEs for the valid points `p` and the named set of initial centroids `c0`."""
    return f"""{POINTS},
        c0 AS (SELECT cid, x, y FROM centroids WHERE set_name = '{set_name}' AND {VALID_POINT_FILTER})"""


def labels(
    max_depth: int = 8, edges_cte: str = "links", cte_name: str = "labels"
) -> str:
    """Build CTEs that label each vertex reachable from `seeds` within `max_depth` hops.

    `<cte_name>_walks` holds all walks; `<cte_name>` holds each reached vertex's label and depth.
    """
    return f"""
        {cte_name}_walks(seed, id, depth) AS (
            SELECT id, id, 0 FROM seeds
            UNION
            SELECT seed, dst, depth + 1 FROM {cte_name}_walks JOIN {edges_cte} ON id = src
            WHERE depth < {max_depth}),
        {cte_name} AS (
            SELECT id, seed AS label, depth FROM {cte_name}_walks
            QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth, seed) = 1)"""


def cells(table: str) -> str:
    """Build a subquery that sums a matrix table's valid entries per cell."""
    return f"""(
        SELECT i, j, sum(v) AS v FROM {table}
        WHERE i IS NOT NULL AND j IS NOT NULL AND isfinite(v) GROUP BY i, j)"""


def product(left: str, right: str) -> str:
    """Build a subquery that multiplies two matrices."""
    return f"""(
        SELECT l.i, r.j, sum(l.v * r.v) AS v FROM {left} l JOIN {right} r ON l.j = r.i
        GROUP BY l.i, r.j)"""


VALID_POINT_FILTER = "isfinite(x) AND isfinite(y)"
POINTS = f"p AS (SELECT * FROM points WHERE {VALID_POINT_FILTER})"
ASSIGNED = f"{kmeans_inputs_sql('main')}, a AS {nearest('c0')}"

XY = f"{parse_field_sql(1, 'DOUBLE')} AS x, {parse_field_sql(2, 'DOUBLE')} AS y"
POINT_FILES = f"""
    p AS (FROM (SELECT line_no, {XY} FROM point_lines) WHERE {VALID_POINT_FILTER}),
    c0 AS (
        SELECT row_number() OVER (ORDER BY line_no) - 1 AS cid, x, y
        FROM (SELECT line_no, {XY} FROM centroid_lines) WHERE {VALID_POINT_FILTER})"""

GRAPH = """
    links AS (SELECT DISTINCT src, dst FROM edges WHERE dst IS NOT NULL),
    declared AS (SELECT DISTINCT src AS id FROM edges),
    vertices AS (SELECT id FROM declared UNION SELECT dst FROM links),
    neighbors AS (FROM (FROM links UNION SELECT dst, src FROM links) WHERE src <> dst)"""
SEEDED_GRAPH = (
    f"{GRAPH}, seeds AS (FROM declared WHERE id <> -1 AND id IN (FROM roots))"
)
VERTEX_STATE = (
    "state AS (SELECT id, label, depth FROM labels FULL JOIN declared USING (id))"
)
SELECT_PARTITION_SIZES = (
    "SELECT coalesce(label, -1) AS label, count(*) AS size FROM state GROUP BY 1"
)

MATRICES = f"m AS {cells('matrix_m')}, n AS {cells('matrix_n')}"

LATEST_CHANGES = """
    usable_changes AS (
        SELECT DISTINCT change_id, src, dst, deleted, changed_at FROM edge_changes
        WHERE src IS NOT NULL AND dst IS NOT NULL
            AND deleted IS NOT NULL AND changed_at IS NOT NULL),
    deciding AS (
        SELECT *, count(*) OVER (PARTITION BY src, dst) AS changes FROM usable_changes
        QUALIFY row_number() OVER (
            PARTITION BY src, dst ORDER BY changed_at DESC, change_id DESC) = 1)"""
