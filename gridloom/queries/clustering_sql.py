"""DuckDB SQL reference implementations of the exact queries in `clustering`."""

from __future__ import annotations

from gridloom.queries.shared_sql import (
    ASSIGNED,
    POINTS,
    VALID_POINT_FILTER,
    kmeans_steps_sql,
    nearest,
    kmeans_inputs_sql,
)

_CENTROID_SHIFT = "sqrt((x - cx) * (x - cx) + (y - cy) * (y - cy))"


def _union_steps_sql(cte_prefix: str, num_steps: int) -> str:
    selects = (
        f"SELECT {step} AS step, * FROM {cte_prefix}{step}"
        for step in range(1, num_steps + 1)
    )
    return f"({' UNION ALL '.join(selects)})"


def _vector_step_sql(step: int) -> str:
    return f"""
        a{step} AS MATERIALIZED (
            SELECT vec_id, cid, sqrt(sum((p.value - c.value) ^ 2 ORDER BY axis)) AS distance
            FROM p JOIN c{step - 1} c USING (axis) GROUP BY vec_id, cid
            QUALIFY row_number() OVER (PARTITION BY vec_id ORDER BY distance, cid) = 1),
        c{step} AS (
            SELECT cid, axis, avg(value) AS value
            FROM p JOIN a{step} USING (vec_id) GROUP BY ALL)"""


def _mixture_iteration_sql(number: int) -> str:
    return f"""
        scored{number} AS (
            SELECT point_id, p.x, p.y, cid, p.x - g.x AS dx, p.y - g.y AS dy,
                var_x * var_y - cov_xy * cov_xy AS det,
                ln(weight) - ln(det) / 2
                    - (var_y * dx * dx + var_x * dy * dy - 2 * cov_xy * dx * dy) / det / 2 AS score
            FROM p JOIN g{number - 1} g ON true),
        shared{number} AS (
            SELECT x, y, cid, odds / sum(odds) OVER (PARTITION BY point_id) AS share
            FROM (SELECT *, exp(score - max(score) OVER (PARTITION BY point_id)) AS odds
                  FROM scored{number})),
        centred{number} AS (
            SELECT *, sum(share * x) OVER own / sum(share) OVER own AS mx,
                sum(share * y) OVER own / sum(share) OVER own AS my
            FROM shared{number} WINDOW own AS (PARTITION BY cid)),
        g{number} AS MATERIALIZED (
            SELECT cid, sum(share) / (SELECT count(*) FROM p) AS weight, mx AS x, my AS y,
                sum(share * (c.x - mx) ^ 2) / sum(share) + 0.01 AS var_x,
                sum(share * (c.y - my) ^ 2) / sum(share) + 0.01 AS var_y,
                sum(share * (c.x - mx) * (c.y - my)) / sum(share) AS cov_xy
            FROM centred{number} c GROUP BY cid, mx, my HAVING sum(share) >= 1e-6)"""


ASSIGN_NEAREST = f"WITH {ASSIGNED} SELECT point_id, x, y, cid, distance FROM a"

CLUSTER_PARTIAL_SUMS = f"""
    WITH {ASSIGNED}
    SELECT cid, source_id, sum(x) AS sum_x, sum(y) AS sum_y, count(*) AS n FROM a GROUP BY ALL"""

KMEANS_CONVERGE = f"""
    WITH {kmeans_inputs_sql("k25")}, {kmeans_steps_sql(20)},
        history AS {_union_steps_sql("c", 20)},
        ending AS (
            SELECT step, max({_CENTROID_SHIFT}) <= 0.05 AS converged FROM history GROUP BY step
            HAVING converged OR step = 20 ORDER BY step LIMIT 1)
    SELECT cid, x, y, n, step AS steps, converged FROM history JOIN ending USING (step)"""

KMEANS_STEP_TRACE = f"""
    WITH {kmeans_inputs_sql("main")}, {kmeans_steps_sql(5)},
        moves AS (
            SELECT step, count(*) AS clusters, max({_CENTROID_SHIFT}) AS max_shift
            FROM {_union_steps_sql("c", 5)} GROUP BY step),
        members AS (
            SELECT *, cid <> lag(cid) OVER (PARTITION BY point_id ORDER BY step) AS changed
            FROM {_union_steps_sql("a", 5)})
    SELECT step, clusters, sum(distance ^ 2) AS cost,
        sum(changed::INT)::BIGINT AS reassigned, max_shift
    FROM members JOIN moves USING (step) GROUP BY ALL"""

KMEANS_COMPARE_STARTS = f"""
    WITH c0 AS (FROM centroids WHERE set_name <> 'fine' AND {VALID_POINT_FILTER}),
        sets AS (SELECT set_name, count(*) AS k_start FROM c0 GROUP BY ALL),
        p AS (SELECT point_id, x, y, set_name FROM points JOIN sets ON {VALID_POINT_FILTER}),
        {kmeans_steps_sql(6, "set_name")}
    SELECT set_name, k_start, k_end, cost,
        row_number() OVER (PARTITION BY k_start ORDER BY cost, set_name) = 1 AS best
    FROM sets
    JOIN (SELECT set_name, count(*) AS k_end FROM c5 GROUP BY ALL) USING (set_name)
    JOIN (SELECT set_name, sum(distance ^ 2) AS cost FROM a6 GROUP BY ALL) USING (set_name)"""

KMEANS_PER_SOURCE = f"""
    WITH p AS (SELECT point_id, x, y, source_id FROM points
        WHERE {VALID_POINT_FILTER} AND source_id IS NOT NULL),
        c0 AS (
            SELECT source_id, cid, x, y
            FROM (SELECT DISTINCT source_id FROM p) JOIN centroids ON set_name = 'k4' AND {VALID_POINT_FILTER}),
        {kmeans_steps_sql(5, "source_id")}
    SELECT source_id, cid, x, y, n FROM c5"""

KMEANS_LARGE_K = f"""
    WITH {kmeans_inputs_sql("fine")}
    SELECT cid, avg(x) AS x, avg(y) AS y, count(*) AS n, sum(distance ^ 2) AS cost
    FROM {nearest("c0")} GROUP BY cid"""

KMEANS_VECTORS = f"""
    WITH p AS (
            SELECT vec_id, unnest(range(64)) AS axis, unnest(embedding)::DOUBLE AS value
            FROM embeddings
            WHERE len(embedding) = 64 AND len([e FOR e IN embedding IF isfinite(e)]) = 64),
        c0 AS (
            SELECT dense_rank() OVER (ORDER BY vec_id) - 1 AS cid, axis, value FROM p
            QUALIFY cid < 10),
        {",".join(map(_vector_step_sql, range(1, 7)))}
    FROM a6"""

GAUSSIAN_MIXTURE = f"""
    WITH {kmeans_inputs_sql("k25")},
        g0 AS (
            SELECT cid, 1 / count(*) OVER () AS weight, x, y,
                25::DOUBLE AS var_x, 25::DOUBLE AS var_y, 0::DOUBLE AS cov_xy
            FROM c0),
        {",".join(map(_mixture_iteration_sql, range(1, 11)))}
    FROM g10"""

CLUSTER_PROFILE = f"""
    WITH {ASSIGNED}
    SELECT cid, count(point_id) AS n, avg(a.x) AS mean_x, avg(a.y) AS mean_y,
        var_pop(a.x) AS var_x, var_pop(a.y) AS var_y, covar_pop(a.x, a.y) AS cov_xy,
        max(distance) AS radius, sum(distance ^ 2) AS cost
    FROM c0 LEFT JOIN a USING (cid) GROUP BY cid"""

CLUSTER_SILHOUETTE = f"""
    WITH {ASSIGNED},
        means AS (
            SELECT a.point_id, a.cid, o.cid AS other, avg((a.x - o.x) ^ 2 + (a.y - o.y) ^ 2) AS mean
            FROM a LEFT JOIN a o ON a.point_id <> o.point_id GROUP BY ALL),
        sides AS (
            SELECT point_id, cid, min(mean) FILTER (other = cid) AS own,
                min(mean) FILTER (other <> cid) AS beside
            FROM means GROUP BY ALL)
    SELECT cid, count(*) AS n,
        avg(coalesce((beside - own) / nullif(greatest(own, beside), 0), 0)) AS silhouette
    FROM sides GROUP BY cid"""

CLUSTER_OUTLIERS = f"""
    WITH {kmeans_inputs_sql("main")}, {kmeans_steps_sql(6)}
    SELECT point_id, cid, distance, sqrt(avg(distance ^ 2) OVER (PARTITION BY cid)) AS spread
    FROM a6 QUALIFY distance > 3 * spread"""

CLUSTER_REPRESENTATIVES = f"""
    WITH {ASSIGNED}
    SELECT cid, row_number() OVER (PARTITION BY cid ORDER BY distance, point_id)::INT AS place,
        point_id, x, y, distance
    FROM a QUALIFY place <= 5"""

CLUSTER_TAG_PURITY = f"""
    WITH {ASSIGNED},
        shares AS (
            SELECT cid, tag, count(*) / sum(count(*)) OVER (PARTITION BY cid) AS share
            FROM a WHERE tag IS NOT NULL GROUP BY cid, tag),
        mixes AS (
            SELECT cid, first(tag ORDER BY share DESC, tag) AS top_tag, max(share) AS purity,
                sum(-share * log2(share)) AS entropy
            FROM shares GROUP BY cid)
    SELECT cid, count(*) AS n, count(tag) AS tagged, top_tag, purity, entropy
    FROM a LEFT JOIN mixes USING (cid) GROUP BY ALL"""

DENSITY_CLUSTERS = f"""
    WITH RECURSIVE {POINTS},
        located AS (SELECT point_id, floor(x) AS gx, floor(y) AS gy FROM p),
        dense AS (
            SELECT gx, gy, min(point_id) AS cell FROM located GROUP BY ALL
            HAVING count(*) >= 3 AND count(*) * 2000 >= (SELECT count(*) FROM p)),
        touching AS (
            SELECT a.cell, b.cell AS other
            FROM dense a JOIN dense b ON abs(a.gx - b.gx) <= 1 AND abs(a.gy - b.gy) <= 1),
        linked(cell, origin) AS (
            SELECT cell, cell FROM dense
            UNION
            SELECT other, origin FROM linked JOIN touching USING (cell)),
        regions AS (
            SELECT gx, gy, min(origin) AS cluster_id
            FROM dense JOIN linked USING (cell) GROUP BY ALL)
    SELECT point_id, cluster_id, nullif(count(cluster_id) OVER (PARTITION BY cluster_id), 0) AS size
    FROM located LEFT JOIN regions USING (gx, gy)"""

POINT_NEIGHBOR_GRAPH = f"""
    WITH {POINTS},
        pairs AS (
            SELECT p.point_id, o.point_id AS neighbor_id,
                sqrt((p.x - o.x) * (p.x - o.x) + (p.y - o.y) * (p.y - o.y)) AS distance
            FROM p JOIN p o ON p.point_id <> o.point_id),
        best AS (
            SELECT point_id, min({{distance: distance, id: neighbor_id}}, 5) AS five
            FROM pairs GROUP BY point_id)
    SELECT point_id, generate_subscripts(five, 1)::INT AS place,
        unnest(five).id AS neighbor_id, unnest(five).distance AS distance
    FROM best"""
