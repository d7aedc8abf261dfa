"""DuckDB reference SQL for the queries in `streams`, after all input has been processed."""

from __future__ import annotations

from gridloom.queries.shared_sql import (
    ASSIGNED,
    LATEST_CHANGES,
    MATRICES,
    POINT_FILES,
    SEEDED_GRAPH,
    labels,
    nearest,
    product,
    kmeans_inputs_sql,
)

STREAM_ASSIGN_POINTS = f"WITH {POINT_FILES} SELECT x, y, cid FROM {nearest('c0')}"

STREAM_CLUSTER_WINDOWS = f"""
    WITH {ASSIGNED}
    SELECT seen_at::DATE AS seen_on, cid, count(*) AS n, avg(x) AS x, avg(y) AS y,
        sqrt((avg(x) - cx) ^ 2 + (avg(y) - cy) ^ 2) AS drift
    FROM a WHERE seen_at IS NOT NULL GROUP BY seen_on, cid, cx, cy"""

STREAM_KMEANS = f"""
    WITH RECURSIVE {kmeans_inputs_sql("main")},
        arrivals AS (SELECT *, dense_rank() OVER (ORDER BY batch_no) AS turn FROM p),
        models(turn, cid, x, y, weight) AS (
            SELECT 0::BIGINT, cid, x, y, 0::DOUBLE FROM c0
            UNION ALL
            SELECT turn + 1, cid,
                coalesce((weight / 2 * x + sum_x) / (weight / 2 + n), x),
                coalesce((weight / 2 * y + sum_y) / (weight / 2 + n), y),
                weight / 2 + coalesce(n, 0)
            FROM models LEFT JOIN (
                SELECT cid, sum(x) AS sum_x, sum(y) AS sum_y, count(*) AS n FROM (
                    SELECT point_id, a.x, a.y, arg_min(
                        cid, (sqrt((a.x - c.x) * (a.x - c.x) + (a.y - c.y) * (a.y - c.y)), cid)
                    ) AS cid
                    FROM arrivals a JOIN models c ON a.turn = c.turn + 1 GROUP BY ALL)
                GROUP BY cid) USING (cid)
            WHERE turn < (SELECT max(turn) FROM arrivals))
    SELECT cid, x, y, weight FROM models QUALIFY turn = max(turn) OVER ()"""

STREAM_LINK_STATE = f"""
    WITH {LATEST_CHANGES}
    SELECT src, dst, NOT deleted AS present, change_id, changes FROM deciding"""

STREAM_VERTEX_LABELS = f"WITH RECURSIVE {SEEDED_GRAPH}, {labels(8)} FROM labels"

STREAM_MATRIX_PRODUCT = f"WITH {MATRICES} FROM {product('m', 'n')}"
