"""DuckDB SQL equivalents of the queries in `upkeep`."""

from __future__ import annotations

from gridloom.queries.shared_sql import (
    ASSIGNED,
    LATEST_CHANGES,
    GRAPH,
    MATRICES,
    SEEDED_GRAPH,
    labels,
    product,
)

_UPDATED_EDGES = f"""{LATEST_CHANGES},
    changed AS (
        SELECT src, dst, change_id FROM links FULL JOIN deciding USING (src, dst)
        WHERE deleted IS NOT true)"""
_UPDATED_MATRIX = f"""{MATRICES},
    deciding AS (
        FROM matrix_updates
        WHERE i IS NOT NULL AND j IS NOT NULL AND updated_at IS NOT NULL
            AND isfinite(v) IS NOT false
        QUALIFY row_number() OVER (PARTITION BY i, j ORDER BY updated_at DESC, update_id DESC) = 1),
    updated AS (
        SELECT i, j, coalesce(d.v, m.v) AS v, update_id FROM m FULL JOIN deciding d USING (i, j)
        WHERE update_id IS NULL OR d.v IS NOT NULL)"""

MERGE_PARTIAL_SUMS = f"""
    WITH {ASSIGNED}
    SELECT cid, avg(x) AS x, avg(y) AS y, count(*) AS n, count(DISTINCT batch_no) AS batches
    FROM a GROUP BY cid"""

GRAPH_MERGE_CHANGES = f"WITH {GRAPH}, {_UPDATED_EDGES} FROM changed"

PARTITION_REFRESH = f"""
    WITH RECURSIVE {SEEDED_GRAPH}, {_UPDATED_EDGES},
        {labels(8, "links", "earlier")}, {labels(8, "changed", "later")}
    SELECT id, e.label AS old_label, e.depth AS old_depth,
        l.label AS new_label, l.depth AS new_depth
    FROM earlier e FULL JOIN later l USING (id)
    WHERE e.label IS DISTINCT FROM l.label OR e.depth IS DISTINCT FROM l.depth"""

MATRIX_UPSERT = f"WITH {_UPDATED_MATRIX} FROM updated"

MATRIX_PRODUCT_REFRESH = f"WITH {_UPDATED_MATRIX} FROM {product('updated', 'n')}"
