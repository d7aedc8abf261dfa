"""DuckDB reference SQL for the queries in `steps`."""

from __future__ import annotations

from gridloom.queries.files_sql import GRAPH_FILES
from gridloom.queries.shared_sql import (
    ASSIGNED,
    POINT_FILES,
    SEEDED_GRAPH,
    SELECT_PARTITION_SIZES,
    VERTEX_STATE,
    cells,
    kmeans_steps_sql,
    labels,
    product,
    kmeans_inputs_sql,
)

_WITH_FIRST_STEP = f"WITH {kmeans_inputs_sql('main')}, {kmeans_steps_sql(1)}"
_WITH_INITIAL_STATE = f"""
    WITH RECURSIVE {SEEDED_GRAPH}, {labels(0)}, {VERTEX_STATE},
        offers AS (
            SELECT dst AS id, src AS label, 1 AS depth FROM edges
            WHERE dst IS NOT NULL AND src IN (FROM seeds))"""
_WITH_FIRST_HOP = f"WITH RECURSIVE {SEEDED_GRAPH}, {labels(1)}, {VERTEX_STATE}"

READ_CENTROIDS = f"""
    WITH {POINT_FILES}, {kmeans_steps_sql(1)}
    SELECT cid, c0.x, c0.y, coalesce(n, 0) AS n FROM c0 LEFT JOIN c1 USING (cid)"""

EUCLIDEAN_DISTANCE = f"""
    {_WITH_FIRST_STEP} SELECT cid, sqrt((x - cx) ^ 2 + (y - cy) ^ 2) AS distance FROM c1"""

CLUSTER_MEANS = f"{_WITH_FIRST_STEP} SELECT cid, x, y FROM c1"

WRITE_CENTROIDS = f"{_WITH_FIRST_STEP} SELECT x, y FROM c1"

ORDERED_RESULTS = f"""
    {_WITH_FIRST_STEP} SELECT row_number() OVER (ORDER BY cx, cy) - 1 AS line_order, x, y FROM c1"""

WRITE_TUPLES = f"WITH {ASSIGNED} SELECT point_id, cid FROM a"

FIRST_K_SEEDS = f"WITH {GRAPH_FILES} FROM seeds"

INIT_LABELS = f"{_WITH_INITIAL_STATE} FROM state"

EXPAND_NEIGHBORS = f"{_WITH_INITIAL_STATE} FROM offers"

LABEL_CANDIDATES = f"""
    {_WITH_INITIAL_STATE} SELECT *, 'own' AS kind FROM state UNION ALL SELECT *, 'offer' FROM offers"""

JOIN_OFFERS = f"""
    {_WITH_INITIAL_STATE}
    SELECT id, label, depth, offered_label
    FROM state
    FULL JOIN (SELECT id, min(label) AS offered_label FROM offers GROUP BY id) USING (id)"""

BFS_ROUND = f"{_WITH_FIRST_HOP} FROM state"

PROPAGATE_ROUND = f"{_WITH_FIRST_HOP} SELECT id, label FROM state"

LABELED_VERTICES = f"{_WITH_FIRST_HOP} FROM labels"

GRAPH_SNAPSHOT = BFS_ROUND

PARTITION_SIZES = f"WITH RECURSIVE {SEEDED_GRAPH}, {labels(8)}, {VERTEX_STATE} {SELECT_PARTITION_SIZES}"

WRITE_PARTITION_SIZES = PARTITION_SIZES

MATRIX_JOIN = """
    SELECT m.i, m.j AS k, n.j, m.v AS mv, n.v AS nv FROM matrix_m m JOIN matrix_n n ON m.j = n.i"""

SUM_CELLS = f"FROM {product('matrix_m', 'matrix_n')}"

WRITE_MATRIX = f"FROM {cells('matrix_m')}"
