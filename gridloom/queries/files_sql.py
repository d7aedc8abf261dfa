"""DuckDB SQL reference implementations of the queries in `files`."""

from __future__ import annotations

from gridloom.queries.shared_sql import (
    POINT_FILES,
    SELECT_PARTITION_SIZES,
    VERTEX_STATE,
    XY,
    parse_field_sql,
    kmeans_steps_sql,
    labels,
    nearest,
    product,
)

_ADJACENCY = """
    checked_lines AS (
        SELECT *, try_cast(string_split(rtrim(line, ','), ',') AS BIGINT[]) AS ids,
            regexp_full_match(line, '[+-]?[0-9]+(,[+-]?[0-9]+)*,*')
                AND list_count(ids) = len(ids) AS valid
        FROM graph_lines),
    lines AS (
        SELECT row_number() OVER (ORDER BY line_no) - 1 AS line_order,
            ids[1] AS id, ids[2:] AS neighbors
        FROM checked_lines WHERE valid)"""
GRAPH_FILES = f"""{_ADJACENCY},
    links AS (SELECT id AS src, unnest(neighbors) AS dst FROM lines),
    declared AS (SELECT DISTINCT id FROM lines),
    seeds AS (SELECT DISTINCT id FROM lines WHERE line_order < 10 AND id <> -1)"""
_ENTRIES = f"""
    entries AS (
        SELECT *, {parse_field_sql(1, "BIGINT")} AS i, {parse_field_sql(2, "BIGINT")} AS j, {parse_field_sql(3, "DOUBLE")} AS v
        FROM matrix_lines)"""
_CHAINED_RUN_CTES = ",".join(f"""
    c{run} AS (
        SELECT row_number() OVER (ORDER BY cx, cy) - 1 AS cid, avg(x) AS x, avg(y) AS y
        FROM {nearest(f"c{run - 1}")} GROUP BY cx, cy)""" for run in (1, 2, 3))

KMEANS_STEP = f"WITH {POINT_FILES}, {kmeans_steps_sql(1)} SELECT cid, x, y FROM c1"

KMEANS_STEP_COMBINED = (
    f"WITH {POINT_FILES}, {kmeans_steps_sql(1)} SELECT cid, x, y, n FROM c1"
)

KMEANS_ITERATE = f"WITH {POINT_FILES}, {kmeans_steps_sql(5)} SELECT cid, x, y FROM c5"

KMEANS_CHAINED_RUNS = (
    f"WITH {POINT_FILES}, {_CHAINED_RUN_CTES} SELECT cid AS line_order, x, y FROM c3"
)

GRAPH_PARTITION_BFS = f"WITH RECURSIVE {GRAPH_FILES}, {labels(8)}, {VERTEX_STATE} {SELECT_PARTITION_SIZES}"

GRAPH_PARTITION_PROPAGATE = f"WITH RECURSIVE {GRAPH_FILES}, {labels(6)}, {VERTEX_STATE} {SELECT_PARTITION_SIZES}"

GRAPH_SNAPSHOT_RESUME = (
    f"WITH RECURSIVE {GRAPH_FILES}, {labels(8)}, {VERTEX_STATE} FROM state"
)

MATRIX_MULTIPLY = f"""
    WITH {_ENTRIES},
        m AS (FROM entries WHERE operand = 'M'),
        n AS (FROM entries WHERE operand = 'N')
    FROM {product("m", "n")}"""

INPUT_LINE_AUDIT = f"""
    WITH {_ADJACENCY}, {_ENTRIES},
        checked AS (
            SELECT 'point' AS kind, file_name, line_no, line, x IS NOT NULL AND y IS NOT NULL AS ok
            FROM (SELECT *, {XY} FROM point_lines)
            UNION ALL
            SELECT 'graph', file_name, line_no, line, coalesce(valid, false) FROM checked_lines
            UNION ALL
            SELECT 'matrix', file_name, line_no, line,
                i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL
            FROM entries),
        marked AS (SELECT *, trim(line, ' ' || chr(9)) = '' AS empty FROM checked)
    SELECT kind, file_name, count(*) FILTER (ok) AS good, count(*) FILTER (empty) AS blank,
        count(*) FILTER (NOT ok AND NOT empty) AS bad,
        min(line_no) FILTER (NOT ok AND NOT empty) AS first_bad, max(length(line))::INT AS longest
    FROM marked GROUP BY kind, file_name"""

READ_POINTS = f"WITH {POINT_FILES} SELECT x, y FROM p"

READ_ADJACENCY = f"""
    WITH {_ADJACENCY}
    SELECT id, flatten(list(neighbors ORDER BY line_order)) AS neighbors,
        min(line_order) AS line_order
    FROM lines GROUP BY id"""

READ_MATRIX = f"WITH {_ENTRIES} SELECT operand, i, j, v FROM entries"

WRITE_ADJACENCY = """
    SELECT src AS id, concat_ws(',', src, string_agg(dst, ',' ORDER BY dst)) AS line
    FROM edges GROUP BY src"""
