"""DuckDB reference SQL for the exact queries in `graphs`."""

from __future__ import annotations

from gridloom.queries.shared_sql import GRAPH, SEEDED_GRAPH, VERTEX_STATE, labels

_WITH_LABELS = f"WITH RECURSIVE {SEEDED_GRAPH}, {labels(8)}"
_WITH_OWNERS = f"""{_WITH_LABELS},
    owners AS (SELECT id, coalesce(label, -1) AS label FROM vertices LEFT JOIN labels USING (id)),
    ends AS (
        SELECT src, dst, s.label AS src_label, d.label AS dst_label
        FROM links JOIN owners s ON src = s.id JOIN owners d ON dst = d.id)"""


def _majority_vote_sql(number: int) -> str:
    return f"""
        l{number} AS (
            SELECT dst AS id, label FROM ballots JOIN l{number - 1} ON src = id GROUP BY dst, label
            QUALIFY row_number() OVER (PARTITION BY dst ORDER BY count(*) DESC, label) = 1)"""


def _pagerank_iteration_sql(number: int) -> str:
    prev_cte = f"r{number - 1}"
    return f"""
        r{number} AS MATERIALIZED (
            SELECT id, 0.15 / count(*) OVER () + 0.85 * (coalesce(received, 0) + (
                SELECT coalesce(sum(score), 0) FROM {prev_cte} WHERE id NOT IN (SELECT src FROM links)
            ) / count(*) OVER ()) AS score
            FROM vertices LEFT JOIN (
                SELECT dst AS id, sum(score * chance) AS received
                FROM {prev_cte} JOIN moves ON id = src GROUP BY dst) USING (id))"""


def _random_walk_iteration_sql(number: int) -> str:
    return f"""
        w{number} AS MATERIALIZED (
            SELECT seed, id, sum(score) AS score FROM (
                SELECT seed, coalesce(dst, seed) AS id, 0.85 * score * coalesce(chance, 1) AS score
                FROM w{number - 1} LEFT JOIN moves ON id = src
                UNION ALL
                SELECT seed, seed, 0.15 * score FROM w{number - 1})
            GROUP BY seed, id)"""


_TRANSITIONS_CTE = (
    "moves AS (SELECT *, 1 / count(*) OVER (PARTITION BY src) AS chance FROM links)"
)

VERTEX_LABELS = f"{_WITH_LABELS}, {VERTEX_STATE} FROM state"

CONTESTED_VERTICES = f"""{_WITH_LABELS}
    SELECT d.id, d.depth, d.label, count(*) AS offers,
        list_sort(list(DISTINCT s.label)) AS offered_labels
    FROM links JOIN labels s ON src = s.id JOIN labels d ON dst = d.id AND d.depth = s.depth + 1
    GROUP BY ALL HAVING count(DISTINCT s.label) > 1"""

PARTITION_GROWTH = f"""
    WITH RECURSIVE {SEEDED_GRAPH},
        reached(id, label, depth) USING KEY (id) AS (
            SELECT id, id, 0 FROM seeds
            UNION ALL
            SELECT dst, min(label), min(depth) + 1 FROM reached JOIN links ON id = src
            WHERE dst NOT IN (SELECT id FROM recurring.reached) GROUP BY dst)
    SELECT label, depth, count(*) AS added,
        sum(count(*)) OVER (PARTITION BY label ORDER BY depth)::BIGINT AS size
    FROM reached GROUP BY label, depth"""

PARTITION_EDGE_CUT = f"""{_WITH_OWNERS},
    cut AS (FROM ends WHERE src_label <> dst_label),
    counted AS (
        SELECT label, count(*) AS vertices,
            (SELECT count(*) FROM ends WHERE src_label = label AND dst_label = label)
                AS inner_links,
            (SELECT count(*) FROM cut WHERE src_label = label) AS out_links,
            (SELECT count(*) FROM cut WHERE dst_label = label) AS in_links,
            count(*) FILTER (id IN (SELECT src FROM cut UNION SELECT dst FROM cut)) AS boundary
        FROM owners GROUP BY label)
    SELECT *, out_links / nullif(inner_links + out_links, 0) AS cut_share FROM counted"""

PARTITION_QUOTIENT_GRAPH = f"""{_WITH_OWNERS}
    SELECT src_label, dst_label, count(*) AS links FROM ends GROUP BY ALL"""

PARTITION_EXPORT = f"""{_WITH_OWNERS}
    SELECT label, id, label AS owner, count(dst) AS out_links
    FROM owners LEFT JOIN links ON id = src GROUP BY ALL
    UNION
    SELECT src_label, dst, dst_label, 0 FROM ends WHERE src_label <> dst_label"""

PARTITION_FROM_HUBS = f"""
    WITH RECURSIVE {GRAPH},
        seeds AS (
            SELECT src AS id FROM edges WHERE src <> -1 GROUP BY src
            ORDER BY count(DISTINCT dst) FILTER (dst <> src) DESC, src LIMIT 100),
        {labels(8)}, {VERTEX_STATE}
    SELECT coalesce(label, -1) AS label, count(*) AS size, max(depth) AS max_depth
    FROM state GROUP BY 1"""

SEED_PATHS = f"""{_WITH_LABELS},
    parents AS (
        SELECT d.id, min(s.id) AS parent
        FROM links JOIN labels s ON src = s.id JOIN labels d ON dst = d.id
        WHERE d.depth = s.depth + 1 AND d.label = s.label GROUP BY d.id),
    paths(id, parent, path) AS (
        SELECT id, NULL::BIGINT, [id] FROM seeds
        UNION ALL
        SELECT c.id, c.parent, list_append(p.path, c.id)
        FROM paths p JOIN parents c ON c.parent = p.id)
    SELECT id, label, depth, parent, path FROM labels JOIN paths USING (id)"""

SEED_DISTANCES = f"{_WITH_LABELS} SELECT seed, id, min(depth) AS depth FROM labels_walks GROUP BY ALL"

SEED_AFFINITY = f"""
    WITH {SEEDED_GRAPH}, {_TRANSITIONS_CTE},
        w0 AS (SELECT id AS seed, id, 1::DOUBLE AS score FROM seeds),
        {",".join(map(_random_walk_iteration_sql, range(1, 7)))}
    FROM w6"""

GRAPH_PAGERANK = f"""
    WITH {GRAPH}, {_TRANSITIONS_CTE},
        r0 AS (SELECT id, 1 / count(*) OVER () AS score FROM vertices),
        {",".join(map(_pagerank_iteration_sql, range(1, 11)))}
    FROM r10"""

GRAPH_DEGREES = f"""
    WITH {GRAPH},
        mutuals AS (FROM links WHERE src <> dst INTERSECT SELECT dst, src FROM links)
    SELECT id, id IN (FROM declared) AS declared,
        (SELECT count(*) FROM links WHERE src = id AND dst <> src) AS out_degree,
        (SELECT count(*) FROM links WHERE dst = id AND dst <> src) AS in_degree,
        (SELECT count(*) FROM mutuals WHERE src = id) AS mutual,
        id IN (SELECT src FROM links WHERE src = dst) AS self_loop,
        (SELECT count(dst) - count(DISTINCT dst) FROM edges WHERE src = id) AS repeats
    FROM vertices"""

GRAPH_TRIANGLES = f"""
    WITH {GRAPH},
        pairs AS (FROM neighbors WHERE src < dst),
        corners AS (
            SELECT unnest([a.src, a.dst, b.dst]) AS corner
            FROM pairs a JOIN pairs b ON a.dst = b.src
            SEMI JOIN pairs c ON (c.src, c.dst) = (a.src, b.dst)),
        counted AS (
            SELECT id, (SELECT count(*) FROM neighbors WHERE src = id) AS degree,
                (SELECT count(*) FROM corners WHERE corner = id) AS triangles
            FROM vertices)
    SELECT *, if(degree < 2, 0, 2 * triangles / (degree * (degree - 1))) AS coefficient
    FROM counted"""

GRAPH_TWO_HOP_WALKS = f"""
    WITH {GRAPH},
        squared AS (
            SELECT a.src, b.dst, count(*) AS walks FROM links a JOIN links b ON a.dst = b.src
            GROUP BY ALL)
    SELECT s.*, l.src IS NOT NULL AS linked
    FROM squared s LEFT JOIN links l ON s.src = l.src AND s.dst = l.dst"""

CONNECTED_COMPONENTS = f"""
    WITH RECURSIVE {GRAPH},
        lowest(id, component) USING KEY (id) AS (
            SELECT id, id FROM vertices
            UNION ALL
            SELECT dst, min(s.component)
            FROM lowest s JOIN neighbors ON s.id = src JOIN recurring.lowest d ON dst = d.id
            WHERE s.component < d.component GROUP BY dst)
    SELECT *, count(*) OVER (PARTITION BY component) AS size FROM lowest"""

MAJORITY_COMMUNITIES = f"""
    WITH {GRAPH},
        ballots AS (FROM neighbors UNION ALL SELECT id, id FROM vertices),
        l0 AS (SELECT id, id AS label FROM vertices),
        {",".join(map(_majority_vote_sql, range(1, 7)))}
    SELECT *, count(*) OVER (PARTITION BY label) AS size FROM l6"""
