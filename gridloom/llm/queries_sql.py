"""Brute-force DuckDB SQL reference implementations of the exact corpus queries."""

_WORDS = r"regexp_extract_all(coalesce({text}, ''), '[^\x20\x09-\x0D]+')"
_LOWER = "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

# `reach` pairs each id with the smaller ids reachable from it through the edges in `links`.
_COMPONENTS_CTE = """
reach(id, root) AS (
    SELECT one, other FROM links WHERE other < one
    UNION
    SELECT one, root FROM links JOIN reach ON other = id WHERE root < one
),
components AS (SELECT id, min(root) AS root FROM reach GROUP BY id)
"""

BALANCED_SHARDS = """
WITH sized AS (
    SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) + 8 AS size
    FROM documents
),
placed AS (
    SELECT *, sum(size) OVER (ORDER BY doc_id NULLS FIRST) - size AS byte_offset,
        (2 * byte_offset + size) * 24 // (2 * sum(size) OVER ()) AS shard
    FROM sized
),
crc_table AS (
    SELECT list_transform(range(256), lambda byte: list_reduce(
        range(8), lambda crc, bit: xor(crc >> 1, (crc & 1) * 3988292384), byte)) AS remainders
)
SELECT doc_id, size,
    xor(4294967295, list_reduce(
        list_transform(regexp_extract_all(hex(bytes), '..'), lambda pair: ('0x' || pair)::BIGINT),
        lambda crc, byte: xor(crc >> 8, remainders[xor(crc & 255, byte) + 1]),
        4294967295)) AS text_crc32,
    'bytes' AS law, shard::INTEGER AS shard,
    row_number() OVER (PARTITION BY shard ORDER BY byte_offset) - 1 AS slot,
    NULL::INTEGER AS grown_shard, byte_offset::BIGINT AS byte_offset
FROM placed, crc_table
"""

EMBEDDING_DUPLICATES = f"""
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
        AND len(list_filter(embedding, lambda x: x != 0)) > 0
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.95
),
{_COMPONENTS_CTE}
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links,
    coalesce(root, vec_id) AS component_id, root IS NULL AS kept
FROM embeddings LEFT JOIN components ON id = vec_id
"""

TEXT_DUPLICATES = f"""
WITH RECURSIVE worded AS (SELECT doc_id, {_WORDS.format(text=_LOWER)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest(list_transform(
        range(greatest(len(words) - 4, 1)),
        lambda i: array_to_string(words[i + 1:i + 5], ' '))) AS shingle
    FROM worded WHERE len(words) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
{_COMPONENTS_CTE}
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = d.doc_id) AS n_shingles,
    coalesce(root, doc_id) AS component_id, root IS NULL AS kept
FROM documents d LEFT JOIN components ON id = doc_id
"""

REPEATED_PASSAGES = f"""
WITH worded AS (SELECT doc_id, {_WORDS.format(text="text")} AS words FROM documents),
words AS (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM worded),
windows AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS passage FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
    QUALIFY count(*) OVER ahead = 20
),
repeats AS (
    FROM windows QUALIFY row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1
),
covered AS (SELECT doc_id, unnest(range(place, place + 20)) AS place FROM repeats),
kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_words
    FROM words ANTI JOIN covered USING (doc_id, place) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(kept_words, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""
