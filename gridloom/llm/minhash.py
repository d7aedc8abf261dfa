"""Near-duplicate detection with MinHash LSH, verifying every edge by exact Jaccard similarity.

Documents with identical shingle sets are deduplicated first. The rest are bucketed by signature
band. Two passes then find the edges, each comparing signatures before fetching any text:

1. Each document is compared with its most frequent bucket leader (the smallest id in a bucket).
   This connects a large cluster of near duplicates in linear time.
2. Buckets that still span multiple connected components are searched exhaustively in tiles,
   skipping pairs within the component with the smallest id. Bucket size is not capped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, lit, mode

from gridloom.arguments import require_positive
from gridloom.llm.columns import select_id_and_text, with_computed_columns
from gridloom.llm.ragged import as_binary, as_lists, as_struct, bytes_of, mix
from gridloom.llm.shingles import ShingleSets
from gridloom.llm.stars import spanning_edges, star_components, with_component
from gridloom.llm.tiles import compare_tiles, split_into_tiles
from gridloom.plans.joins import lookup_join
from gridloom.plans.scratch import ScratchTable, store, store_all, store_result

# Probability that signature verification rejects a pair exactly at the threshold.
_FALSE_NEGATIVE_RATE = 1e-7
# A text block holds `block_rows` documents with this many shingles, or fewer longer documents.
_SHINGLES_PER_ROW = 256
# A document has one row per group, so its weight is divided among those rows.
_WEIGHT = f"ceil(greatest(n_shingles, {_SHINGLES_PER_ROW}) / groups)"
_PAIRS_PER_STEP = 2**13
# Once this many documents in a block have the same partner block, the entire block is sent there.
_MAX_UNSPLIT_BATCH_SIZE = 16


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents are connected if their sets of `shingle_words`-word shingles have a Jaccard
    similarity s of at least `threshold`. LSH misses such a pair with probability
    (1 - s ** band_rows) ** bands: by default two in a million at the threshold, and far less above.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 48
    band_rows: int = 5
    block_rows: int = 512

    @property
    def hashes(self) -> int:
        """The number of hashes in a signature."""
        return self.bands * self.band_rows

    def least_agreement(self) -> int:
        """Return the minimum number of matching signature positions needed to compare two texts."""
        n = self.hashes
        p = Fraction(self.threshold).limit_denominator()
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return next(
            k for k, probability in enumerate(cdf) if probability > _FALSE_NEGATIVE_RATE
        )


def near_duplicate_documents(
    docs: DataFrame, settings: MinHash = MinHash()
) -> DataFrame:
    """Cluster near duplicates and return `(doc_id, n_shingles, component_id, kept)` for each row.

    `component_id` is the smallest id in the connected component, and the document with that id is
    marked `kept`. Text is ASCII-lowercased, and a text shorter than a shingle forms a single shingle.

    Null text and text with no words match nothing. A row with a null id also matches nothing, has
    no component and is kept. Rows with the same id are treated as versions of one document and
    share a component. Other columns are ignored, and empty input returns no rows.
    """
    require_positive(**vars(settings))
    if settings.threshold > 1:
        raise ValueError(f"threshold must be at most 1, not {settings.threshold}")
    return store_result(
        docs.sparkSession, partial(_flag_duplicates, select_id_and_text(docs), settings)
    ).frame


def drop_near_duplicates(docs: DataFrame, settings: MinHash = MinHash()) -> DataFrame:
    """Return the rows that `near_duplicate_documents` marks as kept, with all their columns."""
    duplicates = near_duplicate_documents(docs, settings).filter("NOT kept")
    # Use a shuffle hash join to avoid sorting the texts.
    duplicate_ids = duplicates.selectExpr("doc_id AS id").hint("shuffle_hash")
    return docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["id"], "anti")


def _flag_duplicates(docs: DataFrame, settings: MinHash) -> DataFrame:
    schema = "n_shingles long, digest binary, signature binary, buckets array<long>"
    signatures = with_computed_columns(
        docs, partial(_compute_signatures, settings), ["text"], schema, 2**17
    )
    signatures = store(signatures.drop("text"))
    valid_signatures = signatures.frame.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    canonical_ids = _with_min_id(
        valid_signatures.select("digest", "doc_id"), "digest", "first", "left"
    )
    members = store(_find_shared_buckets(valid_signatures, canonical_ids))
    search = _SimilarPairSearch(docs, valid_signatures, members.frame, settings)

    initial_components = star_components(search.links(_group_by_leader(members.frame)))
    edges = search.links(
        _find_cross_component_buckets(members, initial_components)
    ).union(initial_components.frame)
    components = star_components(edges.union(canonical_ids.select("doc_id", "first")))
    labelled = with_component(
        signatures.select("doc_id", "n_shingles"), "doc_id", components
    )
    return labelled.withColumn("kept", expr("doc_id <=> component_id"))


def _compute_signatures(settings: MinHash, texts: pa.Array) -> pa.StructArray:
    """Compute the shingle count, digest, MinHash signature and LSH buckets of each text.

    Bands hash the full MinHash values. The signature keeps one byte of each, which is enough for
    verification.
    """
    shingle_sets = ShingleSets(texts, settings.shingle_words)
    minhashes = shingle_sets.minima(settings.hashes)
    buckets = mix(np.arange(settings.bands, dtype=np.uint64))
    for row in np.split(minhashes, settings.band_rows, axis=1):
        buckets = mix(buckets + row)
    return as_struct(
        n_shingles=shingle_sets.sizes,
        digest=shingle_sets.digests(),
        signature=as_binary(
            minhashes.astype(np.uint8).ravel(), np.full(len(texts), settings.hashes)
        ),
        buckets=as_lists(
            buckets.view(np.int64).ravel(), np.full(len(texts), settings.bands)
        ),
    )


def _with_min_id(df: DataFrame, key: str, output_col: str, how: str) -> DataFrame:
    """Join in the minimum `doc_id` as `output_col` for each key with multiple distinct ids."""
    agg_exprs = (
        f"min(doc_id) AS {output_col}",
        "max(doc_id) AS largest",
        "count(*) AS rows",
    )
    shared_keys = (
        df.groupBy(key).agg(*map(expr, agg_exprs)).filter(f"{output_col} < largest")
    )
    stored = store(shared_keys.drop("largest"), most="coalesce(max(rows), 0)")
    min_ids = stored.frame.drop("rows")
    max_per_key = stored.metrics["most"]
    return lookup_join(
        df,
        min_ids,
        key,
        how,
        rows=stored.rows,
        payload_bytes=16,
        most_per_key=max_per_key,
    )


def _find_shared_buckets(signatures: DataFrame, canonical_ids: DataFrame) -> DataFrame:
    """Return `(bucket, leader, doc_id)` for buckets with multiple distinct shingle sets.

    Exact duplicates are excluded. The leader is the smallest id in the bucket.
    """
    postings = signatures.select(explode("buckets").alias("bucket"), "doc_id")
    non_leaders = _with_min_id(postings, "bucket", "leader", "inner").filter(
        "doc_id != leader"
    )
    is_duplicate = expr("bool_and(coalesce(first < doc_id, false)) AS is_copy")
    deduplicated = non_leaders.join(
        canonical_ids.groupBy("doc_id").agg(is_duplicate).filter("is_copy"),
        "doc_id",
        "anti",
    )
    member_id = explode(array("leader", "doc_id")).alias("doc_id")
    return deduplicated.select("bucket", "leader", member_id).distinct()


def _group_by_leader(members: DataFrame) -> DataFrame:
    """Group documents by their most frequent bucket leader, including the leader in each group."""
    non_leaders = members.filter("doc_id != leader").repartition("doc_id")
    assignments = non_leaders.groupBy("doc_id").agg(
        mode("leader", deterministic=True).alias("near")
    )
    groups = assignments.select(
        "near", explode(array("near", "doc_id")).alias("doc_id")
    ).distinct()
    group_exprs = "near AS group", "doc_id AS component_id", "doc_id != near AS settled"
    return groups.selectExpr("*", *group_exprs)


def _find_cross_component_buckets(
    members: ScratchTable, components: ScratchTable
) -> DataFrame:
    """Return a candidate group for each bucket that spans multiple components."""
    labelled = with_component(
        members.select("bucket AS group", "doc_id"), "doc_id", components
    )
    id_bounds = F.min("component_id").alias("near"), F.max("component_id").alias("far")
    mixed_buckets = store(
        labelled.groupBy("group").agg(*id_bounds).filter("near < far").drop("far")
    )
    candidates = lookup_join(
        labelled,
        mixed_buckets.frame,
        "group",
        rows=mixed_buckets.rows,
        most_per_key=members.rows,
    )
    return candidates.selectExpr("*", "component_id = near AS settled")


class _SimilarPairSearch:
    """Finds verified near-duplicate pairs among `members`, the documents that share a bucket."""

    def __init__(
        self,
        docs: DataFrame,
        signatures: DataFrame,
        members: DataFrame,
        settings: MinHash,
    ):
        ids = members.select("doc_id").distinct().hint("shuffle_hash")
        tables = docs, signatures.select("doc_id", "n_shingles", "signature")
        member_tables = store_all(
            *(table.join(ids, "doc_id", "semi").distinct() for table in tables)
        )
        self._texts, self._signatures = (table.frame for table in member_tables)
        self._settings = settings

    def links(self, groups: DataFrame) -> DataFrame:
        """Return edges that connect all near duplicates from different components within a group.

        `groups` has columns `(group, doc_id, component_id, settled, near)`, where `near` is a
        locality key: an id that similar documents tend to share.
        """
        settings = self._settings
        doc_window = Window.partitionBy("doc_id")
        signatures = (
            groups.repartition("doc_id")
            .distinct()
            .withColumn("near", F.min("near").over(doc_window))
            .withColumn("groups", count("*").over(doc_window))
            .join(self._signatures, "doc_id")
        )
        members = store(signatures, weight=f"coalesce(sum({_WEIGHT}), 0)")
        with_blocks = self._shelved(members)
        verified = compare_tiles(
            split_into_tiles(with_blocks, members.rows, "doc_id", settings.block_rows),
            partial(_verify_signatures, settings.least_agreement()),
            "doc_id long, block long, partner long",
        )
        requests = store(verified.distinct()).frame
        block_members = with_blocks.selectExpr("shelf AS block", "doc_id").distinct()
        full_blocks = (
            requests.filter("doc_id IS NULL")
            .drop("doc_id")
            .join(block_members, "block")
        )
        candidates = (
            requests.filter("doc_id IS NOT NULL").unionByName(full_blocks).distinct()
        )
        texts = candidates.join(self._texts, "doc_id").withColumn("group", lit(0))
        return compare_tiles(
            texts, partial(_verify_exact_jaccard, settings), "one long, other long"
        )

    def _shelved(self, members: ScratchTable) -> DataFrame:
        """Assign each document to a size-bounded block (`shelf`) of documents with the same `near`.

        Texts are compared block against block, so each text is shuffled once per block containing
        its candidates rather than once per candidate.
        """
        block_capacity = _SHINGLES_PER_ROW * self._settings.block_rows
        num_blocks = expr(f"ceil(sum({_WEIGHT}) / {block_capacity}) AS shelves")
        hot_keys = members.frame.groupBy("near").agg(num_blocks).filter("shelves > 1")
        size_hints = {
            "rows": members.metrics["weight"] // block_capacity,
            "most_per_key": members.rows,
        }
        block_expr = "xxhash64(near, pmod(xxhash64(doc_id), shelves)) AS shelf"
        joined = lookup_join(members.frame, hot_keys, "near", "left", **size_hints)
        return joined.selectExpr(
            "group", "doc_id", "component_id", "settled", "signature", block_expr
        )


def _verify_signatures(
    least_agreement: int, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> dict[str, np.ndarray]:
    """Return `(doc_id, block, partner)` for each document and partner block with a signature match.

    A null `doc_id` stands for every document in the block.
    """
    signatures = bytes_of(tile["signature"])[0].reshape(len(tile), -1)
    components = tile["component_id"].to_numpy()
    right_signatures = signatures[right]
    blocks, block_idx = np.unique(tile["shelf"].to_numpy(), return_inverse=True)
    has_candidate = np.zeros((len(tile), len(blocks)), bool)
    step = max(_PAIRS_PER_STEP // len(right), 1)
    for start in range(0, len(left), step):
        rows = left[start : start + step]
        agreement = (signatures[rows, None] == right_signatures).sum(
            axis=2, dtype=np.uint16
        )
        is_cross_component = components[rows, None] != components[right]
        i, j = np.nonzero(is_cross_component & (agreement >= least_agreement))
        has_candidate[rows[i], block_idx[right[j]]] = has_candidate[
            right[j], block_idx[rows[i]]
        ] = True

    rows, partners = np.nonzero(has_candidate)
    block_pairs = np.unique_all(block_idx[rows] * len(blocks) + partners)
    is_full_block = (
        block_pairs.counts[block_pairs.inverse_indices] >= _MAX_UNSPLIT_BATCH_SIZE
    )
    selected = np.union1d(np.flatnonzero(~is_full_block), block_pairs.indices)
    ids = pa.array(
        tile["doc_id"].to_numpy()[rows[selected]], mask=is_full_block[selected]
    )
    rows = rows[selected]
    partners = partners[selected]
    return {
        "doc_id": ids,
        "block": blocks[block_idx[rows]],
        "partner": blocks[partners],
    }


def _verify_exact_jaccard(
    settings: MinHash, tile: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> dict[str, np.ndarray]:
    """Return a spanning forest of the pairs whose exact Jaccard similarity meets the threshold.

    The comparison uses integer arithmetic.
    """
    shingle_sets = ShingleSets(tile["text"], settings.shingle_words)
    intersection = shingle_sets.overlaps(left, right)
    union = shingle_sets.sizes[left, None] + shingle_sets.sizes[right] - intersection
    threshold = Fraction(settings.threshold).limit_denominator()
    i, j = np.nonzero(
        (intersection * threshold.denominator >= union * threshold.numerator)
        & (intersection > 0)
    )
    ids = tile["doc_id"].to_numpy()
    i, j = spanning_edges(ids, left[i], right[j])
    return {"one": ids[i], "other": ids[j]}
