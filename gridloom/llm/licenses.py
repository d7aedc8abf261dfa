"""License detection for every file in a set of repositories.

Passages containing license keywords are matched against license templates by cosine similarity of
sparse TF-IDF vectors over unigrams and bigrams. A file with no notice of its own inherits from the
license file in its nearest ancestor directory. Passages are deduplicated before scoring, and
ancestors are resolved once per directory. Everything runs in the JVM.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import partial, reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_remove,
    array_union,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    inline_outer,
    lit,
    lower,
    max_by,
    min_by,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    size,
    split,
    struct,
    try_element_at,
    unhex,
    when,
)

from gridloom.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from gridloom.plans.joins import lookup_join
from gridloom.plans.limits import shuffle_partitions
from gridloom.plans.models import local_frame
from gridloom.plans.scratch import store, store_result

# Assigned to a license file that matches no template. It still overrides ancestor licenses.
UNRECOGNISED = "NOASSERTION"

# Every notice contains one of these keywords, so other passages do not need to be vectorized.
LICENSE_KEYWORDS = (
    "licens",
    "licenc",
    "rights",
    "permission",
    "redistribut",
    "public domain",
)

_LICENSE_FILE = (
    r"(?i)^((un)?licen[sc]e|copying)([-_][\w.-]+|\.(txt|md|rst|lesser|lib))?$"
)
# A line with no letters or digits, such as a bare comment marker, ends a paragraph.
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"\n|(?<=\.) +(?=[A-Z])"
_WORD = "[a-z0-9]+"

_MAX_BROADCAST_WEIGHTS = 10**6
_INDEX_SCHEMA = (
    "term string, idf double,"
    " uses array<struct<template: int, license: string, terms: int, weight: double>>"
)


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.6,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Detect the license of each `(doc_id, repo, path, text)` row.

    Returns `doc_id`, `repo` and `path`, plus `license`, `origin`, `similarity` and `license_path`.
    `origin` is `license_file`, `header` (a notice anywhere in the file's own text) or `inherited`.
    `similarity` is the cosine similarity of the match and `license_path` is the file containing it.
    All four are null if no license applies.

    The most similar passage wins, with ties broken by longer template, then smaller identifier. Any
    license grant takes precedence over "all rights reserved", which often precedes one. If a
    directory has several license files, the most similar wins, with ties broken by path.

    Null text is treated as having no notice. Rows with a null repo or path are excluded from
    inheritance. Duplicate rows each get a result, other columns are ignored, and empty input
    returns no rows.
    """
    scan = partial(_detect_licenses, files, templates, min_similarity, cues)
    return store_result(files.sparkSession, scan).frame


def _detect_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]],
    least: float,
    cues: Sequence[str],
) -> DataFrame:
    path_parts = array_remove(array_remove(split("path", "/"), ""), ".")
    is_license = coalesce(
        try_element_at(path_parts, lit(-1)).rlike(_LICENSE_FILE), lit(False)
    )
    parsed_files = files.select(
        "doc_id",
        "repo",
        "path",
        monotonically_increasing_id().alias("serial"),
        F.slice(path_parts, 1, greatest(size(path_parts) - 1, lit(0))).alias("folder"),
        is_license.alias("is_license"),
        _extract_passages(col("text"), is_license, cues).alias("passages"),
    )
    parsed_files = store(parsed_files).frame

    passages = parsed_files.select("serial", explode("passages").alias("passage"))
    passages = passages.withColumn("digest", unhex(sha2("passage", 256)))
    similarities = _compute_similarities(
        passages.select("digest", "passage").distinct(), templates
    )
    matches = store(_best(similarities.filter(col("similarity") >= least), "digest"))
    digests = passages.drop("passage")
    file_matches = lookup_join(
        digests, matches.frame, "digest", rows=matches.rows, payload_bytes=96
    )
    classified = parsed_files.drop("passages").join(
        _best(file_matches, "serial"), "serial", "left"
    )
    license_name = coalesce("license", when(col("is_license"), UNRECOGNISED))
    return _inherit_directory_licenses(
        store(classified.withColumn("license", license_name)).frame
    )


def _extract_passages(text: Column, is_license: Column, cues: Sequence[str]) -> Column:
    """Extract the sentences and paragraphs that contain a license keyword.

    One extra passage holds those paragraphs concatenated, or the full text of a license file.
    """

    def has_keyword(passage: Column) -> Column:
        return reduce(or_, (lower(passage).contains(keyword) for keyword in cues))

    paragraphs = F.filter(split(text, _PARAGRAPH_BREAK), has_keyword)
    combined = when(is_license, text).otherwise(array_join(paragraphs, "\n"))
    sentences = F.filter(split(text, _SENTENCE_BREAK), has_keyword)
    return when(
        has_keyword(text), array_union(array_append(paragraphs, combined), sentences)
    )


def _compute_similarities(
    passages: DataFrame, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return `(digest, license, terms, similarity)` for each passage and template sharing a term.

    Passages are partitioned by digest before their terms are exploded, so terms are not shuffled
    as long as the template index is small enough to broadcast.
    """
    postings, unseen_idf = _template_postings(templates)
    index = local_frame(passages.sparkSession, postings, _INDEX_SCHEMA)
    if sum(len(entries) for _, _, entries in postings) <= _MAX_BROADCAST_WEIGHTS:
        index = broadcast(index)

    words = regexp_extract_all(lower("passage"), lit(_WORD), 0).alias("words")
    terms = "transform(words, (word, i) -> array(word, concat(word, ' ', get(words, i + 1))))"
    tf_idf = col("count") * coalesce("idf", lit(unseen_idf))
    # Append a null posting to each term so the same aggregation yields the passage's squared norm.
    dot_products = (
        passages.repartition(shuffle_partitions(passages.sparkSession), "digest")
        .select("digest", words)
        .selectExpr("digest", f"explode(array_compact(flatten({terms}))) AS term")
        .groupBy("digest", "term")
        .count()
        .join(index, "term", "left")
        .select("digest", tf_idf.alias("own"), inline_outer(array_append("uses", None)))
        .groupBy("digest", "template", "license", "terms")
        .agg(expr("sum(own * coalesce(weight, own)) AS dot"))
    )
    norm = "sqrt(max(if(template IS NULL, dot, NULL)) OVER (PARTITION BY digest))"
    similarities = dot_products.selectExpr(
        "digest", "license", "terms", f"round(dot / {norm}, 9) similarity"
    )
    return similarities.filter("license IS NOT NULL")


def _template_postings(
    templates: Mapping[str, Sequence[str]],
) -> tuple[list[tuple], float]:
    """Return an inverted index of the templates and the IDF to use for unseen terms.

    Each entry holds a term, its smoothed IDF and its L2-normalized weight in each template that
    contains it. Every license's SPDX tag is indexed as an additional template.
    """
    bags = []
    for name, texts in sorted(templates.items()):
        for text in (*texts, f"SPDX-License-Identifier: {name}"):
            words = re.findall(_WORD, text.lower())
            bags.append((name, Counter([*words, *map(" ".join, pairwise(words))])))
    doc_freq = Counter(term for _, bag in bags for term in bag)
    idf = {
        term: math.log((1 + len(bags)) / (1 + count)) + 1
        for term, count in doc_freq.items()
    }

    postings: dict[str, list[tuple]] = {term: [] for term in idf}
    for template_id, (name, bag) in enumerate(bags):
        norm = math.hypot(*(count * idf[term] for term, count in bag.items()))
        for term, count in bag.items():
            postings[term].append(
                (template_id, name, len(bag), count * idf[term] / norm)
            )
    return [(term, idf[term], postings[term]) for term in idf], math.log(
        1 + len(bags)
    ) + 1


def _best(matches: DataFrame, key: str) -> DataFrame:
    """Return the top-ranked `(license, terms, similarity)` for each key."""
    rank = struct(
        col("license") == ALL_RIGHTS_RESERVED,
        -col("similarity"),
        -col("terms"),
        "license",
    )
    best_match = min_by(struct("license", "terms", "similarity"), rank)
    return matches.groupBy(key).agg(best_match.alias("best")).select(key, "best.*")


def _inherit_directory_licenses(files: DataFrame) -> DataFrame:
    """Fill in missing licenses from each file's nearest ancestor directory with a license file."""
    evidence = struct("license", "similarity", col("path").alias("license_path"))
    rank = struct(-coalesce("similarity", lit(0.0)), "path", "license")
    dir_keys = ["repo", "folder"]
    best_license = min_by(evidence, rank).alias("above")
    dir_licenses = store(files.filter("is_license").groupBy(dir_keys).agg(best_license))

    ancestors = (
        files.select(dir_keys)
        .distinct()
        .selectExpr(
            "repo",
            "folder AS own",
            "explode(transform(sequence(0, array_size(folder)), n -> slice(folder, 1, n))) AS folder",
        )
    )
    nearest = store(
        lookup_join(
            ancestors,
            dir_licenses.frame,
            dir_keys,
            rows=dir_licenses.rows,
            payload_bytes=512,
        )
        .groupBy("repo", "own")
        .agg(max_by("above", size("folder")).alias("above"))
        .withColumnRenamed("own", "folder")
    )
    joined = lookup_join(
        files, nearest.frame, dir_keys, "left", rows=nearest.rows, payload_bytes=512
    )
    has_license = col("license").isNotNull()
    origin = when(col("is_license"), "license_file").when(has_license, "header")
    origin = origin.when(col("above").isNotNull(), "inherited")
    resolved = joined.withColumn(
        "evidence", when(has_license, evidence).otherwise(col("above"))
    )
    return resolved.select(
        "doc_id", "repo", "path", origin.alias("origin"), "evidence.*"
    )
