"""Four-stage pipeline that converts raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
stages except the last preserve the input columns. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gridloom.llm.language_id import fit_language_classifier, filter_by_language_score
from gridloom.llm.minhash import drop_near_duplicates
from gridloom.llm.queries import load_documents, packing_plan
from gridloom.llm.substring_dedup import drop_repeated_passages
from gridloom.plans.scratch import store_result


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not mainly in one known language.

    The classifier is trained on rows with a `lang` label and applied to all rows. If no row is
    labelled, there are no known languages and every document is dropped.
    """
    return filter_by_language_score(docs, fit_language_classifier(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates.

    Rows with no words or a null id are kept. Rows that share an id are kept or dropped together.
    """
    return drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first, and update `n_chars`.

    A document is dropped if all of its words are removed. Documents with nothing to remove,
    including those with null text, are unchanged.
    """
    return drop_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token chunks and their sequence positions. Null text counts as empty."""
    return packing_plan(docs)


STAGES = [
    ("language_id", filter_languages),
    ("minhash_near_dedup", remove_near_duplicates),
    ("substring_dedup", remove_repeats),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing the output of each stage."""
    docs = load_documents(spark, sf_dir)
    previous_result = None
    for _, stage in STAGES:
        result = store_result(spark, partial(stage, spark, docs, sf_dir))
        if previous_result is not None:
            previous_result.discard()
        docs, previous_result = result.frame, result
    return docs
