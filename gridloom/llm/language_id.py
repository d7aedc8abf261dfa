"""Language identification by kernel ridge regression on character n-grams.

A one-vs-rest regression is fitted for each language, with target 1 for its texts and 0 otherwise.
The Nystrom method expresses each as a linear combination of kernel values against a few landmark
texts. With K the kernel matrix of the training texts and L that of the landmarks, the coefficients
solve (K'K + ridge * L) A = K'Y. K'K and K'Y are aggregated on the executors. Scoring multiplies
each text's kernel values by A and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
)

from gridloom.arguments import require_positive
from gridloom.llm.columns import unique_column_name, with_computed_columns
from gridloom.llm.string_kernel import KernelExpansion, SpectrumKernel
from gridloom.plans.batches import sum_over_batches
from gridloom.plans.limits import shuffle_partitions
from gridloom.plans.models import broadcast_model, local_frame, collect_model_rows
from gridloom.plans.ranking import top_n_per_group
from gridloom.plans.scratch import store

UNDETERMINED = "und"

_TEXTS_PER_TASK = 1000


@dataclass(frozen=True)
class KernelRidge:
    """Hyperparameters for the language classifier.

    Training uses a hash sample of at most `texts_per_language` distinct, untruncated texts per
    language. Of these, `landmarks_per_language` each contribute an excerpt of up to
    `landmark_chars` characters as a landmark, which bounds the model size.
    """

    longest_gram: int = 4
    texts_per_language: int = 2000
    landmarks_per_language: int = 48
    landmark_chars: int = 2000
    ridge: float = 0.1


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted classifier whose `kernel` expansion has one column of coefficients per language."""

    languages: list[str]
    kernel: KernelExpansion

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's predicted language and its fraction of the positive score total."""
        scores = np.zeros((len(texts), len(self.languages) + 1))
        scores[:, :-1] = self.kernel(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        has_letter = has_letter.to_numpy(zero_copy_only=False)
        positive_scores = np.maximum(scores, 0) * has_letter[:, None]
        scores[:, -1] = np.where(has_letter, -np.inf, np.inf)
        labels = pa.array([*self.languages, UNDETERMINED]).take(scores.argmax(axis=1))
        return labels, positive_scores.max(axis=1) / np.maximum(
            positive_scores.sum(axis=1), 1e-300
        )


def fit_language_classifier(
    labelled_df: DataFrame, settings: KernelRidge = KernelRidge()
) -> LanguageClassifier:
    """Fit a classifier on rows whose `lang` is not null and whose `text` contains a letter.

    Other columns are ignored, and texts are deduplicated within each language.
    """
    require_positive(**vars(settings))
    train_df = labelled_df.select(
        col("lang").cast("string"), col("text").cast("string")
    )
    train_df = train_df.filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
    # Duplicates are sampled together, so counting them would undersample the language.
    distinct_count = approx_count_distinct("text")
    language_counts = sorted(
        collect_model_rows(train_df.groupBy("lang").agg(distinct_count), "languages")
    )
    sample = store(
        _sample_per_language(train_df, language_counts, settings.texts_per_language)
    )

    max_start = greatest(length("text") - settings.landmark_chars + 1, lit(1))
    excerpt = substring(
        "text", pmod(F.hash("text"), max_start) + 1, lit(settings.landmark_chars)
    )
    landmarks_df = sample.frame.filter(col("place") <= settings.landmarks_per_language)
    landmarks = (
        landmarks_df.select(excerpt.alias("text"))
        .toArrow()["text"]
        .combine_chunks()
        .sort()
    )
    kernel = SpectrumKernel(landmarks, settings.longest_gram)

    num_partitions = min(
        sample.rows // _TEXTS_PER_TASK + 1, shuffle_partitions(labelled_df.sparkSession)
    )
    moments = _compute_normal_equations(
        sample.frame.repartition(num_partitions, "place"), kernel, len(language_counts)
    )
    sample.discard()
    gram, rhs = np.hsplit(moments, [len(landmarks)])
    coefficients = (
        np.linalg.pinv(gram + settings.ridge * kernel(landmarks), 1e-12, True) @ rhs
    )
    return LanguageClassifier(
        [language for language, _ in language_counts], kernel.times(coefficients)
    )


def identify_languages(
    docs: DataFrame,
    classifier: LanguageClassifier,
    output_cols: tuple[str, str] = ("lang_pred", "score"),
) -> DataFrame:
    """Add the predicted language of each full `text` and a score from 0 to 1 as `output_cols`.

    Text that is null or has no letters gets `und` with score 0, as does all text if the training
    set was empty. Ties go to the language that sorts first. Rows are scored independently, so
    duplicates get the same prediction and empty input returns no rows.
    """
    classifier_bc = broadcast_model(docs.sparkSession, classifier)

    def predict(texts: pa.Array) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            classifier_bc.value.predict(texts), output_cols
        )

    return with_computed_columns(
        docs,
        predict,
        ["text"],
        f"{output_cols[0]} string, {output_cols[1]} double",
        2**22,
    )


def filter_by_language_score(
    docs: DataFrame, classifier: LanguageClassifier, min_score: float = 0.5
) -> DataFrame:
    """Return rows with a detected language scoring at least `min_score`, without adding columns."""
    language_col = unique_column_name(docs, "language")
    score_col = unique_column_name(docs, "score")
    scored_df = identify_languages(docs, classifier, (language_col, score_col))
    is_confident = (col(language_col) != UNDETERMINED) & (col(score_col) >= min_score)
    return scored_df.filter(is_confident).drop(language_col, score_col)


def _sample_per_language(
    df: DataFrame, counts: list[tuple[str, int]], limit: int
) -> DataFrame:
    """Sample up to `limit` distinct texts per language as `(label, text, place)`.

    A hash filter downsamples each language before the shuffle.
    """
    strides = [
        (lang, label, max(n // (2 * limit), 1))
        for label, (lang, n) in enumerate(counts)
    ]
    strides_df = local_frame(
        df.sparkSession, strides, "lang string, label int, stride long"
    )
    sample_df = df.join(broadcast(strides_df), "lang").filter(
        "pmod(xxhash64(text), stride) = 0"
    )
    return top_n_per_group(
        sample_df.select("label", "text").distinct(), ["label"], "md5(text)", limit
    )


def _compute_normal_equations(
    sample_df: DataFrame, kernel: SpectrumKernel, num_languages: int
) -> np.ndarray:
    """Return K'K and K'Y, stacked horizontally."""
    kernel_bc = broadcast_model(sample_df.sparkSession, kernel)

    def compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
        similarities = kernel_bc.value(batch["text"])
        targets = np.eye(num_languages)[batch["label"].to_numpy()]
        return similarities.T @ np.hstack([similarities, targets])

    return sum_over_batches(
        sample_df,
        compute_batch_moments,
        (kernel.landmarks, kernel.landmarks + num_languages),
    )
