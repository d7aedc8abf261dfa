"""Queries that run the corpus operators on the `documents` and `embeddings` tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    regexp_replace,
    sha2,
    trim,
)

from gridloom.llm.embedding_dedup import near_duplicate_vectors
from gridloom.llm.language_id import fit_language_classifier, identify_languages
from gridloom.llm.lm_scoring import score_documents, train_language_model
from gridloom.llm.minhash import near_duplicate_documents
from gridloom.llm.packing import split_into_pieces, pack_pieces
from gridloom.llm.sharding import assign_shards
from gridloom.llm.substring_dedup import remove_repeated_passages
from gridloom.llm.subwords import load_vocabulary, sample_pieces
from gridloom.llm.tokenizing import with_token_ids
from gridloom.sources.tables import load_table

SHARDS = 24
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
FOLDS = 5


def load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the corpus, with columns `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 contiguous shards balanced by byte size, and checksum each text."""
    checksum = crc32(coalesce("text", lit("")))
    docs = load_documents(spark, data_dir).withColumn("text_crc32", checksum)
    return assign_shards(docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "byte_offset",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's match count and near-duplicate cluster at cosine similarity >= 0.95."""
    return near_duplicate_vectors(load_table(spark, data_dir, "embeddings"))


def text_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.75 on 5-word shingles."""
    return near_duplicate_documents(load_documents(spark, data_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, returning word counts and a digest of each remaining text."""
    deduped_df = remove_repeated_passages(
        load_documents(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = trim(regexp_replace("text", r"\s{2,}|[\t-\r]", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    return deduped_df.select("doc_id", "n_words", "n_removed", digest)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed 4096-token training sequences."""
    return packing_plan(load_documents(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Tokenize and pack documents, replacing each piece's token ids with a checksum."""
    tokenized_df = with_token_ids(
        docs.select("doc_id", "text"), WORD_TOKENIZER, END_OF_DOCUMENT
    )
    pieces = split_into_pieces(tokenized_df, SEQUENCE_TOKENS)
    hashed = pieces.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32")
    )
    return pack_pieces(hashed, SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability with a recurrent model trained on 4 of 5 folds."""
    docs = load_documents(spark, data_dir)
    model = train_language_model(docs.filter(~_in_fold(1)))
    return score_documents(docs, model).select(
        "doc_id",
        _in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained on 4 of 5 folds."""
    docs = load_documents(spark, data_dir)
    predictions_df = identify_languages(
        docs, fit_language_classifier(docs.filter(~_in_fold(0)))
    )
    return predictions_df.select(
        "doc_id", _in_fold(0).alias("held_out"), "lang_pred", "score"
    )


def sampled_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a reproducible subword segmentation per document and report whether it round-trips."""
    vocabulary = load_vocabulary(PIECE_MODEL)
    return sample_pieces(
        load_documents(spark, data_dir), vocabulary, verify=True
    ).select(
        "doc_id",
        array_size("ids").cast("long").alias("n_pieces"),
        "ids",
        sha2("decoded", 256).alias("decoded_sha256"),
        expr("decoded <=> text").alias("lossless"),
    )


def _in_fold(fold: int) -> Column:
    """Test fold membership using the CRC32 of `doc_id`. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % FOLDS).eqNullSafe(fold)
