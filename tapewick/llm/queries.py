"""Predefined queries that run each text operator on a data directory with standard settings.

The directory contains ``documents``, ``pages``, ``labels``, ``benchmark`` and ``conversations``.
"""

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewick.llm import (
    chat,
    classifier,
    decontamination,
    extraction,
    language,
    mixing,
    near_duplicates,
    quality_rules,
    repeats,
    token_counts,
)
from tapewick.llm.frames import stored, text_or_empty
from tapewick.sources import tables

SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
MIN_QUALITY_SCORE = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(tables.path(data_dir, name))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute words sampled per document for a mix 1.5x the corpus size, capped at two epochs."""
    docs = read_table(spark, data_dir, "documents")
    sampling_plan = mixing.with_repetitions(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    return sampling_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * repetitions AS taken",
        "repetitions",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    extracted = extraction.with_main_text(read_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics on removing repeated substrings of at least 200 bytes."""
    return repeats.with_repeats_removed(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        (_text_bytes() - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 80% of the IDs."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(0, folds=5)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    model = classifier.fit(docs, labels.selectExpr("doc_id", "quality AS label"))
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return classifier.with_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_lengths(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context window.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return token_counts.with_token_counts(
        read_table(spark, data_dir, "documents"), path
    ).select(
        "doc_id",
        _text_bytes().alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near duplicates, identifying each cluster by its minimum document ID."""
    clustered = near_duplicates.with_duplicate_clusters(
        read_table(spark, data_dir, "documents")
    )
    return clustered.select("doc_id", "class_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the rules for its language and source."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", "source"
    )
    flagged = quality_rules.with_quality_flags(
        stored(quality_rules.with_counts(docs).drop("text"))
    )
    failed_signals = F.array_join("failed_signals", ",").alias("failed_signals")
    return flagged.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", failed_signals
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation as one training text with valid turns, and report the repairs."""
    return chat.render_conversations(read_table(spark, data_dir, "conversations"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on the language labels of 75% of the IDs."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, folds=4)
    model = language.fit(docs.filter(~held_out))
    return language.with_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with the benchmark and summarize the matching items."""
    flagged = decontamination.with_contamination(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        read_table(spark, data_dir, "benchmark"),
    )
    return flagged.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    filter_queries = page_texts, document_languages, quality_verdicts, quality_scores
    overlap_queries = near_duplicate_classes, repeated_passages, benchmark_overlap
    output_queries = source_mix, token_lengths, chat_transcripts
    return {
        query.__name__: query
        for query in filter_queries + overlap_queries + output_queries
    }


def _text_bytes() -> Column:
    return F.octet_length(text_or_empty()).cast("long")


def _in_fold(fold: int, folds: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold`` using CRC32. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold)
