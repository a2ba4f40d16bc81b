"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes a Spark session, the previous stage's output, and the data directory. See the
operators' docstrings for how nulls, empty texts, ties and duplicate rows are handled. Extra
columns pass through every stage unchanged, and empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_DIR TARGET
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from tapewick.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality_rules,
    repeats,
)
from tapewick.llm.frames import staged, stored
from tapewick.llm.queries import SOURCE_WEIGHTS, read_table
from tapewick.session import build_session
from tapewick.sources.files import overwrite_parquet


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their source."""
    return quality_rules.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated 200-byte substring, and drop documents that end up empty."""
    return repeats.remove_repeats(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are at least 5% benchmark text."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match source weights; ``epoch`` numbers the copies."""
    return mixing.mix_corpus(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", drop_contaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    staging_stack = ExitStack()
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    for stage in intermediate_stages:
        # Delete each stage's output as soon as the next stage's has been written.
        with staging_stack:
            staging_stack = ExitStack()
            docs = staging_stack.enter_context(staged(stage(spark, docs, sf_dir)))
    with staging_stack:
        return stored(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("target", help="where the mix is written, as Parquet")
    arguments = parser.parse_args()
    overwrite_parquet(
        run(build_session("corpus pipeline"), arguments.data_dir), arguments.target
    )
