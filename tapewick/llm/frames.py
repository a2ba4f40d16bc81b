"""Shared DataFrame helpers for the text operators."""

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewick import session

_SALT_BUCKETS = 64

_STEP_SETTINGS = {
    # Split skewed partitions even if that adds a shuffle to the next aggregation.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A step's shuffle files are no longer needed once its output is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}


def stored(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so they survive executor loss."""
    with session.overridden(rows.sparkSession, _STEP_SETTINGS):
        return session.stored(rows)


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` like ``stored``, but only for the duration of a ``with`` block."""
    with ExitStack() as stack:
        with session.overridden(rows.sparkSession, _STEP_SETTINGS):
            staged_df = stack.enter_context(session.staged(rows))
        yield staged_df


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def digest(value: Column) -> Column:
    """Return a 16-byte hash of a string for use as a compact shuffle key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def pack_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``text`` and ``columns``, and nest the input in a ``row`` struct with blank text.

    Nesting protects the input columns from name collisions with columns added later.
    """
    return docs.select(
        "text", *columns, F.struct("*").withField("text", F.lit("")).alias("row")
    )


def unpack_row() -> Column:
    """Restore the input row of ``pack_row``, which blanks the nested text to shuffle it once."""
    return F.col("row").withField("text", F.col("text"))


def flat_map(rows: DataFrame, structs: Column) -> DataFrame:
    """Explode a nullable array of structs into rows that replace the input rows.

    Unlike a filter, this is not pushed down, which avoids evaluating an expensive predicate twice.
    """
    return rows.select(F.explode(structs).alias("row")).select("row.*")


def unused_column_name(rows: DataFrame) -> str:
    """Return a temporary column name that does not collide with any existing column."""
    existing_names = {column.lower() for column in rows.columns}
    name = "_work"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any column of the same name."""
    struct_col = unused_column_name(rows)
    rows = rows.withColumn(struct_col, struct)
    fields = rows.schema[struct_col].dataType.names
    return rows.withColumns({field: F.col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def with_global_rank(rows: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Add ``rank``, a zero-based row number by ``sort_cols``, without a single-partition sort."""
    sorted_df = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    id_columns = {
        "task": F.spark_partition_id(),
        "serial": F.monotonically_increasing_id(),
    }
    indexed_df = stored(sorted_df.withColumns(id_columns))
    # This unpartitioned window sees only one row per partition, regardless of input size.
    running_count = F.sum(F.count("*")).over(Window.orderBy("task"))
    offsets = indexed_df.groupBy("task").agg(
        (running_count - 1 - F.max("serial")).alias("shift")
    )
    return indexed_df.join(offsets, "task").select(
        *rows.columns, F.expr("serial + shift AS rank")
    )


def disable_broadcast(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join for a DataFrame that grows with the corpus.

    Spark decides whether to broadcast from the compressed size, which can greatly underestimate
    the in-memory size of nested, repetitive rows.
    """
    return df.hint("merge")


def left_join_as_struct(
    rows: DataFrame, right_df: DataFrame, **keys: Column
) -> tuple[DataFrame, str]:
    """Left-join ``right_df`` as one struct column and return the result and that column's name.

    ``keys`` maps join key columns of ``right_df`` to expressions on ``rows``. The join is
    null-safe.
    """
    struct_col = unused_column_name(rows)
    right_df = right_df.select(F.struct("*").alias(struct_col))
    join_conditions = [
        value.eqNullSafe(F.col(struct_col)[key]) for key, value in keys.items()
    ]
    return rows.join(right_df, join_conditions, "left"), struct_col


def skew_join_as_struct(
    rows: DataFrame, right_df: DataFrame, salt_by: Column, **keys: Column
) -> tuple[DataFrame, str]:
    """Run ``left_join_as_struct`` on skewed ``rows``, with one ``right_df`` row per join key.

    ``right_df`` is counted and broadcast if it is small. Otherwise it is replicated for each salt
    bucket, and ``rows`` are salted by hashing ``salt_by``, which should have high cardinality.
    """
    right_df = session.checkpointed(right_df)
    if session.is_broadcastable(right_df):
        return left_join_as_struct(rows, F.broadcast(right_df), **keys)
    salted_df = right_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    )
    return left_join_as_struct(
        rows, salted_df, salt=F.pmod(F.hash(salt_by), F.lit(_SALT_BUCKETS)), **keys
    )
