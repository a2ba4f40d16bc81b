"""Skew-resistant ordered computations that avoid sending a hot key's full history to one task.

A window partitioned by symbol sends all of a hot symbol's rows to one task. ``Series`` instead
splits each key's rows into consecutive blocks of bounded size. Blocks are processed in parallel,
and only one summary row per block is scanned sequentially to propagate state across blocks.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewick.functions.columns import to_column, floor_div
from tapewick.functions.times import HOUR
from tapewick.operators.joins import adaptive_lookup_join, broadcast_lookup_join
from tapewick.session import broadcast_if_small, checkpointed, stored

MAX_BLOCK_ROWS = "spark.tapewick.maxBlockRows"

# A block is a time slice or, if the slice exceeds the row limit, a chunk of that slice.
BLOCK_COLUMNS = ("_slice", "_piece")

# Target slice size is the row limit divided by this factor, to absorb bursts and balance tasks.
_HEADROOM = 4

# Spark's window operator is fastest on partitions of under 4,096 rows, which it keeps as objects.
_BUCKET_ROWS = 3_500

WindowColumns = Callable[[WindowSpec], dict[str, Column]]


def get_max_block_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BLOCK_ROWS, "500000"))


def assign_overlapping_buckets(
    df: DataFrame, position_col: str, width: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign rows to overlapping buckets of ``width`` positions, identified by ``_stretch``.

    Each bucket is padded with copies of the rows up to ``before`` positions before it and ``after``
    positions after it. ``_own`` is false for those copies.
    """
    position = F.col(position_col)
    bucket_ids = F.sequence(
        floor_div(position - after, width), floor_div(position + before, width)
    )
    exploded = df.withColumn("_stretch", F.explode(bucket_ids))
    return exploded.withColumn("_own", F.col("_stretch") == floor_div(position, width))


def with_bounded_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    build_columns: WindowColumns,
    *,
    width: int,
    before: int = 0,
    after: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``before`` positions back and ``after`` positions ahead.

    With one row per key and position, no window partition exceeds ``width + before + after`` rows.
    """
    window = Window.partitionBy(*keys, "_stretch").orderBy(position_col)
    padded = assign_overlapping_buckets(df, position_col, width, before, after)
    return (
        padded.withColumns(build_columns(window)).where("_own").drop("_stretch", "_own")
    )


def trailing_sum(
    value: Column, window: WindowSpec, lookback: int, until: int = 0
) -> Column:
    """Sum ``value`` over the range frame ``[-lookback, until]``, returning 0 if it is empty.

    Spark recomputes a sliding frame for every row; subtracting two cumulative sums is linear.
    """

    def cumulative_sum(offset: int) -> Column:
        frame = window.rangeBetween(Window.unboundedPreceding, offset)
        return F.coalesce(F.sum(value).over(frame), F.lit(0))

    return cumulative_sum(until) - cumulative_sum(-lookback - 1)


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate and the function that combines two of its partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(
        to_column(value), F.sum, lambda a, b: F.coalesce(a + b, a, b)
    )


def running_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(to_column(value), F.max, F.greatest)


def running_count() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within each key."""
    return running_sum(F.lit(1))


@dataclass(frozen=True)
class Series:
    """Rows ordered within each key and split into blocks of bounded size."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    split: bool

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Series":
        """Count rows and split ``df`` as coarsely as ``spark.tapewick.maxBlockRows`` allows.

        ``order`` sorts ascending with nulls last and must start with an epoch-millisecond column.
        That column and the keys must be non-null. ``df`` is evaluated several times, so checkpoint
        it if it is expensive to compute.
        """
        keys, order = tuple(keys), tuple(order)
        max_rows = get_max_block_rows(df.sparkSession)
        hot_keys = checkpointed(
            df.groupBy(*keys, floor_div(order[0], HOUR))
            .count()
            .groupBy(*keys)
            .agg(F.sum("count").alias("_total"), F.max("count").alias("_busiest_hour"))
            .where(F.col("_total") > max_rows // _HEADROOM)
        )
        hottest_key = (
            hot_keys.where(F.col("_total") > max_rows)
            .orderBy(F.desc("_busiest_hour"))
            .first()
        )
        if hottest_key is None:
            return cls(_with_block_columns(df, F.lit(0)), keys, order, split=False)
        blocks = _split_hot_keys_by_time(df, hot_keys, keys, order[0], max_rows)
        if hottest_key["_busiest_hour"] > max_rows:
            blocks = _split_oversized_slices(blocks, keys, order, max_rows)
        return cls(blocks, keys, order, split=True)

    @classmethod
    def regular(
        cls, df: DataFrame, keys: Sequence[str], time_col: str, step_ms: int
    ) -> "Series":
        """Like ``of``, for at most one row per key and step, so time alone bounds block size."""
        block_width_ms = get_max_block_rows(df.sparkSession) * step_ms
        needs_split = bool(
            df.agg(F.max(time_col) - block_width_ms >= F.min(time_col)).first()[0]
        )
        slice_id = floor_div(time_col, block_width_ms) if needs_split else F.lit(0)
        return cls(
            _with_block_columns(df, slice_id), tuple(keys), (time_col,), needs_split
        )

    @property
    def block(self) -> list[str]:
        """The columns that identify a block and order the blocks within a key."""
        return [*self.keys, *BLOCK_COLUMNS]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> "Series":
        """Add columns or filter rows with ``func``, which must preserve key, order and block columns."""
        return replace(self, rows=func(self.rows))

    def checkpoint(self) -> "Series":
        """Checkpoint a split series, where each step would otherwise evaluate its lineage twice."""
        return self.transform(checkpointed) if self.split else self

    def running(self, **aggregates: RunningAggregate) -> "Series":
        """Add cumulative aggregates over each key's rows, up to and including the current row."""
        cumulative_window = self._in_block().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partials = self.rows.withColumns(
            {
                name: agg.aggregate(agg.value).over(cumulative_window)
                for name, agg in aggregates.items()
            }
        )
        if not self.split:
            return replace(self, rows=partials)

        block_totals = self.rows.groupBy(*self.block).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
        key_window = Window.partitionBy(*self.keys).orderBy(*BLOCK_COLUMNS)
        prior_blocks = key_window.rowsBetween(Window.unboundedPreceding, -1)
        prior_totals = F.struct(
            *(
                agg.aggregate(F.col(name)).over(prior_blocks).alias(name)
                for name, agg in aggregates.items()
            )
        )
        joined = partials.join(
            block_totals.select(*self.block, prior_totals.alias("_in")), self.block
        )
        combined = {
            name: agg.combine(F.col("_in")[name], F.col(name))
            for name, agg in aggregates.items()
        }
        return replace(self, rows=joined.withColumns(combined).drop("_in"))

    def sliding(
        self,
        build_columns: WindowColumns,
        *,
        number: str,
        before: int = 0,
        after: int = 0,
    ) -> "Series":
        """Add a 1-based row number per key, named ``number``, and columns over a small sliding window."""
        numbered = self.running(**{number: running_count()}).rows
        if not self.split:
            window = Window.partitionBy(*self.block).orderBy(number)
            return replace(self, rows=numbered.withColumns(build_columns(window)))
        max_rows = get_max_block_rows(numbered.sparkSession)
        width = min(max_rows, max(_BUCKET_ROWS, 10 * (before + after)))
        windowed = with_bounded_window_columns(
            numbered,
            self.keys,
            number,
            build_columns,
            width=width,
            before=before,
            after=after,
        )
        return replace(self, rows=windowed)

    def map_blocks(
        self,
        kernel: Callable[..., pa.Table],
        schema: StructType,
        initial_states: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``kernel`` to each block's sorted rows and prepend the block columns to its output.

        If ``initial_states`` is given, ``kernel`` also receives the block's row from it as a dict,
        or None if there is no such row.
        """
        block_cols = self.block
        sort_keys = [(name, "ascending") for name in self.order]
        output_schema = StructType(
            [*self.rows.select(*block_cols).schema, *schema]
        ).toNullable()
        arrow_schema = to_arrow_schema(output_schema)

        def apply_kernel(table: pa.Table, *state: dict | None) -> pa.Table:
            if not table.num_rows:
                return arrow_schema.empty_table()
            output = kernel(
                table.drop_columns(block_cols).combine_chunks().sort_by(sort_keys),
                *state,
            )
            block_arrays = [
                pa.repeat(table[name][0], output.num_rows) for name in block_cols
            ]
            return pa.table(
                block_arrays + output.select(schema.names).columns, schema=arrow_schema
            )

        blocks = self.rows.groupBy(*block_cols)
        if initial_states is None:
            return blocks.applyInArrow(lambda table: apply_kernel(table), output_schema)
        # Re-alias the columns to avoid ambiguous references when both sides share lineage.
        initial_states = initial_states.toDF(*initial_states.columns)
        return blocks.cogroup(initial_states.groupBy(*block_cols)).applyInArrow(
            lambda table, state: apply_kernel(
                table, next(iter(state.to_pylist()), None)
            ),
            output_schema,
        )

    def carry(
        self,
        summaries: DataFrame,
        scan_func: Callable[[Iterator[dict]], Iterator[dict]],
        schema: StructType,
    ) -> DataFrame:
        """Propagate state by streaming each key's block summaries through ``scan_func`` in order.

        ``scan_func`` must yield every summary with its block's initial state in the ``schema`` fields.
        """
        get_key = itemgetter(*self.keys)
        output_schema = StructType([*summaries.select(*self.block).schema, *schema])
        arrow_schema = to_arrow_schema(output_schema)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            states = (
                state
                for _, blocks in groupby(rows, get_key)
                for state in scan_func(blocks)
            )
            while chunk := list(islice(states, 1_000)):
                yield pa.RecordBatch.from_pylist(chunk, schema=arrow_schema)

        sorted_summaries = summaries.repartition(*self.keys).sortWithinPartitions(
            *self.block
        )
        return sorted_summaries.mapInArrow(scan_partition, output_schema)

    def _in_block(self) -> WindowSpec:
        return Window.partitionBy(*self.block).orderBy(
            *map(F.asc_nulls_last, self.order)
        )


def _with_block_columns(df: DataFrame, slice_id: Column) -> DataFrame:
    return df.withColumns({"_slice": slice_id.cast("long"), "_piece": F.expr("0L")})


def _split_hot_keys_by_time(
    df: DataFrame,
    hot_keys: DataFrame,
    keys: Sequence[str],
    time_col: str,
    max_rows: int,
) -> DataFrame:
    """Split each hot key into time slices sized by its peak hourly count; leave other keys unsplit.

    A slice either spans whole hours or falls within one, so the hourly counts bound its size.
    """
    slice_hours = max_rows / _HEADROOM / F.col("_busiest_hour")
    width_ms = F.when(slice_hours >= 1, F.floor(slice_hours) * HOUR).otherwise(
        F.ceil(slice_hours * HOUR)
    )
    slice_widths = hot_keys.select(*keys, width_ms.alias("_width"))
    joined = adaptive_lookup_join(df, slice_widths, keys, "left", time_col)
    slice_start = F.col(time_col) - F.pmod(
        time_col, F.greatest("_width", F.lit(HOUR))
    ) % F.col("_width")
    return _with_block_columns(joined, F.coalesce(slice_start, F.lit(0))).drop("_width")


def _split_oversized_slices(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], max_rows: int
) -> DataFrame:
    """Split slices that still exceed ``max_rows``, e.g. from bursts or duplicates, into chunks."""
    slice_keys = [*keys, "_slice"]
    oversized_slices = broadcast_if_small(
        df.groupBy(*slice_keys).count().where(F.col("count") > max_rows)
    )
    if oversized_slices.isEmpty():
        return df
    chunks = _split_by_rank(
        broadcast_lookup_join(df, oversized_slices, slice_keys, "semi"),
        [*keys, *order],
        max_rows,
    )
    return broadcast_lookup_join(df, oversized_slices, slice_keys, "anti").unionByName(
        chunks
    )


def _split_by_rank(df: DataFrame, order: Sequence[str], max_rows: int) -> DataFrame:
    """Sort ``df`` globally and assign a ``_piece`` id to each chunk of at most ``max_rows`` rows."""
    sort_cols = [F.asc_nulls_last(name) for name in order]
    # A unique row id lets range partitioning spread exact duplicates across tasks. Sorting on
    # every column first keeps the ids deterministic across task retries.
    other_cols = [name for name in df.columns if name not in order]
    row_id = F.monotonically_increasing_id()
    numbered = df.sortWithinPartitions(*sort_cols, *other_cols).withColumn(
        "_serial", row_id
    )
    sorted_df = numbered.repartitionByRange(*sort_cols, "_serial").sortWithinPartitions(
        *sort_cols
    )
    # Range boundaries are sampled, so materialize the result to give all readers the same chunks.
    chunks = sorted_df.withColumn("_serial", row_id).withColumn(
        "_piece", floor_div("_serial", max_rows)
    )
    return stored(chunks.drop("_serial"))
