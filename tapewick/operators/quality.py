"""Data quality checks for stored trades: duplicates, gaps, invalid values and price spikes."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tapewick.functions.columns import floor_div, floor_to, is_not_positive, is_positive
from tapewick.functions.times import SECOND
from tapewick.operators import ids
from tapewick.operators.gaps import find_gaps_between_runs
from tapewick.operators.joins import broadcast_lookup_join
from tapewick.operators.trades import (
    TRADE_ORDER,
    filter_priced_trades,
    build_trade_series,
    filter_timed_trades,
)
from tapewick.session import broadcast_if_small, checkpointed, is_broadcastable, stored

# A trade's value columns, in tie-break order for duplicates within the same delivery.
_CONTENT_COLUMNS = (
    "time_ms",
    "price",
    "quantity",
    "base_quantity",
    "is_buyer_maker",
    "is_best_match",
)


def deduplicate(trades: DataFrame) -> DataFrame:
    """Keep one row per symbol and id from its latest delivery, dropping rows with a null id.

    ``copies`` counts the input rows, and ``conflicting`` flags whether their values differ. If the
    duplicate ids are few enough to broadcast, all other trades pass through without a shuffle.
    """
    trades_with_id = trades.filter(F.isnotnull("id"))
    duplicate_candidates = checkpointed(ids.find_duplicate_candidates(trades_with_id))
    if not is_broadcastable(duplicate_candidates):
        return _get_latest_deliveries(trades_with_id)
    flagged = ids.with_membership(
        trades_with_id, F.broadcast(duplicate_candidates), "repeated"
    )
    deduplicated = _get_latest_deliveries(flagged.filter("repeated"))
    unique_row_defaults = {"copies": F.lit(1).cast("long"), "conflicting": F.lit(False)}
    return (
        flagged.filter("NOT repeated")
        .withColumns(unique_row_defaults)
        .select(deduplicated.columns)
        .union(deduplicated)
    )


def count_quality_issues(trades: DataFrame, instruments: DataFrame) -> DataFrame:
    """Count, per symbol, the rows with each data quality issue that would distort candles."""
    has_tick_size = is_positive("tick_size")
    price_in_ticks = F.when(
        has_tick_size & is_positive("price"), F.try_divide("price", "tick_size")
    )
    counts = {
        "row_count": F.count("*"),
        "no_id": F.count_if(F.isnull("id")),
        "no_time": F.count_if(F.isnull("time_ms")),
        "bad_price": F.count_if(is_not_positive("price")),
        "bad_quantity": F.count_if(is_not_positive("quantity")),
        "repeated_ids": F.count("id")
        - F.bit_count(F.coalesce(F.bit_or(ids.bit_mask()), F.lit(0))),
        "off_tick": F.when(
            F.max(has_tick_size),
            F.count_if(F.abs(price_in_ticks - F.rint(price_in_ticks)) > 0.01),
        ),
    }
    instrument_lookup = instruments.select(
        "symbol", "tick_size", F.lit(True).alias("listed")
    )
    return (
        broadcast_lookup_join(trades, instrument_lookup, ["symbol"], "left")
        .groupBy("symbol", F.isnotnull("listed").alias("listed"), ids.word_index())
        .agg(*(count.alias(name) for name, count in counts.items()))
        .groupBy("symbol", "listed")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )


def find_id_gaps(trades: DataFrame) -> DataFrame:
    """Find each symbol's missing id ranges, with the trade times before and after each gap.

    Gaps are detected using id bitmaps. Only the trades at gap boundaries are looked up.
    """
    trades_with_id = trades.filter(F.isnotnull("id"))
    gaps = checkpointed(ids.find_missing_ranges(trades_with_id))
    boundary_ids = gaps.select(
        "symbol", F.explode(F.array("before", "after")).alias("id")
    )
    boundary_times = (
        ids.with_membership(
            trades_with_id,
            broadcast_if_small(ids.build_bitmaps(boundary_ids)),
            "is_beside",
        )
        .filter("is_beside")
        .groupBy("symbol", "id")
        .agg(F.max("time_ms").alias("before_ms"), F.min("time_ms").alias("after_ms"))
    )
    boundary_times = checkpointed(boundary_times)
    before, after = F.col("before"), F.col("after")
    return (
        gaps.join(
            boundary_times.selectExpr("symbol", "id AS before", "before_ms"),
            ["symbol", "before"],
        )
        .join(
            boundary_times.selectExpr("symbol", "id AS after", "after_ms"),
            ["symbol", "after"],
        )
        .select(
            "symbol",
            (before + 1).alias("first_missing"),
            (after - 1).alias("last_missing"),
            F.try_subtract(after - 1, before).alias("missing"),
            "before_ms",
            "after_ms",
        )
    )


def reconcile(feed: DataFrame, dump: DataFrame) -> DataFrame:
    """Find trades missing from one source or differing in price, quantity or time to the second."""

    def tag_source(trades: DataFrame, from_feed: bool) -> DataFrame:
        second = floor_to("time_ms", SECOND).alias("second")
        source_flag = F.lit(from_feed).alias("fed")
        return trades.select("symbol", "id", "price", "quantity", second, source_flag)

    in_feed = F.col("feed_rows") > 0
    in_dump = F.col("dump_rows") > 0
    status = (
        F.when(~in_dump, "feed_only").when(~in_feed, "dump_only").otherwise("mismatch")
    )
    return (
        tag_source(feed, True)
        .unionByName(tag_source(dump, False))
        .groupBy("symbol", "id", "price", "quantity", "second")
        .agg(
            F.count_if("fed").alias("feed_rows"),
            F.count_if(~F.col("fed")).alias("dump_rows"),
        )
        .groupBy("symbol", "id")
        .agg(
            F.bool_and(in_feed & in_dump).alias("agreed"),
            F.sum("feed_rows").alias("feed_rows"),
            F.sum("dump_rows").alias("dump_rows"),
        )
        .filter(~F.col("agreed"))
        .select("symbol", "id", status.alias("status"), "feed_rows", "dump_rows")
    )


def find_outages(trades: DataFrame, min_seconds: int = 300) -> DataFrame:
    """Find intervals of at least ``min_seconds`` whole seconds with no trades in any symbol."""
    active_seconds = (
        filter_timed_trades(trades)
        .select(floor_div("time_ms", SECOND).alias("second"))
        .distinct()
    )
    gaps = find_gaps_between_runs(
        active_seconds.withColumn("market", F.lit(0)), "market", "second", "second"
    )
    before, after = F.col("before"), F.col("after")
    return gaps.select(
        ((before + 1) * SECOND).alias("start_ms"),
        (after * SECOND).alias("end_ms"),
        (after - before - 1).alias("silent_seconds"),
    ).filter(F.col("silent_seconds") >= min_seconds)


def find_price_spikes(
    trades: DataFrame, radius: int = 5, max_ratio: float = 1.02, min_ratio: float = 0.98
) -> DataFrame:
    """Find price outliers against a centered rolling median with ``radius`` trades on each side."""
    spikes = _flag_price_spikes(trades, radius, max_ratio, min_ratio).filter("is_spike")
    return spikes.select(
        "symbol", "trade_no", "id", "time_ms", "price", "median_price", "ratio"
    )


def clean_trades(
    trades: DataFrame, radius: int = 5, max_ratio: float = 1.02, min_ratio: float = 0.98
) -> DataFrame:
    """Return priced trades with duplicates and price spikes removed (see ``find_price_spikes``).

    Rows with a null id are never treated as duplicates.
    """
    columns = ["symbol", *TRADE_ORDER]
    deduplicated = (
        deduplicate(trades)
        .select(columns)
        .union(trades.filter(F.isnull("id")).select(columns))
    )
    return (
        _flag_price_spikes(
            stored(filter_priced_trades(deduplicated)), radius, max_ratio, min_ratio
        )
        .filter("NOT is_spike")
        .select(columns)
    )


def _flag_price_spikes(
    trades: DataFrame, radius: int, max_ratio: float, min_ratio: float
) -> DataFrame:
    """Number the trades and add ``is_spike``, with the median price and ratio for every spike."""
    offsets = {
        f"price{offset:+}": offset for offset in range(-radius, radius + 1) if offset
    }
    price_cols = [*offsets, "price"]

    def build_adjacent_prices(window: WindowSpec) -> dict[str, Column]:
        return {
            name: F.lead("price", offset).over(window)
            for name, offset in offsets.items()
        }

    price = F.col("price")
    has_full_window = F.isnotnull(f"price-{radius}") & F.isnotnull(f"price+{radius}")
    # A price close to every price in its window is also close to the median, so skip the sort.
    is_candidate = (price / F.least(*price_cols) > max_ratio) | (
        price / F.greatest(*price_cols) < min_ratio
    )
    median = F.when(
        has_full_window & is_candidate, F.sort_array(F.array(*price_cols))[radius]
    )
    windowed_trades = (
        build_trade_series(trades)
        .sliding(build_adjacent_prices, number="trade_no", before=radius, after=radius)
        .rows
    )
    return (
        windowed_trades.withColumn("median_price", median)
        .withColumn("ratio", price / F.col("median_price"))
        .withColumn(
            "is_spike", F.col("ratio").between(min_ratio, max_ratio).eqNullSafe(False)
        )
    )


def _get_latest_deliveries(trades: DataFrame) -> DataFrame:
    content = F.struct(*_CONTENT_COLUMNS)
    return (
        trades.groupBy("id", "symbol")
        .agg(
            F.max(F.struct("delivery", *_CONTENT_COLUMNS)).alias("latest"),
            F.count("*").alias("copies"),
            (~F.min(content).eqNullSafe(F.max(content))).alias("conflicting"),
        )
        .select("symbol", "id", "latest.*", "copies", "conflicting")
    )
