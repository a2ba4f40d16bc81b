"""Per-symbol trading statistics and cross-symbol rankings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapewick.functions import ohlc
from tapewick.functions.columns import floor_div, floor_to
from tapewick.functions.times import DAY, HOUR, SECOND
from tapewick.operators.bars import taker_side
from tapewick.operators.candles import build_priced_candles
from tapewick.operators.joins import adaptive_lookup_join, broadcast_lookup_join
from tapewick.operators.series import (
    Series,
    assign_overlapping_buckets,
    running_count,
    running_max,
    running_sum,
)
from tapewick.operators.trades import (
    SYMBOL_DAY,
    TRADE_ORDER,
    filter_priced_trades,
    build_trade_series,
    with_day,
)
from tapewick.session import broadcast_if_small, checkpointed, is_broadcastable


def compute_running_vwap(trades: DataFrame) -> DataFrame:
    """Return each trade with its row number, cumulative volume and VWAP per symbol and day."""
    daily_series = build_trade_series(trades, SYMBOL_DAY).running(
        trade_no=running_count(),
        cum_volume=running_sum("quantity"),
        turnover=running_sum(F.col("price") * F.col("quantity")),
    )
    vwap = (F.col("turnover") / F.col("cum_volume")).alias("vwap")
    return daily_series.rows.select(
        *SYMBOL_DAY, "trade_no", "id", "time_ms", "price", "cum_volume", vwap
    )


def largest_trades(trades: DataFrame, places: int = 10) -> DataFrame:
    """Return the top trades by turnover per symbol and day, with their share of daily turnover.

    The daily aggregation also collects each hour's maximum turnover. The ``places``-th highest
    maximum is a lower bound for the top trades, so nearly all rows can be pruned before ranking.
    """
    candidates = with_day(filter_priced_trades(trades)).withColumn(
        "turnover", F.col("price") * F.col("quantity")
    )
    turnover = F.col("turnover")
    hourly_maxima = F.sort_array(F.collect_list("top"), asc=False)
    daily_stats = checkpointed(
        candidates.groupBy(*SYMBOL_DAY, floor_to("time_ms", HOUR))
        .agg(F.sum(turnover).alias("total"), F.max(turnover).alias("top"))
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.sum("total").alias("total"),
            F.get(hourly_maxima, places - 1).alias("to_beat"),
        )
    )
    if is_broadcastable(daily_stats):
        candidates = broadcast_lookup_join(
            candidates, F.broadcast(daily_stats.drop("total")), SYMBOL_DAY
        )
        candidates = candidates.filter(
            F.isnull("to_beat") | (turnover >= F.col("to_beat"))
        )
    rank_order = [turnover.desc(), *map(F.asc_nulls_last, TRADE_ORDER)]
    share = (turnover / F.col("total")).alias("share")
    return (
        _top_n_per_group(candidates, SYMBOL_DAY, rank_order, places)
        .join(daily_stats.drop("to_beat"), SYMBOL_DAY)
        .select(
            *SYMBOL_DAY,
            "place",
            "id",
            "time_ms",
            "price",
            "quantity",
            "turnover",
            share,
        )
    )


def rank_top_movers(trades: DataFrame, places: int = 5) -> DataFrame:
    """Rank each hour's top gainers and losers by open-to-close return."""
    ratio = F.col("change_ratio")
    hourly_changes = (
        build_priced_candles(trades, HOUR, "hour_ms")
        .withColumn("change_ratio", F.col("close") / F.col("open"))
        .filter(ratio != 1)
        .withColumn("board", F.when(ratio > 1, "gainers").otherwise("losers"))
    )
    rank_order = [F.when(ratio > 1, -ratio).otherwise(ratio), F.col("symbol")]
    return _top_n_per_group(
        hourly_changes, ["hour_ms", "board"], rank_order, places
    ).select("hour_ms", "board", "place", "symbol", "open", "close", "change_ratio")


def compute_max_drawdown(trades: DataFrame) -> DataFrame:
    """Compute each symbol's trade-level maximum drawdown and its recovery time."""
    priced_trades = filter_priced_trades(trades).select("symbol", *TRADE_ORDER)
    sort_key = _trade_sort_key()
    trough = F.col("trough")
    peak = F.col("peak_price")
    recovery_ms = F.min(F.when(sort_key > trough, F.col("time_ms")))
    # If the price never falls, the trough equals the peak and a duplicate of it counts as recovery.
    has_duplicate_trough = F.count_if(sort_key == trough) > 1
    drawdown_cols = ("peak_price", "trough_ms", "trough_price")
    return (
        adaptive_lookup_join(
            priced_trades, _find_drawdown_troughs(priced_trades), ["symbol"]
        )
        .filter(F.col("price") >= peak)
        .withColumns({"trough_ms": trough["time_ms"], "trough_price": trough["price"]})
        .groupBy("symbol", *drawdown_cols)
        .agg(
            F.min(F.when(F.col("price") == peak, F.col("time_ms"))).alias("peak_ms"),
            F.when(has_duplicate_trough, F.col("trough_ms"))
            .otherwise(recovery_ms)
            .alias("recovery_ms"),
        )
        .withColumn("drawdown", 1 - F.col("trough_price") / peak)
        .select("symbol", "peak_ms", *drawdown_cols, "drawdown", "recovery_ms")
    )


def compute_markouts(
    trades: DataFrame, horizons_s: Sequence[int] = (1, 10, 60, 300)
) -> DataFrame:
    """Compute markouts (post-trade price moves) per symbol, taker side and horizon in seconds.

    Fills with the same side, price and millisecond have the same markout and are pre-aggregated,
    so window size is bounded by time range and price levels rather than trade count. The same rows
    supply the forward prices without a join. Horizons ending after the symbol's last trade are
    excluded.
    """
    priced_trades = filter_priced_trades(trades)

    def build_forward_prices(window: WindowSpec) -> dict[str, Column]:
        frames = {
            h: window.rangeBetween(Window.unboundedPreceding, h * SECOND)
            for h in horizons_s
        }
        return {
            f"after_{h}": F.last("close", True).over(frame)
            for h, frame in frames.items()
        }

    def count_fills_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("fills")).otherwise(0))

    def aggregate_markout(horizon: int) -> Column:
        is_measurable = F.col("time_ms") + horizon * SECOND <= F.col("end_ms")
        forward_price = F.when(is_measurable, F.col(f"after_{horizon}"))
        price = F.col("price")
        weight = F.when(is_measurable, F.col("quantity"))
        return F.struct(
            F.lit(horizon).alias("horizon_s"),
            count_fills_if(is_measurable).alias("trade_count"),
            count_fills_if(forward_price > price).alias("higher"),
            count_fills_if(forward_price < price).alias("lower"),
            (F.sum(weight * (forward_price / price)) / F.sum(weight)).alias(
                "mean_ratio"
            ),
        )

    price_levels = priced_trades.groupBy(
        "time_ms", "symbol", "is_buyer_maker", "price"
    ).agg(
        F.count("*").alias("fills"),
        F.sum("quantity").alias("quantity"),
        F.max(F.isnull("id")).alias("no_id"),
        F.max("id").alias("last_id"),
    )
    lookahead_ms = max(horizons_s) * SECOND
    bucket_window = Window.partitionBy("symbol", "_stretch")
    ordered_window = bucket_window.orderBy(
        "time_ms", "no_id", F.expr("if(no_id, 0, last_id)"), "price"
    )
    is_last_in_ms = ~F.lead("time_ms").over(ordered_window).eqNullSafe(F.col("time_ms"))
    last_trade_times = priced_trades.groupBy(
        "symbol", floor_div("time_ms", max(HOUR, lookahead_ms)).alias("_stretch")
    ).agg(F.max(F.max("time_ms")).over(Window.partitionBy("symbol")).alias("end_ms"))
    return (
        assign_overlapping_buckets(
            price_levels, "time_ms", max(HOUR, lookahead_ms), after=lookahead_ms
        )
        .withColumn("close", F.when(is_last_in_ms, F.col("price")))
        .withColumns(build_forward_prices(bucket_window.orderBy("time_ms")))
        .filter("_own AND is_buyer_maker IS NOT NULL")
        .join(last_trade_times, ["symbol", "_stretch"])
        .groupBy("symbol", taker_side().alias("side"))
        .agg(F.array(*map(aggregate_markout, horizons_s)).alias("outcomes"))
        .select("symbol", "side", F.inline("outcomes"))
        .filter("trade_count > 0")
    )


def compute_daily_liquidity(trades: DataFrame) -> DataFrame:
    """Estimate liquidity metrics per symbol and day from one-minute returns.

    ``roll_spread`` is the relative spread implied by the bid-ask bounce (Roll, 1984).
    ``illiquidity`` is the mean absolute return per unit of turnover (Amihud, 2002).
    ``price_impact`` is the slope of returns on net taker flow in the quote asset (Kyle, 1985).
    """
    flow_aggs = [
        F.expr("sum(price * quantity) AS turnover"),
        F.expr(
            "coalesce(sum(price * quantity * (1 - 2 * int(is_buyer_maker))), 0) AS bought"
        ),
    ]
    day_window = Window.partitionBy(SYMBOL_DAY).orderBy("minute_ms")
    log_return = F.col("move")
    net_flow = F.col("bought")
    neg_autocovariance = -F.avg(log_return * F.col("last_move"))
    spread = F.when(neg_autocovariance > 0, 2 * F.sqrt(neg_autocovariance)).when(
        neg_autocovariance <= 0, 0.0
    )
    impact = F.try_divide(
        F.sum(log_return * net_flow),
        F.sum(F.when(log_return.isNotNull(), net_flow * net_flow)),
    )
    return (
        with_day(build_priced_candles(trades, extra=flow_aggs), "minute_ms")
        .withColumn("move", F.log(F.col("close") / F.lag("close").over(day_window)))
        .withColumn("last_move", F.lag(log_return).over(day_window))
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.count("*").alias("candles"),
            F.sum("turnover").alias("turnover"),
            spread.alias("roll_spread"),
            F.avg(F.try_divide(F.abs(log_return), "turnover")).alias("illiquidity"),
            impact.alias("price_impact"),
        )
    )


def compute_market_index(
    trades: DataFrame,
    instruments: DataFrame,
    quote_asset: str,
    base_level: float = 1000.0,
) -> DataFrame:
    """Compute a price index of symbols quoted in ``quote_asset``, weighted by prior-day turnover.

    Each candle contributes the change in its constituent's weighted return, so no minute needs a
    price for every constituent. Windows hold at most one day of minutes, or one row per day.
    """
    eligible_symbols = instruments.filter(F.col("quote_asset") == quote_asset).select(
        "symbol"
    )
    turnover = F.expr("sum(price * quantity) AS turnover")
    candles = with_day(build_priced_candles(trades, extra=[turnover]), "minute_ms")
    candles = checkpointed(
        candles.join(eligible_symbols, "symbol", "semi").select(
            *SYMBOL_DAY, "minute_ms", "close", "turnover"
        )
    )
    next_day = F.try_add("day_ms", F.lit(DAY)).alias("day_ms")
    constituents = candles.groupBy("symbol", next_day).agg(
        F.sum("turnover").alias("weight"), F.max_by("close", "minute_ms").alias("base")
    )
    daily_totals = constituents.groupBy("day_ms").agg(
        F.count("*").alias("members"), F.sum("weight").alias("all")
    )
    previous_close = F.lag("close").over(
        Window.partitionBy(SYMBOL_DAY).orderBy("minute_ms")
    )
    weighted_change = F.col("weight") * (
        (F.col("close") - F.coalesce(previous_close, "base")) / F.col("base")
    )
    cumulative_change = F.sum("steps").over(
        Window.partitionBy("day_ms").orderBy("minute_ms")
    )
    intraday_growth = checkpointed(
        candles.join(constituents, SYMBOL_DAY)
        .withColumn("step", weighted_change)
        .groupBy("day_ms", "minute_ms")
        .agg(F.count("*").alias("traded"), F.sum("step").alias("steps"))
        .join(daily_totals, "day_ms")
        .withColumn("growth", 1 + cumulative_change / F.col("all"))
    )
    prior_days = Window.orderBy("day_ms").rowsBetween(Window.unboundedPreceding, -1)
    compounded_growth = F.coalesce(
        F.product(F.max_by("growth", "minute_ms")).over(prior_days), F.lit(1.0)
    )
    opening_levels = intraday_growth.groupBy("day_ms").agg(
        (base_level * compounded_growth).alias("start")
    )
    return intraday_growth.join(opening_levels, "day_ms").selectExpr(
        "minute_ms", "members", "traded", "start * growth AS index_level"
    )


def _top_n_per_group(
    df: DataFrame, keys: list[str], order: list[Column], places: int
) -> DataFrame:
    """Return the top ``places`` rows per group. Spark applies the limit per task before shuffling."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).filter(F.col("place") <= places)


def _trade_sort_key() -> Column:
    return ohlc.trade_sort_key().withField("quantity", F.col("quantity"))


def _find_drawdown_troughs(trades: DataFrame) -> DataFrame:
    """Find each symbol's first trade at maximum drawdown, along with its running peak price.

    An hour's high and low bound the drawdown of its trades. Only the few hours that could contain
    the maximum are sorted in trade order, so the remaining trades are never shuffled.
    """
    trades_with_hour = trades.withColumn("hour_ms", floor_to("time_ms", HOUR))
    symbol_window = Window.partitionBy("symbol")
    prior_hours = symbol_window.orderBy("hour_ms").rowsBetween(
        Window.unboundedPreceding, -1
    )
    ratio_lower_bound = F.col("low") / F.greatest("earlier_peak", "high")
    ratio_upper_bound = F.col("low") / F.greatest("earlier_peak", "low")
    candidate_hours = (
        trades_with_hour.groupBy("symbol", "hour_ms")
        .agg(F.max("price").alias("high"), F.min("price").alias("low"))
        .withColumn("earlier_peak", F.max("high").over(prior_hours))
        .withColumn(
            "reached",
            F.min(F.struct(ratio_upper_bound.alias("depth"), "hour_ms")).over(
                symbol_window
            ),
        )
        .filter(
            F.struct(ratio_lower_bound.alias("depth"), "hour_ms") <= F.col("reached")
        )
        .select("symbol", "hour_ms", "earlier_peak")
    )
    candidate_trades = checkpointed(
        broadcast_lookup_join(
            trades_with_hour, broadcast_if_small(candidate_hours), ["symbol", "hour_ms"]
        )
    )
    running_peaks = Series.of(
        candidate_trades, ["symbol", "hour_ms"], TRADE_ORDER
    ).running(peak_price=running_max(F.greatest("earlier_peak", "price")))
    ratio_to_peak = (F.col("price") / F.col("peak_price")).alias("depth")
    deepest_trough = F.min(
        F.struct(ratio_to_peak, _trade_sort_key().alias("trough"), "peak_price")
    )
    return (
        running_peaks.rows.groupBy("symbol")
        .agg(deepest_trough.alias("deepest"))
        .select("symbol", "deepest.*")
    )
