"""Cross-instrument pricing: conversion to a common unit of account, and implied cross rates."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewick.functions import ohlc
from tapewick.functions.times import HOUR
from tapewick.operators.joins import broadcast_lookup_join
from tapewick.operators.series import Series, running_max
from tapewick.operators.trades import SYMBOL_DAY, filter_priced_trades, with_day
from tapewick.session import checkpointed


def convert_daily_turnover(
    trades: DataFrame, instruments: DataFrame, unit: str, max_age_ms: int = HOUR
) -> DataFrame:
    """Compute daily turnover per symbol in ``unit``, converting each trade at its as-of rate.

    The rate is the latest price of the quote asset against ``unit``. A trade is counted as
    ``unpriced`` if that price is missing or older than ``max_age_ms``.

    The as-of join puts an asset's rates and the trades quoted in it into one series, then
    forward-fills the rate. Trades are heavily skewed towards a few assets, so parallelism comes
    from partitioning the series into blocks.
    """
    is_direct = F.col("quote_asset").eqNullSafe(unit)
    asset = F.when(is_direct, F.col("base_asset")).otherwise(
        F.coalesce("quote_asset", "symbol")
    )
    events = (
        broadcast_lookup_join(
            filter_priced_trades(trades), instruments, ["symbol"], "left"
        )
        .withColumns(
            {
                "asset": asset,
                "converted": ~is_direct,
                "listed": F.isnotnull("quote_asset"),
            }
        )
        .select(
            "asset",
            "converted",
            "listed",
            "symbol",
            "time_ms",
            "id",
            "price",
            "quantity",
        )
    )
    needs_conversion = F.col("converted")
    quote = F.col("quote")
    with_quotes = Series.of(events, ["asset"], ["time_ms", "converted"]).running(
        quote=running_max(F.when(~needs_conversion, ohlc.trade_sort_key()))
    )
    has_fresh_quote = F.col("listed") & (
        F.col("time_ms") - quote["time_ms"] <= max_age_ms
    )
    rate = F.when(~needs_conversion, 1.0).when(has_fresh_quote, quote["price"])
    return (
        with_day(with_quotes.rows)
        .groupBy(*SYMBOL_DAY)
        .agg(
            F.count("*").alias("trade_count"),
            F.count_if(rate.isNull()).alias("unpriced"),
            F.sum(F.col("price") * F.col("quantity") * rate).alias("turnover"),
        )
    )


def compute_conversion_rates(
    trades: DataFrame, instruments: DataFrame, unit: str
) -> DataFrame:
    """Compute each asset's latest price in ``unit`` via the shortest path of traded instruments.

    Runs a breadth-first search from ``unit``, with one join per hop. If several edges connect an
    asset to the previous layer, the instrument with the most trades is used.
    """
    both_directions = F.expr(
        "stack(2, base_asset, quote_asset, true, quote_asset, base_asset, false)"
    )
    edges = checkpointed(
        filter_priced_trades(trades)
        .groupBy("symbol")
        .agg(ohlc.last_price().alias("price"), F.count("*").alias("n"))
        .join(instruments, "symbol")
        .select(
            "symbol", "price", "n", both_directions.alias("asset", "nearer", "is_base")
        )
    )

    known_rate = F.col("known_rate")
    price = F.col("price")
    rate = (
        F.when(F.col("is_base"), known_rate * price)
        .otherwise(known_rate / price)
        .alias("rate")
    )
    best_edge = F.min(
        F.struct(-F.col("n"), F.col("symbol").alias("via_symbol"), rate)
    ).alias("best")
    root = trades.sparkSession.range(1).select(
        F.lit(unit).alias("asset"),
        F.lit(0).alias("hops"),
        F.lit(None).cast("string").alias("via_symbol"),
        F.lit(1.0).alias("rate"),
    )
    layers = [root]
    while True:
        frontier = layers[-1].select("asset", "rate").toDF("nearer", "known_rate")
        # Edges are bidirectional, so any visited neighbour must be in the last two layers.
        visited = reduce(DataFrame.unionByName, layers[-2:]).select("asset")
        layer = checkpointed(
            edges.join(frontier, "nearer")
            .join(visited, "asset", "anti")
            .groupBy("asset")
            .agg(best_edge)
            .select(
                "asset",
                F.lit(len(layers)).alias("hops"),
                "best.via_symbol",
                "best.rate",
            )
        )
        if layer.isEmpty():
            return reduce(DataFrame.unionByName, layers)
        layers.append(layer)


def compute_triangular_spread(candles: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compare each instrument's per-minute close with the cross rate implied via a third asset."""
    pairs = instruments.select("symbol", "base_asset", "quote_asset")
    valid_pairs = pairs.filter("base_asset <> quote_asset")
    legs = ["direct_symbol", "first_leg", "second_leg"]
    triangles = (
        valid_pairs.toDF("first_leg", "a", "b")
        .join(valid_pairs.toDF("second_leg", "b", "c"), "b")
        .join(valid_pairs.toDF("direct_symbol", "a", "c"), ["a", "c"])
        .select(*legs)
    )
    closes = checkpointed(candles.select("minute_ms", "symbol", "close"))
    return (
        closes.toDF("minute_ms", "direct_symbol", "direct_price")
        .join(triangles, "direct_symbol")
        .join(
            closes.toDF("minute_ms", "first_leg", "first_price"),
            ["minute_ms", "first_leg"],
        )
        .join(
            closes.toDF("minute_ms", "second_leg", "second_price"),
            ["minute_ms", "second_leg"],
        )
        .withColumn("implied_price", F.col("first_price") * F.col("second_price"))
        .withColumn("ratio", F.col("implied_price") / F.col("direct_price"))
        .select(*legs, "minute_ms", "direct_price", "implied_price", "ratio")
    )
