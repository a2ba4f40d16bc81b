"""Canonical OHLC candle definition, expressed as mergeable partial aggregates.

A candle stores its first and last trade in the ``opening`` and ``closing`` structs, which sort
in trade order. Open and close therefore never depend on file, partition or arrival order, and
partial candles can be merged, or minutes rolled up into hours, without rereading the trades.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Chart colours: rising when close > open, falling otherwise.
RISING_COLOR = "#06982d"
FALLING_COLOR = "#ae1325"

_TRADE_SORT_KEY_SQL = (
    "struct(time_ms, id IS NULL AS no_id, id, price IS NULL AS no_price, price)"
)


def trade_sort_key() -> Column:
    """Return a struct that sorts trades by time, id and price, with null ids and prices last."""
    return F.expr(_TRADE_SORT_KEY_SQL)


def last_price() -> Column:
    """Return an aggregate for the price of the last trade in a group."""
    return F.expr(f"max({_TRADE_SORT_KEY_SQL}).price")


def unordered_aggregates(count_expr: str = "*") -> list[Column]:
    """Return the order-independent candle aggregates; ``trade_count`` is ``count(count_expr)``."""
    return [
        F.expr("max(price) AS high"),
        F.expr("min(price) AS low"),
        F.expr("sum(quantity) AS volume"),
        F.expr(f"count({count_expr}) AS trade_count"),
    ]


def trade_aggregates(count_expr: str = "id") -> list[Column]:
    """Return the aggregates that build a candle from trades."""
    return [
        F.expr(f"min({_TRADE_SORT_KEY_SQL}) AS opening"),
        F.expr(f"max({_TRADE_SORT_KEY_SQL}) AS closing"),
        *unordered_aggregates(count_expr),
    ]


def rollup_aggregates() -> list[Column]:
    """Return the aggregates that roll up multiple candles into one."""
    return [
        F.expr("min(opening) AS opening"),
        F.expr("max(closing) AS closing"),
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        F.expr("sum(volume) AS volume"),
        F.expr("sum(trade_count) AS trade_count"),
    ]


def open_close_columns() -> dict[str, Column]:
    """Return price and time columns for an aggregated candle's first and last trade."""
    return {
        "open": F.expr("opening.price"),
        "close": F.expr("closing.price"),
        "first_ms": F.expr("opening.time_ms"),
        "last_ms": F.expr("closing.time_ms"),
    }


def body_bounds() -> list[Column]:
    """Return the lower and upper bounds of the candlestick body."""
    return [
        F.expr("least(open, close) AS body_low"),
        F.expr("greatest(open, close) AS body_high"),
    ]


def color() -> Column:
    """Return green for a rising candle, or red if it is falling, flat or missing a price."""
    return F.when(F.col("open") < F.col("close"), RISING_COLOR).otherwise(FALLING_COLOR)
