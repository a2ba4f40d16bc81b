"""Test data quality checks and statistics on small inputs with hand-calculated results."""

import math
from datetime import UTC, datetime

import pytest

from tapewick.functions.times import HOUR, MINUTE, SECOND
from tapewick.plans import feed, market, quality
from tapewick.schemas import MESSAGE_SCHEMA
from tests.support import START_MS, trade, values, write_file


@pytest.fixture
def answer(spark, tmp_path):
    def run_query(query, trades: list[dict], *columns: str) -> list:
        write_file(tmp_path / "trades.parquet", trades)
        return values(query(spark, str(tmp_path)), *columns)

    return run_query


def test_delivery_lag(spark, tmp_path):
    sent_at = datetime.fromtimestamp(START_MS / SECOND, UTC)
    event_times = [START_MS - lag * MINUTE for lag in (0, 1, 2, 61)]
    payloads = [
        f'{{"ID":1,"PRICE":1,"QUANTITY":1,"TIME":{time_ms}}}' for time_ms in event_times
    ]
    rows = [
        {"sent_at": sent_at, "msg_key": b"A", "msg_value": payload.encode()}
        for payload in payloads
    ]
    write_file(
        tmp_path / "topic_messages.parquet",
        [*rows, {"sent_at": sent_at}],
        MESSAGE_SCHEMA,
    )
    columns = "messages", "mean_lag_ms", "max_lag_ms", "over_a_minute", "over_an_hour"
    actual = values(feed.topic_delivery_lag(spark, str(tmp_path)), *columns)
    assert actual == [(4, 16 * MINUTE, 61 * MINUTE, 2, 1)]


def test_watermark_loss(answer):
    on_time_trades = [trade(1, 1.0, 0), trade(2, 1.0, 11 * MINUTE)]
    late_trades = [trade(3, 1.0, minute * MINUTE, delivery=1) for minute in (0, 9, 10)]
    columns = "delay_minutes", "dropped_trades", "damaged_candles", "lost_candles"
    actual = answer(quality.watermark_loss, on_time_trades + late_trades, *columns)
    assert actual[:4] == [(0, 3, 1, 2), (1, 2, 1, 1), (10, 1, 1, 0), (60, 0, 0, 0)]


def test_daily_liquidity(answer):
    # Trades alternate between sells at 1 and buys at 2, each with a notional value of 4.
    trades = [
        trade(n, price, n * MINUTE, quantity=4 / price, is_buyer_maker=price == 1)
        for n, price in enumerate([1.0, 2.0, 1.0, 2.0])
    ]
    (actual,) = answer(
        market.daily_liquidity, trades, "roll_spread", "illiquidity", "price_impact"
    )
    assert actual == pytest.approx((2 * math.log(2), math.log(2) / 4, math.log(2) / 4))


def test_market_beta(answer):
    # B's price is the square of A's, so its log returns are twice as large.
    trades = [
        trade(hour, (1.0 + hour % 3) ** power, hour * HOUR, symbol=symbol)
        for hour in range(11)
        for symbol, power in (("A", 1), ("B", 2))
    ]
    actual = answer(market.market_beta, trades, "symbol", "hours", "beta", "explained")
    assert actual == [pytest.approx(("A", 10, 0.5, 1)), pytest.approx(("B", 10, 2, 1))]


def test_exchange_outages(answer):
    symbol_by_second = {0: "A", 300: "B", 601: "A", 800: "B", 1000: "A"}
    trades = [
        trade(1, 1.0, second * SECOND, symbol=symbol)
        for second, symbol in symbol_by_second.items()
    ]
    actual = answer(
        quality.exchange_outages, trades, f"start_ms - {START_MS}", "silent_seconds"
    )
    assert actual == [(301 * SECOND, 300)]


def test_candles_cleaned(answer):
    trades = [trade(n, 150.0 if n == 5 else 100 + n / 10, n) for n in range(11)]
    redelivered_trade = trade(10, 100.5, 10, delivery=1)
    columns = "high", "close", "volume", "trade_count"
    assert answer(quality.candles_cleaned, [*trades, redelivered_trade], *columns) == [
        (100.9, 100.5, 10, 10)
    ]
