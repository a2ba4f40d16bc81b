"""Check queries that cannot be expressed in SQL against Python reference implementations."""

from itertools import groupby, product
from operator import itemgetter

import numpy as np
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from tapewick.functions.times import MINUTE
from tapewick.operators import analogues
from tapewick.plans import bars, live, market, sql
from tests.support import assert_same_rows, run_sql


def group_priced_trades(data_dir: str, *keys: str) -> dict:
    statement = f"""
    SELECT *, {sql.DAY_MS} AS day_ms FROM {sql.PRICED_TRADES} ORDER BY {", ".join(keys)}, {sql.TRADE_ORDER}
    """
    rows = run_sql(statement, data_dir).to_pylist()
    return {key: list(trades) for key, trades in groupby(rows, itemgetter(*keys))}


def test_range_bars(spark, data_dir):
    expected = []
    for (symbol, day_ms), trades in group_priced_trades(
        data_dir, "symbol", "day_ms"
    ).items():
        bar = {"bar_no": -1, "complete": True}
        for trade in trades:
            price = trade["price"]
            if bar["complete"]:
                bar = {"symbol": symbol, "day_ms": day_ms, "bar_no": bar["bar_no"] + 1}
                bar |= {"first_ms": trade["time_ms"], "volume": 0, "trade_count": 0}
                bar |= dict.fromkeys(("open", "high", "low"), price)
                expected.append(bar)
            bar |= {
                "high": max(bar["high"], price),
                "low": min(bar["low"], price),
                "close": price,
            }
            bar |= {
                "last_ms": trade["time_ms"],
                "complete": bar["high"] / bar["low"] >= 1.01,
            }
            bar["volume"] += trade["quantity"]
            bar["trade_count"] += 1
    assert_same_rows(bars.range_bars(spark, data_dir), expected)


def test_price_alerts(spark, data_dir):
    expected = []
    anchors = {}
    alert_counts = {}
    last_seen_ms = {}
    for (symbol, _), trades in group_priced_trades(
        data_dir, "symbol", "delivery"
    ).items():
        for trade in [
            trade for trade in trades if trade["time_ms"] >= last_seen_ms.get(symbol, 0)
        ]:
            last_seen_ms[symbol] = trade["time_ms"]
            anchor = anchors.setdefault(symbol, trade["price"])
            if not 0.98 < trade["price"] / anchor < 1.02:
                anchors[symbol], alert_counts[symbol] = (
                    trade["price"],
                    alert_counts.get(symbol, 0) + 1,
                )
                direction = "up" if trade["price"] > anchor else "down"
                alert = {
                    "alert_no": alert_counts[symbol],
                    "direction": direction,
                    "anchor_price": anchor,
                }
                expected.append(trade | alert)
    assert_same_rows(live.stream_price_alerts(spark, data_dir), expected)


def test_conversion_rates(spark, data_dir):
    trades_by_symbol = group_priced_trades(data_dir, "symbol")
    instruments = run_sql("FROM instruments", data_dir).to_pylist()
    traded_pairs = [row for row in instruments if row["symbol"] in trades_by_symbol]
    traded_pairs.sort(
        key=lambda row: (-len(trades_by_symbol[row["symbol"]]), row["symbol"])
    )

    expected = {"QORU": {"asset": "QORU", "hops": 0, "rate": 1.0}}
    for hops in range(1, len(traded_pairs) + 1):
        frontier = {
            asset: row["rate"]
            for asset, row in expected.items()
            if row["hops"] == hops - 1
        }
        for symbol, base, quote in map(
            itemgetter("symbol", "base_asset", "quote_asset"), traded_pairs
        ):
            price = trades_by_symbol[symbol][-1]["price"]
            edge = {"hops": hops, "via_symbol": symbol}
            if quote in frontier:
                expected.setdefault(
                    base, edge | {"asset": base, "rate": frontier[quote] * price}
                )
            if base in frontier:
                expected.setdefault(
                    quote, edge | {"asset": quote, "rate": frontier[base] / price}
                )
    assert_same_rows(market.asset_conversion_rates(spark, data_dir), expected.values())


def test_breakout_backtest(spark, data_dir):
    expected = []
    for (_, trades), lookback in product(
        group_priced_trades(data_dir, "symbol").items(), (20, 60, 240)
    ):
        highs = []
        minute = None
        state = None
        position_no = 0
        equity = 1.0
        for trade, next_trade in zip(trades, [*trades[1:], {"day_ms": None}]):
            price = trade["price"]
            is_day_end = trade["day_ms"] != next_trade["day_ms"]
            if minute != (minute := trade["time_ms"] // MINUTE):
                breakout_level = (
                    max(highs[-lookback:]) if len(highs) >= lookback else np.inf
                )
                highs.append(price)
            highs[-1] = max(highs[-1], price)
            if state is None:
                state = (
                    "signalled" if price > breakout_level and not is_day_end else None
                )
                continue
            if state == "signalled":
                state = {
                    "entry_ms": trade["time_ms"],
                    "entry_price": price,
                    "lookback": lookback,
                }
            ratio = price / state["entry_price"]
            if is_day_end or not 0.99 < ratio < 1.02:
                position_no = position_no + 1
                equity = equity * 0.998 * ratio
                reason = (
                    "target"
                    if ratio >= 1.02
                    else "stop" if ratio <= 0.99 else "day_end"
                )
                exit_fields = {
                    "exit_ms": trade["time_ms"],
                    "exit_price": price,
                    "reason": reason,
                }
                result = {
                    "position_no": position_no,
                    "net_ratio": 0.998 * ratio,
                    "equity": equity,
                }
                expected.append(trade | state | exit_fields | result)
                state = None
    assert_same_rows(market.breakout_backtest(spark, data_dir), expected)


def test_similar_chart_windows(spark, data_dir, monkeypatch):
    monkeypatch.setattr(analogues, "_STRETCH_CANDLES", 70)
    monkeypatch.setattr(analogues, "_PATTERNS_PER_BAND", 50)
    statement = f"""
    SELECT symbol, list(minute_ms ORDER BY minute_ms), list(close ORDER BY minute_ms)
    FROM {sql.PRICED_MINUTE_CANDLES} GROUP BY 1 HAVING count(*) >= 30
    """
    histories = run_sql(statement, data_dir).to_pandas().to_numpy()
    actual = sorted(market.similar_chart_windows(spark, data_dir).collect())
    for symbol, query_minutes, query_closes in histories:
        candidates, best_scores = {}, []
        for match_symbol, minutes, closes in (
            histories if np.ptp(query_closes[-30:]) else ()
        ):
            windows = sliding_window_view(closes, 30)[
                : sum(minutes[39:] < query_minutes[-30])
            ]
            if (starts := np.flatnonzero(np.ptp(windows, axis=1))).size:
                centered = windows[starts] - windows[starts].mean(axis=1, keepdims=True)
                pattern = query_closes[-30:] - query_closes[-30:].mean()
                scores = centered @ pattern / 30 / centered.std(axis=1) / pattern.std()
                ratios = closes[starts + 39] / closes[starts + 29]
                candidates[match_symbol] = dict(
                    zip(minutes[starts], zip(scores, ratios))
                )
                best_scores.append(scores.max())
        rows = [row for row in actual if row.symbol == symbol]
        assert [row.correlation for row in rows] == pytest.approx(
            sorted(best_scores)[::-1][:5], abs=1e-7
        )
        for row in rows:
            assert (row.correlation, row.next_ratio, row.pattern_ms) == pytest.approx(
                (*candidates.pop(row.match_symbol)[row.match_ms], query_minutes[-30]),
                abs=1e-7,
            )
