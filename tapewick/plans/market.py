"""Market statistics within and across symbols."""

from pyspark.sql import DataFrame, SparkSession

from tapewick.operators import analogues, backtest, conversion, correlation, market
from tapewick.operators.candles import build_priced_candles
from tapewick.plans import sql
from tapewick.sources import tables

UNIT_OF_ACCOUNT = "QORU"

_HOURLY_CANDLES = f"""(
    SELECT symbol, {sql.HOUR_MS} AS hour_ms, {sql.OHLCV} FROM {sql.PRICED_TRADES} GROUP BY 1, 2
)"""
_HOURLY_RETURNS_CTE = f"""hours AS {_HOURLY_CANDLES}, changes AS (
    SELECT h.symbol, h.hour_ms, ln(h.close / p.close) AS r
    FROM hours h JOIN hours p ON p.symbol = h.symbol AND p.hour_ms = h.hour_ms - 3600000
)"""
_LAST_PRICES = f"""(
    SELECT symbol, time_ms, last(price ORDER BY {sql.TRADE_ORDER}) AS price
    FROM {sql.PRICED_TRADES} GROUP BY 1, 2
)"""

RUNNING_VWAP_SQL = f"""
SELECT symbol, {sql.DAY_MS} AS day_ms, count(*) OVER so_far AS trade_no, id, time_ms, price,
    sum(quantity) OVER so_far AS cum_volume, sum(price * quantity) OVER so_far / cum_volume AS vwap
FROM {sql.PRICED_TRADES}
WINDOW so_far AS (PARTITION BY symbol, {sql.DAY_MS} ORDER BY {sql.TRADE_ORDER} ROWS UNBOUNDED PRECEDING)
"""


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with the day's cumulative volume-weighted average price (VWAP)."""
    return market.compute_running_vwap(tables.read_trades(spark, data_dir))


MAX_DRAWDOWN_SQL = f"""
WITH tape AS MATERIALIZED (
    SELECT *, count(*) OVER so_far AS n, max(price) OVER so_far AS peak
    FROM {sql.PRICED_TRADES}
    WINDOW so_far AS (PARTITION BY symbol ORDER BY {sql.TRADE_ORDER} ROWS UNBOUNDED PRECEDING)
), trough AS (
    FROM tape QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY price / peak, n) = 1
)
SELECT symbol, min(t.time_ms) FILTER (t.price = trough.peak) AS peak_ms, trough.peak AS peak_price,
    trough.time_ms AS trough_ms, trough.price AS trough_price,
    1 - trough.price / trough.peak AS drawdown,
    min(t.time_ms) FILTER (t.n > trough.n AND t.price >= trough.peak) AS recovery_ms
FROM trough JOIN tape t USING (symbol) GROUP BY ALL
"""


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum peak-to-trough drawdown and when the price recovered."""
    return market.compute_max_drawdown(tables.read_trades(spark, data_dir))


TOP_MOVERS_SQL = f"""
SELECT hour_ms, if(close > open, 'gainers', 'losers') AS board,
    (row_number() OVER (
        PARTITION BY hour_ms, board ORDER BY sign(open - close) * (close / open), symbol
    ))::INT AS place,
    symbol, open, close, close / open AS change_ratio
FROM {_HOURLY_CANDLES} WHERE close / open <> 1 QUALIFY place <= 5
"""


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five gainers and top five losers for each hour."""
    return market.rank_top_movers(tables.read_trades(spark, data_dir))


LARGEST_TRADES_SQL = f"""
SELECT symbol, {sql.DAY_MS} AS day_ms,
    (row_number() OVER (one_day ORDER BY price * quantity DESC, {sql.TRADE_ORDER}))::INT AS place,
    id, time_ms, price, quantity, price * quantity AS turnover,
    turnover / sum(price * quantity) OVER one_day AS share
FROM {sql.PRICED_TRADES} WINDOW one_day AS (PARTITION BY symbol, {sql.DAY_MS}) QUALIFY place <= 10
"""


def largest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest trades per symbol and day, with their share of daily turnover."""
    return market.largest_trades(tables.read_trades(spark, data_dir))


MARKOUTS_SQL = f"""
WITH measured AS (
    SELECT *, unnest([1, 10, 60, 300]) AS horizon_s
    FROM (SELECT *, max(time_ms) OVER (PARTITION BY symbol) AS end_ms FROM {sql.PRICED_TRADES})
    WHERE is_buyer_maker IS NOT NULL
)
SELECT t.symbol, if(is_buyer_maker, 'sell', 'buy') AS side, horizon_s, count(*) AS trade_count,
    count(*) FILTER (later.price > t.price) AS higher,
    count(*) FILTER (later.price < t.price) AS lower,
    sum(quantity * later.price / t.price) / sum(quantity) AS mean_ratio
FROM measured t ASOF JOIN {_LAST_PRICES} later
    ON t.symbol = later.symbol AND t.time_ms + horizon_s * 1000 >= later.time_ms
WHERE t.time_ms + horizon_s * 1000 <= end_ms GROUP BY 1, 2, 3
"""


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute markouts for buys and sells at horizons from one second to five minutes."""
    return market.compute_markouts(tables.read_trades(spark, data_dir))


DAILY_LIQUIDITY_SQL = f"""
WITH minutes AS (
    SELECT symbol, {sql.DAY_MS} AS day_ms, {sql.MINUTE_MS} AS minute_ms, {sql.OHLCV},
        sum(price * quantity) AS traded,
        coalesce(sum(price * quantity) FILTER (NOT is_buyer_maker), 0)
            - coalesce(sum(price * quantity) FILTER (is_buyer_maker), 0) AS bought
    FROM {sql.PRICED_TRADES} GROUP BY 1, 2, 3
), moves AS (
    SELECT *, ln(close / lag(close) OVER one_day) AS r,
        ln(lag(close) OVER one_day / lag(close, 2) OVER one_day) AS last_r
    FROM minutes WINDOW one_day AS (PARTITION BY symbol, day_ms ORDER BY minute_ms)
)
SELECT symbol, day_ms, count(*) AS candles, sum(traded) AS turnover,
    if(candles > 2, 2 * sqrt(greatest(-avg(r * last_r), 0)), NULL) AS roll_spread,
    avg(abs(r) / traded) AS illiquidity,
    sum(r * bought) / nullif(sum(bought ** 2) FILTER (r IS NOT NULL), 0) AS price_impact
FROM moves GROUP BY 1, 2
"""


def daily_liquidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily liquidity metrics per symbol, including Roll spread and price impact."""
    return market.compute_daily_liquidity(tables.read_trades(spark, data_dir))


MARKET_BETAS_SQL = f"""
WITH {_HOURLY_RETURNS_CTE}
SELECT symbol, count(*) AS hours, if(var_pop(m) > 0, regr_slope(r, m), NULL) AS beta,
    if(var_pop(m) > 0 AND var_pop(r) > 0, corr(r, m) ** 2, NULL) AS explained
FROM (
    SELECT a.symbol, a.r, avg(b.r) AS m
    FROM changes a JOIN changes b ON a.hour_ms = b.hour_ms AND a.symbol <> b.symbol
    GROUP BY a.symbol, a.hour_ms, a.r
)
GROUP BY symbol HAVING count(*) >= 10
"""


def market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta and R-squared against the rest of the market."""
    return correlation.compute_market_betas(
        correlation.compute_hourly_returns(tables.read_trades(spark, data_dir))
    )


RETURN_CORRELATION_SQL = f"""
WITH {_HOURLY_RETURNS_CTE}
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_hours,
    CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM changes a JOIN changes b ON a.hour_ms = b.hour_ms AND a.symbol < b.symbol
GROUP BY 1, 2 HAVING shared_hours >= 10
"""


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of hourly returns for each pair of symbols."""
    return correlation.compute_pairwise_correlations(
        correlation.compute_hourly_returns(tables.read_trades(spark, data_dir))
    )


CORRELATED_GROUPS_SQL = f"""
WITH RECURSIVE edges AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS other
    FROM ({RETURN_CORRELATION_SQL}) WHERE correlation >= 0.6
), reached AS (
    SELECT DISTINCT symbol, symbol AS member FROM {sql.PRICED_TRADES}
    UNION
    SELECT r.symbol, e.other FROM reached r JOIN edges e ON e.symbol = r.member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM edges WHERE edges.symbol = reached.symbol) AS links
FROM reached GROUP BY symbol
"""


def correlated_symbol_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into connected components of the return correlation graph."""
    return correlation.find_correlated_groups(
        correlation.compute_hourly_returns(tables.read_trades(spark, data_dir))
    )


CONVERTED_TURNOVER_SQL = f"""
WITH rates AS (
    SELECT base_asset, time_ms, price FROM {_LAST_PRICES} JOIN instruments USING (symbol)
    WHERE quote_asset = '{UNIT_OF_ACCOUNT}'
), valued AS (
    SELECT t.*, CASE WHEN t.quote_asset = '{UNIT_OF_ACCOUNT}' THEN 1
        WHEN t.time_ms - r.time_ms <= 3600000 THEN r.price END AS rate
    FROM (FROM {sql.PRICED_TRADES} LEFT JOIN instruments USING (symbol)) t
    ASOF LEFT JOIN rates r ON t.quote_asset = r.base_asset AND t.time_ms >= r.time_ms
)
SELECT symbol, {sql.DAY_MS} AS day_ms, count(*) AS trade_count, count(*) - count(rate) AS unpriced,
    sum(price * quantity * rate) AS turnover
FROM valued GROUP BY 1, 2
"""


def turnover_common_quote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each symbol's daily turnover to the unit of account at the rate as of each trade."""
    trades = tables.read_trades(spark, data_dir)
    instruments = tables.read_instruments(spark, data_dir)
    return conversion.convert_daily_turnover(trades, instruments, UNIT_OF_ACCOUNT)


def asset_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each asset in the unit of account using the shortest conversion path."""
    trades = tables.read_trades(spark, data_dir)
    instruments = tables.read_instruments(spark, data_dir)
    return conversion.compute_conversion_rates(trades, instruments, UNIT_OF_ACCOUNT)


IMPLIED_PRICES_SQL = f"""
WITH closes AS (
    FROM {sql.PRICED_MINUTE_CANDLES} JOIN instruments USING (symbol) WHERE base_asset <> quote_asset
)
SELECT d.symbol AS direct_symbol, f.symbol AS first_leg, s.symbol AS second_leg, d.minute_ms,
    d.close AS direct_price, f.close * s.close AS implied_price, implied_price / d.close AS ratio
FROM closes d
JOIN closes f ON f.minute_ms = d.minute_ms AND f.base_asset = d.base_asset
JOIN closes s ON s.minute_ms = d.minute_ms AND s.base_asset = f.quote_asset
    AND s.quote_asset = d.quote_asset
"""


def triangular_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each instrument's price with the cross rate implied through a third asset."""
    minute_candles = build_priced_candles(tables.read_trades(spark, data_dir))
    return conversion.compute_triangular_spread(
        minute_candles, tables.read_instruments(spark, data_dir)
    )


MARKET_INDEX_SQL = f"""
WITH minutes AS (
    SELECT symbol, {sql.DAY_MS} AS day_ms, {sql.MINUTE_MS} AS minute_ms, {sql.OHLCV},
        sum(price * quantity) AS turnover
    FROM {sql.PRICED_TRADES} JOIN instruments USING (symbol)
    WHERE quote_asset = '{UNIT_OF_ACCOUNT}' GROUP BY 1, 2, 3
), members AS (
    SELECT symbol, day_ms + 86400000 AS day_ms, sum(turnover) AS weight,
        arg_max(close, minute_ms) AS base
    FROM minutes GROUP BY 1, 2
), growths AS (
    SELECT g.day_ms, g.minute_ms, count(*) AS members,
        count(*) FILTER (m.minute_ms = g.minute_ms) AS traded,
        sum(weight * close / base) / sum(weight) AS growth
    FROM (FROM (SELECT DISTINCT day_ms, minute_ms FROM minutes) JOIN members USING (day_ms)) g
    ASOF JOIN minutes m ON g.symbol = m.symbol AND g.minute_ms >= m.minute_ms
    GROUP BY 1, 2 HAVING traded > 0
), starts AS (
    SELECT day_ms, 1000 * coalesce(product(arg_max(growth, minute_ms)) OVER (
        ORDER BY day_ms ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 1) AS level
    FROM growths GROUP BY 1
)
SELECT minute_ms, members, traded, level * growth AS index_level
FROM growths JOIN starts USING (day_ms)
"""


def market_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a per-minute, turnover-weighted market price index, rebalanced daily."""
    trades = tables.read_trades(spark, data_dir)
    instruments = tables.read_instruments(spark, data_dir)
    return market.compute_market_index(trades, instruments, UNIT_OF_ACCOUNT)


def similar_chart_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five past windows most similar to each symbol's latest, with their forward moves."""
    return analogues.find_similar_windows(
        build_priced_candles(tables.read_trades(spark, data_dir))
    )


def breakout_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return breakout positions with take-profit, stop-loss and fees for three lookback periods."""
    return backtest.backtest_breakout(tables.read_trades(spark, data_dir))
