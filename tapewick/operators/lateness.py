"""Late-arrival metrics for choosing a watermark delay and monitoring the trade feed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewick.functions.columns import floor_to
from tapewick.functions.times import HOUR, MINUTE, is_in_calendar_range
from tapewick.operators.messages import validate_messages
from tapewick.operators.trades import filter_timed_trades
from tapewick.session import broadcast_if_small

CANDIDATE_DELAYS_MINUTES = (0, 1, 10, 60, 1440, 4320)


def compute_watermark_loss(
    trades: DataFrame, delays_minutes: Sequence[int] = CANDIDATE_DELAYS_MINUTES
) -> DataFrame:
    """Count the late trades a candle stream would drop, per symbol and watermark delay.

    Each delivery is treated as a micro-batch. A candle is ``damaged`` if only some of its trades
    would be dropped, and ``lost`` if all of them would be.
    """
    timed_trades = filter_timed_trades(trades)
    minute = floor_to("time_ms", MINUTE)
    # This unpartitioned window holds only one row per delivery.
    prior_deliveries = Window.orderBy("delivery").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_event_times = timed_trades.groupBy("delivery").agg(
        F.max(F.max("time_ms")).over(prior_deliveries).alias("latest_ms")
    )

    def count_dropped(delay: int) -> Column:
        is_late = F.try_add(minute, F.lit((1 + delay) * MINUTE)) <= F.col("latest_ms")
        return F.struct(
            F.lit(delay).alias("delay_minutes"), F.count_if(is_late).alias("dropped")
        )

    return (
        timed_trades.join(broadcast_if_small(max_event_times), "delivery")
        .groupBy(minute, "symbol")
        .agg(
            F.count("*").alias("n"),
            F.array(*map(count_dropped, delays_minutes)).alias("outcomes"),
        )
        .select("symbol", "n", F.inline("outcomes"))
        .groupBy("symbol", "delay_minutes")
        .agg(
            F.expr("sum(n) AS trade_count"),
            F.expr("sum(dropped) AS dropped_trades"),
            F.expr("count(*) AS candles"),
            F.expr("count_if(dropped > 0 AND dropped < n) AS damaged_candles"),
            F.expr("count_if(dropped = n) AS lost_candles"),
        )
    )


def compute_delivery_lag(messages: DataFrame) -> DataFrame:
    """Summarize the lag from trade time to send time, per topic partition and send hour.

    Messages whose trade time is outside the calendar range have a null lag and are counted as
    ``mistimed``.
    """
    sent_ms = F.unix_millis("sent_at")
    lag_ms = sent_ms - F.when(is_in_calendar_range("time_ms"), F.col("time_ms"))
    return (
        validate_messages(messages)
        .filter(F.isnull("reason"))
        .groupBy("partition_no", floor_to(sent_ms, HOUR).alias("hour_ms"))
        .agg(
            F.count("*").alias("messages"),
            F.avg(lag_ms).alias("mean_lag_ms"),
            F.max(lag_ms).alias("max_lag_ms"),
            F.count_if(lag_ms > MINUTE).alias("over_a_minute"),
            F.count_if(lag_ms > HOUR).alias("over_an_hour"),
            F.count_if(lag_ms.isNull()).alias("mistimed"),
        )
    )
