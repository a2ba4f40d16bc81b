"""Gap detection in per-key integer sequences, such as trade ids or minutes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each level buckets values by right-shifting this many bits, which limits every window
# partition to 2 ** 19 rows.
_LEVEL_BITS = (12, 30, 47)


def find_gaps_between_runs(
    runs: DataFrame, key: str, start_col: str, end_col: str
) -> DataFrame:
    """Return the values ``before`` and ``after`` each gap between a key's non-overlapping runs.

    Gaps are first detected within small buckets. Only the first and last run of each bucket are
    compared at the next, coarser level. Missing values are never enumerated, so the cost is
    independent of gap size.
    """
    run_start = F.col("after")
    is_boundary = F.col("outer")
    follows_gap = F.col("before") + 1 < run_start
    level_buckets = [*(F.shiftright(run_start, bits) for bits in _LEVEL_BITS), F.lit(0)]

    candidates = runs.select(
        key,
        F.lit(None).alias("before"),
        F.col(start_col).alias("after"),
        F.col(end_col).alias("end"),
        F.lit(True).alias("outer"),
    )
    for level_bucket in level_buckets:
        bucket = F.when(is_boundary, level_bucket).otherwise(level_buckets[0])
        window = Window.partitionBy(bucket, key, is_boundary).orderBy(run_start)
        prev_end = F.lag("end").over(window)
        next_start = F.lead(run_start).over(window)
        candidates = candidates.withColumns(
            {
                "before": F.coalesce("before", prev_end),
                "outer": is_boundary & (prev_end.isNull() | next_start.isNull()),
            }
        ).filter(is_boundary | follows_gap)
    return candidates.filter(follows_gap).select(key, "before", "after")
