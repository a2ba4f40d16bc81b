"""Broadcast and skew-aware joins between large DataFrames and smaller lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewick.functions.columns import floor_div
from tapewick.functions.times import HOUR
from tapewick.session import checkpointed, is_broadcastable


def broadcast_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a small ``lookup_df``. Join keys must have the same types on both sides.

    Spark probes a broadcast table several times faster with a single long key than with strings,
    so the join uses a hash of the keys. The original keys are still compared to rule out
    collisions, using range predicates so that Spark does not treat them as equi-join keys.
    """
    key_aliases = {key: f"_their_{key}" for key in keys}
    hash_condition = F.xxhash64(*key_aliases) == F.xxhash64(*key_aliases.values())
    key_conditions = [
        F.col(key).between(F.col(alias), F.col(alias))
        for key, alias in key_aliases.items()
    ]
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases),
        [hash_condition, *key_conditions],
        how,
    )
    return joined.drop(*key_aliases.values())


def join_aggregates(
    df: DataFrame, agg_df: DataFrame, on: str | list[str], how: str = "inner"
) -> DataFrame:
    """Join ``agg_df``, aggregated by the join key, while allowing AQE to split skewed partitions.

    Spark would otherwise run the final aggregation in the join stage, which prevents skew join
    optimisation. Rebalancing the small ``agg_df`` adds a shuffle that separates the two stages.
    """
    return df.join(agg_df.hint("rebalance"), on, how)


def adaptive_lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    time: str = "time_ms",
) -> DataFrame:
    """Join a possibly skewed ``df`` to a ``lookup_df`` of unknown size.

    The lookup table is counted and broadcast if it is small enough. Otherwise the join is salted
    by hour: lookup rows are replicated for every hour in which their key occurs, spreading a hot
    key across many tasks. As in ``broadcast_lookup_join``, key types must match.
    """
    lookup_df = checkpointed(lookup_df)
    if is_broadcastable(lookup_df):
        return broadcast_lookup_join(df, F.broadcast(lookup_df), keys, how)
    salted_df = df.withColumn("_hour", floor_div(time, HOUR))
    salted_lookup_df = checkpointed(
        salted_df.select(*keys, "_hour").distinct().join(lookup_df, list(keys))
    )
    return broadcast_lookup_join(
        salted_df, salted_lookup_df, [*keys, "_hour"], how
    ).drop("_hour")
