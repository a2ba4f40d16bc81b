"""Convert candles to index documents, normalise schemas across indexes, and audit the results."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StringType, TimestampNTZType

from tapewick.functions.columns import (
    all_of,
    any_of,
    explode_true_conditions,
    floor_div,
    floor_to,
    is_finite,
    is_positive,
)
from tapewick.functions.times import (
    MINUTE,
    SECOND,
    calendar_timestamp,
    document_time,
    is_in_calendar_range,
    parse_document_time,
    zoneless_to_ms,
)
from tapewick.operators.candles import PRICE_COLUMNS, build_candles
from tapewick.operators.gaps import find_gaps_between_runs
from tapewick.schemas import DASHBOARD_NAMES, DOCUMENT_SCHEMA

PRICE_FIELDS = ("open_price", "high_price", "low_price", "close_price")
METRIC_FIELDS = (*PRICE_FIELDS, "volume", "trade_count")

_TIME_FIELDS = {
    "minute_ms": "time_window.start_time",
    "open_ms": "open_time",
    "close_ms": "close_time",
}


def to_documents(
    candles: DataFrame,
    *extra_cols: Column | str,
    text_times: bool,
    width_ms: int = MINUTE,
) -> DataFrame:
    """Convert candles to documents, with whole-second trade times as strings or timestamps.

    The document id is derived from the symbol and minute. An id based on the first trade's time
    would change when an earlier trade arrives late, leaving a stale document behind.
    """
    start_ms = F.col("minute_ms")
    open_ms = floor_to("first_ms", SECOND)
    close_ms = floor_to("last_ms", SECOND)
    convert_time = document_time if text_times else calendar_timestamp
    epoch_times = F.struct(
        start_ms, open_ms.alias("open_ms"), close_ms.alias("close_ms")
    )
    return candles.select(
        F.concat_ws("|", "symbol", document_time(start_ms)).alias("doc_id"),
        "symbol",
        F.struct(
            calendar_timestamp(start_ms).alias("start_time"),
            calendar_timestamp(F.try_add(start_ms, F.lit(width_ms))).alias("end_time"),
        ).alias("time_window"),
        F.col("open").alias("open_price"),
        convert_time(open_ms).alias("open_time"),
        F.col("high").alias("high_price"),
        F.col("low").alias("low_price"),
        F.col("close").alias("close_price"),
        "volume",
        convert_time(close_ms).alias("close_time"),
        "trade_count",
        F.when(~is_in_calendar_range(start_ms), epoch_times).alias("far_times"),
        *extra_cols,
    )


def to_candles(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Flatten documents into candle rows, dropping those without a symbol or minute."""
    prices = [
        F.col(field).alias(field.removesuffix("_price")) for field in PRICE_FIELDS
    ]
    return filter_keyed_documents(documents).select(
        "symbol", "minute_ms", *prices, "volume", "trade_count", *extra_cols
    )


def get_document_time_ms(documents: DataFrame, name: str) -> Column:
    """Return ``minute_ms``, ``open_ms`` or ``close_ms``, using ``far_times`` when out of range."""
    fallback_cols = [f"far_times.{name}"] if "far_times" in documents.columns else []
    return F.coalesce(F.unix_millis(_TIME_FIELDS[name]), *fallback_cols)


def filter_keyed_documents(documents: DataFrame) -> DataFrame:
    """Add ``minute_ms`` and keep only documents with a non-null symbol and minute."""
    with_minute = documents.withColumn(
        "minute_ms", get_document_time_ms(documents, "minute_ms")
    )
    return with_minute.filter(F.isnotnull("symbol") & F.isnotnull("minute_ms"))


def normalise_documents(documents: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Conform documents to ``DOCUMENT_SCHEMA``; missing fields and invalid times become null.

    Dashboard field names are accepted as aliases. ``passthrough_cols`` are retained if present.
    """
    for name, dashboard_name in DASHBOARD_NAMES.items():
        if name not in documents.columns:
            documents = documents.withColumnRenamed(dashboard_name, name)

    def coerce_field(name: str, target_type: DataType) -> Column:
        if name not in documents.columns:
            return F.lit(None).cast(target_type)
        source_type = documents.schema[name].dataType
        if name == "time_window":
            bounds = sorted(
                source_type, key=lambda field: not field.name.startswith("start")
            )
            times = [
                _coerce_timestamp(F.col(name)[field.name], field.dataType)
                for field in bounds
            ]
            return F.struct(
                *(time.alias(bound) for time, bound in zip(times, target_type.names))
            )
        if name in ("open_time", "close_time"):
            return _coerce_timestamp(F.col(name), source_type)
        return F.col(name).cast(target_type)

    schema_cols = [
        coerce_field(field.name, field.dataType).alias(field.name)
        for field in DOCUMENT_SCHEMA
    ]
    return documents.select(
        *schema_cols, *(name for name in passthrough_cols if name in documents.columns)
    )


def union_documents(indexes: Mapping[str, DataFrame]) -> DataFrame:
    """Normalise and union documents from multiple indexes, adding the index name as ``source``."""
    source_dfs = [
        normalise_documents(docs).withColumn("source", F.lit(name))
        for name, docs in indexes.items()
    ]
    return reduce(DataFrame.unionByName, source_dfs)


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Keep the document with the most trades per symbol and minute, breaking ties by highest id.

    ``revisions`` counts the original documents per key and accumulates across repeated compactions.
    """
    rank_cols = ("trade_count", "doc_id")
    value_cols = [
        name
        for name in documents.columns
        if name not in (*rank_cols, "symbol", "revisions")
    ]
    revision_count = (
        F.col("revisions") if "revisions" in documents.columns else F.lit(1)
    )
    return (
        filter_keyed_documents(documents)
        .groupBy("minute_ms", "symbol")
        .agg(
            F.max(F.struct(*rank_cols, *value_cols)).alias("best"),
            F.sum(revision_count).alias("revisions"),
        )
        .select("symbol", "best.*", "revisions")
    )


def find_rule_violations(documents: DataFrame) -> DataFrame:
    """Validate normalised documents, returning one row per document and violated ``rule``."""
    time_cols = [
        "time_window.start_time",
        "open_time",
        "close_time",
        "time_window.end_time",
    ]
    start_time, open_time, close_time, end_time = map(F.col, time_cols)
    body_cols = ("open_price", "close_price")
    range_checks = [
        F.col(name).between(F.col("low_price"), F.col("high_price"))
        for name in body_cols
    ]
    is_ordered = (
        (start_time <= open_time) & (open_time <= close_time) & (close_time < end_time)
    )
    rules = {
        "incomplete": any_of(map(F.isnull, ["symbol", *time_cols, *METRIC_FIELDS])),
        "bad_number": any_of(~is_positive(name) for name in METRIC_FIELDS),
        "price_order": all_of(map(is_finite, PRICE_FIELDS)) & ~all_of(range_checks),
        "time_order": all_of(map(F.isnotnull, time_cols)) & ~is_ordered,
    }
    return documents.withColumn("rule", explode_true_conditions(rules))


def compare_indexes(documents: DataFrame, sources: Sequence[str]) -> DataFrame:
    """Count each source's documents per symbol and minute, and compare the top-ranked ones."""
    rank_key = F.struct(
        "trade_count", "doc_id", F.struct(*METRIC_FIELDS).alias("figures")
    )
    source_filters = {name: F.col("source") == name for name in sources}
    best_metrics = [
        F.max(F.when(condition, rank_key))["figures"]
        for condition in source_filters.values()
    ]
    counts = [
        F.count_if(condition).alias(f"{name}_docs")
        for name, condition in source_filters.items()
    ]
    status = (
        F.when(F.size("best") == 1, "single")
        .when(F.array_min("best").eqNullSafe(F.array_max("best")), "agree")
        .otherwise("differ")
    )
    return (
        filter_keyed_documents(documents)
        .groupBy("minute_ms", "symbol")
        .agg(*counts, F.array_compact(F.array(*best_metrics)).alias("best"))
        .withColumn("status", status)
        .select("symbol", "minute_ms", *(f"{name}_docs" for name in sources), "status")
    )


def audit_against_trades(documents: DataFrame, trades: DataFrame) -> DataFrame:
    """Reconcile an index with candles rebuilt from trades, over their overlapping time range.

    ``status`` is ``agree``, ``differ``, ``not_indexed`` or ``not_in_lake``. Volumes are sums of
    doubles, so they are compared with a relative tolerance.
    """
    minute = F.col("minute_ms")
    index_start, index_end = (
        filter_keyed_documents(documents)
        .agg(F.min(minute), F.max(minute) + MINUTE - 1)
        .first()
    )
    trade_minute = floor_to("time_ms", MINUTE)
    lake_start, lake_end = trades.agg(F.min(trade_minute), F.max(trade_minute)).first()

    def select_metrics(df: DataFrame, name: str) -> DataFrame:
        exact_metrics = F.struct(*PRICE_COLUMNS, "trade_count").alias(name)
        return df.select(
            "symbol", minute, exact_metrics, F.col("volume").alias(f"{name}_volume")
        )

    rebuilt = build_candles(
        trades.filter(F.col("time_ms").between(index_start, index_end))
    )
    indexed = to_candles(deduplicate_documents(documents)).filter(
        minute.between(lake_start, lake_end)
    )
    volume_matches = F.expr(
        "lake_volume <=> index_volume OR abs(try_divide(lake_volume, index_volume) - 1) < 1e-9"
    )
    status = (
        F.when(F.isnull("index"), "not_indexed")
        .when(F.isnull("lake"), "not_in_lake")
        .when((F.col("lake") == F.col("index")) & volume_matches, "agree")
        .otherwise("differ")
    )
    counts = [
        F.col(f"{name}.trade_count").alias(f"{name}_trades")
        for name in ("lake", "index")
    ]
    joined = select_metrics(rebuilt, "lake").join(
        select_metrics(indexed, "index"), ["minute_ms", "symbol"], "full"
    )
    return joined.select("symbol", "minute_ms", *counts, status.alias("status"))


def find_coverage_gaps(documents: DataFrame) -> DataFrame:
    """Find ranges of missing minutes between each symbol's first and last document."""
    minutes = filter_keyed_documents(documents).select(
        "symbol", floor_div("minute_ms", MINUTE).alias("minute")
    )
    before, after = F.col("before"), F.col("after")
    return find_gaps_between_runs(
        minutes.distinct(), "symbol", "minute", "minute"
    ).select(
        "symbol",
        ((before + 1) * MINUTE).alias("gap_start_ms"),
        (after * MINUTE).alias("gap_end_ms"),
        (after - before - 1).alias("missing_minutes"),
    )


def _coerce_timestamp(value: Column, source_type: DataType) -> Column:
    if source_type == StringType():
        return parse_document_time(value)
    if source_type == TimestampNTZType():
        return F.timestamp_millis(zoneless_to_ms(value))
    return calendar_timestamp(value) if source_type == LongType() else value
