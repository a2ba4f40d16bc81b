"""Queries that read, audit and repair the stored candle indexes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewick.jobs import indexing
from tapewick.operators import documents
from tapewick.operators.documents import METRIC_FIELDS
from tapewick.plans import sql
from tapewick.session import create_work_dir
from tapewick.sources import tables
from tapewick.sources.indexes import FolderIndex

_METRIC_COLUMNS_SQL = ", ".join(METRIC_FIELDS)

ALL_DOCUMENTS_SQL = f"SELECT * FROM {sql.DOCUMENTS}"


def index_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three indexes, whose schemas differ, into one DataFrame."""
    return indexing.read_indexes(tables.open_indexes(spark, data_dir)).select(
        "source",
        "doc_id",
        "symbol",
        F.unix_millis("time_window.start_time").alias("start_ms"),
        F.unix_millis("time_window.end_time").alias("end_ms"),
        F.unix_millis("open_time").alias("open_ms"),
        F.unix_millis("close_time").alias("close_ms"),
        *METRIC_FIELDS,
        "idx",
    )


COMPACTED_LOG_SQL = f"""
SELECT symbol, minute_ms, doc_id, {_METRIC_COLUMNS_SQL}, revisions
FROM {sql.DEDUPLICATED_DOCUMENTS} WHERE source = 'log'
"""


def index_compact_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the revision log into an index of each candle's most complete revision."""
    compacted_index = FolderIndex(spark, create_work_dir(spark, "index"))
    indexing.compact_log(tables.open_indexes(spark, data_dir)["log"], compacted_index)
    docs = documents.filter_keyed_documents(compacted_index.read())
    return docs.select("symbol", "minute_ms", "doc_id", *METRIC_FIELDS, "revisions")


BACKFILLED_INDEX_SQL = f"""
SELECT * EXCLUDE (fresh),
    CASE WHEN NOT fresh THEN 'kept' WHEN count(*) OVER candle = 2 THEN 'replaced'
        ELSE 'inserted' END AS action
FROM (
    SELECT symbol, {sql.MINUTE_MS} AS minute_ms, {sql.CANDLE}, true AS fresh
    FROM {sql.TIMED_TRADES} GROUP BY 1, 2
    UNION ALL
    SELECT symbol, minute_ms, {_METRIC_COLUMNS_SQL}, false FROM {sql.DEDUPLICATED_DOCUMENTS} WHERE source = 'keyed'
)
WINDOW candle AS (PARTITION BY symbol, minute_ms)
QUALIFY fresh = max(fresh) OVER candle
"""


def index_upsert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the lake's candles into a copy of the keyed index, deleting stale documents."""
    index = FolderIndex(spark, create_work_dir(spark, "index"))
    indexing.copy_index(tables.open_indexes(spark, data_dir)["keyed"], index)
    indexing.backfill_index(tables.read_trades(spark, data_dir), index)
    return documents.to_candles(
        index.read(), F.coalesce("action", F.lit("kept")).alias("action")
    )


RULE_VIOLATIONS_SQL = f"""
WITH documents AS (
    SELECT *, [open_price, high_price, low_price, close_price] AS prices,
        [{_METRIC_COLUMNS_SQL}] AS figures, list_count([start_ms, open_ms, close_ms, end_ms]) AS times
    FROM {sql.DOCUMENTS}
)
SELECT source, doc_id, 'incomplete' AS rule FROM documents
WHERE symbol IS NULL OR times < 4 OR list_count(figures) < 6
UNION ALL
SELECT source, doc_id, 'bad_number' FROM documents
WHERE list_bool_or([NOT isfinite(x) OR x <= 0 FOR x IN figures])
UNION ALL
SELECT source, doc_id, 'price_order' FROM documents
WHERE len([x FOR x IN prices IF isfinite(x)]) = 4 AND (
    least(open_price, close_price) < low_price OR greatest(open_price, close_price) > high_price)
UNION ALL
SELECT source, doc_id, 'time_order' FROM documents
WHERE times = 4 AND (open_ms < start_ms OR close_ms < open_ms OR end_ms <= close_ms)
"""


def index_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine stored candles that are incomplete or internally inconsistent."""
    indexes = tables.open_indexes(spark, data_dir)
    violations = indexing.quarantine_documents(
        indexes, create_work_dir(spark, "quarantine")
    )
    return violations.select("source", "doc_id", "rule")


INDEX_AGREEMENT_SQL = f"""
SELECT symbol, minute_ms, coalesce(max(revisions) FILTER (source = 'log'), 0) AS log_docs,
    coalesce(max(revisions) FILTER (source = 'batch'), 0) AS batch_docs,
    coalesce(max(revisions) FILTER (source = 'keyed'), 0) AS keyed_docs,
    CASE WHEN count(*) = 1 THEN 'single' WHEN count(DISTINCT ({_METRIC_COLUMNS_SQL})) = 1 THEN 'agree'
        ELSE 'differ' END AS status
FROM {sql.DEDUPLICATED_DOCUMENTS} GROUP BY 1, 2
"""


def index_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the three indexes by minute, flagging missing or mismatched candles."""
    docs = indexing.read_indexes(tables.open_indexes(spark, data_dir))
    return documents.compare_indexes(docs, tables.INDEX_NAMES)


_LAKE_AUDIT_TEMPLATE = f"""
WITH lake AS (
    SELECT symbol, {sql.MINUTE_MS} AS minute_ms, {sql.CANDLE} FROM {sql.TIMED_TRADES} GROUP BY 1, 2
), keyed AS (
    SELECT *, epoch_ms(time_window.start_time) AS minute_ms FROM {{documents}}
    WHERE symbol IS NOT NULL AND minute_ms IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, minute_ms ORDER BY trade_count DESC NULLS LAST, doc_id DESC) = 1
)
SELECT symbol, minute_ms, l.trade_count AS lake_trades, k.trade_count AS index_trades,
    CASE WHEN k.symbol IS NULL THEN 'not_indexed' WHEN l.symbol IS NULL THEN 'not_in_lake'
        WHEN (open, high, low, close, round(l.volume, 7), l.trade_count) IS NOT DISTINCT FROM
            (open_price, high_price, low_price, close_price, round(k.volume, 7), k.trade_count)
        THEN 'agree' ELSE 'differ' END AS status
FROM lake l FULL JOIN keyed k USING (symbol, minute_ms)
WHERE minute_ms BETWEEN (SELECT min(minute_ms) FROM lake) AND (SELECT max(minute_ms) FROM lake)
    AND minute_ms BETWEEN (SELECT min(minute_ms) FROM keyed) AND (SELECT max(minute_ms) FROM keyed)
"""
INDEX_LAKE_AUDIT_SQL = _LAKE_AUDIT_TEMPLATE.format(documents="candle_keyed_docs")
LIVE_INDEX_AUDIT_SQL = _LAKE_AUDIT_TEMPLATE.format(documents="candle_live_docs")


def index_lake_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the keyed index against the lake over their shared time range, to plan a backfill."""
    docs = tables.open_indexes(spark, data_dir)["keyed"].read()
    return documents.audit_against_trades(docs, tables.read_trades(spark, data_dir))


def live_index_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag per-minute mismatches between the lake and the live index built from the same feed."""
    docs = tables.index(spark, data_dir, "live").read()
    return documents.audit_against_trades(docs, tables.read_trades(spark, data_dir))


COVERAGE_GAPS_SQL = f"""
SELECT symbol, lag(minute_ms) OVER (PARTITION BY symbol ORDER BY minute_ms) + 60000 AS gap_start_ms,
    minute_ms AS gap_end_ms, (gap_end_ms - gap_start_ms) // 60000 AS missing_minutes
FROM (
    SELECT DISTINCT symbol, {sql.floor("start_ms", 60_000)} AS minute_ms
    FROM {sql.DOCUMENTS} WHERE symbol IS NOT NULL AND start_ms IS NOT NULL
)
QUALIFY missing_minutes > 0
"""


def index_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the time ranges that no index covers, to plan backfills."""
    return documents.find_coverage_gaps(
        indexing.read_indexes(tables.open_indexes(spark, data_dir))
    )
