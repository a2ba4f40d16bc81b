"""Encode and decode trades as topic messages with a symbol key and a Latin-1 JSON value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tapewick.functions.columns import evaluate_once
from tapewick.functions.text import (
    escape_for_latin1,
    from_latin1,
    from_utf8,
    is_json_object,
    parse_field,
    parse_json,
    to_latin1,
    unescape_from_latin1,
)
from tapewick.functions.times import (
    format_message_time,
    message_time_to_ms,
    parse_message_time,
)
from tapewick.schemas import MESSAGE_SCHEMA, TRADE_FIELDS_SCHEMA

# Maps each trade column to its payload field. Other publishers use underscores instead of spaces.
WIRE_NAMES = {
    "id": "ID",
    "price": "PRICE",
    "quantity": "QUANTITY",
    "base_quantity": "BASE QUANTITY",
    "time_ms": "TIME",
    "is_buyer_maker": "IS BUYER MAKER",
    "is_best_match": "IS BEST MATCH",
}
_UNDERSCORED_NAMES = {
    name: wire_name.replace(" ", "_") for name, wire_name in WIRE_NAMES.items()
}

POSITION_COLUMNS = ("partition_no", "msg_offset")

_NON_TIME_FIELDS = tuple(name for name in WIRE_NAMES if name != "time_ms")


def encode_trades(
    trades: DataFrame, key: Column | str = "symbol", exact_times: bool = False
) -> DataFrame:
    """Encode each trade as a message, omitting null fields and truncating the time to seconds.

    Keying by symbol spreads the load and keeps each symbol in one topic partition. Pass
    ``key=lit(...)`` for consumers that expect a constant key. ``exact_times`` selects the feed's
    alternative format: underscored field names, and TIME in epoch milliseconds.
    """
    values = {name: F.col(name) for name in WIRE_NAMES}
    if not exact_times:
        values["time_ms"] = format_message_time("time_ms")
    field_names = _UNDERSCORED_NAMES if exact_times else WIRE_NAMES
    record = F.struct(
        *(value.alias(field_names[name]) for name, value in values.items())
    )
    # Numbers, booleans and timestamps are all ASCII, so the payload is already valid Latin-1.
    payload = F.to_json(record, {"ignoreNullFields": "true"}).cast("binary")
    return trades.select(to_latin1(key).alias("msg_key"), payload.alias("msg_value"))


def encode_trades_with_escaped_keys(trades: DataFrame) -> DataFrame:
    """Encode trades, escaping non-Latin-1 key characters instead of replacing them with ``?``."""
    return encode_trades(trades, escape_for_latin1("symbol"))


def encode_text(df: DataFrame, text_col: str = "value") -> DataFrame:
    """Encode each row as a UTF-8 message with a null key, readable by ``decode_text``."""
    null_key = F.lit(None).cast("binary")
    return df.select(
        null_key.alias("msg_key"), F.col(text_col).cast("binary").alias("msg_value")
    )


def unpack_published(
    messages: DataFrame, fields: Sequence[str] = _NON_TIME_FIELDS
) -> DataFrame:
    """Parse ``encode_trades`` output into key and payload strings, ``fields`` and ``time_text``."""
    parsed = F.from_json("payload", _payload_schema(fields, WIRE_NAMES))
    values = {name: F.col(f"_parsed.{WIRE_NAMES[name]}") for name in fields}
    decoded_cols = {
        "msg_key": from_latin1("msg_key"),
        "payload": from_latin1("msg_value"),
    }
    return (
        messages.withColumns(decoded_cols)
        .withColumn("_parsed", evaluate_once(parsed))
        .withColumns(values | {"time_text": F.col("_parsed.TIME")})
        .drop("_parsed", "msg_value")
    )


def decode_published_trades(
    messages: DataFrame, fields: Sequence[str] = _NON_TIME_FIELDS
) -> DataFrame:
    """Decode ``encode_trades`` output into one trade per message, preserving nulls and NaN.

    Symbol and time are always decoded. List only the other ``fields`` you need to reduce parsing.
    """
    decoded_cols = {
        "msg_key": unescape_from_latin1("msg_key"),
        "time_ms": message_time_to_ms(F.col("time_text")),
    }
    trades = unpack_published(messages, fields).withColumns(decoded_cols)
    return trades.withColumnRenamed("msg_key", "symbol").drop("payload", "time_text")


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode untrusted messages, adding the trade columns and the first rejection ``reason``, if any.

    Field names may use spaces or underscores, and TIME may be epoch milliseconds or an ISO string.
    Names are case-sensitive and quoted numbers are not coerced. Malformed input never raises.
    """
    schema = _payload_schema(_NON_TIME_FIELDS, _UNDERSCORED_NAMES, WIRE_NAMES)
    text, parsed = F.col("_text"), F.col("_parsed")

    def coalesce_aliases(name: str) -> Column:
        return F.coalesce(
            f"_parsed.{_UNDERSCORED_NAMES[name]}", f"_parsed.{WIRE_NAMES[name]}"
        )

    trade = F.struct(
        is_json_object(text, parsed).alias("_is_object"),
        _parse_time_ms(text, parsed["TIME"]).alias("time_ms"),
        *(coalesce_aliases(name).alias(name) for name in _NON_TIME_FIELDS),
    )
    reason = (
        F.when(F.coalesce(F.length("msg_value"), F.lit(0)) == 0, "no_value")
        .when(~F.col("_is_object"), "not_json")
        .when(F.isnull("time_ms"), "no_time")
        .when(F.isnull("id") | F.isnull("price") | F.isnull("quantity"), "bad_field")
        .when(F.isnull("msg_key"), "no_key")
    )
    return (
        messages.withColumn("_text", from_latin1("msg_value"))
        .withColumn("_parsed", evaluate_once(parse_json(text, schema)))
        .withColumn("_trade", evaluate_once(trade))
        .select(*messages.columns, "_trade.*")
        .withColumns({"symbol": from_latin1("msg_key"), "reason": reason})
        .drop("_is_object")
    )


def decode_trades(messages: DataFrame) -> DataFrame:
    """Decode valid messages into trades, keeping each message's partition and offset."""
    valid_messages = validate_messages(messages).filter("reason IS NULL")
    return valid_messages.select(
        *POSITION_COLUMNS, "symbol", *TRADE_FIELDS_SCHEMA.names
    )


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return the messages that fail validation, unchanged, with their rejection reason."""
    return (
        validate_messages(messages)
        .filter("reason IS NOT NULL")
        .select(*MESSAGE_SCHEMA.names, "reason")
    )


def decode_text(messages: DataFrame) -> DataFrame:
    """Decode message values as UTF-8, with a ``status`` that flags null or undecodable values."""
    text = from_utf8("msg_value")
    status = F.when(F.isnull("msg_value"), "no_value").when(
        text.isNull(), "undecodable"
    )
    return messages.select(
        *POSITION_COLUMNS,
        status.otherwise("ok").alias("status"),
        text.alias("message"),
        F.length("msg_value").cast("long").alias("value_bytes"),
    )


def compute_partition_health(messages: DataFrame) -> DataFrame:
    """Report each topic partition's load, offset gaps, resent messages and most frequent key."""
    offset_aggs = [
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
    ]
    count, key = F.col("messages"), F.col("msg_key")

    payload_stats = messages.groupBy("partition_no", "msg_key", "msg_value").agg(
        F.count("*").alias("messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    key_stats = payload_stats.groupBy("partition_no", "msg_key").agg(
        F.sum(count).alias("messages"),
        F.sum(count * F.coalesce(F.length("msg_value"), F.lit(0))).alias("value_bytes"),
        F.sum(F.when(F.isnotnull("msg_value"), count - 1).otherwise(0)).alias("resent"),
        *offset_aggs,
    )
    partition_stats = key_stats.groupBy("partition_no").agg(
        *(F.sum(name).alias(name) for name in ("messages", "value_bytes", "resent")),
        F.min(
            F.when(key.isNotNull(), F.struct((-count).alias("rank"), key, count))
        ).alias("top"),
        *offset_aggs,
    )
    # This global window holds only one row per topic partition, regardless of message volume.
    total = F.sum(count).over(Window.partitionBy())
    return partition_stats.select(
        "partition_no",
        "messages",
        (count / total).alias("share"),
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - count).alias(
            "missing_offsets"
        ),
        "value_bytes",
        "resent",
        from_latin1("top.msg_key").alias("top_key"),
        F.coalesce("top.messages", F.lit(0)).alias("top_key_messages"),
    )


def _payload_schema(fields: Sequence[str], *name_mappings: Mapping[str, str]) -> str:
    """Build a DDL schema with ``fields`` under each name mapping, plus TIME as a string."""
    field_types = {
        mapping[field]: TRADE_FIELDS_SCHEMA[field].dataType
        for field in fields
        for mapping in name_mappings
    }
    ddl_fields = [
        f"`{name}` {data_type.simpleString()}"
        for name, data_type in field_types.items()
    ]
    return ", ".join([*ddl_fields, "TIME string"])


def _parse_time_ms(payload: Column, time_text: Column) -> Column:
    """Convert TIME, which was read as a string regardless of JSON type, to epoch milliseconds."""
    # Only unquoted numbers are valid epoch times. If the value may be quoted, reparse it as a long.
    maybe_quoted = payload.contains(F.concat(time_text, F.lit('"'))) | payload.contains(
        "\\"
    )
    epoch_ms = F.when(maybe_quoted, parse_json(payload, "TIME long")["TIME"]).otherwise(
        parse_field(time_text, LongType())
    )
    return F.coalesce(F.unix_millis(parse_message_time(time_text)), epoch_ms)
