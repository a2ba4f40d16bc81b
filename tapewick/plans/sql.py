"""DuckDB fragments shared by the statements beside the queries."""

from tapewick.functions.times import DAY, HOUR, MINUTE, SECOND


def floor(value: str, step: int) -> str:
    return f"({value} - (({value} % {step}) + {step}) % {step})"


def format_utc(time_ms: str, suffix: str) -> str:
    return (
        f"strftime(epoch_ms({floor(time_ms, SECOND)}), '%Y-%m-%dT%H:%M:%S.000{suffix}')"
    )


SECOND_MS = floor("time_ms", SECOND)
MINUTE_MS = floor("time_ms", MINUTE)
HOUR_MS = floor("time_ms", HOUR)
DAY_MS = floor("time_ms", DAY)
TRADE_DATE = "strftime(epoch_ms(time_ms), '%Y-%m-%d')"

TRADE_FIELDS = (
    "id, price, quantity, base_quantity, time_ms, is_buyer_maker, is_best_match"
)
TRADE_ORDER = "time_ms, id NULLS LAST, price NULLS LAST, quantity NULLS LAST"
TIMED_TRADES = "(FROM trades WHERE time_ms IS NOT NULL)"
IS_PRICED = "isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity > 0"
PRICED_TRADES = f"(FROM {TIMED_TRADES} WHERE {IS_PRICED})"
TRADES_WITH_MAX_EVENT_TIME = f"""(
    FROM {TIMED_TRADES} JOIN (
        SELECT delivery, max(max(time_ms)) OVER (
            ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest_ms
        FROM trades GROUP BY delivery
    ) USING (delivery)
)"""

OHLCV = f"""
    first(price ORDER BY {TRADE_ORDER}) AS open, max(price) AS high, min(price) AS low,
    last(price ORDER BY {TRADE_ORDER}) AS close, sum(quantity) AS volume"""
CANDLE = f"{OHLCV}, count(id) AS trade_count"
PRICED_CANDLE = f"{OHLCV}, count(*) AS trade_count"
PRICED_MINUTE_CANDLES = f"""(
    SELECT symbol, {MINUTE_MS} AS minute_ms, {PRICED_CANDLE} FROM {PRICED_TRADES} GROUP BY 1, 2
)"""
COLOR = "CASE WHEN open < close THEN '#06982d' ELSE '#ae1325' END AS color"


def _parse_csv_field(number: int, pattern: str, sql_type: str) -> str:
    text = f"fields[{number}]"
    return f"if(regexp_full_match({text}, '{pattern}'), try_cast({text} AS {sql_type}), NULL)"


_INTEGER_PATTERN = r"[+-]?\d+"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_BOOLEAN_PATTERN = "(?i)true|false"

PARSED_LINES = f"""(
    SELECT *, {_parse_csv_field(1, _INTEGER_PATTERN, "BIGINT")} AS id, {_parse_csv_field(2, _NUMBER_PATTERN, "DOUBLE")} AS price,
        {_parse_csv_field(3, _NUMBER_PATTERN, "DOUBLE")} AS quantity, {_parse_csv_field(4, _NUMBER_PATTERN, "DOUBLE")} AS base_quantity,
        {_parse_csv_field(5, _INTEGER_PATTERN, "BIGINT")} AS time_ms, {_parse_csv_field(6, _BOOLEAN_PATTERN, "BOOLEAN")} AS is_buyer_maker,
        {_parse_csv_field(7, _BOOLEAN_PATTERN, "BOOLEAN")} AS is_best_match
    FROM (SELECT *, [trim(f, ' "') FOR f IN string_split(raw_line, ',')] AS fields FROM csv_lines)
)"""
VALID_LINES = f"""(
    FROM {PARSED_LINES}
    WHERE len(fields) = 7 AND {TRADE_FIELDS.replace(",", " IS NOT NULL AND")} IS NOT NULL
)"""


def decode_latin1(blob: str) -> str:
    characters = (
        f"[chr(('0x' || code)::INT) FOR code IN regexp_extract_all(hex({blob}), '..')]"
    )
    return f"array_to_string({characters}, '')"


def _parse_json_field(name: str, json_types: str, sql_type: str) -> str:
    choices = [
        f"CASE WHEN json_type(body, '/{spelling}') IN ({json_types})"
        f" THEN try_cast(body ->> '/{spelling}' AS {sql_type}) END"
        for spelling in (name, name.replace("_", " "))
    ]
    return f"coalesce({', '.join(choices)})"


_JSON_INTEGER_TYPES = "'BIGINT', 'UBIGINT'"
_JSON_NUMBER_TYPES = f"{_JSON_INTEGER_TYPES}, 'DOUBLE'"
_JSON_BOOLEAN_TYPES = "'BOOLEAN'"
_ISO_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)"

VALIDATED_MESSAGES = f"""(
    SELECT *, {_parse_json_field("ID", _JSON_INTEGER_TYPES, "BIGINT")} AS id,
        {_parse_json_field("PRICE", _JSON_NUMBER_TYPES, "DOUBLE")} AS price,
        {_parse_json_field("QUANTITY", _JSON_NUMBER_TYPES, "DOUBLE")} AS quantity,
        {_parse_json_field("BASE_QUANTITY", _JSON_NUMBER_TYPES, "DOUBLE")} AS base_quantity,
        {_parse_json_field("IS_BUYER_MAKER", _JSON_BOOLEAN_TYPES, "BOOLEAN")} AS is_buyer_maker,
        {_parse_json_field("IS_BEST_MATCH", _JSON_BOOLEAN_TYPES, "BOOLEAN")} AS is_best_match,
        CASE WHEN regexp_full_match(body ->> 'TIME', '{_ISO_TIME_PATTERN}')
            THEN epoch_ms(try_cast(body ->> 'TIME' AS TIMESTAMPTZ))
            ELSE {_parse_json_field("TIME", _JSON_INTEGER_TYPES, "BIGINT")} END AS time_ms,
        CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
            WHEN json_type(body) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
            WHEN time_ms IS NULL THEN 'no_time'
            WHEN id IS NULL OR price IS NULL OR quantity IS NULL THEN 'bad_field'
            WHEN msg_key IS NULL THEN 'no_key' END AS reason
    FROM (
        SELECT *, {decode_latin1("msg_key")} AS symbol, try_cast({decode_latin1("msg_value")} AS JSON) AS body
        FROM topic_messages
    )
)"""
FEED_TRADES = f"(FROM {VALIDATED_MESSAGES} WHERE reason IS NULL)"


def _select_documents(source: str, first_id: str) -> str:
    def instant(name: str) -> str:
        parsed = (
            name
            if source == "log"
            else f"try_strptime({name}, '%Y-%m-%dT%H:%M:%S.%g%z')"
        )
        return f"epoch_ms({parsed})"

    return f"""
    SELECT '{source}' AS source, doc_id, symbol, epoch_ms(time_window.start_time) AS start_ms,
        epoch_ms(time_window.end_time) AS end_ms, {instant("open_time")} AS open_ms,
        {instant("close_time")} AS close_ms, open_price, high_price, low_price, close_price,
        volume, trade_count, {first_id} AS idx
    FROM candle_{source}_docs"""


DOCUMENTS = f"""(
    {_select_documents("log", "NULL::BIGINT")} UNION ALL {_select_documents("batch", "idx")}
    UNION ALL {_select_documents("keyed", "NULL")}
)"""
DEDUPLICATED_DOCUMENTS = f"""(
    SELECT *, start_ms AS minute_ms, count(*) OVER one_candle AS revisions
    FROM {DOCUMENTS} WHERE symbol IS NOT NULL AND start_ms IS NOT NULL
    WINDOW one_candle AS (PARTITION BY source, symbol, start_ms)
    QUALIFY row_number() OVER (one_candle ORDER BY trade_count DESC NULLS LAST, doc_id DESC) = 1
)"""
