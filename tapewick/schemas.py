"""Schema definitions. All fields are nullable because source feeds may omit any of them."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def struct(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a schema from ``base_fields`` followed by the fields given as keyword arguments."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


# The seven fields of an exchange trade record, in the column order of the CSV dumps.
TRADE_FIELDS_SCHEMA = struct(
    id=LongType(),
    price=DoubleType(),
    quantity=DoubleType(),
    base_quantity=DoubleType(),
    time_ms=LongType(),
    is_buyer_maker=BooleanType(),
    is_best_match=BooleanType(),
)

# Stored trades also include the symbol and the delivery (numbered file batch) they arrived in.
TRADE_SCHEMA = struct(*TRADE_FIELDS_SCHEMA, symbol=StringType(), delivery=IntegerType())

CSV_LINE_SCHEMA = struct(
    file_name=StringType(),
    line_no=LongType(),
    symbol=StringType(),
    raw_line=StringType(),
)

MESSAGE_SCHEMA = struct(
    partition_no=IntegerType(),
    msg_offset=LongType(),
    sent_at=TimestampType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
)

INSTRUMENT_SCHEMA = struct(
    symbol=StringType(),
    base_asset=StringType(),
    quote_asset=StringType(),
    tick_size=DoubleType(),
)

# Candle index document. Some indexes omit idx or store open_time and close_time as strings.
# Candles outside the years 1 to 9999 have null timestamps and store their times in far_times.
DOCUMENT_SCHEMA = struct(
    doc_id=StringType(),
    symbol=StringType(),
    time_window=struct(start_time=TimestampType(), end_time=TimestampType()),
    open_price=DoubleType(),
    open_time=TimestampType(),
    high_price=DoubleType(),
    low_price=DoubleType(),
    close_price=DoubleType(),
    volume=DoubleType(),
    close_time=TimestampType(),
    trade_count=LongType(),
    idx=LongType(),
    far_times=struct(minute_ms=LongType(), open_ms=LongType(), close_ms=LongType()),
)

# Maps document fields to the names that dashboards expect in a search index.
DASHBOARD_NAMES = {
    "time_window": "window",
    "open_price": "open",
    "high_price": "high",
    "low_price": "low",
    "close_price": "close",
    "trade_count": "trades",
}
