"""Strict CSV field and JSON parsing, and charset conversion for messages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DoubleType, LongType

from tapewick.functions.columns import to_column

MESSAGE_CHARSET = "iso-8859-1"
_ESCAPE_PREFIX = "UTF-8''"

# Number formats allowed in dumps. Spark's casts also accept "NaN", "1d", "0x1p3", etc.
_NUMBER_PATTERNS = {
    LongType(): r"\A[+-]?\d++\z",
    DoubleType(): r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z",
}

_CORRUPT_RECORD_COLUMN = "_fault"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def unquote_field(field: Column | str) -> Column:
    """Strip surrounding spaces and double quotes from a CSV field."""
    return F.btrim(field, F.lit(' "'))


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse an unquoted CSV field as a long, double or boolean; return null if invalid."""
    if data_type == BooleanType():
        pattern = r"(?i)\A(?:true|false)\z"
    else:
        pattern = _NUMBER_PATTERNS[data_type]
    return F.when(text.rlike(pattern), text.try_cast(data_type))


def to_latin1(text: Column | str) -> Column:
    """Encode text as Latin-1 bytes, replacing unsupported characters with ``?``."""
    is_ascii = F.length(text) == F.octet_length(text)
    encoded = F.encode(F.regexp_replace(text, r"[^\x00-\xFF]", "?"), MESSAGE_CHARSET)
    return F.when(is_ascii, to_column(text).cast("binary")).otherwise(encoded)


def from_latin1(value: Column | str) -> Column:
    return F.decode(value, MESSAGE_CHARSET)


def escape_for_latin1(text: Column | str) -> Column:
    """Percent-encode text per RFC 8187 where needed for a lossless Latin-1 round trip."""
    text = to_column(text)
    is_latin1 = (F.length(text) == F.octet_length(text)) | ~text.rlike(r"[^\x00-\xFF]")
    encoded = F.concat(
        F.lit(_ESCAPE_PREFIX), F.replace(F.url_encode(text), F.lit("+"), F.lit("%20"))
    )
    return F.when(is_latin1 & ~text.startswith(_ESCAPE_PREFIX), text).otherwise(encoded)


def unescape_from_latin1(text: Column | str) -> Column:
    """Decode text produced by ``escape_for_latin1``."""
    text = to_column(text)
    decoded = F.try_url_decode(F.substr(text, F.lit(len(_ESCAPE_PREFIX) + 1)))
    return F.coalesce(F.when(text.startswith(_ESCAPE_PREFIX), decoded), text)


def from_utf8(value: Column | str) -> Column:
    """Decode UTF-8 bytes; return null if they are not valid UTF-8."""
    return F.try_validate_utf8(to_column(value).cast("string"))


def parse_json(text: Column, schema_ddl: str) -> Column:
    """Parse a JSON object into a struct using ``schema_ddl``; fields of the wrong type are null."""
    return F.from_json(
        text, f"{schema_ddl}, {_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )


def is_json_object(text: Column, parsed: Column) -> Column:
    """Return whether ``text`` is exactly one JSON object, given its ``parse_json`` result."""

    def wrapped_array_length(suffix: str) -> Column:
        return F.json_array_length(F.concat(F.lit("["), text, F.lit(suffix)))

    # Type mismatches also mark a record corrupt. Reparse with no data fields to isolate bad syntax.
    syntax_error = F.from_json(
        text, f"{_CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )[_CORRUPT_RECORD_COLUMN]
    is_well_formed = parsed[_CORRUPT_RECORD_COLUMN].isNull() | syntax_error.isNull()

    # Spark's parser ignores trailing content. There is none if the only closing brace comes last.
    # Otherwise, wrap the text in an array: it must be the only element and not close the array.
    closing_brace_count = F.octet_length(text) - F.octet_length(
        F.replace(text, F.lit("}"))
    )
    is_flat_object = text.endswith("}") & (closing_brace_count == 1)
    is_single_value = is_flat_object | (
        (wrapped_array_length("]") == 1) & (wrapped_array_length(",0]") == 2)
    )
    return is_well_formed & F.coalesce(is_single_value, F.lit(False))
