"""A small market dataset of edge cases. All rows, including the corrupted ones, are synthetic test data."""

import json
import math
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from random import Random

from pyspark.sql.types import StringType, StructType

from tapewick import schemas
from tapewick.functions.times import DAY, HOUR, MINUTE, parse_epoch_ms
from tests.support import write_file

# Symbol, base asset, quote asset and tick size. The names exercise path handling, encoding and sort order.
INSTRUMENTS = [
    ("HOTQORU", "HOT", "QORU", 0.01),
    ("hotqoru", "hot", "QORU", None),
    ("A/B 100%", "AB", "HOT", 0.05),
    ("ÅBQORU", "AB", "QORU", 0.0),
    ("007", "SPY", "AB", math.nan),
    ("SPY=FAR", "SPY", "FAR", 0.01),
    ("IDLE", "NAP", "QORU", 0.01),
]
SYMBOLS = [*(symbol for symbol, *_ in INSTRUMENTS[:-1]), "UNLISTED"]

_EDGE_CASE_NUMBERS = [None, None, math.nan, math.inf, -math.inf, 0.0, -1.5]
_DELIVERIES = [1, 2, 5, 6, 10]
_FIRST_MS = parse_epoch_ms("2023-11-05T22:00")
_SPAN_MS = 36 * HOUR


def write(output_dir: Path, empty: bool = False) -> str:
    rng = Random(7)
    trades = generate_trades(rng)
    instruments = [
        dict(zip(schemas.INSTRUMENT_SCHEMA.names, row)) for row in INSTRUMENTS
    ]
    tables = {
        "trades": (trades, schemas.TRADE_SCHEMA),
        "csv_lines": (csv_lines(rng, trades), schemas.CSV_LINE_SCHEMA),
        "topic_messages": (generate_messages(rng, trades), schemas.MESSAGE_SCHEMA),
        "instruments": (instruments, schemas.INSTRUMENT_SCHEMA),
    }
    for index in ("log", "batch", "keyed", "live"):
        tables[f"candle_{index}_docs"] = generate_documents(
            rng, index
        ), _document_schema(index)
    for name, (rows, schema) in tables.items():
        write_file(output_dir / f"{name}.parquet", [] if empty else rows, schema)
    return str(output_dir)


def generate_trades(rng: Random) -> list[dict]:
    """Generate shuffled trades with a hot symbol, a single-millisecond burst and many duplicates of one row."""
    hourly_shocks = [rng.gauss(0, 0.02) for _ in range(_SPAN_MS // HOUR + 1)]
    rows = [
        row
        for symbol in SYMBOLS
        for row in _generate_symbol_trades(rng, symbol, hourly_shocks)
    ]
    burst_trade = rows[300]
    rows += [
        burst_trade | {"id": -n, "price": round(rng.uniform(95, 105), 2)}
        for n in range(90)
    ]
    rows += [dict(rows[500]) for _ in range(150)]
    rows += [row | {"delivery": _DELIVERIES[-1]} for row in rng.sample(rows, 40)]
    rows += [row | {"price": row["price"] * 1.1} for row in rng.sample(rows, 40)]
    for name in schemas.TRADE_FIELDS_SCHEMA.names:
        is_float = name in ("price", "quantity", "base_quantity")
        for row in rng.sample(rows, 50):
            row[name] = rng.choice(_EDGE_CASE_NUMBERS) if is_float else None
    rows += [{"symbol": "VOID", "delivery": 0}, rows[0] | {"symbol": "ONCE"}]
    rng.shuffle(rows)
    return rows


def _generate_symbol_trades(
    rng: Random, symbol: str, hourly_shocks: list[float]
) -> list[dict]:
    count = 1_200 if symbol == SYMBOLS[0] else 400
    hours = [rng.randrange(_SPAN_MS // HOUR) * HOUR for _ in range(count)]
    offsets = sorted(hour + rng.randrange(0, 8 * MINUTE, 2_500) for hour in hours)
    rows = []
    trade_id = rng.randrange(4_000)
    drift = 0.0
    for offset in offsets:
        trade_id += rng.choices([1, 2, 5_000, 2**33, 2**50], [200, 8, 2, 1, 1])[0]
        drift += rng.gauss(0, 0.002)
        price = round(100 * math.exp(hourly_shocks[offset // HOUR] + drift), 2)
        quantity = rng.choice([0.125, 1.0, 2.5, rng.randrange(1, 800) / 8])
        arrival_offset = min(
            offset + rng.choice([0] * 12 + [30_000, 2 * MINUTE, DAY]), _SPAN_MS - 1
        )
        rows.append(
            {
                "id": trade_id,
                "price": price,
                "quantity": quantity,
                "base_quantity": price * quantity,
                "time_ms": _FIRST_MS + offset,
                "is_buyer_maker": rng.random() < 0.5,
                "is_best_match": True,
                "symbol": symbol,
                "delivery": _DELIVERIES[arrival_offset // (8 * HOUR + 100_000)],
            }
        )
    return rows


def csv_lines(rng: Random, trades: list[dict]) -> list[dict]:
    mutators = [
        lambda line: "",
        lambda line: "   ",
        lambda line: 'Id,"price",qty,quote,time,maker,best',
        lambda line: line + ",extra",
        lambda line: line.rpartition(",")[0],
        lambda line: line.replace(",", ";"),
        lambda line: '"' + line.replace(",", '", "') + '" ',
        lambda line: '"' + line,
        lambda line: "+" + line.upper(),
        lambda line: line.replace(".", "e-", 1),
        lambda line: line.replace(",", ".0,", 1),
        lambda line: line.replace(",", "d,", 2),
        lambda line: "9" * 19 + line,
        lambda line: "#żółć,\\" * 700,
        lambda line: ",,,,,,",
    ]
    rows = []
    for line_no, trade in enumerate(rng.choices(trades[:400], k=600), 1):
        record = trade | rng.choice([{}] * 6 + [{"price": 50.5}, {"id": line_no}])
        fields = [record.get(name) for name in schemas.TRADE_FIELDS_SCHEMA.names]
        line = ",".join("" if field is None else str(field) for field in fields)
        rows.append(
            {
                "file_name": f"{record['symbol']}/{rng.choice('aBc')}.csv",
                "line_no": line_no,
                "symbol": record["symbol"],
                "raw_line": (
                    mutators[line_no % len(mutators)](line) if line_no <= 120 else line
                ),
            }
        )
    return rows


def generate_messages(rng: Random, trades: list[dict]) -> list[dict]:
    mutators = [
        lambda value: None,
        lambda value: b"",
        lambda value: "Grüß dich €".encode(),
        lambda value: value[:-9],
        lambda value: value + b" and more",
        lambda value: b"[" + value + b"]",
        lambda value: value.lower(),
        lambda value: b' {"NOTE": {"by": "Ren\xe9 }"},\n' + value[1:] + b" ",
    ]
    type_mismatches = [
        {"ID": "7"},
        {"ID": 1.5},
        {"PRICE": "1.5"},
        {"TIME": "1699000000000"},
    ]
    type_mismatches += [
        {"TIME": "2023-11-31T08:00:00Z"},
        {"IS_BEST_MATCH": "yes"},
        {"QUANTITY": 3},
    ]
    rows = []
    for offset, trade in enumerate(rng.choices(trades[200:600], k=600)):
        payload = _generate_payload(rng, trade) | rng.choice(
            [{}] * 50 + type_mismatches
        )
        value = json.dumps(payload).encode()
        rows.append(
            {
                "partition_no": len(trade["symbol"]) % 3,
                "msg_offset": offset,
                "sent_at": _to_utc_datetime(
                    (trade.get("time_ms") or 0) + rng.choice([5, 70_000, DAY])
                ),
                "msg_key": rng.choice(
                    [trade["symbol"].encode("latin-1")] * 20 + [None]
                ),
                "msg_value": (
                    mutators[offset % len(mutators)](value) if offset < 64 else value
                ),
            }
        )
    return rows


def _generate_payload(rng: Random, trade: dict) -> dict:
    fields = {name: trade.get(name) for name in schemas.TRADE_FIELDS_SCHEMA.names}
    payload = {
        name.upper().removesuffix("_MS"): value
        for name, value in fields.items()
        if value is None or math.isfinite(value)
    }
    if payload["TIME"] is None or rng.random() < 0.5:
        return payload
    payload["TIME"] = _to_random_timezone(rng, payload["TIME"]).isoformat(
        timespec="seconds"
    )
    return {name.replace("_", " "): value for name, value in payload.items()}


def generate_documents(rng: Random, index: str) -> list[dict]:
    """Generate candle documents around the autumn DST transition, a month boundary and the start of the trade data."""
    starts = [parse_epoch_ms("2023-10-28T21:00"), parse_epoch_ms("2023-10-29T21:00")]
    starts += [parse_epoch_ms("2023-10-31T21:00"), _FIRST_MS]
    rows = []
    for i in range(500):
        start = rng.choice(starts) + rng.randrange(6) * HOUR + rng.randrange(4) * MINUTE
        price = rng.choice([10.0, 11.0])
        row = {
            "doc_id": f"{rng.choice('aZé')}{i}",
            "symbol": rng.choice(SYMBOLS[:1] + SYMBOLS[:3]),
            "time_window": {
                "start_time": _to_utc_datetime(start),
                "end_time": _to_utc_datetime(start + MINUTE),
            },
            "open_time": _random_stored_time(rng, index, start + 5_000),
            "close_time": _random_stored_time(
                rng, index, start + rng.choice([9_000] * 9 + [HOUR])
            ),
            "open_price": price,
            "high_price": 12.0,
            "low_price": 9.0,
            "close_price": 10.5,
            "volume": price / 4,
            "trade_count": rng.choice([0, 1, 2, 2, 3, 3, 3]),
            "idx": i,
        }
        if rng.random() < 0.2:
            name = rng.choice(list(row)[1:])
            row[name] = (
                rng.choice(_EDGE_CASE_NUMBERS) if isinstance(row[name], float) else None
            )
        rows.append(row)
    return [*rows, {"doc_id": "foreign"}]


def _document_schema(index: str) -> StructType:
    fields = {field.name: field.dataType for field in schemas.DOCUMENT_SCHEMA}
    if index != "batch":
        del fields["idx"]
    if index != "log":
        fields |= dict.fromkeys(("open_time", "close_time"), StringType())
    return schemas.struct(**fields)


def _random_stored_time(rng: Random, index: str, time_ms: int) -> datetime | str:
    if index == "log":
        return _to_utc_datetime(time_ms)
    text = _to_random_timezone(rng, time_ms).strftime("%Y-%m-%dT%H:%M:%S.000%z")
    return rng.choice(
        [text] * 40 + ["", "soon", text[:19], text.replace("-10-", "-13-")]
    )


def _to_random_timezone(rng: Random, time_ms: int) -> datetime:
    return _to_utc_datetime(time_ms).astimezone(
        timezone(timedelta(hours=rng.choice([0, 1, 2, -9.5])))
    )


def _to_utc_datetime(time_ms: int) -> datetime:
    return datetime.fromtimestamp(time_ms / 1_000, UTC)
