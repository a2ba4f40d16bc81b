"""Tests for message and CSV parsing. All payloads and lines, valid or malformed, are synthetic."""

import json
import math

from hypothesis import given, settings
from hypothesis import strategies as st

from tapewick.operators import messages
from tapewick.schemas import CSV_LINE_SCHEMA, MESSAGE_SCHEMA, TRADE_FIELDS_SCHEMA
from tapewick.session import overridden
from tests.support import START_MS, create_df, trade, values

VALID_PAYLOAD = '{"ID":1,"PRICE":2.5,"QUANTITY":3,"TIME":4}'
VALID_CSV_LINE = "1,2.5,3,7.5,4,true,False"


def create_messages_df(spark, payloads):
    encoded_payloads = [
        payload.encode("latin-1") if isinstance(payload, str) else payload
        for payload in payloads
    ]
    rows = [
        {"msg_offset": n, "msg_key": b"ABC", "msg_value": value}
        for n, value in enumerate(encoded_payloads)
    ]
    return create_df(spark, rows, MESSAGE_SCHEMA)


def decode_payloads(spark, payloads, column: str) -> dict:
    decoded_rows = values(
        messages.validate_messages(create_messages_df(spark, payloads)),
        "msg_offset",
        column,
    )
    return {payload: value for payload, (_, value) in zip(payloads, decoded_rows)}


def test_validation_assigns_expected_rejection_reasons(spark):
    def build_payloads(field_name: str, *raw_values: str) -> list[str]:
        other_fields_json = json.dumps(
            {key: 1 for key in json.loads(VALID_PAYLOAD) if key != field_name}
        )
        return [
            f'{{"{field_name}":{raw_value},{other_fields_json[1:]}'
            for raw_value in raw_values
        ]

    trailing_data_payloads = [
        VALID_PAYLOAD + suffix
        for suffix in ("x", "}", "]", ",", VALID_PAYLOAD, f",{VALID_PAYLOAD}", "][")
    ]
    payloads_by_reason = {
        None: [
            VALID_PAYLOAD,
            f" {VALID_PAYLOAD}\n",
            *build_payloads("NOTE", '"é}"', '{"ID":[{}]}', '"4"'),
        ],
        "no_value": [None, ""],
        "not_json": [
            *(
                " ",
                "hi",
                "null",
                "12",
                '""',
                "true",
                "[]",
                "}",
                f"[{VALID_PAYLOAD}]",
                json.dumps(VALID_PAYLOAD),
            ),
            *(
                VALID_PAYLOAD[:-1],
                VALID_PAYLOAD[:-1] + ",}",
                VALID_PAYLOAD.replace('"', "'"),
                *trailing_data_payloads,
            ),
            *build_payloads("PRICE", "NaN", "01", ".5", "+1", "", '"x" 1'),
        ],
        "no_time": [
            *("{}", VALID_PAYLOAD.lower()),
            *build_payloads(
                "TIME",
                "null",
                '"4"',
                "4.0",
                "4e0",
                "true",
                "[4]",
                "9" * 20,
                '"\\u0034"',
            ),
            *build_payloads(
                "TIME",
                '"2023-05-01T00:00:00"',
                '"2023-02-30T00:00:00Z"',
                '"2023-05-01"',
            ),
        ],
        "bad_field": [
            *build_payloads("ID", "null", '"1"', "1.0", "9" * 20, "{}", "[1]"),
            *build_payloads("PRICE", '"2.5"', '"NaN"', '""', "true", '{"PRICE":1}'),
        ],
    }
    expected = {
        payload: reason
        for reason, payloads in payloads_by_reason.items()
        for payload in payloads
    }
    assert decode_payloads(spark, list(expected), "reason") == expected


def test_supported_timestamp_formats_parse_to_epoch_ms(strained):
    timestamp_cases = {
        str(START_MS + 7): START_MS + 7,
        '"2023-05-01T00:00:07.000Z"': START_MS + 7_000,
        '"2023-05-01T01:00:00.123456+01:00"': START_MS + 123,
        '"2023-04-30T18:30:00-0530"': START_MS,
        '"2023-05-01T00:00Z"': START_MS,
        "-1": -1,
    }
    expected = {
        VALID_PAYLOAD.replace("4", text): epoch_ms
        for text, epoch_ms in timestamp_cases.items()
    }
    assert decode_payloads(strained, list(expected), "time_ms") == expected


def test_base_quantity_falls_back_to_space_separated_field_name(spark):
    quantity_cases = {"7": 7, '"7"': 8, "null": 8, "[7]": 8}
    template = '{{"BASE_QUANTITY":{},"BASE QUANTITY":8,{}'
    expected = {
        template.format(text, VALID_PAYLOAD[1:]): value
        for text, value in quantity_cases.items()
    }
    assert decode_payloads(spark, list(expected), "base_quantity") == expected


def test_payload_omits_nulls_and_quotes_non_finite_numbers(strained):
    row = trade(
        1, math.nan, 1_999, quantity=-math.inf, is_buyer_maker=True, symbol="É€𝄞"
    )
    key, value = messages.encode_trades(create_df(strained, [row])).first()
    assert key == "É??".encode("latin-1")
    assert json.loads(value) == {
        "ID": 1,
        "PRICE": "NaN",
        "QUANTITY": "-Infinity",
        "TIME": "2023-05-01T00:00:01.000Z",
        "IS BUYER MAKER": True,
    }


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.none() | st.integers(-(2**63), 2**63 - 1), st.none() | st.floats())
    )
)
def test_numeric_fields_round_trip_exactly(spark, id_price_pairs):
    rows = [trade(*pair, second * 1_000) for second, pair in enumerate(id_price_pairs)]
    decoded_df = messages.decode_published_trades(
        messages.encode_trades(create_df(spark, rows))
    )
    assert repr(
        [row[1:] for row in values(decoded_df, "time_ms", "id", "price")]
    ) == repr(id_price_pairs)


def test_decode_text_accepts_only_valid_utf8(spark):
    payloads = [" Zażółć\n".encode(), b"", None, b"\xe9", b"\xed\xa0\x80", b"\xc0\x80"]
    decoded_df = messages.decode_text(create_messages_df(spark, payloads))
    assert [
        row[1:] for row in values(decoded_df, "msg_offset", "status", "message")
    ] == [
        ("ok", " Zażółć\n"),
        ("ok", ""),
        ("no_value", None),
        *[("undecodable", None)] * 3,
    ]
