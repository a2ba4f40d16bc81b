"""Helpers for building test inputs and comparing results."""

from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tapewick.functions.times import parse_epoch_ms
from tapewick.schemas import TRADE_SCHEMA

START_MS = parse_epoch_ms("2023-05-01")

TABLES = (
    "trades",
    "csv_lines",
    "topic_messages",
    "candle_log_docs",
    "candle_batch_docs",
    "candle_keyed_docs",
    "candle_live_docs",
    "instruments",
)

# These columns are differences of larger values, so they get an absolute tolerance of 1e-9
# times the scale of those values. Each scale is a constant or a column name.
_TOLERANCE_SCALES = {
    "macd": "close",
    "macd_signal": "close",
    "correlation": 1,
    "roll_spread": 1,
    "price_impact": 1e-9,
}


def trade(
    trade_id: int | None, price: float | None, offset_ms: int | None, **others
) -> dict:
    """Build a trade record ``offset_ms`` after ``START_MS``, defaulting to one unit of ABC."""
    time_ms = None if offset_ms is None else START_MS + offset_ms
    defaults = {"quantity": 1.0, "symbol": "ABC", "delivery": 0}
    return {"id": trade_id, "price": price, "time_ms": time_ms} | defaults | others


def create_arrow_table(
    rows: Iterable[dict], schema: StructType = TRADE_SCHEMA
) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(
    spark: SparkSession, rows: Iterable[dict], schema: StructType = TRADE_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), schema)


def write_file(
    path: Path, rows: Iterable[dict], schema: StructType = TRADE_SCHEMA
) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(create_arrow_table(rows, schema), path)
    return str(path)


def values(df: DataFrame, *exprs: str) -> list:
    """Collect SQL expressions as sorted tuples, or as sorted scalars for a single expression."""
    aliases = [f"value_{i}" for i in range(len(exprs))]
    sorted_rows = df.selectExpr(*exprs).toDF(*aliases).orderBy(*aliases).collect()
    return [row[0] if len(exprs) == 1 else tuple(row) for row in sorted_rows]


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_sql_to_pandas(statement: str, data_dir: str) -> pd.DataFrame:
    return run_sql(statement, data_dir).to_pandas()


def assert_same_table(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floating-point columns are compared with a relative tolerance of 1e-9.
    """
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            scale = _TOLERANCE_SCALES.get(name, 0)
            scale = expected[scale].to_numpy() if isinstance(scale, str) else scale
            values_match = np.isclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                1e-9,
                1e-9 * scale,
                equal_nan=True,
            )
        else:
            values_match = pc.equal(actual_col, expected_col).fill_null(True).to_numpy()
        nulls_match = (
            actual_col.is_null().to_numpy() == expected_col.is_null().to_numpy()
        )
        mismatches = np.flatnonzero(~(values_match & nulls_match))[:3]
        assert not mismatches.size, (
            name,
            *(table.take(mismatches).to_pylist() for table in (actual, expected)),
        )


def assert_same_rows(actual_df: DataFrame, expected: Iterable[dict]) -> None:
    assert_same_table(
        actual_df, create_arrow_table(expected, actual_df.schema.toNullable())
    )
