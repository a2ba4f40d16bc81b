"""Check queries that can be expressed in SQL against reference results from DuckDB."""

import pytest

from tapewick.plans import (
    candles,
    indexes,
    lake,
    publishing,
)
from tests.support import assert_same_table, run_sql

MESSAGE_SQL_BY_QUERY = {
    publishing.stream_publish_trades: publishing.ALL_MESSAGE_FIELDS_SQL,
    publishing.batch_publish_trades: publishing.EARLIEST_MESSAGE_FIELDS_SQL,
}


@pytest.mark.parametrize("query", MESSAGE_SQL_BY_QUERY)
def test_published_fields_match_reference_sql(spark, data_dir, query):
    fields_df = query(spark, data_dir).drop("payload")
    assert_same_table(fields_df, run_sql(MESSAGE_SQL_BY_QUERY[query], data_dir))
