"""Compare the text queries with reference SQL run in DuckDB."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapewick.llm import queries, sql
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    numbered,
    make_edge_case_documents,
    random_text,
)
from tests.support import assert_same_table

SQL_BY_QUERY = {
    queries.repeated_passages: sql.REPEATED_SUBSTRINGS_SQL,
    queries.near_duplicate_classes: sql.DUPLICATE_CLUSTERS_SQL,
    queries.quality_verdicts: sql.QUALITY_SIGNALS_SQL,
    queries.benchmark_overlap: sql.BENCHMARK_HITS_SQL,
}


@pytest.fixture(params=["sample", "odd"])
def corpus_dir(request, tmp_path) -> str:
    """Return the path to the sample tables or to a synthetic corpus run with the stress config.

    The synthetic corpus contains edge cases, near-duplicates and benchmark items.
    """
    if request.param == "sample":
        return request.getfixturevalue("sample_dir")
    request.getfixturevalue("strained")
    near_duplicates = [
        replace_random_words(random_text(1, 120), seed, seed % 5) for seed in range(15)
    ]
    outliers = [
        random_text(2, 80).upper(),
        random_text(3, 80).replace(" ", "## "),
        f"{random_text(4, 20)}\n" * 4,
    ]
    rows = make_edge_case_documents() + numbered(near_duplicates + outliers)
    benchmark_texts = [
        random_text(1, 30),
        "One!",
        random_text(2, 13),
        None,
        "...",
        random_text(4, 5),
    ]
    benchmark_table = pa.table(
        {"item_id": [10, 9, 9, 3, 4, None], "text": benchmark_texts}
    )
    pq.write_table(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    pq.write_table(benchmark_table, tmp_path / "benchmark.parquet")
    return str(tmp_path)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        for table_name in ("documents", "benchmark"):
            connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
                table_name
            )
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_table(query(spark, corpus_dir), expected)
