import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext

import corpus_pipeline
from tapewick.llm import queries
from tapewick.llm.__main__ import main
from tapewick.llm.frames import stored
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    count_rows_by,
    replace_random_words,
    create_df,
    numbered,
    make_edge_case_documents,
    random_text,
)

QUESTION = random_text(100, 20)


@pytest.fixture
def folder(tmp_path) -> str:
    pq.write_table(
        pa.table({"item_id": [1], "text": [QUESTION]}), tmp_path / "benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_only_targeted_content(spark, folder):
    clean_texts = [random_text(seed, 100) for seed in range(20)]
    passage = random_text(101, 60)
    dirty_texts = [
        random_text(102, 10),
        random_text(103, 100).replace(" ", "### "),
        clean_texts[0],
        replace_random_words(clean_texts[1], 0, 1),
        f"{random_text(104, 100)} {QUESTION}",
        f"{random_text(105, 100)}({passage})",
        f"[{passage}]{random_text(106, 100)}",
    ]
    docs = pa.Table.from_pylist(numbered(clean_texts + dirty_texts), DOCUMENT_SCHEMA)
    pq.write_table(docs, f"{folder}/documents.parquet")
    results = corpus_pipeline.run(spark, folder).collect()
    deduplicated_texts = {
        25: f"{random_text(105, 100)}()",
        26: f"[]{random_text(106, 100)}",
    }
    assert {row.doc_id: row.text for row in results} == dict(
        enumerate(clean_texts)
    ) | deduplicated_texts
    assert all(row.n_chars == len(row.text) for row in results)
    assert sorted(row.epoch for row in results) == [0] * 22 + [1] * 11


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, folder, name, stage
):
    docs = create_df(spark, make_edge_case_documents())
    result = stored(stage(spark, docs, folder)).toArrow()
    assert result.column_names == docs.columns + ["epoch"] * (name == "source_mix")
    assert {
        value for column in CONFLICTING_COLUMNS for value in result[column].to_pylist()
    } == {"theirs"}
    assert {random_text(seed, 70) for seed in range(9009, 9014)} <= set(
        result["text"].to_pylist()
    )


@pytest.mark.parametrize("name", ["near_duplicates", "source_mix"])
def test_stages_that_assign_row_ids_tolerate_task_retries(spark, folder, name):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("Planned failure of a task")

    texts = [
        replace_random_words(random_text(seed % 10, 100), seed, 1) for seed in range(30)
    ]
    docs = create_df(
        spark, numbered(texts) + numbered(texts[:20], 30, source="books")
    ).drop("a.b")
    stage = dict(corpus_pipeline.STAGES)[name]
    flaky_df = docs.mapInArrow(fail_first_attempt, docs.schema)
    expected = count_rows_by(stage(spark, docs, folder), "doc_id")
    assert count_rows_by(stage(spark, flaky_df, folder), "doc_id") == expected


def test_cli_runs_query_by_name(spark, sample_dir, tmp_path):
    main(["page_texts", sample_dir, "--output", str(tmp_path)])
    assert spark.read.parquet(str(tmp_path)).columns == [
        "page_id",
        "url",
        "text",
        "n_chars",
    ]


@pytest.mark.parametrize(
    "query", [*queries.all_queries().values(), corpus_pipeline.run]
)
def test_empty_tables_give_empty_results(spark, sample_dir, tmp_path, query):
    for table in ("documents", "pages", "labels", "benchmark", "conversations"):
        schema = pq.read_schema(f"{sample_dir}/{table}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{table}.parquet")
    assert query(spark, str(tmp_path)).collect() == []
