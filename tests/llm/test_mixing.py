from collections import Counter, defaultdict

import pytest

from tapewick.llm import mixing, queries
from tests.llm.corpus import (
    count_rows_by,
    create_df,
    numbered,
    make_edge_case_documents,
    random_text,
    sample,
)


def reference_targets(
    sizes: dict, weights: dict, budget: float, max_epochs: float
) -> dict:
    """Return per-source targets, bisecting for the scale at which the capped targets sum to the budget."""
    low, high = 0.0, 1e12
    for _ in range(200):
        scale = (low + high) / 2
        targets = {
            source: min(max_epochs * size, scale * weights[source])
            for source, size in sizes.items()
        }
        is_under_budget = sum(targets.values()) < budget * sum(sizes.values())
        low, high = (scale, high) if is_under_budget else (low, scale)
    return targets


def assert_expected_mix(rows: list[dict]) -> None:
    """Validate the sizes, targets and repetition counts added by ``with_repetitions``."""
    rows_by_source = defaultdict(list)
    for row in rows:
        assert row["size"] == len((row["text"] or "").encode().split())
        rows_by_source[row["source"]].append(row)
    sizes = {
        source: sum(row["size"] for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    sorted_sources = sorted(rows_by_source, key=lambda source: (source is None, source))
    targets = reference_targets(
        sizes, {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted_sources)}, 1.5, 2
    )
    for source, source_rows in rows_by_source.items():
        assert {row["source_size"] for row in source_rows} == {sizes[source]}
        assert [row["target"] for row in source_rows] == pytest.approx(
            [targets[source]] * len(source_rows)
        )
        sampled_size = sum(row["size"] * row["repetitions"] for row in source_rows)
        assert (
            abs(sampled_size - targets[source])
            <= max(row["size"] for row in source_rows) / 2 + 1e-6
        )
        repetitions = [row["repetitions"] for row in source_rows]
        assert max(repetitions) <= min(min(repetitions) + 1, 2)


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        (0.1, [20, 60.6667, 30.3333, 0]),
        (1.5, [20, 200, 1445, 0]),
        (3, [20, 200, 2000, 0]),
    ],
)
def test_redistributes_excess_budget_to_sources_below_cap(spark, budget, targets):
    sources = spark.sql(
        "FROM VALUES ('a', 10, 5D), ('b', 100, 2D), ('c', 1000, 1D), ('d', 0, 5D) "
        "AS t(source, source_size, weight) SELECT *"
    )
    allocations = (
        mixing.allocate_targets(sources, mixing.MixConfig(budget))
        .orderBy("source")
        .collect()
    )
    assert [row.target for row in allocations] == pytest.approx(targets, abs=1e-3)


def test_handles_edge_cases_and_source_skew(strained):
    rows = make_edge_case_documents() + numbered([None, ""], 800, source="blank")
    for i, (source, count) in enumerate(
        {"Z": 5, "hot": 400, "￿": 40, "🙂": 40}.items()
    ):
        texts = (random_text(seed, 1 + seed * 7 % 300) for seed in range(count))
        rows += numbered(texts, 1000 * i, source=source)
    docs = create_df(strained, rows)
    result = mixing.with_repetitions(
        docs, mixing.cyclic_weights(docs, (5, 2, 1))
    ).toArrow()
    assert count_rows_by(result.to_pylist(), "doc_id", "text") == count_rows_by(
        rows, "doc_id", "text"
    )
    assert_expected_mix(result.to_pylist())


def test_mix_depends_on_seed_not_partitioning(spark):
    docs = create_df(
        spark, numbered(["a b"] * 100) + numbered(["c"] * 40, 100, source="unlisted")
    )
    weights = spark.sql("SELECT 'web' AS source, 1 AS weight")

    def collect_mix(df, seed: int) -> Counter:
        return count_rows_by(
            mixing.mix_corpus(df, weights, mixing.MixConfig(1.25, seed=seed)),
            "doc_id",
            "epoch",
        )

    baseline = collect_mix(docs, 1)
    assert Counter(epoch for _, epoch in baseline.elements()) == {0: 100, 1: 50}
    assert baseline == collect_mix(docs.repartition(7), 1) != collect_mix(docs, 2)


def test_source_mix_on_sample_data(spark, sample_dir):
    docs_by_id = {row["doc_id"]: row for row in sample(sample_dir)}
    results = queries.source_mix(spark, sample_dir).toArrow().to_pylist()
    assert len(results) == len(docs_by_id)
    assert all(row["taken"] == row["size"] * row["repetitions"] for row in results)
    assert_expected_mix([docs_by_id[row["doc_id"]] | row for row in results])
