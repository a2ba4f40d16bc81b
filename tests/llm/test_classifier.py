import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tapewick.llm import classifier, queries
from tapewick.llm.classifier import TrainingConfig
from tests.llm.corpus import (
    count_rows_by,
    create_df,
    numbered,
    make_edge_case_documents,
    random_text,
    sample,
)

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})


def create_labels_df(spark, pairs):
    return create_df(
        spark,
        ({"doc_id": doc_id, "label": label} for doc_id, label in pairs),
        LABEL_SCHEMA,
    )


def make_noisy_examples() -> tuple[list[np.ndarray], np.ndarray]:
    rng = np.random.default_rng(0)
    labels = rng.choice([-1.0, 1.0], 80)
    feature_probs = 0.4 + 0.15 * np.outer(labels, rng.choice([-1, 1], 12))
    return [
        np.flatnonzero(row) for row in rng.random(feature_probs.shape) < feature_probs
    ], labels


def test_coordinate_descent_minimizes_hinge_loss():
    features, labels = make_noisy_examples()
    strict_config = TrainingConfig(tolerance=1e-4, max_passes=9999)
    ratios, weights, bias = classifier.fit_linear_svm(features, labels, strict_config)

    def compute_loss(delta: np.ndarray) -> float:
        model = classifier.QualityModel(
            ratios, weights[:12] + delta[:12], bias + delta[12]
        )
        hinge_losses = [
            max(0, 1 - label * model.margin(row))
            for row, label in zip(features, labels)
        ]
        return (model.weights @ model.weights + model.bias**2) / 2 + sum(hinge_losses)

    perturbations = np.random.default_rng(1).normal(0, 0.02, (200, 13))
    assert compute_loss(np.zeros(13)) <= min(map(compute_loss, perturbations))


def test_warns_when_fit_does_not_converge():
    with pytest.warns(UserWarning, match="did not converge"):
        classifier.fit_linear_svm(*make_noisy_examples(), TrainingConfig(max_passes=1))


def test_learns_word_order_and_scores_edge_case_rows(spark):
    phrases = ("not good but bad", "not bad but good")
    rows = numbered(
        f"{random_text(n, 8)} {phrases[n % 2]} {random_text(-n - 999, 8)}"
        for n in range(300)
    )
    edge_case_labels = [
        (None, 1),
        (0, None),
        (1, 1),
        (2, 1),
        (3, 7),
        (9000, 0),
        (9008, 1),
        (12345, 0),
    ]
    docs = create_df(spark, rows + make_edge_case_documents())
    labels = create_labels_df(
        spark, [(n, n % 2) for n in range(200)] + edge_case_labels
    )
    model = classifier.fit(docs, labels, TrainingConfig(max_examples=150))
    scored_rows = classifier.with_scores(docs, model).toArrow().to_pylist()
    assert count_rows_by(scored_rows, "doc_id") == count_rows_by(
        rows + make_edge_case_documents(), "doc_id"
    )
    assert all(0 <= row["score"] <= 1 for row in scored_rows)
    held_out_rows = [row for row in scored_rows if row["doc_id"] in range(200, 300)]
    assert all((row["score"] > 0.5) == row["doc_id"] % 2 for row in held_out_rows)


@pytest.mark.parametrize(("pairs", "score"), [([], 0.5), ([(0, 1), (1, 1)], 0.75)])
def test_scores_fall_back_to_base_rate_without_both_classes(spark, pairs, score):
    docs = create_df(spark, numbered(["a b", None]))
    scored_df = classifier.with_scores(
        docs, classifier.fit(docs, create_labels_df(spark, pairs))
    )
    assert [row.score for row in scored_df.collect()] == pytest.approx([score] * 2)


def test_quality_scores_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path
):
    labels = {row["doc_id"]: row["quality"] for row in sample(sample_dir, "labels")}
    train_ids = [doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 5]
    train_labels = pa.table(
        {"doc_id": train_ids, "quality": [labels[doc_id] for doc_id in train_ids]}
    )
    pq.write_table(train_labels, tmp_path / "labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(sample(sample_dir)), tmp_path / "documents.parquet"
    )
    actual = sorted(queries.quality_scores(spark, sample_dir).collect())
    assert actual == sorted(queries.quality_scores(spark, str(tmp_path)).collect())
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in actual
    )
    held_out_rows = [row for row in actual if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) > 0.94
    )
