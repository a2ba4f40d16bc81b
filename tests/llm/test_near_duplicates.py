from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tapewick.llm import darts, queries
from tapewick.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    with_duplicate_clusters,
)
from tests.llm.corpus import (
    count_rows_by,
    make_document,
    replace_random_words,
    create_df,
    numbered,
    make_edge_case_documents,
    random_text,
    sample,
)


def reference_classes(rows: list[dict]) -> Counter:
    """Return each row's ID, cluster ID and cluster size by comparing all texts that share a shingle."""
    shingle_counts = {}
    texts_by_shingle = defaultdict(list)
    for text in {row["text"] or "" for row in rows}:
        words = text.lower().encode().split()
        starts = range(max(len(words) - 4, bool(words)))
        shingle_counts[text] = Counter(tuple(words[i : i + 5]) for i in starts)
        for shingle in shingle_counts[text]:
            texts_by_shingle[shingle].append(text)
    clusters = {text: {text} for text in shingle_counts}
    candidate_groups = set(map(tuple, texts_by_shingle.values()))
    for a, b in {pair for texts in candidate_groups for pair in combinations(texts, 2)}:
        if (
            5 * (shingle_counts[a] & shingle_counts[b]).total()
            >= 4 * (shingle_counts[a] | shingle_counts[b]).total()
        ):
            clusters.update(dict.fromkeys(merged := clusters[a] | clusters[b], merged))
    results = Counter()
    for row in rows:
        texts = clusters[row["text"] or ""]
        ids = [other["doc_id"] for other in rows if (other["text"] or "") in texts]
        results[row["doc_id"], min(set(ids) - {None}, default=None), len(ids)] += 1
    return results


def collect_classes(spark, docs: list[dict], **options) -> Counter:
    clustered_df = with_duplicate_clusters(
        create_df(spark, docs), SimilarityConfig(**options)
    )
    return count_rows_by(clustered_df, "doc_id", "class_id", "class_size")


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ([1] * 40, [1] * 30 + [0] * 10),
        ([5, 1, 300], [2, 1, 200]),
        ([0.3, 2.5], [0.6, 1.0]),
        ([1], [2]),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    weights = np.array([left, right], float)
    size = len(left)
    elements = np.tile(np.arange(size, dtype=np.uint64), 2)
    sets = darts.WeightedSets(np.repeat([0, 1], size), elements, weights.ravel())
    left_signature, right_signature = darts.compute_signatures(sets, 2, 8192)
    similarity = weights.min(axis=0).sum() / weights.max(axis=0).sum()
    assert (left_signature == right_signature).mean() == pytest.approx(
        similarity, abs=0.02
    )


def test_clustering_handles_edge_cases_transitive_matches_and_threshold(spark):
    words = random_text(1, 400).split()
    chain = [" ".join(words[i : i + 100]) for i in range(0, 300, 8)]
    base_words = random_text(2, 104).split()
    boundary_texts = [
        " ".join(base_words),
        " ".join(base_words[:84]),
        " ".join(base_words[21:]),
    ]
    format_variants = [
        random_text(3, 60),
        random_text(3, 60).upper().replace(" ", " \n"),
        "a b",
        "A  b",
        "a b c",
    ]
    frequency_variants = [f"{random_text(4, 20)} " * 2, f"{random_text(4, 20)} " * 9]
    rows = (
        numbered(chain + boundary_texts + format_variants + frequency_variants)
        + make_edge_case_documents()
    )
    expected = reference_classes(rows)
    assert (len(chain) + 1, len(chain), 2) in expected
    assert (len(chain) - 1, 0, len(chain)) in expected
    assert collect_classes(spark, rows) == expected


def test_skewed_lsh_buckets_preserve_clusters(spark):
    original = random_text(5, 150)
    passage = random_text(6, 100)
    close_variants = [replace_random_words(original, seed, 1) for seed in range(40)]
    distant_variants = [
        replace_random_words(original, seed, 4) for seed in range(100, 140)
    ]
    derived_variants = [
        replace_random_words(text, seed, 1)
        for seed, text in enumerate(distant_variants, 200)
    ]
    shared_prefix_texts = [
        f"{passage} {random_text(seed, seed % 40)}" for seed in range(300, 380)
    ]
    rows = numbered(
        close_variants
        + distant_variants
        + derived_variants
        + shared_prefix_texts
        + [original] * 100
    )
    # With one row per band, all of these texts hash to the same few LSH buckets.
    assert collect_classes(
        spark, rows, bands=8, rows=1, block_shingles=4000
    ) == reference_classes(rows)


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = random_text(7, 100)
    other_text = random_text(8, 100)
    expected = [
        make_document(2, text, source="a"),
        make_document(None, other_text),
        make_document(2, random_text(9, 100)),
    ]
    duplicates = [
        expected[0],
        make_document(2, text, source="b"),
        make_document(None, text),
        expected[1],
    ]
    rows = (
        duplicates
        + numbered([replace_random_words(text, 1, 1), text], first=3)
        + expected
    )
    columns = "doc_id", "text", "source"
    assert count_rows_by(
        drop_near_duplicates(create_df(spark, rows)), *columns
    ) == count_rows_by(expected, *columns)


def test_near_duplicate_classes_on_sample_data(spark, sample_dir):
    result_df = queries.near_duplicate_classes(spark, sample_dir)
    expected = reference_classes(sample(sample_dir)).elements()
    assert count_rows_by(result_df, *result_df.columns) == Counter(
        row[:2] for row in expected
    )
