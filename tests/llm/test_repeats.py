import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewick.llm import queries, repeats, run_index
from tapewick.llm.arrays import find_true_runs
from tests.llm.corpus import (
    count_rows_by,
    create_df,
    numbered,
    make_edge_case_documents,
    random_text,
    sample,
)


def reference_repeats(rows: list[dict], window: int) -> list[tuple]:
    """Return each row's ID, repeated spans and remaining bytes by counting every sliding window."""
    texts = [(row["text"] or "").encode() for row in rows]
    window_counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for row, text in zip(rows, texts):
        repeat_mask = np.zeros(len(text), bool)
        for i in range(len(text) - window + 1):
            if window_counts[text[i : i + window]] > 1:
                repeat_mask[i : i + window] = True
        kept_bytes = np.frombuffer(text, np.uint8)[~repeat_mask].tobytes()
        results.append(
            (row["doc_id"], tuple(zip(*find_true_runs(repeat_mask))), kept_bytes)
        )
    return results


def assert_matches_reference(spark, rows: list[dict], window: int, **options) -> None:
    results = repeats.with_repeats_removed(
        create_df(spark, rows), window, **options
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in results
    ]
    assert Counter(actual) == Counter(reference_repeats(rows, window))


@settings(deadline=None)
@given(st.lists(st.text("ab\0", max_size=30).map(str.encode), min_size=1, max_size=5))
def test_matching_statistics_equal_longest_common_prefix_with_other_suffixes(strings):
    index = run_index.build_index(strings)
    symbols = index.symbols.tolist()

    def common_prefix_length(left: int, right: int) -> int:
        return [a == b for a, b in zip(symbols[left:], symbols[right:])].index(False)

    positions = range(len(symbols))
    expected = [
        max((common_prefix_length(a, b) for b in positions if b != a), default=0)
        for a in positions
    ]
    assert (
        np.maximum(*run_index.compute_matching_statistics(index)).tolist() == expected
    )


def test_duplicate_texts_add_few_index_runs():
    text = random_text(1, 300).encode()
    single_index = run_index.build_index([text])
    duplicated_index = run_index.build_index([text] * 20)
    assert len(duplicated_index.run_firsts) <= len(single_index.run_firsts) + 20


def test_suffix_array_is_sorted_when_positions_do_not_fit_in_sort_keys():
    symbols = np.append(np.random.default_rng(0).integers(0, 30, 3_000_000), 256)
    suffix_array = run_index.build_suffix_array(symbols)
    data = symbols.astype(">u2").tobytes()
    prefixes = [
        data[2 * start : 2 * start + 40]
        for start in suffix_array[:: len(suffix_array) // 5000]
    ]
    assert prefixes == sorted(prefixes) and len(np.unique(suffix_array)) == len(symbols)


def test_handles_edge_cases_and_matches_at_length_threshold(spark):
    passage = (
        random_text(1, 80).encode()[:300].decode(errors="ignore").replace("ü", "u")
    )
    texts = [
        f"A{passage[:200]}B",
        f"C{passage[:200]}D",
        f"E{passage[60:259]}F",
        f"G{passage[60:259]}H",
        random_text(2, 60) + " -- " + random_text(2, 60),
        random_text(3, 60)[:150],
        random_text(3, 60)[150:],
        random_text(3, 60),
        "y" * 200,
        "z" * 201,
    ]
    assert_matches_reference(spark, numbered(texts) + make_edge_case_documents(), 200)


@pytest.mark.parametrize(("window", "max_occurrences"), [(40, 12), (9, 30)])
def test_salting_frequent_anchors_preserves_all_matches(spark, window, max_occurrences):
    rng = random.Random(window)
    passage = random_text(4, 12)

    def random_padding() -> str:
        return "".join(rng.choices("abc", k=rng.randrange(25)))

    texts = [random_padding() + passage + random_padding() for _ in range(2500)] + [
        "ab" * 400
    ]
    assert_matches_reference(
        spark, numbered(texts), window, max_occurrences=max_occurrences
    )


def test_removal_respects_utf8_boundaries_and_drops_emptied_documents(spark):
    passage = random_text(5, 50)
    rows = numbered(
        [f"1 {passage} é!", f"2 {passage} è?", passage, random_text(6, 50), "", None]
    )
    assert count_rows_by(
        repeats.remove_repeats(create_df(spark, rows)), "doc_id", "text", "n_chars"
    ) == count_rows_by(numbered(["1!", "2?"]) + rows[3:], "doc_id", "text", "n_chars")


def test_repeated_passages_on_sample_data(spark, sample_dir):
    rows = sample(sample_dir)
    expected = Counter(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for row, (doc_id, spans, kept_bytes) in zip(rows, reference_repeats(rows, 200))
        for size in [len(row["text"].encode())]
    )
    assert (
        Counter(map(tuple, queries.repeated_passages(spark, sample_dir).collect()))
        == expected
    )
