from collections import Counter

import numpy as np
import pytest

from tapewick.llm import quality_rules, queries
from tapewick.llm.quality_rules import COUNT_COLUMNS, QualityRules
from tests.llm.corpus import (
    count_rows_by,
    create_df,
    numbered,
    make_edge_case_documents,
    random_text,
    sample,
)


def by_loops(row: dict) -> dict:
    text = (row["text"] or "").encode()
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.split()]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    starts = [i for i, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1]
    repeated_positions = {start + offset for start in starts for offset in range(3)}
    return {
        "doc_id": row["doc_id"],
        "n_words": len(words),
        "word_chars": sum(len(word.decode()) for word in words),
        "n_symbols": sum(byte in b"#*$%&|<>" for byte in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def make_text_with_asterisks(seed: int, interval: int) -> str:
    words = random_text(seed, 60).split()
    return " ".join(word + "*" * (i % interval == 0) for i, word in enumerate(words))


def test_counts_match_reference_on_edge_cases(spark):
    half_repeated = f"{random_text(1, 15)} {random_text(2, 30)} {random_text(1, 15)}"
    texts = ["a a a", "a a a a", "x\nx\n\n\n \n \nx\r\nx y\nx y", "a b", "c a b c"]
    texts += [half_repeated, half_repeated[7:] + " q"]
    rows = numbered(texts) + make_edge_case_documents()
    flagged_df = quality_rules.with_quality_flags(
        quality_rules.with_counts(create_df(spark, rows))
    )
    columns = "doc_id", *COUNT_COLUMNS, "base_failed"
    assert count_rows_by(flagged_df, *columns) == count_rows_by(
        map(by_loops, rows), *columns
    )


def test_quality_thresholds_depend_on_source_and_language(strained):
    plain_rows = numbered(
        (random_text(seed, 60) for seed in range(150)), 0, source=None
    )
    wiki_rows = numbered(
        (make_text_with_asterisks(seed, 2 + seed % 2) for seed in range(30)),
        200,
        source="wiki",
    )
    german_rows = numbered(
        (make_text_with_asterisks(seed, 2 + seed % 2) for seed in range(30)),
        300,
        lang="de",
    )
    symbol_heavy_texts = [make_text_with_asterisks(999, 2)]
    passing_rows = numbered(symbol_heavy_texts, 500, source="wiki") + numbered(
        symbol_heavy_texts, 501, lang="de", source="rare"
    )
    failing_rows = [
        *numbered(symbol_heavy_texts, 600, source=None),
        *numbered(symbol_heavy_texts, 601, source="rare"),
        *numbered(symbol_heavy_texts, 602, lang=None),
        *numbered(
            [random_text(1, 60).upper(), random_text(1, 49), None], 603, source=None
        ),
    ]
    docs = create_df(
        strained,
        plain_rows + wiki_rows + german_rows + passing_rows + failing_rows + plain_rows,
    )
    filtered_df = quality_rules.drop_low_quality(docs, QualityRules(min_group=20))
    assert count_rows_by(filtered_df, "doc_id") == count_rows_by(
        plain_rows + wiki_rows + german_rows + passing_rows + plain_rows, "doc_id"
    )


def test_merged_histograms_approximate_exact_iqr_thresholds(spark):
    lengths = np.random.default_rng(0).integers(3, 40, 300)
    texts = (" ".join(f"{i:0{length}}" for i in range(50)) for length in lengths)
    counts_df = quality_rules.with_counts(create_df(spark, numbered(texts)))
    histograms = [
        quality_rules.build_histograms(counts_df.filter(f"doc_id % 2 = {remainder}"))
        for remainder in (0, 1)
    ]
    thresholds = (
        quality_rules.compute_thresholds(histograms[0].union(histograms[1]))
        .first()
        .word_length
    )
    q1, q3 = np.quantile(lengths, [0.25, 0.75], method="inverted_cdf")
    margin = 3 * (q3 - q1)
    assert tuple(thresholds) == pytest.approx((q1 - margin, q3 + margin), rel=0.04)


def test_quality_verdicts_on_sample_data(spark, sample_dir):
    results = queries.quality_verdicts(spark, sample_dir).toArrow().to_pylist()
    columns = "doc_id", *COUNT_COLUMNS, "base_failed"
    assert count_rows_by(results, *columns) == count_rows_by(
        map(by_loops, sample(sample_dir)), *columns
    )
    assert not any(row["kept"] and row["base_failed"] for row in results)
    labels = {row["doc_id"]: row["quality"] for row in sample(sample_dir, "labels")}
    evaluation_rows = [
        row for row in results if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert (
        np.mean([row["kept"] for row in evaluation_rows if labels[row["doc_id"]]])
        > 0.98
    )
    assert (
        np.mean([row["kept"] for row in evaluation_rows if not labels[row["doc_id"]]])
        < 0.3
    )
