import hashlib
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from tapewick.llm import decontamination, postings, queries
from tapewick.llm.frames import stored
from tests.llm.corpus import (
    create_df,
    numbered,
    make_edge_case_documents,
    random_text,
    sample,
)

ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def reference_contamination(rows: list[dict], items: list[dict]) -> list[tuple]:
    ngram_index = defaultdict(set)
    for item in items:
        words = split_words(item["text"])
        for i in range(max(len(words) - 12, bool(words))):
            ngram_index[words[i : i + 13]].add(item["item_id"])
    results = []
    lengths = {len(ngram) for ngram in ngram_index}
    for row in rows:
        words = split_words(row["text"])
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for i in range(len(words) - length + 1):
                if words[i : i + length] in ngram_index:
                    hit_positions.update(range(i, i + length))
                    item_ids |= ngram_index[words[i : i + length]]
        sorted_ids = tuple(sorted(map(str, item_ids - {None})))
        is_contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(words)
        results.append(
            (row["doc_id"], len(words), len(hit_positions), sorted_ids, is_contaminated)
        )
    return results


def collect_contamination(
    spark, rows: list[dict], items: list[dict], **options
) -> Counter:
    result_df = decontamination.with_contamination(
        create_df(spark, rows), create_df(spark, items, ITEM_SCHEMA), **options
    )
    return Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result_df.collect()
    )


def test_contamination_matches_reference_on_edge_cases(spark):
    question = random_text(1, 30).split()
    texts = {
        9: " ".join(question),
        10: " ".join(question[5:20]),
        11: "Écho, TWO",
        12: "la " * 14,
        13: "?!",
        14: None,
        None: random_text(2, 13),
    }
    items = [{"item_id": item_id, "text": text} for item_id, text in texts.items()]
    items += [items[0], {"item_id": 9, "text": "one"}]
    rows = make_edge_case_documents() + numbered(
        [
            "_".join(question).replace("a", "A"),
            " ".join(question[:12]),
            " ".join(question[:13]) + " " + random_text(3, 247),
            " ".join(question[:13]) + " " + random_text(3, 248),
            " ".join(question[:6] + ["other"] + question[7:15]),
            "écho two; Écho two",
            "la " * 40,
            random_text(2, 13),
        ]
    )
    assert collect_contamination(spark, rows, items) == Counter(
        reference_contamination(rows, items)
    )


def test_empty_benchmark_yields_no_matches(spark):
    assert collect_contamination(spark, numbered(["some words"]), []) == {
        (0, 2, 0, (), False): 1
    }


@pytest.mark.parametrize("slop", [0, 2])
def test_phrase_and_proximity_search_matches_brute_force(strained, slop):
    rng = random.Random(slop)
    texts = [rng.choices("abcdefg", k=rng.randrange(40)) for _ in range(30)]
    phrases = {tuple(rng.choices("abcdefgh", k=size)) for size in (1, 2, 3, 4) * 5}
    docs = create_df(strained, numbered(map(" ".join, texts)))
    phrases_df = strained.createDataFrame(
        [(list(words),) for words in phrases], "words array<string>"
    )
    results = postings.with_phrase_matches(
        docs, stored(postings.build_postings(docs)), phrases_df, slop
    ).collect()

    def is_within_slop(word: str, text: list[str], position: int) -> bool:
        return word in text[max(position - slop, 0) : position + slop + 1]

    for row in results:
        text = texts[row.doc_id]
        occurrences = [
            (start, tuple(match.phrase.words))
            for match in row.matches
            for start in match.starts
        ]
        assert sorted(occurrences) == [
            (start, phrase)
            for start in range(len(text) + slop)
            for phrase in sorted(phrases)
            if all(
                is_within_slop(word, text, position)
                for position, word in enumerate(phrase, start)
            )
        ]
    assert len(results) == len(texts)


def test_slop_matches_passage_with_inserted_word(spark):
    words = random_text(4, 13).split()
    rows = numbered([" ".join(words[:6] + ["well"] + words[6:])])
    items = [{"item_id": 1, "text": random_text(4, 13)}]
    assert collect_contamination(spark, rows, items, slop=1) == {
        (0, 14, 14, ("1",), True): 1
    }


def test_benchmark_overlap_on_sample_data(spark, sample_dir):
    expected = reference_contamination(
        sample(sample_dir), sample(sample_dir, "benchmark")
    )
    assert any(row[-1] for row in expected)
    assert Counter(
        map(tuple, queries.benchmark_overlap(spark, sample_dir).collect())
    ) == Counter(
        (
            *fields,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            is_contaminated,
        )
        for *fields, item_ids, is_contaminated in expected
    )
