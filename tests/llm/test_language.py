import math
import zlib
from collections import Counter

import numpy as np
import pytest
import regex

from tapewick.llm import language, queries
from tests.llm.corpus import (
    make_document,
    create_df,
    numbered,
    make_edge_case_documents,
    sample,
)

TRAINING_TEXTS = {
    "de": "Der Hund schläft, und die Katze läuft durch die Küche. Die Zeitung ist schön.",
    "en": "The dog is sleeping, and the cat is walking through the kitchen. Die hard.",
    "ru": "Собака спит, а кошка идёт через кухню.",
}


def split_words(text: str | None) -> list[str]:
    tokens = regex.findall(r"[\p{L}\p{M}]+", (text or "").replace("İ", "i").lower())
    return [token for token in tokens if regex.search(r"\p{L}", token)]


def extract_ngrams(word: str, order: int) -> list[str]:
    padded = f" {word} " if order > 1 else word
    return (
        [padded[i : i + order] for i in range(len(padded) - order + 1)]
        if order
        else [word]
    )


def reference_language(
    text: str | None, counts: dict[int, list[Counter]]
) -> tuple[str, float]:
    log_scores = np.zeros(len(TRAINING_TEXTS))
    for word, word_count in Counter(split_words(text)).items():
        for order in (0, 5, 4, 3, 2, 1):
            if known_features := [
                f
                for f in extract_ngrams(word, order)
                if any(c[f] for c in counts[order])
            ]:
                frequencies = [
                    [c[f] / c.total() for f in known_features] for c in counts[order]
                ]
                log_scores += word_count * np.log(np.maximum(frequencies, 2e-6)).mean(
                    axis=1
                )
                break
    prediction = list(TRAINING_TEXTS)[log_scores.argmax()], 1 / sum(
        math.exp(value) for value in log_scores - log_scores.max()
    )
    return prediction if split_words(text) else ("und", 0.0)


@pytest.mark.parametrize("max_broadcast_entries", [10_000, 0])
def test_known_word_and_backoff_scores_match_reference(spark, max_broadcast_entries):
    training_rows = [
        make_document(0, text, lang=lang) for lang, text in TRAINING_TEXTS.items()
    ]
    ignored_rows = [
        make_document(1, "die die", lang=None),
        make_document(2, None),
        make_document(3, "1", lang="xx"),
    ]
    model = language.fit(create_df(spark, training_rows + ignored_rows))
    texts = [
        "die",
        "THE",
        "Schönheit",
        "thinking",
        "собаками",
        "ü",
        "q",
        "漢字",
        "4 + 4",
        "́",
    ]
    rows = numbered(texts) + make_edge_case_documents()
    results = language.with_languages(
        create_df(spark, rows), model, max_broadcast_entries
    ).collect()
    training_words = [split_words(text) for text in TRAINING_TEXTS.values()]
    counts = {
        order: [
            Counter(f for word in words for f in extract_ngrams(word, order))
            for words in training_words
        ]
        for order in range(6)
    }
    assert len(results) == len(rows)
    for row in results:
        assert (row.lang_pred, row.score) == pytest.approx(
            reference_language(row.text, counts), abs=1e-4
        )
    predictions = {row.text: row.lang_pred for row in results}
    assert [predictions[text] for text in texts[:5]] == ["de", "en", "de", "en", "ru"]


def test_fit_keeps_only_features_above_min_frequency(strained):
    model = language.fit(
        create_df(strained, numbered(["a a a b"])), max_order=1, min_frequency=0.25
    )
    assert [row.gain for row in model.entries.collect()] == pytest.approx(
        [math.log(3)] * 2
    )


def test_empty_model_predicts_undetermined_language(spark):
    model = language.fit(create_df(spark, []))
    predictions_df = language.with_languages(
        create_df(spark, numbered(["word"])), model
    )
    assert tuple(predictions_df.select("lang_pred", "score").first()) == ("und", 0)


def test_document_languages_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = {row["doc_id"]: row["lang"] for row in sample(sample_dir)}
    results = queries.document_languages(spark, sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in results
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in results if row.held_out]
        )
        > 0.95
    )
