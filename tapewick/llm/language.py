"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary word gets the mean score of its longest known character n-grams. A text is
assigned the language with the highest total word score. Words are lowercased sequences of letters
and combining marks.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapewick.llm import arrays
from tapewick.llm.frames import (
    left_join_as_struct,
    skew_join_as_struct,
    digest,
    staged,
    stored,
    text_or_empty,
    with_struct_fields,
)
from tapewick.operators.joins import join_aggregates

UNDETERMINED = "und"

# Sentinel n-gram order for whole-word features.
_WORD_ORDER = 0

_PREDICTION_SCHEMA = "lang_pred string, score double"


class LanguageModel(NamedTuple):
    """A fitted model, stored as one ``gain`` per hashed ``feature`` and ``lang``.

    The gain is the log ratio of the feature's frequency to the minimum frequency. A language with
    no entry for a feature is penalized by scoring it at the minimum frequency.
    """

    entries: DataFrame
    max_order: int


class _ModelArrays(NamedTuple):
    """An in-memory model as parallel arrays sorted by feature hash."""

    languages: list[str]
    max_order: int
    feature: np.ndarray
    language: np.ndarray
    gain: np.ndarray


def fit(
    docs: DataFrame, max_order: int = 5, min_frequency: float = 2e-6
) -> LanguageModel:
    """Fit word and n-gram frequencies on all rows with a non-null ``lang``, including duplicates.

    A feature is kept for a language if its relative frequency among that language's features of
    the same order exceeds ``min_frequency``.
    """
    labelled_docs = docs.filter("lang IS NOT NULL").select(
        F.col("lang").cast("string"), "text"
    )
    counts = (
        labelled_docs.mapInArrow(_count_words, "lang string, word string, count long")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(
            partial(_count_features, max_order),
            "lang string, order int, feature long, count long",
        )
        .groupBy("lang", "order", "feature")
        .agg(F.sum("count").alias("count"))
    )
    with staged(counts) as staged_counts:
        totals = staged_counts.groupBy("lang", "order").agg(
            F.sum("count").alias("total")
        )
        join_keys = {"lang": F.col("lang"), "order": F.col("order")}
        joined, struct_col = skew_join_as_struct(
            staged_counts, totals, F.col("feature"), **join_keys
        )
        gain = F.log(F.col("count") / F.col(struct_col)["total"] / min_frequency).cast(
            "float"
        )
        entries = joined.select("feature", "lang", gain.alias("gain")).filter(
            "gain > 0"
        )
        return LanguageModel(stored(entries), max_order)


def with_languages(
    docs: DataFrame, model: LanguageModel, max_broadcast_entries: int = 2_000_000
) -> DataFrame:
    """Add ``lang_pred`` and its posterior probability ``score``, computed from ``text`` only.

    The model's entries are counted, and a small model is broadcast at 16 bytes per entry. A larger
    model is joined to the documents' words instead, with the same result.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if the model is
    empty. Ties resolve to the first language in code point order. Every row is scored, existing
    output columns are overwritten, and an empty input returns an empty DataFrame.
    """
    if model.entries.count() > max_broadcast_entries:
        return _predict_with_shuffle_join(docs, model)
    entries = model.entries.toArrow().sort_by("feature")
    languages = entries["lang"].unique().sort()
    columns = (
        entries["feature"],
        pc.index_in(entries["lang"], languages),
        entries["gain"],
    )
    model_data = (
        languages.to_pylist(),
        model.max_order,
        *(column.to_numpy() for column in columns),
    )
    model_bc = docs.sparkSession.sparkContext.broadcast(model_data)
    predict_udf = arrays.make_sliced_udf(
        lambda texts: _predict(_ModelArrays(*model_bc.value), texts), _PREDICTION_SCHEMA
    )
    return with_struct_fields(docs, predict_udf("text"))


def _predict_with_shuffle_join(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict languages using shuffle joins, scoring each distinct word and text once."""
    text_hash = digest(text_or_empty())
    tokenize_udf = arrays.make_sliced_udf(_extract_word_lists, "array<string>")
    features_udf = arrays.make_sliced_udf(
        partial(_extract_feature_lists, model.max_order),
        "array<struct<step: long, feature: long>>",
    )
    texts = docs.select(text_hash.alias("content"), "text").dropDuplicates(["content"])
    doc_words = texts.select("content", F.explode(tokenize_udf("text")).alias("word"))
    doc_words = stored(doc_words.groupBy("content", "word").count())
    features = (
        doc_words.select("word")
        .distinct()
        .select("word", F.posexplode(features_udf("word")))
    )
    matches = stored(
        features.select("word", "pos", "col.*").join(model.entries, "feature")
    )
    step_counts = matches.groupBy("word", "step").agg(
        F.count_distinct("pos").alias("features")
    )
    first_steps = step_counts.groupBy("word").agg(
        F.min(F.struct("step", "features")).alias("first")
    )
    word_gains = (
        matches.join(first_steps.select("word", "first.*"), ["word", "step"])
        .groupBy("word", "lang")
        .agg(F.expr("sum(gain / features) AS gain"))
    )
    ranked_losses = (
        join_aggregates(doc_words, word_gains, "word", "left")
        .groupBy("content", "lang")
        .agg(F.expr("-sum(count * gain) AS loss"))
        .groupBy("content")
        .agg(
            F.expr(
                "sort_array(collect_list(if(loss < 0, struct(loss, lang), NULL))) AS ranked"
            )
        )
    )
    # A language with no matching features for a text has a loss of 0.
    num_langs, default_lang = model.entries.agg(
        F.count_distinct("lang"), F.min("lang")
    ).first()
    best = F.get("ranked", 0)
    min_loss = F.coalesce(best["loss"], F.lit(0.0))
    unmatched_mass = (num_langs - F.size("ranked")) * F.exp(min_loss)
    sum_exp = F.aggregate(
        "ranked", unmatched_mass, lambda acc, x: acc + F.exp(min_loss - x["loss"])
    )
    predictions = ranked_losses.select(
        "content", F.coalesce(best["lang"], F.lit(default_lang)), 1 / sum_exp
    )
    joined, struct_col = left_join_as_struct(
        docs, predictions.toDF("content", "lang", "score"), content=text_hash
    )
    columns = {
        "lang_pred": F.coalesce(F.col(struct_col)["lang"], F.lit(UNDETERMINED)),
        "score": F.coalesce(F.col(struct_col)["score"], F.lit(0.0)),
    }
    return joined.withColumns(columns).drop(struct_col)


def _backoff_orders(max_order: int) -> tuple[int, ...]:
    return _WORD_ORDER, *range(max_order, 0, -1)


def _extract_word_lists(texts: pa.Array) -> pa.Array:
    words = _tokenize_words(texts)
    decoded_words = words.distinct.cast(pa.string()).take(words.ids)
    return arrays.to_list_array(decoded_words, words.owner, len(texts))


def _extract_feature_lists(max_order: int, words: pa.Array) -> pa.Array:
    """Return all features of each word, tagged with their backoff ``step``."""
    per_order = [_hash_features(words, order) for order in _backoff_orders(max_order)]
    steps, _ = arrays.expand_counts(
        np.array([len(word_idx) for word_idx, _ in per_order])
    )
    word_idx, features = map(np.concatenate, zip(*per_order))
    sort_idx = np.argsort(word_idx)
    structs = pa.StructArray.from_arrays(
        [steps[sort_idx], features[sort_idx]], ["step", "feature"]
    )
    return arrays.to_list_array(structs, word_idx[sort_idx], len(words))


def _tokenize_words(texts: pa.Array) -> arrays.EncodedTokens:
    """Split texts into words. This is slow, so most callers pass only a batch's distinct tokens."""
    tokens = arrays.dictionary_encode_tokens(
        pc.split_pattern_regex(pc.utf8_lower(texts), r"[^\pL\pM]+")
    )
    has_letter = pc.match_substring_regex(tokens.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    is_word = has_letter[tokens.ids]
    return arrays.EncodedTokens(
        tokens.owner[is_word], tokens.ids[is_word], tokens.distinct
    )


def _hash_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return word indices and feature hashes for ``order``, space-padding words if it exceeds 1."""
    if order == _WORD_ORDER:
        return np.arange(len(words)), arrays.hash_strings(words).view(np.int64)
    separator, padding = (
        pa.scalar(text, words.type) for text in ("", " " * (order > 1))
    )
    padded = pc.binary_join_element_wise(padding, words, padding, separator)
    text = arrays.get_bytes_and_offsets(padded)[0].tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(padded).to_numpy()
    word_idx, offsets = arrays.expand_counts(np.maximum(lengths - order + 1, 0))
    offsets += (np.cumsum(lengths) - lengths)[word_idx]
    hashes = np.full(len(word_idx), order, np.uint64)
    for i in range(order):
        hashes = hashes * arrays.HASH_INCREMENT + code_points[i:][offsets]
    return word_idx, arrays.mix64(hashes).view(np.int64)


def _split_by_language(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.Scalar, pa.RecordBatch]]:
    for lang in batch["lang"].unique():
        yield lang, batch.filter(pc.equal(batch["lang"], lang))


def _sum_counts(
    table: pa.Table, key: str, **constants: pa.Scalar
) -> list[pa.RecordBatch]:
    sums = table.group_by(key, use_threads=False).aggregate([("count", "sum")])
    columns = {name: pa.repeat(value, len(sums)) for name, value in constants.items()}
    return pa.table(columns | {key: sums[key], "count": sums["count_sum"]}).to_batches()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, rows in _split_by_language(batch):
            texts = arrays.fill_null_strings(rows["text"])
            partial_counts = []
            for chunk in arrays.slice_by_size(
                pc.binary_length(texts).to_numpy(), arrays.SLICE_BYTES
            ):
                tokens = arrays.words(texts[chunk])
                words = _tokenize_words(tokens.distinct)
                counts = np.bincount(tokens.ids, minlength=len(tokens.distinct))[
                    words.owner
                ]
                decoded_words = words.distinct.take(words.ids).cast(lang.type)
                partial_counts.append(
                    pa.table({"word": decoded_words, "count": counts})
                )
            yield from _sum_counts(pa.concat_tables(partial_counts), "word", lang=lang)


def _count_features(
    max_order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang, rows in _split_by_language(batch):
            for order in range(max_order + 1):
                word_idx, features = _hash_features(rows["word"], order)
                counts = pa.table(
                    {"feature": features, "count": rows["count"].take(word_idx)}
                )
                yield from _sum_counts(
                    counts, "feature", lang=lang, order=pa.scalar(order, pa.int32())
                )


def _score_words(model: _ModelArrays, words: pa.Array) -> np.ndarray:
    """Return a score matrix with one row per language and one column per word."""
    gains = np.zeros((len(model.languages), len(words)), np.float32)
    unscored_idx = np.arange(len(words))
    for order in _backoff_orders(model.max_order):
        word_idx, features = _hash_features(words.take(unscored_idx), order)
        sort_idx = np.argsort(features)
        word_idx = word_idx[sort_idx]
        features = features[sort_idx]
        entry_starts = np.searchsorted(model.feature, features)
        entry_counts = np.searchsorted(model.feature, features, "right") - entry_starts
        match_counts = np.bincount(
            word_idx[entry_counts > 0], minlength=len(unscored_idx)
        )
        feature_idx, offsets = arrays.expand_counts(entry_counts)
        entry_idx = entry_starts[feature_idx] + offsets
        matched_idx = word_idx[feature_idx]
        flat_idx = (
            model.language[entry_idx].astype(np.int64) * len(words)
            + unscored_idx[matched_idx]
        )
        np.add.at(
            gains.reshape(-1),
            flat_idx,
            (model.gain[entry_idx] / match_counts[matched_idx]).astype(np.float32),
        )
        unscored_idx = unscored_idx[match_counts == 0]
    return gains


def _predict(model: _ModelArrays, texts: pa.Array) -> pa.Array:
    tokens = arrays.words(texts)
    words = _tokenize_words(tokens.distinct)

    def sum_by_text(word_values: np.ndarray) -> np.ndarray:
        token_values = np.bincount(
            words.owner, word_values[words.ids], len(tokens.distinct)
        )
        return np.bincount(tokens.owner, token_values[tokens.ids], len(texts))

    best_lang_idx = np.full(len(texts), len(model.languages))
    scores = np.zeros(len(texts))
    if model.languages:
        has_words = sum_by_text(np.ones(len(words.distinct))) > 0
        logits = np.array([*map(sum_by_text, _score_words(model, words.distinct))])[
            :, has_words
        ]
        best_lang_idx[has_words] = logits.argmax(axis=0)
        scores[has_words] = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
    labels = pa.array([*model.languages, UNDETERMINED])
    return pa.StructArray.from_arrays(
        [labels.take(best_lang_idx), pa.array(scores)], ["lang_pred", "score"]
    )
