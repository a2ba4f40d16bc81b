"""Quality rules with adaptive thresholds per language and source.

Each signal is summarized in a logarithmic quantile sketch (DDSketch; Masson, Rim and Lee, 2019).
Sketches merge by adding counts, so tasks can aggregate before the shuffle and the result is
independent of partitioning. Thresholds are based on each group's interquartile range (IQR).
Unlike fixed percentile cutoffs, they drop no rows from a group that has no outliers.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewick.llm import arrays
from tapewick.llm.frames import (
    skew_join_as_struct,
    flat_map,
    pack_row,
    stored,
    unpack_row,
    with_struct_fields,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_EXTRA_COUNT_COLUMNS = ("n_dup_line_words", "n_upper_words")
_SYMBOLS = b"#*$%&|<>"

# Sketches have 1% relative accuracy and treat values below the floor as zero.
_BIN_GROWTH = 1.02
_ZERO_FLOOR = 1e-4


class QualitySignal(NamedTuple):
    """A count normalized by the number of words. ``min_spread`` is a lower bound on its IQR."""

    count: str
    min_spread: float
    two_sided: bool = False


SIGNALS = {
    "word_length": QualitySignal("word_chars", 0.5, two_sided=True),
    "symbols": QualitySignal("n_symbols", 0.04),
    "duplicate_lines": QualitySignal("n_dup_line_words", 0.1),
    "repetition": QualitySignal("n_repeat_words", 0.12),
    "upper_case": QualitySignal("n_upper_words", 0.08),
}


@dataclass(frozen=True)
class QualityRules:
    """Global base limits and settings for the adaptive thresholds.

    Thresholds are ``fence`` IQRs beyond the quartiles. A language and source group with fewer than
    ``min_group`` documents falls back to the merged sketch for its language, then for the corpus.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    fence: float = 3.0
    min_group: int = 100


def with_counts(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the quality rules. All counts are zero for null text.

    ``n_words`` counts words split on ASCII whitespace, and ``word_chars`` their code points.
    ``n_symbols`` counts the characters ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that
    duplicate an earlier line, and ``n_dup_line_words`` their words. ``n_repeat_words`` counts words
    in trigrams that occur more than once in the text. ``n_upper_words`` counts uppercase words
    longer than one character.
    """
    schema = ", ".join(f"{name} long" for name in COUNT_COLUMNS + _EXTRA_COUNT_COLUMNS)
    return with_struct_fields(
        docs, arrays.make_sliced_udf(_compute_counts, schema)("text")
    )


def build_histograms(
    counts_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Count ``documents`` in each logarithmic ``bin`` by ``lang``, ``source`` and ``signal``.

    Documents that fail the base limits are excluded. Results can be merged with a union.
    """
    bins = [
        F.struct(
            F.lit(name).alias("signal"), _log_bin(_signal_value(signal)).alias("bin")
        )
        for name, signal in SIGNALS.items()
    ]
    binned = counts_df.select(
        "lang", "source", F.inline(F.when(~_fails_base_limits(rules), F.array(*bins)))
    )
    return binned.groupBy(*binned.columns).agg(F.count("*").alias("documents"))


def compute_thresholds(
    histograms: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per ``lang`` and ``source`` with each signal's ``low`` and ``high`` bounds."""
    histograms = stored(histograms)
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    scopes = F.explode(F.array(F.array(lang, source), F.array(lang), F.array())).alias(
        "scope"
    )
    merged = (
        histograms.select("*", scopes)
        .groupBy("scope", "signal", "bin")
        .agg(F.sum("documents").alias("documents"))
    )
    sketch_window = Window.partitionBy("scope", "signal")
    total = F.sum("documents").over(sketch_window)
    ranked = merged.withColumns(
        {
            "total": total,
            "rank": F.sum("documents").over(sketch_window.orderBy("bin")) / total,
        }
    )
    thresholds = (
        ranked.filter((F.col("total") >= rules.min_group) | (F.size("scope") == 0))
        .groupBy("scope")
        .agg(*(_iqr_bounds(name, rules.fence).alias(name) for name in SIGNALS))
    )
    return (
        histograms.select("lang", "source")
        .distinct()
        .select("*", scopes)
        .join(thresholds, "scope")
        .groupBy("lang", "source")
        .agg(*(F.max_by(name, F.size("scope")).alias(name) for name in SIGNALS))
    )


def with_quality_flags(
    counts_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``failed_signals`` (signals outside their thresholds) and ``kept``.

    ``counts_df`` is the output of ``with_counts`` and is scanned twice. A null language or source
    forms its own group, duplicate rows are counted individually, and thresholds are inclusive.
    Existing output columns are overwritten, and empty input produces empty output.
    """
    thresholds = compute_thresholds(build_histograms(counts_df, rules), rules)
    join_keys = {"lang": F.col("lang"), "source": F.col("source")}
    joined, struct_name = skew_join_as_struct(
        counts_df, thresholds, F.col("word_chars"), **join_keys
    )
    violations = [
        F.when(
            ~_signal_value(signal).between(
                F.col(struct_name)[name]["low"], F.col(struct_name)[name]["high"]
            ),
            name,
        )
        for name, signal in SIGNALS.items()
    ]
    flags = {
        "base_failed": _fails_base_limits(rules),
        "failed_signals": F.array_compact(F.array(*violations)),
        "kept": ~_fails_base_limits(rules) & F.coalesce(*violations).isNull(),
    }
    return joined.withColumns(flags).drop(struct_name)


def drop_low_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the unmodified rows that ``with_quality_flags`` marks as ``kept``."""
    flagged = with_quality_flags(with_counts(pack_row(docs, "lang", "source")), rules)
    return flat_map(flagged, F.when(F.col("kept"), F.array(unpack_row())))


def _fails_base_limits(rules: QualityRules) -> Column:
    n_words = F.col("n_words")
    is_repetitive = F.col("n_repeat_words") * 100 > n_words * rules.max_repeat_percent
    return (n_words < rules.min_words) | is_repetitive


def _signal_value(signal: QualitySignal) -> Column:
    return F.col(signal.count) / F.greatest("n_words", F.lit(1))


def _log_bin(value: Column) -> Column:
    return F.round(
        F.log(F.greatest(value, F.lit(_ZERO_FLOOR))) / math.log(_BIN_GROWTH)
    ).cast("int")


def _iqr_bounds(name: str, iqr_multiplier: float) -> Column:
    def quantile(rank: float) -> Column:
        reaches_rank = (F.col("signal") == name) & (F.col("rank") >= rank)
        return F.pow(F.lit(_BIN_GROWTH), F.min(F.when(reaches_rank, F.col("bin"))))

    signal = SIGNALS[name]
    q1 = quantile(0.25)
    q3 = quantile(0.75)
    margin = iqr_multiplier * F.greatest(q3 - q1, F.lit(signal.min_spread))
    low = q1 - margin if signal.two_sided else F.lit(0.0)
    return F.struct(low.alias("low"), (q3 + margin).alias("high"))


def _compute_counts(texts: pa.Array) -> pa.Array:
    def count_per_text(
        row_ids: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(row_ids, weights, len(texts)).astype(np.int64)

    words = arrays.words(texts)
    lengths = pc.utf8_length(words.distinct).to_numpy()
    is_upper = pc.utf8_is_upper(words.distinct).to_numpy(zero_copy_only=False) & (
        lengths > 1
    )

    data, offsets = arrays.get_bytes_and_offsets(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(_SYMBOLS))[data])

    lines = arrays.dictionary_encode_tokens(pc.split_pattern(texts, "\n"))
    keys = np.sort(lines.owner * len(lines.distinct) + lines.ids)
    dup_row_ids, dup_line_ids = np.divmod(
        keys[1:][np.diff(keys) == 0], max(len(lines.distinct), 1)
    )
    words_per_line = np.bincount(
        arrays.words(lines.distinct.take(dup_line_ids)).owner,
        minlength=len(dup_line_ids),
    )

    counts = [
        count_per_text(words.owner),
        count_per_text(words.owner, lengths[words.ids]),
        np.diff(np.searchsorted(symbol_positions, offsets)),
        count_per_text(dup_row_ids[words_per_line > 0]),
        count_per_text(words.owner[arrays.repeated_trigram_mask(words)]),
        count_per_text(dup_row_ids, words_per_line),
        count_per_text(words.owner[is_upper[words.ids]]),
    ]
    return pa.StructArray.from_arrays(counts, COUNT_COLUMNS + _EXTRA_COUNT_COLUMNS)
