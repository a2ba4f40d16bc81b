"""Positional inverted index and phrase search, using only built-in DataFrame functions.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
As in search engines, the index is partitioned by document: each task indexes its own texts into
a segment sorted by term. Building the index requires no shuffle, regardless of term skew.
"""

import string
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewick.llm.frames import (
    left_join_as_struct,
    disable_broadcast,
    stored,
    text_or_empty,
)
from tapewick.session import broadcast_if_small

# Java regexes use a lookup table for listed characters, which is much faster than chained ranges.
_SEPARATORS = "".join(
    f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"


def words() -> Column:
    """Tokenize the ``text`` column into words. Null text yields an empty array."""
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0)


def word_count() -> Column:
    return F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")


def build_postings(docs: DataFrame) -> DataFrame:
    """Build the index to persist, with the ``term``, ``doc`` and ``position`` of every word.

    Terms and documents are hashed. Collisions only add false positives, which the search rejects.
    """
    tokens = docs.select(_doc_hash().alias("doc"), "text").select(
        "doc", F.posexplode(words()).alias("position", "word")
    )
    terms = tokens.select(F.xxhash64("word").alias("term"), "doc", "position")
    return terms.sortWithinPartitions("term")


def with_phrase_matches(
    docs: DataFrame,
    index: DataFrame,
    phrases: DataFrame,
    slop: int = 0,
    probes: int = 2,
) -> DataFrame:
    """Add ``matches``: each ``phrase`` found in the text, with zero-based word offsets ``starts``.

    ``index`` is the persisted output of ``build_postings`` for ``docs``. ``phrases`` must have a
    ``words`` array, and each match includes the full phrase row. ``slop`` is the maximum distance of
    each word from its expected position, so one passage can match at adjacent start offsets.
    Use 0 for exact phrase matching.

    The postings of each phrase's ``probes`` rarest words are shifted by their offsets in the phrase
    and intersected. The other words have long posting lists and are verified at candidate positions.
    """
    if slop < 0 or not 1 <= probes <= 30:
        raise ValueError(
            "slop cannot be negative, and probes must lie between 1 and 30"
        )
    phrase_id = F.monotonically_increasing_id().alias("number")
    phrases_with_id = stored(phrases.select(phrase_id, F.struct("*").alias("phrase")))
    candidates = (
        _intersect_postings(
            index, _select_rarest_terms(index, phrases_with_id, probes), slop
        )
        .groupBy("doc", "number")
        .agg(F.sort_array(F.collect_list("start")).alias("starts"))
        .join(broadcast_if_small(phrases_with_id), "number")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("starts", "phrase")).alias("places"))
    )
    joined, struct_name = left_join_as_struct(
        docs, disable_broadcast(stored(candidates)), doc=_doc_hash()
    )
    doc_candidates = F.col(struct_name)["places"]

    def verify_candidates(text: Column) -> Column:
        def filter_starts(candidate: Column) -> Column:
            matches_at = partial(
                _phrase_matches_at, text, candidate["phrase"]["words"], slop
            )
            return candidate.withField(
                "starts", F.filter(candidate["starts"], matches_at)
            )

        return F.filter(
            F.transform(doc_candidates, filter_starts),
            lambda candidate: F.size(candidate["starts"]) > 0,
        )

    # Wrap the words in a single-element array so the text is tokenized once for all candidates.
    matches = F.when(
        doc_candidates.isNotNull(), F.transform(F.array(words()), verify_candidates)[0]
    )
    return joined.withColumn("matches", matches.otherwise(F.array())).drop(struct_name)


def _doc_hash() -> Column:
    return F.xxhash64("doc_id", "text")


def _select_rarest_terms(
    index: DataFrame, phrases: DataFrame, probes: int
) -> DataFrame:
    """Select the rarest terms per phrase and assign each a ``bit`` in the ``all_bits`` mask."""
    terms = phrases.select(
        "number",
        F.least(F.size("phrase.words"), F.lit(probes)).alias("probes"),
        F.posexplode(F.transform("phrase.words", lambda word: F.xxhash64(word))).alias(
            "offset", "term"
        ),
    )
    query_terms = broadcast_if_small(terms.select("term").distinct())
    frequencies = index.join(query_terms, "term", "left_semi").groupBy("term").count()
    rarest_first = Window.partitionBy("number").orderBy(
        F.asc_nulls_first("count"), "offset"
    )
    return (
        terms.join(broadcast_if_small(frequencies), "term", "left")
        .withColumn("rank", F.row_number().over(rarest_first))
        .filter("rank <= probes")
        .selectExpr(
            "term",
            "number",
            "offset",
            "shiftleft(1, rank - 1) AS bit",
            "shiftleft(1, probes) - 1 AS all_bits",
        )
    )


def _intersect_postings(index: DataFrame, terms: DataFrame, slop: int) -> DataFrame:
    """Intersect the shifted postings of each phrase's ``terms`` to get candidate start positions."""
    offsets = F.sequence(F.col("offset") - slop, F.col("offset") + slop)
    return (
        index.join(
            broadcast_if_small(terms.withColumn("offset", F.explode(offsets))), "term"
        )
        .groupBy("doc", "number", "all_bits", F.expr("position - offset AS start"))
        .agg(F.bit_or("bit").alias("bits"))
        .filter("bits = all_bits AND start >= 0")
    )


def _phrase_matches_at(
    text: Column, phrase: Column, slop: int, start: Column
) -> Column:
    def is_within_slop(word: Column, offset: Column) -> Column:
        expected_pos = start + offset
        min_pos = F.greatest(expected_pos - slop, F.lit(0))
        return F.array_contains(
            F.slice(text, min_pos + 1, expected_pos + slop + 1 - min_pos), word
        )

    return F.array_min(F.transform(phrase, is_within_slop))
