"""Detect benchmark contamination in training documents using the ``postings`` positional index."""

from contextlib import nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewick.llm import postings
from tapewick.llm.frames import pack_row, staged, unpack_row


def build_benchmark_ngrams(benchmark_df: DataFrame, ngram_size: int = 13) -> DataFrame:
    """Return each distinct benchmark n-gram as ``words``, with the ``item_ids`` that contain it.

    An item shorter than ``ngram_size`` produces one n-gram, and an item with no words produces none.
    """
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), postings.words().alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - ngram_size + 1, F.lit(1))
    )
    ngrams = F.transform(starts, lambda start: F.slice("words", start, ngram_size))
    return (
        items_df.filter(F.size("words") > 0)
        .select("item_id", F.explode(ngrams).alias("words"))
        .groupBy("words")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def with_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
    slop: int = 0,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` (sorted strings) and ``contaminated``.

    ``n_hit`` counts the words covered by a benchmark n-gram match. A document is contaminated if
    it has matches covering at least ``min_percent`` percent of its words. ``slop`` also allows
    matches with slightly shifted word positions. Pass a precomputed ``index`` to check multiple
    benchmarks against the same corpus.

    Null text has no words. Each row is evaluated on its own text, regardless of ``doc_id``. Item
    ids are deduplicated; items with a null id still match but are omitted from ``item_ids``.
    Existing columns with the output names are replaced. Empty input produces empty output, and an
    empty benchmark produces no matches.
    """
    scored_df = _score_contamination(
        docs_df, benchmark_df, ngram_size, min_percent, slop, index
    )
    row = F.col("row")
    for name in ("n_words", "n_hit", "item_ids", "contaminated"):
        row = row.withField(name, F.col(name))
    return scored_df.select(row.alias("row")).select("row.*")


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int = 13,
    min_percent: int = 5,
) -> DataFrame:
    """Drop the rows that ``with_contamination`` would flag, leaving the rest unchanged."""
    scored_df = _score_contamination(
        docs_df, benchmark_df, ngram_size, min_percent, slop=0, index=None
    )
    return scored_df.filter("NOT contaminated").select("row.*")


def _score_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    ngram_size: int,
    min_percent: int,
    slop: int,
    index: DataFrame | None,
) -> DataFrame:
    """Return each input row as a ``row`` struct, with its contamination metrics and flag."""
    if ngram_size < 1:
        raise ValueError("A window needs at least one word")
    ngrams_df = build_benchmark_ngrams(benchmark_df, ngram_size)
    with (
        staged(postings.build_postings(docs_df))
        if index is None
        else nullcontext(index)
    ) as index:
        matched_df = postings.with_phrase_matches(
            pack_row(docs_df, "doc_id"), index, ngrams_df, slop
        )

    def get_match_positions(match: Column) -> Column:
        end_offset = F.size(match["phrase"]["words"]) - 1
        spans = F.transform(
            match["starts"], lambda start: F.sequence(start, start + end_offset)
        )
        return F.array_distinct(F.flatten(spans))

    def count_matched_words(num_words: Column) -> Column:
        positions = F.array_distinct(
            F.flatten(F.transform("matches", get_match_positions))
        )
        return F.size(F.filter(positions, lambda position: position < num_words)).cast(
            "long"
        )

    has_matches = F.size("matches") > 0
    metrics_df = matched_df.withColumn("n_words", postings.word_count()).withColumns(
        {
            "row": unpack_row(),
            "n_hit": F.transform(F.array("n_words"), count_matched_words)[0],
            "item_ids": F.array_sort(
                F.array_distinct(F.flatten("matches.phrase.item_ids"))
            ),
        }
    )
    meets_threshold = F.col("n_hit") * 100 >= F.col("n_words") * min_percent
    return metrics_df.withColumn("contaminated", has_matches & meets_threshold)
