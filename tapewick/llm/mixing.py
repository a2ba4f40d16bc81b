"""Mix sources to target weights by capped water-filling, using only built-in DataFrame functions.

Sizes are counts of words delimited by ASCII whitespace. Planning aggregates one narrow row per
document into one row per source, so text is not shuffled as long as the per-source plans are small
enough to broadcast.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapewick.llm.frames import (
    left_join_as_struct,
    skew_join_as_struct,
    flat_map,
    pack_row,
    staged,
    stored,
    text_or_empty,
    unpack_row,
    with_global_rank,
)

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Number of leading bits of the sampling hash used to split each source into buckets.
_BUCKET_BITS = 12


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings: ``budget`` scales the corpus size and ``max_epochs`` caps each source."""

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget < 0 or self.max_epochs < 0:
            raise ValueError("The budget and the epochs cannot be negative")


def cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_global_rank(
        docs.select("source").distinct(), F.asc_nulls_last("source")
    )
    cycle_idx = (F.col("rank") % len(weight_cycle)).cast("int")
    weight = F.lit([float(value) for value in weight_cycle])[cycle_idx]
    return sources.select("source", weight.alias("weight"))


def with_repetitions(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``size``, ``source_size``, the source's ``target`` and the row's ``repetitions``.

    ``weights`` has ``source`` and ``weight`` columns. Sources without a positive weight get a
    target of 0, and weights of duplicate sources are summed. Each document is repeated once per
    full epoch of its source. The fractional epoch samples documents in seeded hash order while
    that moves the source closer to its target, so the error is at most half of one sampling unit.

    A null source forms its own group, and null text has size 0. Duplicates are counted: rows with
    the same ``doc_id`` (including null) and text form one sampling unit and are included or
    excluded together. Existing output columns are overwritten, and an empty input returns an empty
    DataFrame.
    """
    word_count = F.regexp_count(text_or_empty(), F.lit(_WORD_PATTERN)).cast("long")
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id", "text")
    with staged(
        docs.select("source", word_count.alias("size"), sample_hash.alias("draw"))
    ) as doc_stats:
        targets = allocate_targets(_aggregate_sources(doc_stats, weights), config)
        plans = _with_cutoffs(targets, doc_stats)
        joined, struct_col = skew_join_as_struct(
            docs, plans, sample_hash, source=F.col("source")
        )
    plan = F.col(struct_col)
    is_sampled = (_draw_bucket(sample_hash) < plan["last_lot"]) | (
        sample_hash <= plan["last_draw"]
    )
    columns = {
        "size": word_count,
        "source_size": plan["source_size"],
        "target": plan["target"],
        "repetitions": plan["epochs"] + F.when(is_sampled, 1).otherwise(0),
    }
    return joined.withColumns(columns).drop(struct_col)


def mix_corpus(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row as planned by ``with_repetitions``, numbering the copies in ``epoch``."""
    planned_docs = with_repetitions(pack_row(docs, "doc_id", "source"), weights, config)
    copies = F.array_repeat(unpack_row(), F.col("repetitions").cast("int"))
    return flat_map(
        planned_docs, F.transform(copies, lambda row, i: row.withField("epoch", i))
    )


def allocate_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add a ``target`` word count to each source based on its ``source_size`` and ``weight``.

    Each iteration caps the sources that reach their limit at the current water level and splits
    the remaining budget among the others by weight. If every source is capped, the mix stays
    below its budget.
    """
    sources = stored(sources)
    cap = F.col("source_size") * float(config.max_epochs)
    weight = F.col("weight")
    water_level, prev_num_capped = 0.0, None
    while True:
        is_capped = cap <= weight * water_level
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, weight * water_level))
        water_level = max(
            water_level, (config.budget * total_words - capped_words) / uncapped_weight
        )
        prev_num_capped = num_capped


def _aggregate_sources(doc_stats: DataFrame, weights: DataFrame) -> DataFrame:
    weight = F.greatest(F.nanvl(F.col("weight").cast("double"), F.lit(0.0)), F.lit(0.0))
    combined = doc_stats.unionByName(
        weights.select("source", weight.alias("weight")), True
    )
    return combined.groupBy("source").agg(
        F.coalesce(F.sum("size"), F.lit(0)).alias("source_size"),
        F.coalesce(F.sum("weight"), F.lit(0.0)).alias("weight"),
    )


def _draw_bucket(sample_hash: Column) -> Column:
    return F.shiftright(sample_hash, 64 - _BUCKET_BITS)


def _with_cutoffs(targets: DataFrame, doc_stats: DataFrame) -> DataFrame:
    """Add the full ``epochs`` count and the fractional epoch's ``last_lot`` and ``last_draw``.

    Cumulative bucket sizes locate the cutoff bucket (``last_lot``), so only that bucket has to be
    sorted to find the cutoff hash (``last_draw``).
    """
    source = F.col("source")
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    targets = targets.withColumn("epochs", epochs)
    quotas = targets.selectExpr("source", "target - epochs * source_size AS words")

    def compute_remaining_quota(
        df: DataFrame, quota_col: str, sort_col: str
    ) -> DataFrame:
        """Return each ``sort_col`` group's size and the source's word quota remaining before it."""
        group_sizes = (
            df.withColumn("words", F.col(quota_col)["words"])
            .filter("words > 0")
            .groupBy("source", "words", sort_col)
            .agg(F.sum("size").alias("size"))
        )
        running_total = F.sum("size").over(
            Window.partitionBy("source").orderBy(sort_col)
        )
        return group_sizes.withColumn(
            "words", F.col("words") - (running_total - F.col("size"))
        )

    doc_stats = doc_stats.withColumn("lot", _draw_bucket(F.col("draw")))
    buckets = doc_stats.groupBy("source", "lot").agg(F.sum("size").alias("size"))
    cutoff_buckets = compute_remaining_quota(
        *left_join_as_struct(buckets, quotas, source=source), "lot"
    )
    cutoff_buckets = cutoff_buckets.filter("words > 0 AND words <= size")
    cutoff_join = skew_join_as_struct(
        doc_stats, cutoff_buckets, F.col("draw"), source=source, lot=F.col("lot")
    )
    cutoffs = (
        compute_remaining_quota(*cutoff_join, "draw")
        .groupBy("source")
        .agg(
            _draw_bucket(F.max("draw")).alias("last_lot"),
            F.max(F.when(F.expr("2 * words >= size"), F.col("draw"))).alias(
                "last_draw"
            ),
        )
    )
    joined, struct_col = left_join_as_struct(targets, cutoffs, source=source)
    return joined.select(
        *targets.columns, f"{struct_col}.last_lot", f"{struct_col}.last_draw"
    )
