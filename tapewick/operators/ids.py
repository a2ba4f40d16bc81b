"""Exact trade id bitmaps, stored as one 64-bit ``mask`` per symbol and ``word`` index.

A symbol's ids are consecutive, so a bitmap has up to 64 times fewer rows to shuffle or
broadcast than a list of ids. Sparse ids cost no more than the list.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapewick.operators.gaps import find_gaps_between_runs
from tapewick.operators.joins import broadcast_lookup_join

_WORD_BITS = 6
_WORD_SIZE = 1 << _WORD_BITS


def word_index() -> Column:
    return F.shiftright("id", _WORD_BITS).alias("word")


def bit_mask() -> Column:
    """Return a mask with only the bit for this row's id set."""
    return F.expr(f"1L << int(id & {_WORD_SIZE - 1})")


def build_bitmaps(df: DataFrame) -> DataFrame:
    """Aggregate ids into one bitmask per symbol and word."""
    return df.groupBy("symbol", word_index()).agg(F.bit_or(bit_mask()).alias("mask"))


def with_membership(df: DataFrame, bitmaps: DataFrame, output_col: str) -> DataFrame:
    """Add a boolean column indicating whether each row's id is in ``bitmaps``."""
    is_member = F.coalesce("mask", F.lit(0)).bitwiseAND(bit_mask()) != 0
    joined = broadcast_lookup_join(
        df.select("*", word_index()), bitmaps, ["word", "symbol"], "left"
    )
    return joined.select(*df.columns, is_member.alias(output_col))


def find_duplicate_candidates(df: DataFrame) -> DataFrame:
    """Return bitmaps containing every duplicate id, possibly with a few false positives.

    XOR cancels ids that occur an even number of times. If those do not account for all excess
    rows in a word, some id occurs at least three times, and every id present in it is included.
    """
    present_mask = F.bit_or(bit_mask())
    even_mask = present_mask.bitwiseXOR(F.bit_xor(bit_mask()))
    duplicate_count = F.count("*") - F.bit_count(present_mask)
    mask = F.when(duplicate_count == F.bit_count(even_mask), even_mask).otherwise(
        present_mask
    )
    return (
        df.groupBy("symbol", word_index()).agg(mask.alias("mask")).filter("mask <> 0")
    )


def find_missing_ranges(df: DataFrame) -> DataFrame:
    """Return the existing ids ``before`` and ``after`` each gap in a symbol's id sequence."""
    bit_positions = build_bitmaps(df).withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.lit(_WORD_SIZE - 1)))
    )
    run_starts = bit_positions.filter("bit_get(mask & ~(mask << 1), place) = 1")
    # Adding one clears exactly the trailing one bits, which isolates the run.
    run_length = F.expr(
        "bit_count((mask >>> place) & ~coalesce(try_add(mask >>> place, 1), 0))"
    )
    first_id = F.shiftleft("word", _WORD_BITS) + F.col("place")
    runs = run_starts.withColumns(
        {"first": first_id, "last": first_id + (run_length - 1)}
    )
    return find_gaps_between_runs(runs, "symbol", "first", "last")
