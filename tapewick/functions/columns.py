"""General-purpose column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite, or null for null input.

    NaN yields false because Spark orders it above infinity.
    """
    return F.abs(value) < float("inf")


def is_positive(col_name: str) -> Column:
    """Return whether a value is finite and positive, or null for null input.

    Supports Parquet predicate pushdown.
    """
    return F.expr(f"{col_name} > 0 AND {col_name} < double('infinity')")


def is_not_positive(col_name: str) -> Column:
    """Return whether a value is null, NaN, infinite, zero or negative."""
    return ~F.coalesce(is_positive(col_name), F.lit(False))


def truncating_div(dividend: Column, divisor: Column) -> Column:
    """Return the exact integer quotient of longs or decimals, truncated towards zero."""
    return F.call_function("div", dividend, divisor)


def floor_to(value: Column | str, step: int) -> Column:
    """Round a long down to a multiple of ``step``, clamped to the smallest 64-bit multiple."""
    value = to_column(value)
    min_multiple = -(2**63 // step * step)
    return F.when(value < min_multiple, min_multiple).otherwise(
        value - F.pmod(value, F.lit(step))
    )


def floor_div(value: Column | str, step: int) -> Column:
    """Return the exact integer quotient, rounded towards negative infinity."""
    return truncating_div(floor_to(value, step), F.lit(step))


def explode_literals(values: Iterable) -> Column:
    """Explode a small collection of literals into one row each."""
    return F.explode(F.array(*map(F.lit, values)))


def explode_true_conditions(conditions: dict[str, Column]) -> Column:
    """Emit one row per true condition, containing the condition's name."""
    names = F.array(
        *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.explode(F.array_compact(names))


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` once per row, no matter how many downstream filters reference it.

    Catalyst inlines a projected expression into every filter that it pushes down, which would
    parse a line or message once per field. Wrapping it in a generator blocks that pushdown.
    """
    return F.explode(F.array(value))
