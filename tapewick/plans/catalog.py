"""Registry of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapewick.plans import (
    bars,
    candles,
    charts,
    estimates,
    feed,
    indexes,
    indicators,
    lake,
    live,
    market,
    publishing,
    quality,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOB_MODULES = (lake, publishing, feed, candles, live, indexes, charts)
_ANALYSIS_MODULES = (quality, bars, indicators, market, estimates)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _JOB_MODULES + _ANALYSIS_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
