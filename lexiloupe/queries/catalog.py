"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from lexiloupe.queries import (
    feature_sets,
    run_status,
    sentiment,
    statistics,
    text,
    themes,
    vectors,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every query function with the signature `(spark, sf_dir)`, keyed by name."""
    return {
        name: function
        for module in (
            text,
            vectors,
            statistics,
            feature_sets,
            run_status,
            sentiment,
            themes,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if list(inspect.signature(function).parameters) == ["spark", "sf_dir"]
    }
