"""Predefined reports and jobs over a data folder, each with the signature `(spark, data_dir)`.

The folder's tables are described in the README. Queries that run a job write its output to a new
folder under `spark.checkpoint.dir` and return rows read from there. To configure the output folder
or any other setting, call the job in `tierlens.plans` or `tierlens.streaming` directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tierlens.queries import (
    analysis,
    corpus,
    evaluation,
    preparation,
    statistics,
    store,
    streams,
    training,
)


def catalog() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (
            corpus,
            store,
            preparation,
            analysis,
            evaluation,
            statistics,
            training,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
