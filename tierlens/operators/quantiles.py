"""Approximate quantiles of many statistics at once, using KLL sketches (Karnin, Lang and Liberty, 2016)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.domain import SERIES_KEY, STRATUM_KEY

# The sketch is exact for up to this many values. Beyond that, the rank error of every quantile is at
# most 0.35% with 99% confidence, and the probability of a larger error has a Gaussian tail.
_SKETCH_SIZE = 800

# Each task shuffles one sketch per series regardless of its input size, so the task count is capped.
# Sketches are merged in two stages, with a fan-in of at most a few hundred in each.
_MAX_TASKS = 20_000
_TASKS_PER_MERGE = 200


def approximate_quantiles(
    players: DataFrame, statistics: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Compute the non-null count `n` and the `quantiles` at `probabilities` per stratum and statistic index.

    Quantiles are always observed values, never interpolated. Sketching the columns in wide format is
    several times faster than unpivoting first, since Spark would then sort all the unpivoted rows.
    """
    sketches_sql = ", ".join(
        f"kll_sketch_agg_double(nanvl(double(`{name}`), null), {_SKETCH_SIZE})"
        for name in statistics
    )
    ranks_sql = ", ".join(f"{probability}d" for probability in probabilities)
    quantiles = F.expr(f"kll_sketch_get_quantile_double(sketch, array({ranks_sql}))")
    return (
        players.coalesce(_MAX_TASKS)
        .withColumn("part", F.expr(f"spark_partition_id() div {_TASKS_PER_MERGE}"))
        .groupBy(*STRATUM_KEY, "part")
        .agg(F.expr(f"array({sketches_sql})").alias("sketches"))
        .select(
            *STRATUM_KEY, F.posexplode_outer("sketches").alias("statistic", "sketch")
        )
        .groupBy(SERIES_KEY)
        .agg(F.expr(f"kll_merge_agg_double(sketch, {_SKETCH_SIZE})").alias("sketch"))
        .withColumn("n", F.kll_sketch_get_n_double("sketch"))
        .withColumn("quantiles", F.when(F.col("n") > 0, quantiles))
        .drop("sketch")
    )
