"""Percentile ranks of player statistics among peers in the same playlist and tier.

Players are never joined pairwise with their peers. Each value is ranked in one of two ways:

* by a join with a table of cumulative counts per distinct value, which works at any scale;
* when all 84 statistics are ranked and most values are distinct, by binary search over the peers'
  sorted values, provided that those are small enough to broadcast.

Both methods produce `below`, `equal` and `total` counts of non-null peer values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierlens.distributed.joins import get_broadcast_limit, lookup, prepare_join_side
from tierlens.distributed.ordered import add_running_totals
from tierlens.domain import ROW_KEY, SERIES_KEY, STRATUM_KEY
from tierlens.functions.arrays import evaluate_once
from tierlens.operators.players import with_statistic_names, unpivot_statistics
from tierlens.operators.quantiles import approximate_quantiles
from tierlens.schema import statistic_columns

_COMPARISON_OPERATORS = {"below": "<", "through": "<="}
_LIST_OVERHEAD_BYTES = 96


def out_of_sample_percentile(below: Column, equal: Column, total: Column) -> Column:
    """Return the average-rank percentile (0 to 1) of a value added to `total` peers, or 1 with no peers."""
    return (2 * below + equal + 2) / (2 * total + 2)


def in_sample_percentile(below: Column, equal: Column, total: Column) -> Column:
    """Return the average-rank percentile (0 to 1) of a value that is already one of the `total` peers."""
    return (2 * below + equal + 1) / (2 * total)


def _max_cohort_size_if_broadcastable(
    population: DataFrame, statistics: Sequence[str]
) -> int | None:
    """Return the largest cohort's size, or None if the cohorts' values exceed the broadcast limit."""
    cohort_sizes = population.groupBy(STRATUM_KEY).count()
    num_cohorts, num_rows, max_cohort_size = cohort_sizes.agg(
        F.count("*"), F.sum("count"), F.max("count")
    ).first()
    estimated_bytes = (8 * (num_rows or 0) + _LIST_OVERHEAD_BYTES * num_cohorts) * len(
        statistics
    )
    return (
        (max_cohort_size or 0)
        if estimated_bytes <= get_broadcast_limit(population.sparkSession)
        else None
    )


def _collect_sorted_cohorts(
    population: DataFrame, statistics: Sequence[str]
) -> DataFrame:
    """Aggregate each cohort into `lists`, with one sorted array of non-null values per statistic."""
    sorted_arrays_sql = ", ".join(
        f"sort_array(collect_list(nanvl(cast(`{name}` as double), null)))"
        for name in statistics
    )
    return population.groupBy(STRATUM_KEY).agg(
        F.expr(f"array({sorted_arrays_sql})").alias("lists")
    )


def _binary_search_strides(max_length: int) -> list[int]:
    """Return the strides for a binary search over at most `max_length` elements."""
    return [2**bit for bit in reversed(range(max(max_length, 1).bit_length()))]


def _binary_search_step(
    count: str, stride: int | str, operator: str, peers: str, value: str
) -> str:
    """Build the SQL for one search step: advance by `stride` if the last peer it covers satisfies the comparison."""
    return f"{count} + if(get({peers}, {count} + {stride} - 1) {operator} {value}, {stride}, 0)"


def _binary_search(df: DataFrame, max_length: int) -> DataFrame:
    """Rank each `value` within its sorted array `peers`, which has at most `max_length` elements.

    This runs 84 times per player, so the search is unrolled into one projection per step. Unlike a
    higher-order function, this stays within codegen and never copies the array.
    """
    df = df.withColumns({name: F.lit(0) for name in _COMPARISON_OPERATORS})
    for stride in _binary_search_strides(max_length):
        df = df.withColumns(
            {
                name: F.expr(
                    _binary_search_step(name, stride, operator, "peers", "value")
                )
                for name, operator in _COMPARISON_OPERATORS.items()
            }
        )
    rank_counts = F.expr(
        "struct(below, through - below AS equal, nvl(array_size(peers), 0) AS total)"
    )
    passthrough_columns = [
        name for name in df.columns if name not in ("peers", *_COMPARISON_OPERATORS)
    ]
    return df.select(
        *passthrough_columns, evaluate_once(rank_counts).alias("place")
    ).select(*passthrough_columns, "place.*")


def _value_counts(
    peers: DataFrame, statistics: Sequence[str], newcomers: DataFrame | None = None
) -> DataFrame:
    """Compute `below`, `equal` and `total` among `peers` for each distinct value in `peers` or `newcomers`."""
    values = unpivot_statistics(peers, statistics, STRATUM_KEY).withColumn(
        "equal", F.lit(1)
    )
    if newcomers is not None:
        query_values = unpivot_statistics(
            newcomers, statistics, STRATUM_KEY
        ).withColumn("equal", F.lit(0))
        values = values.unionByName(query_values)
    grouped = values.filter("value IS NOT NULL").groupBy(*SERIES_KEY, "value")
    running_totals = add_running_totals(
        grouped.agg(F.sum("equal").alias("equal")), SERIES_KEY, ["value"], "equal"
    )
    return running_totals.withColumnRenamed("before", "below")


def _rank_count_columns() -> tuple[Column, Column, Column]:
    return F.col("below"), F.col("equal"), F.col("total")


def _join_percentiles(
    players: DataFrame, counts: DataFrame, percentile: Column, columns: dict[str, str]
) -> DataFrame:
    """Join one percentile column per statistic onto `players`.

    If the full lookup table is too large to broadcast, each statistic is sized separately. Goals have
    a few heavily skewed values and must not be shuffled just because speeds have millions of distinct values.
    """
    percentile_lookup = prepare_join_side(
        counts.select(*SERIES_KEY, "value", percentile.alias("percentile"))
    )
    for index, (output_column, statistic) in enumerate(columns.items()):
        statistic_lookup = percentile_lookup.table.filter(
            F.col("statistic") == index
        ).drop("statistic")
        players = (
            players.withColumn("value", F.col(statistic).cast("double"))
            .join(
                (
                    statistic_lookup
                    if percentile_lookup.small
                    else prepare_join_side(statistic_lookup).table
                ),
                [*STRATUM_KEY, "value"],
                "left",
            )
            .select(*players.columns, F.col("percentile").alias(output_column))
        )
    return players


def cohort_percentiles(
    players: DataFrame, population: DataFrame, columns: dict[str, str]
) -> DataFrame:
    """Rank each player as if they alone were added to their cohort in `population`.

    `columns` maps each output column to the statistic it ranks. Null values get a null percentile.
    Each distinct value is ranked once and then looked up, so the cost per player is independent of cohort size.
    """
    counts = _value_counts(population, list(columns.values()), newcomers=players)
    return _join_percentiles(
        players, counts, out_of_sample_percentile(*_rank_count_columns()), columns
    )


def corpus_percentiles(players: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Compute each player's exact percentiles among all `players` in the same playlist and tier."""
    counts = _value_counts(players, list(columns.values()))
    return _join_percentiles(
        players, counts, in_sample_percentile(*_rank_count_columns()), columns
    )


def _rank_in_cohorts(
    players: DataFrame,
    population: DataFrame,
    statistics: Sequence[str],
    max_cohort_size: int | None,
) -> DataFrame:
    """Return one row per player row and statistic, with its rank counts within the player's cohort."""
    values = unpivot_statistics(players, statistics, [*ROW_KEY, *STRATUM_KEY])
    if max_cohort_size is None:
        return lookup(
            values,
            _value_counts(population, statistics, players),
            [*SERIES_KEY, "value"],
        )
    sorted_peers = _collect_sorted_cohorts(population, statistics).select(
        *STRATUM_KEY, F.posexplode("lists").alias("statistic", "peers")
    )
    return _binary_search(
        values.join(F.broadcast(sorted_peers), SERIES_KEY, "left"), max_cohort_size
    )


def _shared_statistics(players: DataFrame, population: DataFrame) -> list[str]:
    population_columns = set(population.columns)
    return [name for name in statistic_columns(players) if name in population_columns]


def percentile_profiles(players: DataFrame, population: DataFrame) -> DataFrame:
    """Compute the cohort percentile of every statistic, with one row per player row and statistic."""
    statistics = _shared_statistics(players, population)
    ranked = _rank_in_cohorts(
        players,
        population,
        statistics,
        _max_cohort_size_if_broadcastable(population, statistics),
    )
    percentile = F.when(
        F.isnotnull("value"), out_of_sample_percentile(*_rank_count_columns())
    )
    profiles = ranked.select(*ROW_KEY, "statistic", percentile.alias("percentile"))
    return with_statistic_names(profiles, statistics)


def approximate_percentile_profiles(
    players: DataFrame, num_quantiles: int = 63
) -> DataFrame:
    """Estimate the percentile of every statistic among all `players` in the same stratum.

    Each series is summarised by `num_quantiles` evenly spaced quantiles, which replace the peer values.
    The error is bounded by `1 / (2 * num_quantiles)` plus the sketch's error: about 0.012 by default.
    """
    statistics = statistic_columns(players)
    values = unpivot_statistics(players, statistics, [*ROW_KEY, *STRATUM_KEY])
    probabilities = [(index + 0.5) / num_quantiles for index in range(num_quantiles)]
    quantiles = approximate_quantiles(
        players, statistics, probabilities
    ).withColumnRenamed("quantiles", "peers")
    below, equal, _ = _rank_count_columns()
    estimate = F.least(
        (2 * below + equal) / (2 * num_quantiles) + 0.5 / F.col("n"), F.lit(1.0)
    )
    profiles = _binary_search(
        lookup(values, quantiles, SERIES_KEY), num_quantiles
    ).select(
        *ROW_KEY,
        "statistic",
        "value",
        F.when(F.col("value").isNotNull(), estimate).alias("percentile"),
    )
    return with_statistic_names(profiles, statistics)


def population_drift(players: DataFrame, population: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between players and peers, per stratum and statistic.

    The peers' empirical CDF only changes at peer values. It is therefore enough to bucket players at
    and between those values, and to compare the two CDFs at both ends of each bucket.
    """
    statistics = _shared_statistics(players, population)
    max_cohort_size = _max_cohort_size_if_broadcastable(population, statistics)
    bucket_counts = (
        _rank_in_cohorts(players, population, statistics, max_cohort_size)
        .filter("value IS NOT NULL AND total > 0")
        .groupBy(
            *SERIES_KEY,
            "below",
            "equal",
            F.col("total").cast("long").alias("population_n"),
        )
        .count()
    )
    max_buckets = None if max_cohort_size is None else 2 * max_cohort_size + 1
    cumulative_counts = add_running_totals(
        bucket_counts,
        SERIES_KEY,
        ["below", "equal"],
        "count",
        max_group_rows=max_buckets,
    )
    start_distance = F.expr("abs(before / total - below / population_n)")
    end_distance = F.expr(
        "abs((before + count) / total - (below + equal) / population_n)"
    )
    drift = cumulative_counts.groupBy(SERIES_KEY).agg(
        F.max("total").alias("corpus_n"),
        F.max("population_n").alias("population_n"),
        F.max(F.greatest(start_distance, end_distance)).alias("distance"),
    )
    return with_statistic_names(drift, statistics)


def with_cohort_size(df: DataFrame, population: DataFrame) -> DataFrame:
    """Add `cohort_size`, the number of peers with the same playlist and tier as each row."""
    cohort_sizes = population.groupBy(STRATUM_KEY).agg(
        F.count("*").alias("cohort_size")
    )
    return lookup(df, cohort_sizes, STRATUM_KEY).fillna({"cohort_size": 0})
