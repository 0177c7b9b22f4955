"""Deterministic random sampling with exact sample sizes.

Rows are ordered by a seeded hash of their key, so results do not depend on input order,
partitioning or task retries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.distributed.joins import JoinSide, lookup, prepare_join_side
from tierlens.distributed.ordered import top_per_group
from tierlens.domain import SEED, STRATUM_KEY

SPLITS = ("population", "test", "train")

# Players per cohort in a population of the default size with all 22 tiers present.
COHORT_SIZE = 136

_SAMPLE_KEY = ["replay_id", "player_id"]

HOLDOUT_SHARE = Fraction(1, 4)

_BANDS_PER_HALVING = 8


@dataclass(frozen=True)
class SplitSizes:
    """Nominal split sizes. Each is divided by the number of tiers to give a quota per stratum."""

    population: int = 3000
    test: int = 3000


def _seeded_hash(salt: str, seed: int, key: Sequence[str]) -> Column:
    return F.xxhash64(F.lit(f"{salt}:{seed}"), *key)


def stratified_sample(players: DataFrame, quota: int, seed: int = SEED) -> DataFrame:
    """Sample up to `quota` rows per stratum, with their sampling order in `position`. Ids must be unique.

    Sampling a union of samples equals sampling the union of their inputs, which allows incremental updates.
    """
    hashed = players.withColumn("luck", _seeded_hash("sample", seed, ["id"]))
    return top_per_group(hashed, STRATUM_KEY, ["luck", "id"], quota).drop("luck")


def stratum_quotas(players: DataFrame, sizes: SplitSizes = SplitSizes()) -> DataFrame:
    """Compute the row count, quotas and shortfall for the cross product of observed playlists and tiers."""
    counts = players.groupBy(STRATUM_KEY).count()
    playlists = (
        counts.withColumn("tiers", F.collect_set("tier").over(Window.partitionBy()))
        .groupBy("playlist_id", "tiers")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("tier", "count"))).alias(
                "counts"
            )
        )
    )
    strata = playlists.withColumn("tier", F.explode("tiers")).select(
        *STRATUM_KEY,
        F.coalesce(F.try_element_at("counts", F.col("tier")), F.lit(0)).alias(
            "players"
        ),
        F.size("tiers").alias("tier_count"),
        F.expr(f"int({sizes.population} div size(tiers))").alias("population_quota"),
        F.expr(f"int({sizes.test} div size(tiers))").alias("test_quota"),
    )
    shortfall = F.expr("greatest(population_quota + test_quota - players, 0)")
    return strata.withColumns({"shortfall": shortfall, "can_split": shortfall == 0})


def sample_splits(
    players: DataFrame, population_quota: int, test_quota: int, seed: int = SEED
) -> DataFrame:
    """Return `(id, split)` for the sampled rows, filling population before test. The rest are training rows."""
    sampled = stratified_sample(
        players.select("id", *STRATUM_KEY), population_quota + test_quota, seed
    )
    split = F.when(F.col("position") <= population_quota, "population").otherwise(
        "test"
    )
    return sampled.select("id", split.alias("split"))


def assign_splits(players: DataFrame, assignments: DataFrame) -> DataFrame:
    """Label every player row with its `split`, given the output of `sample_splits`."""
    split = F.coalesce("split", F.lit("train"))
    return lookup(players, assignments, ["id"]).select(
        *players.columns, split.alias("split")
    )


def with_split_sizes(quotas: DataFrame) -> DataFrame:
    """Add a row count column per split for each stratum, derived from the quotas without sampling."""
    population_size = F.least("players", "population_quota")
    test_size = F.least(F.col("players") - population_size, F.col("test_quota"))
    return quotas.withColumns(
        dict(
            zip(
                SPLITS,
                (
                    population_size,
                    test_size,
                    F.col("players") - population_size - test_size,
                ),
            )
        )
    )


def split_distribution(quotas: DataFrame) -> DataFrame:
    """Count the rows in each split by tier, by playlist and overall."""
    split_counts = with_split_sizes(quotas).unpivot(
        STRATUM_KEY, list(SPLITS), "split", "rows"
    )
    by_tier = F.grouping("tier") == 0
    by_playlist = F.grouping("playlist_id") == 0
    dimension = F.when(by_tier, "tier").when(by_playlist, "playlist").otherwise("all")
    member = F.coalesce(F.col("tier").cast("string"), "playlist_id", F.lit("all"))
    return (
        split_counts.filter("rows > 0")
        .groupingSets(
            [["split", "tier"], ["split", "playlist_id"], ["split"]],
            "split",
            *STRATUM_KEY,
        )
        .agg(dimension.alias("dimension"), F.sum("rows").alias("n"))
        .select("split", "dimension", member.alias("member"), "n")
    )


def _sampled_keys(*samples: DataFrame) -> JoinSide:
    return prepare_join_side(
        reduce(
            DataFrame.union, (sample.select(_SAMPLE_KEY) for sample in samples)
        ).distinct()
    )


def exclude_sampled(players: DataFrame, *samples: DataFrame) -> DataFrame:
    """Return the player rows whose `(replay_id, player_id)` is not in any of the samples."""
    return (
        _sampled_keys(*samples).unmatched(players, _SAMPLE_KEY) if samples else players
    )


def only_sampled(players: DataFrame, sample: DataFrame) -> DataFrame:
    """Return the player rows whose `(replay_id, player_id)` is in the sample."""
    return _sampled_keys(sample).matched(players, _SAMPLE_KEY)


def _sampling_sort_key(salt: str, seed: int, key: Sequence[str]) -> Column:
    return F.struct(_seeded_hash(salt, seed, key).alias("luck"), *key)


def _compute_cutoffs(df: DataFrame, sort_key: Column, fraction: Fraction) -> DataFrame:
    """Find each playlist's inclusive `cutoff` sort key, selecting exactly `fraction` of its rows, rounded up.

    The hash is uniformly distributed, so the cutoff is close to its expected value. Rows are counted
    in bands that narrow geometrically towards that value. There are only a few hundred bands, and the
    one containing the cutoff has at most about sqrt(n) of the n rows. Only that band is sorted.
    """
    distance = sort_key["luck"] / 2.0**64 + (0.5 - float(fraction))
    band = F.signum(distance) * F.floor(
        _BANDS_PER_HALVING * (F.log2(F.abs(distance)) + 128)
    )
    banded_keys = df.select(
        "playlist_id",
        sort_key.alias("cutoff"),
        F.coalesce(band.cast("int"), F.lit(0)).alias("band"),
    )
    playlist_window = Window.partitionBy("playlist_id")
    target_count_sql = f"(total * {fraction.numerator} + {fraction.denominator - 1}) div {fraction.denominator}"
    cutoff_bands = (
        banded_keys.groupBy("playlist_id", "band")
        .count()
        .withColumns(
            {
                "through": F.sum("count").over(playlist_window.orderBy("band")),
                "total": F.sum("count").over(playlist_window),
            }
        )
        .withColumn("wanted", F.expr(f"{target_count_sql} - (through - count)"))
        .filter("wanted BETWEEN 1 AND count")
        .select("playlist_id", "band", "wanted")
    )
    return (
        lookup(banded_keys, cutoff_bands, ["playlist_id", "band"], "inner")
        .withColumn("place", F.row_number().over(playlist_window.orderBy("cutoff")))
        .filter("place = wanted")
        .select("playlist_id", "cutoff")
    )


def build_holdout_splitter(
    df: DataFrame,
    key: Sequence[str],
    fraction: Fraction = HOLDOUT_SHARE,
    seed: int = SEED,
) -> Callable[[DataFrame], DataFrame]:
    """Build a splitter that holds out exactly `fraction` of each playlist's rows, rounded up.

    `key` must uniquely identify a row. The split is defined by one cutoff per playlist. The returned
    function adds a `held_out` flag to `df`, or to any other table with the same playlists and keys.
    """
    sort_key = _sampling_sort_key("holdout", seed, key)
    cutoffs = prepare_join_side(_compute_cutoffs(df, sort_key, fraction)).table

    def add_holdout_flag(table: DataFrame) -> DataFrame:
        joined = table.join(cutoffs, "playlist_id", "left")
        return joined.withColumn("held_out", sort_key <= F.col("cutoff")).drop("cutoff")

    return add_holdout_flag


def holdout_split(
    df: DataFrame,
    key: Sequence[str],
    fraction: Fraction = HOLDOUT_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Add `held_out` using `build_holdout_splitter`. Pass replays rather than players to hold out matches."""
    return build_holdout_splitter(df, key, fraction, seed)(df)


def assign_folds(players: DataFrame, num_folds: int, seed: int = SEED) -> DataFrame:
    """Distribute each playlist's replays evenly across folds, adding a zero-based `fold` column."""
    sort_key = _sampling_sort_key("folds", seed, ["replay_id"])
    replays = players.select("playlist_id", "replay_id").distinct()
    assigned = players.withColumn("fold", F.lit(0))
    for boundary in range(1, num_folds):
        assigned = (
            lookup(
                assigned,
                _compute_cutoffs(replays, sort_key, Fraction(boundary, num_folds)),
                ["playlist_id"],
            )
            .withColumn(
                "fold", F.col("fold") + (sort_key > F.col("cutoff")).cast("int")
            )
            .drop("cutoff")
        )
    return assigned
