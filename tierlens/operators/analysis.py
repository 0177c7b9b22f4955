"""Match analysis: predicted tiers, best player, match tier and player tags.

Apart from the models and a few per-cohort thresholds, each replay row contains all the inputs it
needs. The analysis therefore runs per row on slot-ordered arrays, and replays are never shuffled.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.distributed.joins import lookup
from tierlens.domain import ROW_KEY, STRATUM_KEY
from tierlens.functions.arrays import array_mean
from tierlens.functions.matches import (
    blue_won,
    is_usable,
    match_winner,
    rejection_reason,
)
from tierlens.functions.numbers import round_tier
from tierlens.functions.rosters import (
    is_first_occurrence,
    repeat_per_player,
    player_ids,
    roster,
    roster_size,
    zip_fields,
)
from tierlens.functions.tags import (
    ROLES,
    SMURF_GAP,
    STANDOUT_PERCENTILE,
    build_tag_array,
)
from tierlens.functions.times import parse_match_time
from tierlens.models.scoring import (
    MAX_MISSING_FEATURES,
    Models,
    predicted_tier,
    score_roster,
)
from tierlens.operators.percentiles import out_of_sample_percentile
from tierlens.operators.players import unpivot_statistics

# Columns that player-level operators require, for callers that persist scored replays.
SCORED_COLUMNS = ["id", "playlist_id", "tier", "players", "best_slot", "match_tier"]

_CORE_FIELDS = ("mvp", "goals", "saves", "assists", "score")


def get_rejected_replays(
    replays: DataFrame, playlists: Iterable[str] | None = None
) -> DataFrame:
    """Return replays that are invalid or outside `playlists`, with all columns and a `reason`."""
    return replays.withColumn("reason", rejection_reason(playlists)).filter(
        "reason IS NOT NULL"
    )


def _best_slot() -> Column:
    """Pick the slot by highest predicted tier, then highest score (nulls last), then lowest slot."""
    return F.expr("""-array_max(transform(
        filter(players, p -> p.predicted_tier IS NOT NULL),
        p -> struct(p.predicted_tier, p.stats_core_score, -p.slot AS precedence)
    )).precedence""")


def score_replays(
    replays: DataFrame, models: Models, max_missing: int | None = MAX_MISSING_FEATURES
) -> DataFrame:
    """Score valid replays that have a model, adding `tier`, `winner`, `players`, `best_slot` and `match_tier`.

    `players` has one struct per slot with the player's identity, core statistics and prediction.
    `match_tier` is the rounded mean of the players' already rounded tiers.
    """
    is_blue_win = blue_won()
    account_ids = player_ids(roster("id"))
    player_fields = {
        "slot": F.sequence(F.lit(0), roster_size() - 1),
        "team": repeat_per_player(F.lit("blue"), F.lit("orange")),
        "player_id": account_ids,
        "name": roster("name"),
        "winner": repeat_per_player(is_blue_win, ~is_blue_win),
        **{
            f"stats_core_{field}": roster(f"stats.core.{field}")
            for field in _CORE_FIELDS
        },
    }
    players = zip_fields(
        {
            **{name: F.col(f"facts.{name}") for name in player_fields},
            "first_listing": is_first_occurrence(F.col("facts.player_id")),
            "missing": F.col("scores.missing"),
            "raw_prediction": F.col("scores.raw_prediction"),
            "predicted_tier": F.transform(
                "scores", lambda score: predicted_tier(score, max_missing)
            ),
        }
    )
    # Reference the team columns only in the first projection: Spark prunes the scan based on it alone.
    return (
        replays.filter(is_usable(models))
        .withColumns(
            {
                "tier": F.col("min_rank.tier"),
                "winner": match_winner(),
                "facts": F.struct(
                    *(values.alias(name) for name, values in player_fields.items())
                ),
                "scores": score_roster(models),
            }
        )
        .withColumn("players", players)
        .drop("facts", "scores")
        .withColumns(
            {
                "best_slot": _best_slot(),
                "match_tier": round_tier(array_mean(F.col("players.predicted_tier"))),
            }
        )
    )


def compute_role_thresholds(
    population: DataFrame, percentile_cutoff: float = STANDOUT_PERCENTILE
) -> DataFrame:
    """Compute each cohort's minimum goals, saves and assists with a percentile above `percentile_cutoff`.

    The percentile only changes at a peer's value and just above it, so those are the candidates. The
    threshold is null if every value qualifies. The window runs over distinct values, not peer rows.
    """
    statistics = list(ROLES.values())
    value_counts = (
        unpivot_statistics(population, statistics, STRATUM_KEY)
        .filter("value IS NOT NULL")
        .groupBy(*STRATUM_KEY, "statistic", "value")
        .count()
    )
    cohort_window = Window.partitionBy(*STRATUM_KEY, "statistic")
    cumulative = F.sum("count").over(cohort_window.orderBy("value"))
    total = F.sum("count").over(cohort_window)
    equal = F.col("count")
    zero = F.lit(0)
    value = F.col("value")
    candidate = (
        F.when(out_of_sample_percentile(zero, zero, total) > percentile_cutoff, None)
        .when(
            out_of_sample_percentile(cumulative - equal, equal, total)
            > percentile_cutoff,
            value,
        )
        .when(
            out_of_sample_percentile(cumulative, zero, total) > percentile_cutoff,
            value + 1,
        )
        .otherwise(float("inf"))
    )
    threshold_aggs = [
        F.min(F.when(F.col("statistic") == index, F.col("candidate"))).alias(
            f"least_{name}"
        )
        for index, name in enumerate(statistics)
    ]
    candidates = value_counts.repartition(*STRATUM_KEY).withColumn(
        "candidate", candidate
    )
    return candidates.groupBy(STRATUM_KEY).agg(*threshold_aggs)


def tag_replays(
    scored_replays: DataFrame,
    population: DataFrame,
    percentile_cutoff: float = STANDOUT_PERCENTILE,
    smurf_gap: int = SMURF_GAP,
) -> DataFrame:
    """Add `player_tags`, the tags for each slot, by comparing players with their cohort in `population`."""

    def build_player_tags(player: Column) -> Column:
        def meets_threshold(statistic: str) -> Column:
            threshold = F.coalesce(f"least_{statistic}", F.lit(float("-inf")))
            return player[statistic] >= threshold

        is_best = player["slot"] == F.col("best_slot")
        return build_tag_array(
            player, F.col("tier"), is_best, meets_threshold, smurf_gap
        )

    return lookup(
        scored_replays,
        compute_role_thresholds(population, percentile_cutoff),
        STRATUM_KEY,
    ).select(
        *scored_replays.columns,
        F.transform("players", build_player_tags).alias("player_tags"),
    )


def analyze_replays(
    replays: DataFrame, models: Models, population: DataFrame
) -> DataFrame:
    """Score and tag every valid replay that has a model. Also supports streaming DataFrames."""
    return tag_replays(score_replays(replays, models), population)


def explode_players(replays: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Explode scored or analyzed replays to one row per roster entry, with `tags` if analyzed."""
    fields = {"player": F.col("players")}
    if "player_tags" in replays.columns:
        fields["tags"] = F.col("player_tags")
    # Use inline_outer so Spark does not infer a non-empty filter that would score each row twice.
    exploded = replays.select(
        F.col("id").alias("replay_id"),
        *STRATUM_KEY,
        "match_tier",
        "best_slot",
        *extra_columns,
        F.inline_outer(zip_fields(fields)),
    )
    is_best = F.col("player.slot").eqNullSafe(F.col("best_slot"))
    return exploded.select("*", "player.*", is_best.alias("is_best")).drop(
        "player", "best_slot"
    )


def explode_players_with_time(replays: DataFrame) -> DataFrame:
    """Return the output of `explode_players` with an added `match_time` column."""
    return explode_players(replays, parse_match_time().alias("match_time"))


def explode_tags(analyzed_replays: DataFrame) -> DataFrame:
    """Return one row per player and tag, with the tag's 1-based `position`."""
    tags = explode_players(analyzed_replays).select(
        *ROW_KEY, F.posexplode("tags").alias("index", "tag")
    )
    return tags.select(
        *ROW_KEY,
        (F.col("index") + 1).alias("position"),
        F.col("tag.name").alias("tag"),
        "tag.description",
    )
