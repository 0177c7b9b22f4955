"""Feature attribution for tier predictions, using cohort medians as the baseline."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tierlens.distributed.joins import lookup
from tierlens.distributed.ordered import add_running_totals
from tierlens.domain import ROW_KEY, SERIES_KEY, STRATUM_KEY
from tierlens.functions.matches import is_usable
from tierlens.models.forest import (
    iter_feature_matrices,
    group_by_roster,
    get_roster_indices,
)
from tierlens.models.scoring import Models, predicted_tier, roster_features
from tierlens.operators.players import unpivot_statistics
from tierlens.schema import INT, REAL, TEXT, statistic_columns, struct

_REASON_FIELDS = {
    "lifting": INT,
    "lowering": INT,
    "strength": TEXT,
    "strength_effect": REAL,
    "weakness": TEXT,
    "weakness_effect": REAL,
}
_EXPLANATION_SCHEMA = struct(missing=INT, raw_prediction=REAL, **_REASON_FIELDS)


def compute_cohort_medians(
    population: DataFrame, statistics: Sequence[str]
) -> DataFrame:
    """Return each cohort's lower median per statistic as the `typical` array, null where it has no values."""
    values = unpivot_statistics(population, statistics, STRATUM_KEY).dropna()
    counts = add_running_totals(
        values.groupBy(*SERIES_KEY, "value").count(), SERIES_KEY, ["value"], "count"
    )
    medians = counts.filter("(total - 1) div 2 BETWEEN before AND before + count - 1")
    median_maps = medians.groupBy(STRATUM_KEY).agg(
        F.map_from_entries(F.collect_list(F.struct("statistic", "value"))).alias(
            "medians"
        )
    )
    median_array = F.expr(
        f"transform(array_repeat(0, {len(statistics)}), (unused, at) -> try_element_at(medians, at))"
    )
    return median_maps.select(*STRATUM_KEY, median_array.alias("typical"))


def _find_largest_effect(
    names: pa.Array, effects: np.ndarray, sign: int
) -> list[pa.Array]:
    """Return the name and value of each player's largest effect with the given sign. The first name wins ties."""
    largest_indices = (sign * effects).argmax(axis=0)
    effect = effects[largest_indices, np.arange(len(largest_indices))]
    null_mask = sign * effect <= 0
    return [
        names.take(pa.array(largest_indices, mask=null_mask)),
        pa.array(effect, mask=null_mask),
    ]


def _explain_batch(
    forests: Models,
    statistics: list[str],
    keys: pa.Array,
    rosters: pa.ListArray,
    medians: pa.ListArray,
) -> pa.ListArray:
    roster_indices = get_roster_indices(rosters)
    players = rosters.flatten()
    # The last row is a NaN placeholder for features not in `statistics`, so they are never substituted.
    baselines = np.full((len(statistics) + 1, len(players)), np.nan)
    baselines[:-1] = (
        medians.flatten()
        .to_numpy(False)
        .reshape(len(rosters), len(statistics))[roster_indices]
        .T
    )
    effects = np.zeros_like(baselines)
    missing_counts = np.zeros(len(players), np.int32)
    predictions = np.zeros(len(players))
    for forest, row_indices, matrix, missing_mask in iter_feature_matrices(
        forests, keys.take(roster_indices), players
    ):
        cells = np.ix_(
            [
                statistics.index(name) if name in statistics else -1
                for name in forest.features
            ],
            row_indices,
        )
        substitutes = np.where(
            missing_mask | np.isnan(baselines[cells]), matrix, baselines[cells]
        )
        missing_counts[row_indices] = missing_mask.sum(axis=0)
        predictions[row_indices], effects[cells] = forest.effects(matrix, substitutes)

    effect_counts = [
        pa.array((sign * effects > 0).sum(axis=0), pa.int32()) for sign in (1, -1)
    ]
    largest_effects = [
        column
        for sign in (1, -1)
        for column in _find_largest_effect(
            pa.array(statistics, pa.string()), effects, sign
        )
    ]
    columns = [
        pa.array(missing_counts),
        pa.array(predictions),
        *effect_counts,
        *largest_effects,
    ]
    return group_by_roster(
        rosters, pa.StructArray.from_arrays(columns, _EXPLANATION_SCHEMA.names)
    )


def explain_tiers(
    replays: DataFrame, models: Models, population: DataFrame
) -> DataFrame:
    """Summarize which statistics raise or lower the prediction for each player with a predicted tier.

    A statistic's effect is the raw prediction minus the prediction with only that statistic replaced
    by its cohort median (see `compute_cohort_medians`). The effect is zero if the statistic is missing
    for the player or the whole cohort. `lifting` and `lowering` count the positive and negative effects.
    `strength` and `weakness` name the largest of each, with ties broken by name, and are null if there
    is none. Explanations are computed per replay row, before rosters are exploded.
    """
    forests = dict(models)
    features = {name for forest in forests.values() for name in forest.features}
    statistics = sorted(features.intersection(statistic_columns(population)))

    @F.arrow_udf(ArrayType(_EXPLANATION_SCHEMA))
    def explain_rosters(
        playlists: pa.Array, rosters: pa.Array, medians: pa.Array
    ) -> pa.Array:
        return _explain_batch(forests, statistics, playlists, rosters, medians)

    rosters = replays.filter(is_usable(forests)).select(
        F.col("id").alias("replay_id"),
        "playlist_id",
        "min_rank.tier",
        roster_features(forests).alias("players"),
    )
    medians = F.coalesce(
        "typical", F.array_repeat(F.lit(None).cast(REAL), len(statistics))
    )
    explained = lookup(
        rosters, compute_cohort_medians(population, statistics), STRATUM_KEY
    ).select(
        "replay_id",
        F.posexplode_outer(explain_rosters("playlist_id", "players", medians)).alias(
            "slot", "result"
        ),
    )
    tier = predicted_tier(F.col("result")).alias("predicted_tier")
    return explained.select(
        *ROW_KEY, tier, *(f"result.{name}" for name in _REASON_FIELDS)
    ).dropna(subset="predicted_tier")
