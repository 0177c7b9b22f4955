"""Update a stored tag table to use percentiles from the full corpus instead of the sampled peers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierlens.distributed.joins import prepare_join_side
from tierlens.distributed.staging import materialize
from tierlens.domain import ROW_KEY, STRATUM_KEY
from tierlens.functions.tags import ROLES, STANDOUT_PERCENTILE, make_tag, tag_order
from tierlens.operators.analysis import explode_players
from tierlens.operators.percentiles import cohort_percentiles, corpus_percentiles
from tierlens.sources.versioned import SnapshotTable

_TAG_KEY = [*ROW_KEY, "tag"]


def _role_percentiles(scored: DataFrame, population: DataFrame) -> DataFrame:
    """Return the peer and corpus percentiles for each role of each player with a predicted tier."""
    players = materialize(
        explode_players(scored).select(
            *ROW_KEY, *STRATUM_KEY, "predicted_tier", *ROLES.values()
        )
    )
    old_columns, new_columns = (
        {f"{prefix}_{name}": name for name in ROLES.values()}
        for prefix in ("old", "new")
    )
    predicted = corpus_percentiles(players, new_columns).filter(
        "predicted_tier IS NOT NULL"
    )
    role_structs = F.array(
        *(
            F.struct(
                F.lit(role).alias("tag"),
                make_tag(role, F.col(name))["description"].alias("description"),
                F.col(f"old_{name}").alias("old_pct"),
                F.col(f"new_{name}").alias("new_pct"),
            )
            for role, name in ROLES.items()
        )
    )
    return cohort_percentiles(predicted, population, old_columns).select(
        *ROW_KEY, F.inline(role_structs)
    )


def retag_with_corpus_peers(
    table: SnapshotTable,
    scored: DataFrame,
    population: DataFrame,
    threshold: float = STANDOUT_PERCENTILE,
) -> DataFrame:
    """Update the role tags in `table` to match the corpus percentiles of the `scored` replays.

    Returns the inserted and deleted tags. Changes are computed against the current snapshot,
    so the job is idempotent: a second run finds no changes and publishes nothing.
    """
    snapshot = table.read()
    existing_roles = snapshot.filter(F.col("tag").isin(*ROLES)).select(
        *_TAG_KEY, F.lit(True).alias("held")
    )
    exceeds_threshold = (F.col("new_pct") > threshold).eqNullSafe(True)
    changes = materialize(
        _role_percentiles(scored, population)
        .join(existing_roles, _TAG_KEY, "left")
        .filter(exceeds_threshold != F.col("held").isNotNull())
        .withColumn("action", F.when(exceeds_threshold, "insert").otherwise("delete"))
    )
    if not changes.isEmpty():
        changed_keys = prepare_join_side(changes.select(ROW_KEY).distinct()).table
        retained = snapshot.join(changed_keys, ROW_KEY, "left_semi").drop("position")
        retained = retained.join(
            changes.filter("action = 'delete'"), _TAG_KEY, "left_anti"
        )
        merged = retained.unionByName(
            changes.filter("action = 'insert'").select(retained.columns)
        )
        tag_window = Window.partitionBy(ROW_KEY).orderBy(tag_order(F.col("tag")))
        renumbered = merged.withColumn("position", F.row_number().over(tag_window))
        table.write(
            snapshot.join(changed_keys, ROW_KEY, "left_anti")
            .unionByName(renumbered)
            .select(snapshot.columns)
        )
    return changes.select(*_TAG_KEY, "action", "old_pct", "new_pct")
