"""Account-level aggregations across all of an account's matches.

The data is heavily skewed: one account can appear in a third of all replays. Every operator here
either pre-aggregates before the shuffle or splits an account's history into blocks.
"""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tierlens.distributed.components import connected_components
from tierlens.distributed.joins import lookup
from tierlens.distributed.ordered import apply_trailing_window
from tierlens.distributed.staging import materialize
from tierlens.domain import ROW_KEY, TEAMS
from tierlens.functions.matches import is_usable
from tierlens.functions.rosters import player_ids, team_roster
from tierlens.functions.tags import ROLES, SMURF_GAP
from tierlens.functions.times import recency_sort_key
from tierlens.operators.analysis import explode_players, explode_players_with_time
from tierlens.operators.evaluation import has_tag, tier_error


def build_player_profiles(analyzed: DataFrame) -> DataFrame:
    """Build one profile per account: activity, wins, latest name and tier, and most frequent role."""
    role_counts = F.array(*(F.count_if(has_tag(role)) for role in ROLES))
    account_stats = (
        explode_players_with_time(analyzed)
        .groupBy("player_id")
        .agg(
            F.count_if("first_listing").alias("replay_count"),
            F.count("*").alias("appearances"),
            F.count_if("winner").alias("wins"),
            F.min_by(F.struct("name", "tier"), recency_sort_key("slot")).alias(
                "latest"
            ),
            F.avg("predicted_tier").alias("mean_predicted_tier"),
            F.count_if("is_best").alias("best_count"),
            role_counts.alias("role_counts"),
        )
    )
    max_role_count = F.array_max("role_counts")
    main_role = F.element_at(
        F.lit(list(ROLES)), F.array_position("role_counts", max_role_count).cast("int")
    )
    return account_stats.select(
        "player_id",
        "replay_count",
        "appearances",
        "wins",
        F.col("latest.name").alias("latest_name"),
        F.col("latest.tier").alias("latest_tier"),
        "mean_predicted_tier",
        "best_count",
        F.when(max_role_count > 0, main_role).alias("main_role"),
        max_role_count.alias("role_count"),
    )


def find_smurf_accounts(scored: DataFrame, smurf_gap: int = SMURF_GAP) -> DataFrame:
    """Return the accounts predicted more than `smurf_gap` tiers above their rank in at least two replays."""
    gap = tier_error()
    is_flagged = gap > smurf_gap
    flagged_sort_key = F.when(is_flagged, recency_sort_key())
    accounts = (
        explode_players_with_time(scored)
        .filter(gap.isNotNull())
        .groupBy("player_id")
        .agg(
            F.count("*").alias("predicted_rows"),
            F.count_if(is_flagged).alias("flagged_rows"),
            F.avg(is_flagged.cast("double")).alias("flagged_share"),
            F.avg(gap).alias("mean_gap"),
            F.max(gap).alias("max_gap"),
            F.min(flagged_sort_key)["replay_id"].alias("last_flagged_replay"),
            F.max(flagged_sort_key)["replay_id"].alias("first_flagged_replay"),
        )
    )
    return accounts.filter("first_flagged_replay != last_flagged_replay").drop(
        "first_flagged_replay"
    )


def compute_tier_trend(scored: DataFrame, window_size: int = 10) -> DataFrame:
    """Compute `form`, the rolling mean predicted tier over an account's last `window_size` matches per playlist.

    Appearances without a prediction or a match time are dropped.
    """
    keys = ["player_id", "playlist_id"]
    rows = (
        explode_players_with_time(scored)
        .select(*ROW_KEY, *keys, "match_time", "predicted_tier")
        .dropna()
    )

    def build_trend_columns(window: WindowSpec) -> dict[str, Column]:
        tier = F.col("predicted_tier")
        return {
            "tier_change": tier - F.lag(tier).over(window),
            "form": F.avg(tier).over(window.rowsBetween(1 - window_size, 0)),
        }

    trend = apply_trailing_window(
        rows,
        keys,
        ["match_time", *ROW_KEY],
        max(window_size - 1, 1),
        build_trend_columns,
    )
    return trend.select(
        *ROW_KEY,
        *keys,
        F.col("row_no").alias("match_no"),
        "predicted_tier",
        "tier_change",
        "form"
    )


def find_teammate_links(replays: DataFrame, min_replays: int = 2) -> DataFrame:
    """Return the account pairs `a < b` that were on the same team in at least `min_replays` valid replays.

    Pairs are generated within each team's roster, which the game limits to a few players, so the
    pair count stays a small multiple of the replay count regardless of account skew.
    """

    def build_team_pairs(team: Column) -> Column:
        def build_player_pairs(a: Column) -> Column:
            greater_ids = F.filter(team, lambda b: b > a)
            return F.transform(
                greater_ids, lambda b: F.struct(a.alias("a"), b.alias("b"))
            )

        return F.flatten(F.transform(team, build_player_pairs))

    teams = F.array(*(player_ids(team_roster(team, "id")) for team in TEAMS))
    teammate_pairs = F.inline(
        F.array_distinct(F.flatten(F.transform(teams, build_team_pairs)))
    )
    pair_counts = (
        replays.filter(is_usable()).select(teammate_pairs).groupBy("a", "b").count()
    )
    return pair_counts.filter(F.col("count") >= min_replays).drop("count")


def find_teammate_groups(
    links: DataFrame, scored: DataFrame, smurf_gap: int = SMURF_GAP
) -> DataFrame:
    """Group linked accounts by connected component and count the suspected smurfs in each group."""
    links = materialize(links)
    components = connected_components(links).withColumnRenamed("node", "player_id")
    endpoints = links.select(F.explode(F.array("a", "b")).alias("player_id"))
    teammate_counts = endpoints.groupBy("player_id").agg(F.count("*").alias("mates"))
    flagged_rows = explode_players(scored).filter(tier_error() > smurf_gap)
    flagged_accounts = flagged_rows.select(
        "player_id", F.lit(True).alias("flagged")
    ).distinct()
    members = materialize(
        components.join(teammate_counts, "player_id")
        .join(flagged_accounts, "player_id", "left")
        .fillna({"flagged": False})
    )
    group_stats = members.groupBy("component").agg(
        F.min("player_id").alias("group_id"),
        F.count("*").alias("group_size"),
        F.count_if("flagged").alias("flagged_in_group"),
    )
    return lookup(members, group_stats, ["component"]).select(
        "player_id", "group_id", "group_size", "mates", "flagged", "flagged_in_group"
    )
