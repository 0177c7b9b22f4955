"""Invariant checks for queries that have no exact expected output, with one function per query.

Each check takes the query result and `term`, a function that loads one of the library's SQL statements or
shared CTEs as a pandas DataFrame.
"""

import json
import math
from functools import cache

import numpy as np
import pandas as pd
import pytest

from tests.comparing import run_sql
from tierlens.domain import RANKED_PLAYLISTS, RANKS, ROW_KEY, SERIES_KEY, STRATUM_KEY
from tierlens.models.styles import TEAM_PLAYLISTS, STYLE_FEATURES
from tierlens.queries import sql

SAMPLE_KEY = ["replay_id", "player_id"]


def check(name, result, folder):
    @cache
    def load_table(table):
        statement = (
            sql.build_statement(table)
            if table in sql.names()
            else sql.with_shared_ctes(f"FROM {table}")
        )
        return run_sql(statement, folder).to_pandas()

    globals()[name](result.to_pandas(), load_table)


def _sorted_keys(df, columns):
    return sorted(map(tuple, df[columns].to_numpy()))


def _ranked_players(term):
    return term("players")[lambda df: df.playlist_id.isin(RANKED_PLAYLISTS)]


def _trainable_playlists(players):
    """Return the ranked playlists that have enough player rows to train a model."""
    sizes = (
        players[players.playlist_id.isin(RANKED_PLAYLISTS)]
        .groupby("playlist_id")
        .size()
    )
    return sorted(sizes.index[sizes >= 8])


def _feature_columns(df):
    dense_columns = [
        name
        for name in df
        if name.startswith("stats_") and df[name].isna().mean() <= 0.02
    ]
    return ["duration", "start_time", "end_time", "mvp", "winner", *dense_columns]


def prepare_player_splits(result, term):
    columns = ["id", *SAMPLE_KEY, *STRATUM_KEY]
    assert _sorted_keys(result, columns) == _sorted_keys(
        term("players").drop_duplicates("id"), columns
    )
    quota = 3000 // result.tier.nunique()
    for _, rows in result.groupby(STRATUM_KEY):
        assert (rows.split == "population").sum() == min(len(rows), quota)
        assert (rows.split == "train").sum() == max(len(rows) - 2 * quota, 0)


def top_up_population(result, term):
    unsampled = term("exclude_sampled_players").drop_duplicates("id")
    candidate_counts = (
        unsampled[unsampled.playlist_id.isin(RANKED_PLAYLISTS)]
        .groupby(STRATUM_KEY)
        .size()
    )
    result = result.set_index(STRATUM_KEY)
    assert result.candidates[lambda n: n > 0].to_dict() == candidate_counts.to_dict()
    population_counts = term("population").groupby(STRATUM_KEY).size()
    assert result.rows_before[lambda n: n > 0].to_dict() == population_counts.to_dict()
    assert (
        result.rows_added == (136 - result.rows_before).clip(0, result.candidates)
    ).all()
    assert (result.rows_after == result.rows_before + result.rows_added).all()


def holdout_by_match(result, term):
    assert _sorted_keys(result, ROW_KEY) == _sorted_keys(term("players"), ROW_KEY)
    assert result.groupby("replay_id").side.nunique().max() == 1
    for _, replays in result.drop_duplicates("replay_id").groupby("playlist_id"):
        assert (replays.side == "holdout").sum() == math.ceil(len(replays) / 4)


def stream_population_sample(result, term):
    candidates = _ranked_players(term).drop_duplicates("id")
    assert result.id.is_unique and len(result.merge(candidates)) == len(result)
    assert (
        result.groupby(STRATUM_KEY)
        .size()
        .equals(candidates.groupby(STRATUM_KEY).size().clip(upper=136))
    )


def ingest_replay_stream(result, term):
    assert _sorted_keys(result, ["id", "origin"]) == _sorted_keys(
        term("merge_new_replays"), ["id", "origin"]
    )
    new_replays = result[result.origin == "new"]
    assert len(new_replays.merge(term("unseen_fetches"))) == len(new_replays)


def approx_corpus_percentiles(result, term):
    joined = term("player_values").merge(result, how="outer").sort_values("value")
    assert (
        len(joined) == len(result)
        and (joined.percentile.isna() == joined.value.isna()).all()
    )
    assert (
        joined.percentile - joined.groupby(SERIES_KEY).value.rank(pct=True)
    ).abs().max() <= 0.02
    assert joined.groupby(SERIES_KEY).percentile.diff().min() >= 0


def approx_tag_thresholds(result, term):
    rows = (
        term("player_values")
        .dropna()
        .query("statistic != 'stats_core_mvp'")
        .merge(result, how="outer")
    )
    flagged = rows.assign(
        below=rows.value < rows.threshold, through=rows.value <= rows.threshold
    )
    fractions = flagged.groupby(SERIES_KEY)[["below", "through", "n"]].mean()
    assert (fractions.n == flagged.groupby(SERIES_KEY).size()).all()
    assert (
        (fractions.below <= 0.86)
        & (fractions.through >= 0.84)
        & (fractions.below < fractions.through)
    ).all()


def approx_distinct_players(result, term):
    players = term("players")
    assert (
        len(result)
        == players.groupby(STRATUM_KEY).ngroups
        + players[STRATUM_KEY].nunique().sum()
        + 1
    )
    for scope, playlist, tier, row_count, account_count in result.to_numpy():
        in_playlist = (players.playlist_id == playlist) | (scope in ("tier", "all"))
        player_ids = players.player_id[
            in_playlist & ((players.tier == tier) | (scope in ("playlist", "all")))
        ]
        assert (row_count, account_count) == (
            len(player_ids),
            pytest.approx(player_ids.nunique(), rel=0.05, abs=2),
        )


def result_based_ratings(result, term):
    rows = _ranked_players(term)[
        lambda df: df.groupby("replay_id").team.transform("nunique") == 2
    ]
    margins = (
        term("match_winners").set_index("replay_id").eval("blue_goals - orange_goals")
    )
    result = result.set_index("player_id").sort_index()
    assert result.mean_tier.tolist() == pytest.approx(
        rows.groupby("player_id").tier.mean().tolist()
    )
    weight = np.where(rows.team == "blue", 1, -1) / rows.groupby(
        ["replay_id", "team"]
    ).slot.transform("size")
    predicted_margin = (
        (weight * rows.player_id.map(result.rating))
        .groupby(rows.replay_id)
        .transform("sum")
    )
    weighted_residual = (
        (weight * (rows.replay_id.map(margins) - predicted_margin))
        .groupby(rows.player_id)
        .sum()
    )
    assert (
        np.linalg.norm(weighted_residual - (result.rating - result.mean_tier)) <= 1e-3
    )


def infer_missing_tiers(result, term):
    assert sorted(result.replay_id) == sorted(
        term("replays WHERE min_rank.tier IS NULL").id
    )
    entries = term("entries").assign(
        account=lambda df: df.p.map(lambda player: player and player["id"])
    )
    entries = entries[
        entries.account.map(
            lambda account: bool(account) and None not in account.values()
        )
    ]
    edges = (
        entries[["replay_id", "account", "tier"]]
        .astype({"account": str})
        .drop_duplicates()
    )
    replay_codes, account_codes = (
        pd.factorize(edges[column])[0] for column in ("replay_id", "account")
    )
    estimates = edges.tier.fillna(0).to_numpy()
    for _ in range(3000):
        for codes in (account_codes, replay_codes):
            estimates = (np.bincount(codes, estimates) / np.bincount(codes))[codes]
        estimates = np.where(edges.tier.isna(), estimates, edges.tier)
    expected = result.replay_id.map(dict(zip(edges.replay_id, estimates))).replace(
        0, np.nan
    )
    assert result.estimated_tier.tolist() == pytest.approx(
        expected.tolist(), rel=1e-3, nan_ok=True
    )
    assert (
        result.accounts
        == result.replay_id.map(edges.groupby("replay_id").size()).fillna(0)
    ).all()


def play_style_clusters(result, term):
    ranks = term("cohort_ranks")[lambda df: df.statistic.isin(STYLE_FEATURES.values())]
    team_players = term("players")[lambda df: df.playlist_id.isin(TEAM_PLAYLISTS)][
        ROW_KEY
    ]
    points = (
        ranks.merge(team_players)
        .pivot(index=ROW_KEY, columns="statistic", values="percentile")
        .dropna()
    )
    result = result.set_index(ROW_KEY).sort_index()
    assert result.index.equals(points.index) and set(result["style"]) == {0, 1, 2, 3}
    centroid_distance = np.linalg.norm(
        points - points.groupby(result["style"]).transform("mean"), axis=1
    )
    assert (result.distance - centroid_distance).abs().max() <= 0.02
    assert (result.distance**2).sum() <= 0.8 * (
        (points - points.mean()) ** 2
    ).to_numpy().sum()


def train_tier_models(result, term):
    assert sorted(result.playlist_id) == _trainable_playlists(term("players"))
    for row in result.itertuples():
        rows = _ranked_players(term)[lambda df: df.playlist_id == row.playlist_id]
        assert (row.feature_count, row.holdout_rows) == (
            len(_feature_columns(rows)),
            math.ceil(len(rows) / 4),
        )
        assert row.train_rows + row.holdout_rows == len(rows)
        assert (
            row.mae <= row.rmse <= row.max_error
            and row.r2 <= row.explained_variance <= 1
        )
        assert len(rows) < 1000 or row.r2 > 0.5


def feature_importance(result, term):
    for playlist, rows in _ranked_players(term).groupby("playlist_id"):
        ranking = result[result.playlist_id == playlist].sort_values("position")
        assert sorted(ranking.feature) == sorted(_feature_columns(rows))
        assert (
            ranking.importance.sum() == pytest.approx(1)
            and ranking.importance.is_monotonic_decreasing
        )
        assert (
            len(rows) < 1000
            or abs(rows[ranking.feature.iloc[0]].astype(float).corr(rows.tier)) > 0.5
        )


def score_with_saved_models(result, term):
    for _, rows in (
        _ranked_players(term).merge(result, how="outer").groupby("playlist_id")
    ):
        assert (rows.missing == rows[_feature_columns(rows)].isna().sum(axis=1)).all()
        assert rows.predicted_tier.astype(float).equals(
            rows.raw_prediction.round().where(rows.missing <= 3)
        )
        assert rows.raw_prediction.between(rows.tier.min(), rows.tier.max()).all()
        holdout = rows[rows.held_out]
        assert len(holdout) == math.ceil(len(rows) / 4)
        assert (
            len(rows) < 1000
            or ((holdout.tier - holdout.raw_prediction) ** 2).mean()
            < holdout.tier.var(ddof=0) / 2
        )


def analyze_new_with_fresh_models(result, term):
    rows_added = (
        term("refresh_player_table")
        .groupby("playlist_id")
        .rows_added.sum()[list(RANKED_PLAYLISTS)]
    )
    assert (
        result.groupby("playlist_id").size().to_dict()
        == rows_added[rows_added > 0].to_dict()
    )
    assert (result.predicted_tier.isna() == (result.missing > 3)).all()
    assert (result.is_best == result.tags.str.endswith("Analyzer MVP")).all()
    assert len(result) < 1000 or (result.predicted_tier - result.tier).abs().mean() < 3


def compare_fresh_and_stored_models(result, term):
    sizes = term("exclude_sampled_players").groupby("playlist_id").size()
    for row in result.merge(term("model_metrics"), how="outer").itertuples():
        assert row.input_rows == sizes[row.playlist_id]
        assert (row.stored_mae, row.stored_rmse) == pytest.approx((row.mae, row.rmse))
        assert (
            row.input_rows < 1000
            or row.n < 100
            or row.fresh_rmse < 1.5 * row.stored_rmse
        )


def tune_tier_models(result, term):
    for playlist, rows in _ranked_players(term).groupby("playlist_id"):
        trials = result[result.playlist_id == playlist].sort_values(
            ["rmse", "max_depth"]
        )
        assert (
            trials.chosen.tolist() == [True, False, False]
            and (trials.n == len(rows)).all()
        )
        assert len(rows) < 1000 or trials.rmse.iloc[0] < 0.7 * rows.tier.std(ddof=0)


def season_backtest(result, term):
    seasons = term("matches").set_index("id").season
    sizes = _ranked_players(term).assign(season=lambda df: df.replay_id.map(seasons))
    sizes = sizes.groupby(["playlist_id", "season"]).size()
    train_sizes = sizes.groupby("playlist_id").cumsum() - sizes
    assert _sorted_keys(result, ["playlist_id", "season"]) == sorted(
        train_sizes.index[train_sizes >= 8]
    )
    for row in result.itertuples():
        rows = _ranked_players(term)[lambda df: df.playlist_id == row.playlist_id]
        season = rows.replay_id.map(seasons)
        train_df = rows[season < row.season]
        test_df = rows[season == row.season]
        assert (row.train_rows, row.scored_rows) == (len(train_df), len(test_df))
        assert row.feature_count == len(_feature_columns(train_df))
        assert row.baseline_mae == pytest.approx(
            (test_df.tier - train_df.tier.mean()).abs().mean()
        )
        assert len(train_df) < 500 or len(test_df) < 100 or row.mae < row.baseline_mae


def _merged_stratum_sizes(term):
    """Return the row count per stratum after merging fetches, and the per-stratum quota for each sample."""
    fetched = term("fetched_players").assign(id=lambda df: df.id + "." + df.player_id)
    players = pd.concat(
        [df[["id", *STRATUM_KEY]] for df in (term("players"), fetched)]
    ).drop_duplicates("id")
    return players.groupby(STRATUM_KEY).size(), 3000 // players.tier.nunique()


def rebuild_and_evaluate(result, term):
    assert sorted(result.playlist_id) == sorted(RANKED_PLAYLISTS)
    split_sizes = result.set_index("playlist_id")
    stratum_sizes, quota = _merged_stratum_sizes(term)
    for column, position, limit in (
        ("population_size", 0, quota),
        ("test_size", 1, quota),
        ("train_size", 2, None),
    ):
        expected = (
            (stratum_sizes - position * quota)
            .clip(0, limit)
            .groupby("playlist_id")
            .sum()
        )
        assert split_sizes[column].to_dict() == expected[split_sizes.index].to_dict()
    assert (result.has_model == (result.train_size >= 8)).all()
    assert (result.mae.isna() == (result.pairs == 0)).all()
    assert not (result.mae < 1 - result.accuracy - 1e-12).any()


def rebuild_confusion_by_playlist(result, term):
    sizes, quota = _merged_stratum_sizes(term)
    strata = [
        key for key in sizes.index if key[0] in RANKED_PLAYLISTS and key[1] in RANKS
    ]
    assert _sorted_keys(result, [*STRATUM_KEY, "prediction"]) == sorted(
        (*key, tier) for key in strata for tier in RANKS
    )
    stratum_size = sizes[pd.MultiIndex.from_frame(result[STRATUM_KEY])].to_numpy()
    assert (result.test_size == (stratum_size - quota).clip(0, quota)).all()
    assert (result.train_size == (stratum_size - 2 * quota).clip(0)).all()
    assert (result.is_correct == (result.tier == result.prediction)).all()
    for _, rows in result.groupby("playlist_id"):
        train_tiers = rows.tier[rows.train_size > 0]
        nonzero = rows[rows.n > 0]
        assert (nonzero.test_size > 0).all() and nonzero.prediction.between(
            train_tiers.min(), train_tiers.max()
        ).all()
        assert nonzero.empty == (rows.train_size[rows.is_correct].sum() < 8)
        supported = nonzero[nonzero.train_size >= 100]
        assert (
            supported.empty
            or np.average(
                (supported.tier - supported.prediction).abs(), weights=supported.n
            )
            < 3
        )


def analyze_json_documents(result, term):
    decoded = term("read_replay_documents").set_index("fetch_id").sort_index()
    result = result.set_index("fetch_id").sort_index()
    is_valid = decoded.outcome == "ok"
    assert result.index.equals(decoded.index) and result.replay_id.equals(decoded.id)
    assert result.outcome[~is_valid].equals(decoded.outcome[~is_valid])
    analyzed = result[result.outcome == "analyzed"]
    assert len(analyzed) and result.drop(analyzed.index).loc[:, "title":].isna().all(
        axis=None
    )
    bodies = term("fetches").set_index("fetch_id").body[analyzed.index]
    expected = decoded.loc[analyzed.index]
    assert analyzed.title.equals(expected.title)
    for row, replay, body in zip(
        analyzed.itertuples(), expected.itertuples(), bodies.map(json.loads)
    ):
        tiers = row.predicted_tiers.split(",")
        known_tiers = [int(tier) for tier in tiers if tier != "-"]
        assert len(tiers) == replay.players and (row.winner == "blue") == (
            replay.blue_goals > replay.orange_goals
        )
        assert row.field_count == sum(value is not None for value in body.values()) + 2
        if known_tiers:
            assert int(tiers[int(row.best_slot)]) == max(
                known_tiers
            ) and row.match_tier == round(np.mean(known_tiers))
        assert (row.tag_count > 0) == bool(known_tiers)


def document_field_census(result, term):
    expected = term(r"""(
        SELECT regexp_replace(replace(v.fullkey[3:], '"', ''), '\[\d+\]', '[]', 'g') AS path,
            CASE WHEN v.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN v.type = 'VARCHAR' THEN 'string' ELSE lower(v.type) END AS kind,
            count(*) AS occurrences, count(DISTINCT fetch_id) AS fetches, min(fetched_at) AS first_seen
        FROM fetches, json_tree(doc) v WHERE v.fullkey != '$' GROUP BY 1, 2
    )""")
    assert _sorted_keys(result, list(expected)) == _sorted_keys(
        expected, list(expected)
    )
