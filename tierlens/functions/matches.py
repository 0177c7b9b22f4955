"""Replay-level column expressions for match outcome and validation."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_PLAYLIST = "no_playlist"
UNSUPPORTED_PLAYLIST = "unsupported_playlist"


def team_goals(team: str) -> Column:
    return F.col(f"{team}.stats.core.goals")


def blue_won() -> Column:
    """Return whether blue scored strictly more goals. A draw counts as an orange win."""
    return F.expr("blue.stats.core.goals > orange.stats.core.goals")


def match_winner() -> Column:
    return F.when(blue_won(), "blue").otherwise("orange")


def _validation_error() -> Column:
    return F.expr("""CASE
        WHEN min_rank.tier IS NULL THEN 'no_tier'
        WHEN blue.stats.core.goals IS NULL OR orange.stats.core.goals IS NULL THEN 'no_goals'
        WHEN greatest(size(blue.players.id), size(orange.players.id), 0) = 0 THEN 'no_players'
        WHEN exists(blue.players.id, who -> who.platform IS NULL OR who.id IS NULL)
            OR exists(orange.players.id, who -> who.platform IS NULL OR who.id IS NULL)
            THEN 'no_player_id'
    END""")


def rejection_reason(playlists: Iterable[str] | None = None) -> Column:
    """Return the first validation failure for a replay, or null if it is valid.

    If `playlists` is given, replays from any other playlist are also rejected.
    """
    playlist = F.col("playlist_id")
    reason = F.when(playlist.isNull(), NO_PLAYLIST)
    if playlists is not None:
        reason = reason.when(~playlist.isin(list(playlists)), UNSUPPORTED_PLAYLIST)
    return reason.otherwise(_validation_error())


def is_usable(playlists: Iterable[str] | None = None) -> Column:
    """Return whether a replay has no rejection reason, written so that predicate pushdown can skip row groups."""
    playlist = F.col("playlist_id")
    playlist_filter = (
        playlist.isNotNull() if playlists is None else playlist.isin(list(playlists))
    )
    return (
        playlist_filter & F.isnotnull("min_rank.tier") & F.isnull(_validation_error())
    )


def season_code(season: Column) -> Column:
    """Return the season code used in searches, such as `f14`, or null for season 0."""
    return F.when(season != 0, F.concat(F.lit("f"), season.cast("string")))
