"""Game domain constants and defaults shared across jobs."""

from collections.abc import Mapping

TEAMS = ("blue", "orange")

# The game modes that are collected and have a tier model, in processing order.
RANKED_PLAYLISTS = ("ranked-doubles", "ranked-duels", "ranked-standard")

# Rank names in ascending order, from tier 1 to tier 22.
_RANK_NAMES = (
    "bronze-1",
    "bronze-2",
    "bronze-3",
    "silver-1",
    "silver-2",
    "silver-3",
    "gold-1",
    "gold-2",
    "gold-3",
    "platinum-1",
    "platinum-2",
    "platinum-3",
    "diamond-1",
    "diamond-2",
    "diamond-3",
    "champion-1",
    "champion-2",
    "champion-3",
    "grand-champion-1",
    "grand-champion-2",
    "grand-champion-3",
    "supersonic-legend",
)

Ranks = Mapping[int, str]
RANKS: Ranks = dict(enumerate(_RANK_NAMES, start=1))

# Players are sampled and compared within strata defined by playlist and tier.
STRATUM_KEY = ["playlist_id", "tier"]

# Identifies the values of one statistic within one stratum.
SERIES_KEY = [*STRATUM_KEY, "statistic"]

# A player row is one roster entry. An account can be listed twice, so the slot is part of the key.
ROW_KEY = ["replay_id", "slot"]

SEED = 42
