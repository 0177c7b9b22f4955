"""Performance tags for analyzed players."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tag names and descriptions, in output order. Clients match on these strings, so their
# spelling is part of the output format.
TAGS = {
    "MVP": "Highest score of the match!",
    "Winner": "Winner of the match.",
    "Smurf ?": "%d tiers predicted above the real rank!",
    "Striker": "This player scored %d goals!",
    "Goalkeaper": "This player saved %d shots!",
    "Playmaker": "This player assisted %d gols!",
    "Analyzer MVP": "Best player by analyzer!",
}

# Tags awarded for outperforming peers, mapped to the statistic each is based on.
ROLES = {
    "Striker": "stats_core_goals",
    "Goalkeaper": "stats_core_saves",
    "Playmaker": "stats_core_assists",
}

STANDOUT_PERCENTILE = 0.85
SMURF_GAP = 5


def make_tag(name: str, value: Column | None = None) -> Column:
    """Build a `struct<name, description>` tag, substituting `value` into the description if given."""
    description = F.lit(TAGS[name])
    if value is not None:
        description = F.replace(
            description, F.lit("%d"), value.cast("long").cast("string")
        )
    return F.struct(F.lit(name).alias("name"), description.alias("description"))


def build_tag_array(
    player: Column,
    tier: Column,
    is_best: Column,
    is_standout: Callable[[str], Column],
    smurf_gap: int = SMURF_GAP,
) -> Column:
    """Build the ordered tag array for a scored player. It is empty if the player has no predicted tier.

    `is_standout(statistic)` returns whether the player's value for that statistic qualifies for the role.
    """
    tier_gap = player["predicted_tier"] - tier
    candidates = F.array(
        F.when(player["stats_core_mvp"], make_tag("MVP")),
        F.when(player["winner"], make_tag("Winner")),
        F.when(tier_gap > smurf_gap, make_tag("Smurf ?", tier_gap)),
        *(
            F.when(is_standout(stat), make_tag(role, player[stat]))
            for role, stat in ROLES.items()
        ),
        F.when(is_best, make_tag("Analyzer MVP")),
    )
    return F.filter(candidates, lambda tag: tag.isNotNull() & tier_gap.isNotNull())


def tag_names(tags: Column) -> Column:
    """Join the names in a tag array into a comma-separated string."""
    return F.array_join(tags["name"], ", ")


def tag_order(name: Column) -> Column:
    """Return the tag's 1-based position in the output order."""
    return F.array_position(F.lit(list(TAGS)), name)
