"""Tier rounding, rank lookups and percentage formatting."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlens.domain import RANKS, Ranks


def round_tier(value: Column) -> Column:
    """Round to the nearest tier using half-even rounding: 2.5 becomes 2 and 7.5 becomes 8."""
    return F.rint(value).cast("int")


def _map_lookup(key: Column, mapping: Mapping) -> Column:
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values()))), key
    )


def rank_label(tier: Column, ranks: Ranks = RANKS) -> Column:
    """Return the rank name for a tier, or null if it has none."""
    return _map_lookup(tier, ranks)


def rank_tier(name: Column, ranks: Ranks = RANKS) -> Column:
    """Return the tier for a rank name, or null if the name is unknown."""
    return _map_lookup(name, {label: tier for tier, label in ranks.items()})


def format_percent(numerator: str, denominator: str) -> Column:
    """Format the ratio of two counts as a percentage such as `12.35%`. Integer arithmetic gives exact half-up rounding."""
    basis_points = F.expr(
        f"(cast({numerator} as decimal(20)) * 20000 + {denominator}) div ({denominator} * 2)"
    )
    return F.concat(
        (basis_points.cast("decimal(20)") / 100).cast("decimal(20, 2)"), F.lit("%")
    )
