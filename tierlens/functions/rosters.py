"""Column expressions over the two rosters of a replay document.

Rosters are read one field at a time, as an array in slot order: blue's players, then orange's.
This lets nested schema pruning read individual Parquet columns, whereas selecting the whole
player struct would read all of its hundred fields.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def _listed(team: str, field: str) -> str:
    return f"coalesce({team}.players.{field}, array())"


def team_roster(team: str, field: str) -> Column:
    """Return `field` for each player on a team. A missing roster gives an empty array."""
    return F.expr(_listed(team, field))


def roster(field: str) -> Column:
    """Return `field` for every player in the replay, in slot order."""
    return F.expr(f"concat({_listed('blue', field)}, {_listed('orange', field)})")


def team_size(team: str) -> Column:
    return F.expr(f"size({_listed(team, 'id')})")


def roster_size() -> Column:
    return F.size(roster("id"))


def repeat_per_player(blue: Column, orange: Column) -> Column:
    """Repeat each team's value once per player on that team."""
    return F.concat(
        F.array_repeat(blue, team_size("blue")),
        F.array_repeat(orange, team_size("orange")),
    )


def zip_fields(fields: Mapping[str, Column]) -> Column:
    """Zip parallel arrays into an array of structs with the given field names."""
    return F.arrays_zip(*(values.alias(name) for name, values in fields.items()))


def player_ids(identities: Column) -> Column:
    """Format each identity struct as a `platform.id` account ID, or null if either part is missing."""
    return F.transform(
        identities,
        lambda identity: F.concat(identity["platform"], F.lit("."), identity["id"]),
    )


def player_key(replay_id: Column, player_id: Column) -> Column:
    """Build the composite key that identifies an account in a replay."""
    return F.concat(replay_id, F.lit("."), player_id)


def is_first_occurrence(account_ids: Column) -> Column:
    """Return, for each slot, whether it is the first occurrence of its account ID."""
    return F.transform(
        account_ids,
        lambda account_id, slot: F.array_position(account_ids, account_id) == slot + 1,
    )


def player_names() -> Column:
    """Return the distinct non-null player names in the replay."""
    return F.array_distinct(F.array_compact(roster("name")))
