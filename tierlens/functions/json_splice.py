"""Splice analysis results into a document's raw JSON, avoiding a round trip through a schema.

Only objects that gain a field are split and rebuilt. All other values are copied verbatim,
regardless of type or precision.
"""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_SEPARATOR = re.compile(r"[\s,:]*")

# JSON strings cannot contain unescaped line breaks, so every match is insignificant whitespace.
_LINE_BREAK = re.compile(r"[\r\n][ \t]*")


def to_single_line(raw_json: str) -> str:
    return _LINE_BREAK.sub("", raw_json).strip()


def split_items(raw_json: str) -> Iterator[str]:
    """Yield the raw JSON of each element of an array, or of each key and value of an object."""
    decoder = json.JSONDecoder(parse_int=str, parse_float=str)
    end = 1
    while raw_json[start := _SEPARATOR.match(raw_json, end).end()] not in "]}":
        _, end = decoder.raw_decode(raw_json, start)
        yield raw_json[start:end]


def split_object(raw_json: str) -> dict[str, str]:
    """Map each key of an object to the raw JSON of its value. Duplicate keys keep the last value."""
    items = split_items(raw_json)
    return {json.loads(key): value for key, value in zip(items, items, strict=True)}


def join_object(fields: dict[str, str]) -> str:
    return (
        "{"
        + ",".join(f"{json.dumps(key)}:{value}" for key, value in fields.items())
        + "}"
    )


def _splice(
    body: str, additions: str, rosters: dict[str, list[str] | None]
) -> str | None:
    try:
        document = split_object(to_single_line(body))
        for team_name, results in rosters.items():
            if results:
                team = split_object(document[team_name])
                pairs = zip(split_items(team["players"]), results, strict=True)
                players = (
                    join_object(split_object(player) | split_object(result))
                    for player, result in pairs
                )
                document[team_name] = join_object(
                    team | {"players": f"[{','.join(players)}]"}
                )
    except (ValueError, LookupError, RecursionError):
        return None
    return join_object(document | split_object(additions))


def splice_annotations(body: Column, additions: Column, rosters: Column) -> Column:
    """Merge the JSON object `additions` into `body`, overwriting existing keys, and return single-line JSON.

    `rosters` is a struct keyed by team name that holds one JSON object to merge into each player. The
    result is null if the body cannot be parsed or its players do not match `rosters`.
    """

    @F.arrow_udf("string")
    def splice(
        bodies: pa.Array, additions_batch: pa.Array, rosters_batch: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(
                map(
                    _splice,
                    bodies.to_pylist(),
                    additions_batch.to_pylist(),
                    rosters_batch.to_pylist(),
                )
            ),
            pa.string(),
        )

    return splice(body, additions, rosters)
