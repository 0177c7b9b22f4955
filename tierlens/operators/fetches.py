"""Parse raw HTTP responses into replay documents.

Bodies are parsed in two passes. The first validates the JSON syntax and extracts the id, which is
enough to drop failures, duplicates and stored replays. Only the remaining rows get the full typed parse.
"""

import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tierlens.distributed.joins import JoinSide, prepare_join_side
from tierlens.distributed.ordered import first_per_group
from tierlens.distributed.positions import POSITION, rows_at, with_positions
from tierlens.functions.arrays import evaluate_once
from tierlens.functions.json_text import strict_cast_sql, replace_strings_with_variant
from tierlens.schema import REPLAY, TEXT

HTTP_OK = 200

ARRIVAL_ORDER = ["fetched_at", "fetch_id"]

_JSON_OPTIONS = {"allowSingleQuotes": "false"}


def is_successful() -> Column:
    return F.col("status_code").eqNullSafe(HTTP_OK)


def classify_fetches(fetches: DataFrame) -> DataFrame:
    """Add `outcome` (`http_error`, `malformed`, `no_id` or `ok`) and, if `ok`, the replay's `id`.

    Spark's JSON parser stops after the first value and ignores trailing content. To detect that, the
    body is wrapped in an array and followed by a sentinel: if the sentinel is the second and last element,
    the body was one complete value. The sentinel is random per call, so a body cannot spoof it.
    An id that is not a JSON string is treated as null.
    """
    sentinel = secrets.token_hex(16)
    wrapped_body = F.concat(F.lit("["), "body", F.lit(f',{{"id":"{sentinel}"}}]'))
    items = F.from_json(
        F.when(is_successful(), wrapped_body),
        "array<struct<id: variant>>",
        _JSON_OPTIONS,
    )
    replay_id, parsed_sentinel = (
        F.expr(strict_cast_sql(f"get(items, {index}).id", TEXT)) for index in range(2)
    )
    is_well_formed = (
        (F.array_size("items") == 2)
        & F.get("items", 0).isNotNull()
        & (parsed_sentinel == sentinel)
    )
    outcome = (
        F.when(~is_successful(), "http_error")
        .when(~is_well_formed.eqNullSafe(True), "malformed")
        .when(replay_id.isNull(), "no_id")
        .otherwise("ok")
    )
    return (
        fetches.withColumn("items", evaluate_once(items))
        .withColumns({"outcome": outcome, "id": F.when(is_well_formed, replay_id)})
        .drop("items")
    )


def filter_valid_fetches(fetches: DataFrame) -> DataFrame:
    """Keep fetches that returned a valid document, and add its `id`."""
    classified = classify_fetches(fetches.filter(is_successful()))
    return classified.filter("id IS NOT NULL").drop("outcome")


def filter_invalid_fetches(fetches: DataFrame) -> DataFrame:
    """Keep fetches that returned no valid document, with all columns and their `outcome`."""
    return classify_fetches(fetches).filter("id IS NULL").drop("id")


def decode_bodies(
    valid_fetches: DataFrame,
    schema: StructType = REPLAY,
    keep: Sequence[str] = ("fetch_id",),
) -> DataFrame:
    """Parse valid fetches into typed documents. Unknown fields are ignored and mistyped values become null."""
    document = evaluate_once(
        F.from_json("body", replace_strings_with_variant(schema), _JSON_OPTIONS)
    )
    field_exprs = (
        f"{strict_cast_sql(f'document.`{field.name}`', field.dataType)} AS `{field.name}`"
        for field in schema
    )
    return valid_fetches.select(*keep, document.alias("document")).selectExpr(
        *field_exprs, *keep
    )


def locate_first_fetches(fetches: DataFrame) -> JoinSide:
    """Return the position of the first valid fetch for each `id`. `fetches` must have position columns."""
    valid_fetches = filter_valid_fetches(fetches).select(
        "id", *ARRIVAL_ORDER, *POSITION
    )
    return prepare_join_side(
        first_per_group(valid_fetches, ["id"], [*ARRIVAL_ORDER, *POSITION]).drop(
            *ARRIVAL_ORDER
        )
    )


def extract_new_replays(
    fetches: DataFrame, stored_replays: DataFrame, schema: StructType = REPLAY
) -> DataFrame:
    """Parse the first valid fetch of each replay not in `stored_replays`, keeping its `fetch_id`.

    Rows are selected by file and row index, so bodies are never shuffled, however many are new or duplicated.
    """
    fetches = with_positions(fetches)
    return decode_bodies(
        rows_at(
            fetches, locate_first_fetches(fetches).absent_from(stored_replays, ["id"])
        ),
        schema,
    )
