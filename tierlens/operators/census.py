"""Profile the fields in downloaded JSON documents and compare them with the declared replay schema."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BooleanType, DataType, NumericType, StructType

from tierlens.operators.fetches import is_successful
from tierlens.schema import COUNT, REPLAY, TEXT, struct
from tierlens.sources.tables import literal_table

TOO_DEEP = "too_deep"

_JSON_KIND_BY_PYTHON_TYPE = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_JSON_KIND_BY_SPARK_TYPE = {
    StructType: "object",
    ArrayType: "array",
    NumericType: "number",
    BooleanType: "boolean",
}
_PATH_COUNTS_SCHEMA = struct(
    path=TEXT, kind=TEXT, occurrences=COUNT, fetches=COUNT, first_seen=COUNT
)


def _iter_declared_paths(path: str, data_type: DataType) -> Iterator[tuple[str, str]]:
    """Yield the path and JSON kind of a schema field and all of its nested fields."""
    yield path, next(
        (
            kind
            for spark_type, kind in _JSON_KIND_BY_SPARK_TYPE.items()
            if isinstance(data_type, spark_type)
        ),
        "string",
    )
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_declared_paths(f"{path}.{field.name}", field.dataType)
    elif isinstance(data_type, ArrayType):
        yield from _iter_declared_paths(f"{path}[]", data_type.elementType)


def _iter_observed_paths(body: str) -> Iterator[tuple[str, str]]:
    """Yield the path and JSON kind of every value in `body`, provided it is a complete JSON object."""
    try:
        document = json.loads(body, parse_int=float)
    except ValueError:
        return
    except RecursionError:
        yield "", TOO_DEEP
        return
    stack = list(document.items()) if isinstance(document, dict) else []
    while stack:
        path, value = stack.pop()
        kind = _JSON_KIND_BY_PYTHON_TYPE[type(value)]
        yield path, kind
        if kind == "object":
            stack += [(f"{path}.{key}", item) for key, item in value.items()]
        elif kind == "array":
            stack += [(f"{path}[]", item) for item in value]


def _count_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        occurrences, fetch_counts, first_seen = Counter(), Counter(), {}
        for fetched_at, body in zip(*batch.sort_by("seen").to_pydict().values()):
            path_counts = Counter(_iter_observed_paths(body))
            occurrences.update(path_counts)
            fetch_counts.update(path_counts.keys())
            first_seen |= dict.fromkeys(
                path_counts.keys() - first_seen.keys(), fetched_at
            )
        # A JSON key may contain an escaped lone surrogate, which cannot be encoded as UTF-8.
        paths = [path.encode(errors="replace") for path, _ in fetch_counts]
        kinds = [kind for _, kind in fetch_counts]
        metric_columns = (
            [metric[key] for key in fetch_counts]
            for metric in (occurrences, fetch_counts, first_seen)
        )
        yield pa.record_batch(
            [paths, kinds, *metric_columns], schema=to_arrow_schema(_PATH_COUNTS_SCHEMA)
        )


def undeclared_paths(document: Column | str, schema: StructType = REPLAY) -> Column:
    """Return the sorted, distinct paths of a JSON document's strings, numbers and booleans not in `schema`."""
    declared_paths = {
        path
        for field in schema
        for path, _ in _iter_declared_paths(field.name, field.dataType)
    }

    def find_undeclared_paths(text: str) -> list[bytes]:
        scalar_paths = {
            path
            for path, kind in _iter_observed_paths(text or "")
            if kind in ("string", "number", "boolean")
        }
        return [
            path.encode(errors="replace")
            for path in sorted(scalar_paths - declared_paths)
        ]

    @F.arrow_udf(ArrayType(TEXT))
    def undeclared(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(find_undeclared_paths, texts.to_pylist()), pa.list_(pa.string())
        )

    return undeclared(document)


def profile_json_fields(fetches: DataFrame, schema: StructType = REPLAY) -> DataFrame:
    """Return one row per `path` and JSON `kind` in successful fetches whose body is a single JSON object.

    An example path is `blue.players[].id.platform`. `occurrences` counts its values, `fetches` counts the
    bodies containing it, and `first_seen` is their earliest fetch time. `status` is `unknown` if the path is
    not in `schema`, `mistyped` if its declared kind differs, and `known` otherwise. Null matches any kind.

    For duplicate keys in an object, the last value is used. Spark's variant type rejects such objects, so
    bodies are traversed in Python. Each batch is pre-aggregated to counts before the shuffle.
    Bodies nested thousands of levels deep exceed the recursion limit and are counted as kind `too_deep`.
    """
    successful_fetches = fetches.where(is_successful() & F.isnotnull("body"))
    partial_counts = successful_fetches.select(
        F.unix_micros("fetched_at").alias("seen"), "body"
    ).mapInArrow(_count_fields, _PATH_COUNTS_SCHEMA)
    counts = partial_counts.groupBy("path", "kind").agg(
        F.sum("occurrences").alias("occurrences"),
        F.sum("fetches").alias("fetches"),
        F.timestamp_micros(F.min("first_seen")).alias("first_seen"),
    )
    declared_fields = [
        entry
        for field in schema
        for entry in _iter_declared_paths(field.name, field.dataType)
    ]
    declared_df = literal_table(
        fetches.sparkSession, declared_fields, struct(path=TEXT, declared=TEXT)
    )
    status = (
        F.when(F.isnull("declared"), "unknown")
        .when(F.col("kind").isin("null", F.col("declared")), "known")
        .otherwise("mistyped")
    )
    return (
        counts.join(F.broadcast(declared_df), "path", "left")
        .withColumn("status", status)
        .drop("declared")
    )
