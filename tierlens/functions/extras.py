"""Extract JSON values that do not fit the typed columns, and merge them back into the document.

`extras` maps the JSON Pointer of each undeclared or mistyped value to its raw JSON, for example
`/server/region` to `"EU"`. It is null for a document that matches its schema. Spark's parsers discard the values
they skip, and variants reject duplicate keys, so this is the only step of the write path that runs in Python.
"""

import json
import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from tierlens.functions.json_splice import (
    join_object,
    to_single_line,
    split_items,
    split_object,
)
from tierlens.schema import COUNT, FLAG, INT, REAL, TEXT

EXTRAS_FIELD = StructField("extras", MapType(TEXT, TEXT))

# Values each column type can store losslessly: the Python type of a JSON value, or an integer range.
_SCALAR_SHAPES = {
    TEXT: str,
    FLAG: bool,
    REAL: float,
    INT: range(-(2**31), 2**31),
    COUNT: range(-(2**63), 2**63),
}

# An undeclared object is flattened into one entry per field, unless its pointer has reached this length.
_MAX_PREFIX_LENGTH = 200


def _shape_from_type(data_type: DataType) -> object:
    if isinstance(data_type, StructType):
        return {field.name: _shape_from_type(field.dataType) for field in data_type}
    return (
        [_shape_from_type(data_type.elementType)]
        if isinstance(data_type, ArrayType)
        else _SCALAR_SHAPES.get(data_type)
    )


def _matches_shape(value: object, shape: object) -> bool:
    value_type = type(value)
    if value_type is float:
        return shape is float and math.isfinite(value)
    if value_type is int:
        return (
            value in shape
            if type(shape) is range
            else shape is float and abs(value) <= 2**53
        )
    if value_type is dict:
        return type(shape) is dict and all(
            map(_matches_shape, value.values(), map(shape.get, value))
        )
    if value_type is list:
        return type(shape) is list and all(
            _matches_shape(item, shape[0]) for item in value
        )
    return shape is not None if value is None else value_type is shape


def _find_shape_mismatches(
    pointer: str, raw_json: str, value: object, shape: object
) -> Iterator[tuple[str, str]]:
    """Yield the JSON Pointer and raw JSON of the innermost parts of `value` that do not match `shape`."""
    if (
        type(value) is dict
        and value
        and (type(shape) is dict or shape is None and len(pointer) < _MAX_PREFIX_LENGTH)
    ):
        children = [
            (key, text, value[key], (shape or {}).get(key))
            for key, text in split_object(raw_json).items()
        ]
    elif type(value) is type(shape) is list and all(
        type(item) is type(shape[0]) is dict for item in value
    ):
        children = [
            (str(i), text, value[i], shape[0])
            for i, text in enumerate(split_items(raw_json))
        ]
    else:
        children = []
        yield pointer, raw_json
    for key, text, child, child_shape in children:
        if not _matches_shape(child, child_shape):
            yield from _find_shape_mismatches(
                f"{pointer}/{key.replace('~', '~0').replace('/', '~1')}",
                text,
                child,
                child_shape,
            )


def extract_extras(body: str, shape: dict) -> list[tuple[bytes, str]] | None:
    """Return the `extras` entries for one JSON body. An unparseable body is stored whole under the root pointer."""
    try:
        if _matches_shape(document := json.loads(body), shape):
            return None
        return [
            (pointer.encode(), text)
            for pointer, text in _find_shape_mismatches(
                "", to_single_line(body), document, shape
            )
        ]
    except (ValueError, RecursionError):
        return [(b"", to_single_line(body))]


def merge_extras(raw_json: str, extras: list[tuple[str, str]]) -> str:
    """Merge `extras` into a JSON string, placing each value at its JSON Pointer."""
    extras_by_key = defaultdict(list)
    for pointer, text in extras:
        if not pointer:
            return text
        key, slash, rest = pointer[1:].partition("/")
        extras_by_key[key.replace("~1", "/").replace("~0", "~")].append(
            (slash + rest, text)
        )
    is_array = raw_json.startswith("[")
    children = (
        {str(i): text for i, text in enumerate(split_items(raw_json))}
        if is_array
        else split_object(raw_json)
    )
    children |= {
        key: merge_extras(children.get(key, "{}"), child_extras)
        for key, child_extras in extras_by_key.items()
    }
    return f"[{','.join(children.values())}]" if is_array else join_object(children)


def extras_outside_schema(body: Column | str, schema: StructType) -> Column:
    """Return the `extras` map of values that are lost when a JSON object is parsed with `schema`."""
    shape = _shape_from_type(schema)

    @F.arrow_udf(EXTRAS_FIELD.dataType)
    def find_extras(bodies: pa.Array) -> pa.Array:
        return pa.array(
            [extract_extras(text, shape) for text in bodies.to_pylist()],
            pa.map_(pa.string(), pa.string()),
        )

    return find_extras(body)


def document_to_json(documents_df: DataFrame) -> Column:
    """Serialize each row as single-line JSON with its `extras` merged back in. Null columns are omitted."""
    typed_json = F.to_json(
        F.struct(
            *(f"`{name}`" for name in documents_df.columns if name != EXTRAS_FIELD.name)
        )
    )
    if EXTRAS_FIELD.name not in documents_df.columns:
        return typed_json

    @F.arrow_udf(TEXT)
    def restore_extras(texts: pa.Array, extras: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), extras.to_pylist())
        return pa.array(
            [
                merge_extras(text, row_extras) if row_extras else text
                for text, row_extras in pairs
            ],
            pa.string(),
        )

    return restore_extras(typed_json, EXTRAS_FIELD.name)
