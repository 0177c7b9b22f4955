"""Strict JSON parsing in which string fields accept only JSON strings.

For a string field, Spark's parser accepts any value and returns its raw JSON, such as `{"a":1}`. String
fields are therefore parsed as variants, which preserve the JSON type, and cast afterwards.
"""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)


def replace_strings_with_variant(data_type: DataType) -> DataType:
    """Return the schema to parse with: `data_type` with every string type replaced by a variant."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, replace_strings_with_variant(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(replace_strings_with_variant(data_type.elementType))
    return VariantType() if isinstance(data_type, StringType) else data_type


def strict_cast_sql(value: str, data_type: DataType, depth: int = 0) -> str:
    """Build SQL that casts `value` from its `replace_strings_with_variant` schema to `data_type`.

    Non-string values in string fields become null.
    """
    if replace_strings_with_variant(data_type) == data_type:
        return value
    if isinstance(data_type, StructType):
        fields = (
            f"{strict_cast_sql(f'{value}.`{f.name}`', f.dataType, depth)} AS `{f.name}`"
            for f in data_type
        )
        return f"if({value} IS NULL, NULL, struct({', '.join(fields)}))"
    if isinstance(data_type, ArrayType):
        return f"transform({value}, item{depth} -> {strict_cast_sql(f'item{depth}', data_type.elementType, depth + 1)})"
    return f"if(schema_of_variant({value}) = 'STRING', string({value}), NULL)"
