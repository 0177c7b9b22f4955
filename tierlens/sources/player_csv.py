"""Read CSV exports of player rows, whose statistic columns are named `stats.<group>.<field>`.

Each export has its own column order and may be malformed. Spark's CSV source assumes one schema for
all files and cannot report the line number of a bad record, so exports are read as text and parsed here.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tierlens.distributed.joins import lookup
from tierlens.distributed.staging import materialize
from tierlens.functions.arrays import evaluate_once, string_array_literal
from tierlens.schema import COUNT, FLAG, INT, PLAYER_TABLE, REAL, TEXT
from tierlens.sources.quarantine import quarantine_or_raise

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

# Matches a comma and the following field. An unterminated quote extends to the end of the line.
_FIELD_PATTERN = r',("(?:[^"]++|"")*+"?[^,]*|[^,]*)'

# Validation patterns for a line's cells, in schema order and joined by newlines. A cast
# alone would also accept Java numeric literals such as `1d` and `0x1p3`.
_NUMBER_PATTERN = r"(?i:[ \t]*[+-]?(?:(?:\d++\.?+\d*+|\.\d++)(?:e[+-]?\d++)?|infinity|inf)[ \t]*|nan)?"
_CELL_PATTERNS = {
    TEXT: r"[^\n]*+",
    FLAG: "(?:True|False)?",
    INT: _NUMBER_PATTERN,
    COUNT: _NUMBER_PATTERN,
    REAL: _NUMBER_PATTERN,
}
_ROW_PATTERN = (
    r"\A" + r"\n".join(_CELL_PATTERNS[field.dataType] for field in PLAYER_TABLE) + r"\z"
)

# Cast counts via decimal, since they may be written as `3.0` and a double could lose precision.
_DECIMAL_TYPE = "decimal(38, 18)"


def _fields(line: Column) -> Column:
    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.like('"%"'), unescaped).otherwise(field)

    parsed_fields = F.transform(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN)), unquote
    )
    return F.when(line.contains('"'), parsed_fields).otherwise(F.split(line, ","))


def _with_header_mapping(files: DataFrame, header: Column) -> DataFrame:
    """Add `width`, the header's field count, and `places`, each player table column's index in it (-1 if absent)."""
    header_names = F.transform(
        _fields(F.ltrim(header, F.lit(_BYTE_ORDER_MARK))),
        lambda name: F.translate(name, ".", "_"),
    )
    positions = F.transform(
        string_array_literal(PLAYER_TABLE.names),
        lambda name: F.array_position("headings", name).cast("int") - 1,
    )
    return (
        files.withColumn("headings", evaluate_once(header_names))
        .withColumns({"width": F.size("headings"), "places": positions})
        .drop("headings")
    )


def explode_csv_lines(files: DataFrame) -> DataFrame:
    """Explode the CSV file in each row's `content` column into one row per data line."""
    lines = files.withColumn("lines", F.split("content", r"\r?\n")).drop("content")
    return (
        _with_header_mapping(lines, F.get("lines", 0))
        .select("*", F.posexplode_outer("lines").alias("index", "text"))
        .filter("index > 0 AND text != ''")
        .withColumn("line_no", F.col("index") + 1)
        .drop("lines", "index")
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the data lines of the CSV files at `path`, splitting large files across tasks.

    Each task assigns sequential ids to the lines in a block. Cumulative block line counts convert those ids
    to line numbers within the file, and the first block supplies the header.
    """
    block_key = ["file_name", "block_start"]
    lines = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_name"),
            F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("text"),
        )
    )
    file_window = Window.partitionBy("file_name").orderBy("block_start")
    blocks = (
        lines.groupBy(block_key)
        .agg(
            F.count("*").alias("size"), F.min(F.struct("serial", "text")).alias("first")
        )
        .withColumns(
            {
                "header": F.first("first.text").over(file_window),
                "shift": F.sum("size").over(file_window)
                - F.col("size")
                - F.col("first.serial")
                + 1,
            }
        )
    )
    block_metadata = _with_header_mapping(blocks, F.col("header")).select(
        *block_key, "shift", "width", "places"
    )
    return (
        lookup(lines, block_metadata, block_key)
        .withColumn("line_no", F.col("serial") + F.col("shift"))
        .filter("line_no > 1 AND text != ''")
        .drop("block_start", "serial", "shift")
    )


def _integer_cells_valid(data_type: DataType) -> Column:
    """Check that every cell of the given integer type is either missing or a whole number within range."""

    def is_valid_integer(position: Column) -> Column:
        cell = F.get("cells", position)
        decimal_value = cell.try_cast(_DECIMAL_TYPE)
        return F.coalesce(
            decimal_value.try_cast(data_type) == decimal_value,
            F.lower(cell) == "nan",
            F.lit(True),
        )

    positions = [
        position
        for position, field in enumerate(PLAYER_TABLE)
        if field.dataType == data_type
    ]
    return F.forall(F.lit(positions), is_valid_integer)


def validate_lines(lines: DataFrame) -> DataFrame:
    """Split lines into `cells` in the player table's column order and add a validation `status`.

    The status is `bad_field_count`, `bad_value` or `ok`. Missing and empty cells are null.
    """
    cells = F.transform(
        "places", lambda position: F.nullif(F.get("fields", position), F.lit(""))
    )
    is_valid = (
        F.array_join("cells", "\n", "").rlike(_ROW_PATTERN)
        & _integer_cells_valid(INT)
        & _integer_cells_valid(COUNT)
    )
    status = (
        F.when(F.size("fields") != F.col("width"), "bad_field_count")
        .when(~is_valid, "bad_value")
        .otherwise("ok")
    )
    return (
        lines.withColumn("fields", evaluate_once(_fields(F.col("text"))))
        .withColumn("cells", cells)
        .withColumn("status", evaluate_once(status))
        .drop("fields", "width", "places")
    )


def parse_valid_lines(validated_lines: DataFrame) -> DataFrame:
    """Parse the `ok` lines into player table rows, with the source metadata columns first."""
    cast_exprs = []
    for position, field in enumerate(PLAYER_TABLE):
        expr = f"cells[{position}]"
        if field.dataType in (INT, COUNT):
            expr = f"try_cast({expr} as {_DECIMAL_TYPE})"
        expr = f"try_cast({expr} as {field.dataType.simpleString()})"
        if field.dataType == REAL:
            expr = f"nanvl({expr}, null)"
        cast_exprs.append(f"{expr} AS {field.name}")
    metadata_columns = [
        name
        for name in validated_lines.columns
        if name not in ("text", "cells", "status")
    ]
    return validated_lines.filter("status = 'ok'").selectExpr(
        *metadata_columns, *cast_exprs
    )


def filter_invalid_lines(validated_lines: DataFrame) -> DataFrame:
    return validated_lines.filter("status != 'ok'").drop("cells")


def read_player_csv(
    spark: SparkSession, path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Read population, test or training CSV files as a player table.

    Invalid lines raise `BadInputError`, or are appended to the table at `quarantine_path` if one is given.
    """
    validated_lines = validate_lines(read_csv_lines(spark, path))
    quarantine_or_raise(
        filter_invalid_lines(validated_lines),
        quarantine_path,
        "file_name",
        "line_no",
        "status",
    )
    return parse_valid_lines(validated_lines).select(PLAYER_TABLE.names)
