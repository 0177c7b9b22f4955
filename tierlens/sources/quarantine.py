"""Invalid input handling for file readers. Invalid records are never dropped silently."""

from pyspark.sql import DataFrame


class BadInputError(ValueError):
    """Raised when input is invalid and no quarantine path was given."""


def quarantine_or_raise(
    invalid_rows: DataFrame, quarantine_path: str | None, *error_columns: str
) -> None:
    """Append `invalid_rows` to the quarantine table if given, or raise with the first row's `error_columns`."""
    if quarantine_path is not None:
        invalid_rows.write.parquet(quarantine_path, mode="append")
    elif (
        first_row := invalid_rows.select(*error_columns).orderBy(*error_columns).first()
    ):
        raise BadInputError(
            f"{invalid_rows.count()} unusable in all, the first being {first_row.asDict()}"
        )
