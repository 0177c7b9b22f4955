"""Parsing, sorting and bucketing of match timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOCAL_TIME_PATTERN = r"\A\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?"
_UTC_OFFSET_PATTERN = r"(Z|[+-]\d{2}(:?\d{2})?)"
_MAX_TIME_SENTINEL = 2**63 - 1


def parse_match_time(date_col: str = "date") -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Invalid values become null."""
    text = F.col(date_col)
    with_offset = F.when(
        text.rlike(rf"{_LOCAL_TIME_PATTERN}{_UTC_OFFSET_PATTERN}\z"), text
    ).when(text.rlike(rf"{_LOCAL_TIME_PATTERN}\z"), F.concat(text, F.lit("Z")))
    return with_offset.try_cast("timestamp")


def newest_first() -> list[Column]:
    """Return the sort order `match_time` descending with nulls last, then `replay_id` ascending."""
    return [F.col("match_time").desc_nulls_last(), F.col("replay_id")]


def recency_sort_key(*tie_breakers: str) -> Column:
    """Return the `newest_first` order as a single sort key for `min_by`, with optional extra tie-breakers."""
    negated_micros = F.coalesce(-F.unix_micros("match_time"), F.lit(_MAX_TIME_SENTINEL))
    return F.struct(negated_micros.alias("elapsed"), "replay_id", *tie_breakers)


def period_number(timestamp: Column | str, seconds: int) -> Column:
    """Return the index, counted from the Unix epoch, of the `seconds`-long bucket containing the timestamp."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def utc_hour(timestamp: Column | str) -> Column:
    return F.timestamp_seconds(period_number(timestamp, 3600) * 3600)


def utc_month(timestamp: Column | str) -> Column:
    """Format the UTC month as a string such as `2024-03`."""
    day = F.date_from_unix_date(period_number(timestamp, 86400).cast("int"))
    return F.date_format(day, "yyyy-MM")
