"""Streaming jobs over the download logs: replay ingestion and download monitoring."""

from http import HTTPStatus

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tierlens.distributed.threads import run_concurrently
from tierlens.functions.times import period_number
from tierlens.operators.fetches import filter_invalid_fetches, is_successful
from tierlens.schema import COUNT, REAL, TEXT, struct
from tierlens.sources.publishing import write_once
from tierlens.sources.replay_store import ReplayStore
from tierlens.sources.versioned import UpsertTable
from tierlens.streaming.runner import checkpointed_writer

# The replay site's rate limit, in requests per hour.
HOURLY_BUDGET = 490

_DELIVERY_SCHEMA = struct(search_id=COUNT, fetch_id=COUNT, link=TEXT, wait_seconds=REAL)


def ingest_stream(
    fetches: DataFrame, store: ReplayStore, folder: str
) -> DataStreamWriter:
    """Store each incoming replay exactly once and write failed fetches to `quarantine`.

    Replays are deduplicated against the store itself, so duplicates may arrive arbitrarily late
    and reprocessing a batch is idempotent.
    """

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        quarantine_path = f"{folder}/quarantine/batch={batch_id}"
        run_concurrently(
            batch.sparkSession,
            [
                lambda: store.merge(batch),
                lambda: write_once(filter_invalid_fetches(batch), quarantine_path),
            ],
        )

    return checkpointed_writer(fetches, folder).foreachBatch(ingest_batch)


def fetch_rate_table(spark: SparkSession, folder: str) -> UpsertTable:
    return UpsertTable(spark, f"{folder}/periods", ["period_start"])


def fetch_rate_stream(
    fetches: DataFrame, folder: str, budget: int = HOURLY_BUDGET
) -> DataStreamWriter:
    """Count total, failed and throttled fetches in one-hour windows that slide every 15 minutes."""
    windowed_counts = fetches.groupBy(
        F.window("fetched_at", "1 hour", "15 minutes")
    ).agg(
        F.count("*").alias("fetches"),
        F.count_if(~is_successful()).alias("failed"),
        F.count_if(F.col("status_code") == HTTPStatus.TOO_MANY_REQUESTS.value).alias(
            "throttled"
        ),
    )
    rates = windowed_counts.select(
        F.col("window.start").alias("period_start"),
        "fetches",
        "failed",
        "throttled",
        (F.col("fetches") / budget).alias("budget_used"),
    )
    table = fetch_rate_table(fetches.sparkSession, folder)
    return (
        checkpointed_writer(rates, folder)
        .outputMode("update")
        .foreachBatch(table.upsert)
    )


def deliveries_stream(
    searches: DataFrame, fetches: DataFrame, folder: str, within_seconds: int = 3600
) -> DataStreamWriter:
    """Join each search hit to the successful fetches of its link up to `within_seconds` later.

    The join key is the link and a time bucket, with each hit replicated to its own bucket and the next.
    This spreads a frequently listed link over many keys to limit skew, and joins it only to nearby fetches.
    """
    period = period_number("searched_at", within_seconds)
    hits = (
        searches.filter(is_successful())
        .select(
            "search_id",
            "searched_at",
            F.explode(F.array_distinct("hits.link")).alias("link"),
        )
        .withColumn("period", F.explode(F.array(period, period + 1)))
    )
    successful_fetches = fetches.filter(is_successful()).select(
        "fetch_id",
        "fetched_at",
        "link",
        period_number("fetched_at", within_seconds).alias("period"),
    )
    wait_seconds = (F.unix_micros("fetched_at") - F.unix_micros("searched_at")) / 1e6
    pairs = (
        hits.join(successful_fetches, ["link", "period"])
        .withColumn("wait_seconds", wait_seconds)
        .filter(F.col("wait_seconds").between(0, within_seconds))
        .select(_DELIVERY_SCHEMA.names)
    )
    return (
        checkpointed_writer(pairs, folder)
        .format("parquet")
        .option("path", f"{folder}/deliveries")
    )


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DELIVERY_SCHEMA).parquet(f"{folder}/deliveries")
