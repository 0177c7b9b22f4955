"""A Parquet-backed index where a term lookup reads about one small page, regardless of table size.

Like an LSM tree, the index consists of a few immutable runs. A new run is merged with preceding runs less than
twice its size, so both the run count and write amplification stay logarithmic. Each run is sorted by term hash
and split into buckets, so Parquet's page index can skip all but one page.
"""

import math
import posixpath
from collections import defaultdict
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierlens.distributed.staging import materialize
from tierlens.session import setting
from tierlens.sources import folders
from tierlens.sources.ownership import own_folder

BUCKET_ENTRIES = 4_000_000
PAGE_ENTRIES = 256

# Limit on the term hashes collected to the driver. Larger lookups fall back to full scans of the runs.
MAX_PROBES = 2**17

# Spark pushes the individual values of an IN list down to Parquet only up to this threshold, and the predicate's
# nesting depth grows with the list length. Each scan therefore ORs together many short IN lists.
_IN_FILTER_THRESHOLD_KEY = "spark.sql.parquet.pushdown.inFilterThreshold"
_IN_FILTER_PROBES = 128
_SCAN_PROBES = 64 * _IN_FILTER_PROBES


class IndexRun(NamedTuple):
    name: str
    entries: int
    buckets: int


def _hash_bucket(top_bits: int | Column, num_buckets: int) -> int | Column:
    """Map the top 31 bits of a hash to one of `num_buckets` equal-width hash ranges."""
    scaled = (top_bits + 2**30) * num_buckets
    return (
        scaled >> 31
        if isinstance(scaled, int)
        else F.shiftright(scaled, 31).cast("int")
    )


def _split_into_chunks(values: list, size: int) -> list[list]:
    return [values[start : start + size] for start in range(0, len(values), size)]


@dataclass(frozen=True)
class TermIndex:
    """An index over the `runs` under `path`, with schema `layout`. The caller must persist the list of runs."""

    spark: SparkSession
    path: str
    layout: str = "term string"
    runs: tuple[IndexRun, ...] = ()
    bucket_entries: int = BUCKET_ENTRIES

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(f"{self.layout}, hash long").parquet(
            *paths, recursiveFileLookup=True
        )

    def _whole(self, runs: list[IndexRun]) -> DataFrame:
        return self._scan(*(f"{self.path}/{run.name}" for run in runs)).drop("hash")

    def read(self) -> DataFrame:
        return self._whole(list(self.runs))

    def _probes(self, run: IndexRun, hashes: list[int]) -> list[DataFrame]:
        """Build scans of the pages in `run` that may contain `hashes`, each covering a few adjacent buckets."""
        run_path = f"{self.path}/{run.name}"
        hashes_by_bucket = defaultdict(list)
        for value in hashes:
            hashes_by_bucket[f"bucket={_hash_bucket(value >> 33, run.buckets)}"].append(
                value
            )
        probes = [
            (bucket, value)
            for bucket in folders.children(self.spark, run_path)
            for value in hashes_by_bucket[bucket]
        ]
        scans = []
        for batch in _split_into_chunks(probes, _SCAN_PROBES):
            in_lists = (
                ",".join(f"{value}L" for _, value in chunk)
                for chunk in _split_into_chunks(batch, _IN_FILTER_PROBES)
            )
            scan = self._scan(*sorted({f"{run_path}/{bucket}" for bucket, _ in batch}))
            scans.append(
                scan.filter(
                    " OR ".join(f"hash IN ({values})" for values in in_lists)
                ).drop("hash")
            )
        return scans

    def near(self, terms: DataFrame) -> DataFrame:
        """Return a superset of the entries matching `terms`, a single-column DataFrame.

        A run is probed if that skips at least half of its pages; otherwise it is scanned in full.
        """
        probe_limits = {
            run: min(run.entries // (2 * PAGE_ENTRIES), MAX_PROBES) for run in self.runs
        }
        if not (max_limit := max(probe_limits.values(), default=0)):
            return self.read()
        hashes = [
            value
            for (value,) in terms.select(F.xxhash64("*")).distinct().take(max_limit + 1)
        ]
        scans = [
            scan
            for run in self.runs
            if len(hashes) <= probe_limits[run]
            for scan in self._probes(run, hashes)
        ]
        full_scan = self._whole(
            [run for run in self.runs if len(hashes) > probe_limits[run]]
        )
        if (
            len(hashes) <= int(self.spark.conf.get(_IN_FILTER_THRESHOLD_KEY))
            or not scans
        ):
            return reduce(DataFrame.union, scans, full_scan)
        with setting(self.spark, _IN_FILTER_THRESHOLD_KEY, _IN_FILTER_PROBES):
            return full_scan.union(materialize(reduce(DataFrame.union, scans)))

    def including(
        self,
        entries: DataFrame,
        count: int,
        is_valid: Column | None = None,
        compact: bool = False,
    ) -> Self:
        """Write a run with about `count` new entries and return the updated index. This instance remains valid.

        Entries from merged runs are filtered by `is_valid`. With `compact`, all runs smaller than a bucket are merged.
        """
        runs, runs_to_merge = list(self.runs), []
        while runs and runs[-1].entries < max(2 * count, compact * self.bucket_entries):
            runs_to_merge.append(runs.pop())
            count += runs_to_merge[-1].entries
        existing = self._whole(runs_to_merge)
        entries = entries.select(existing.columns).union(
            existing if is_valid is None else existing.filter(is_valid)
        )
        num_buckets = max(1, math.ceil(count / self.bucket_entries))
        hashed = entries.withColumn("hash", F.xxhash64("term"))
        hashed = hashed.withColumn(
            "bucket", _hash_bucket(F.shiftright("hash", 33), num_buckets)
        )
        ordered = hashed.repartitionById(num_buckets, "bucket").sortWithinPartitions(
            "bucket", "hash"
        )
        with own_folder(self.spark, self.path) as run_path:
            ordered.write.option("parquet.page.row.count.limit", PAGE_ENTRIES).parquet(
                run_path, partitionBy="bucket"
            )
        return replace(
            self,
            runs=(*runs, IndexRun(posixpath.basename(run_path), count, num_buckets)),
        )
