"""Utilities to split and concatenate Arrow batches, so that task memory is independent of input batching."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

T = TypeVar("T")

CHUNK_BYTES = 2**20


def release_memory() -> None:
    """Release unused Arrow memory to the OS. An idle worker would otherwise hold it while later stages run."""
    pa.default_memory_pool().release_unused()


def runs(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive row slices with a total weight of at most `max_weight`. An oversized row gets its own."""
    cum_weights = np.cumsum(weights, dtype=np.int64)
    start = 0
    while start < len(cum_weights):
        prev_total = cum_weights[start - 1] if start else 0
        stop = max(
            start + 1,
            int(np.searchsorted(cum_weights, prev_total + max_weight, "right")),
        )
        yield slice(start, stop)
        start = stop


def iter_chunk_slices(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Yield slices of `texts` of about `chunk_bytes` bytes each, without splitting any text."""
    return runs(pc.binary_length(texts).fill_null(0).to_numpy(), chunk_bytes)


def map_in_chunks(
    func: Callable[[pa.Array], pa.Array],
    texts: pa.Array,
    chunk_bytes: int = CHUNK_BYTES,
) -> pa.Array:
    """Apply `func` to `texts` one chunk at a time and concatenate the results."""
    return pa.concat_arrays(
        [func(texts[chunk]) for chunk in iter_chunk_slices(texts, chunk_bytes)]
    )


def find_group_bounds(batch: pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal integer `keys`, followed by the row count."""
    key_changed = np.any([np.diff(batch[key].to_numpy()) != 0 for key in keys], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(batch)]])


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by `keys` so that no group spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_group_start = int(find_group_bounds(combined, keys)[-2])
        if last_group_start:
            yield combined[:last_group_start]
        pending = [combined[last_group_start:]]
    yield from pending
    release_memory()


def cache_per_worker(
    spark: SparkSession, factory: Callable[[bytes], T], model_bytes: bytes
) -> Callable[[], T]:
    """Broadcast a model file and return a getter that lazily builds the model object on the workers.

    A Python worker caches broadcast values across tasks, so it builds the object only once.
    """
    broadcast = spark.sparkContext.broadcast({"definition": model_bytes})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["definition"])
        return cache["built"]

    return get_or_create
