"""MinHash signatures of word shingles (Broder, 1997)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tierlens.llm.support.batches import map_in_chunks
from tierlens.llm.support.ragged import RaggedArray
from tierlens.llm.support.words import mix64, build_shingle_sets

_SKETCH_SCHEMA = "n_shingles long, set_digest binary, signature binary"
_BAND_BITS = 8
_SHINGLE_BATCH_SIZE = 2**15


@dataclass(frozen=True)
class MinHash:
    """A family of `bands * band_rows` permutations over shingles of `shingle_words` words.

    Two sets with Jaccard similarity `s` match in an expected fraction `s` of signature positions. They share
    no band with probability `(1 - s ** band_rows) ** bands`: by default, 5e-5 at 0.8 and 2e-10 at 0.9.
    """

    shingle_words: int = 5
    bands: int = 25
    band_rows: int = 5
    seed: int = 1

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.bands, self.band_rows) < 1
            or self.bands > 2**_BAND_BITS
        ):
            raise ValueError(
                f"sizes must be positive, with at most {2**_BAND_BITS} bands: {self}"
            )

    @property
    def permutations(self) -> int:
        return self.bands * self.band_rows

    def signatures(self, shingle_sets: RaggedArray) -> np.ndarray:
        """Compute one signature row per set, holding a 16-bit hash of its minimum under each permutation.

        Each permutation is `a * x + b` modulo 2**32 with odd `a`, from the universal multiply-add family.
        """
        coeffs = mix64(
            mix64(np.full(1, self.seed, np.uint64))
            + np.arange(2 * self.permutations, dtype=np.uint64)
        )
        multipliers, increments = coeffs.astype(np.uint32).reshape(2, -1)
        shingles = (shingle_sets.values >> 32).astype(np.uint32)
        non_empty = np.flatnonzero(shingle_sets.lengths)
        starts = shingle_sets.offsets[non_empty]

        min_hashes = np.full(
            (self.permutations, len(shingle_sets)), 2**32 - 1, np.uint32
        )
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            chunk = shingles[start : start + _SHINGLE_BATCH_SIZE]
            first, last = np.searchsorted(
                starts, [start, start + len(chunk) - 1], "right"
            )
            set_indices = non_empty[first - 1 : last]
            offsets = np.maximum(starts[first - 1 : last] - start, 0)
            permuted = np.empty_like(chunk)
            chunk_mins = np.empty((self.permutations, len(offsets)), np.uint32)
            for multiplier, increment, row in zip(
                multipliers | 1, increments, chunk_mins
            ):
                np.multiply(chunk, multiplier, out=permuted)
                permuted += increment
                np.minimum.reduceat(permuted, offsets, out=row)
            min_hashes[:, set_indices] = np.minimum(
                min_hashes[:, set_indices], chunk_mins
            )
        return mix64(min_hashes.T.astype(np.uint64)).astype("<u2", order="C")

    def _sketch_slab(self, texts: pa.Array) -> pa.StructArray:
        shingle_sets = build_shingle_sets(texts, self.shingle_words)
        digests = [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets]
        signatures = [
            signature.tobytes() for signature in self.signatures(shingle_sets)
        ]
        return pa.StructArray.from_arrays(
            [shingle_sets.lengths, digests, signatures],
            ["n_shingles", "set_digest", "signature"],
        )

    def sketch(self, text: Column | str) -> Column:
        """Return `(n_shingles, set_digest, signature)` for the full text. Null is treated as empty."""

        @F.arrow_udf(_SKETCH_SCHEMA)
        def minhash_sketch(texts: pa.Array) -> pa.Array:
            return map_in_chunks(self._sketch_slab, texts)

        return minhash_sketch(text)

    def matrix(self, signatures: pa.Array) -> np.ndarray:
        """Decode binary signatures into a matrix of 16-bit values with one row per signature."""
        return (
            RaggedArray.of_texts(signatures)
            .values.view("<u2")
            .reshape(-1, self.permutations)
        )

    def buckets(self, signature: Column | str) -> Column:
        """Return an array with one LSH bucket key per band of the signature."""
        band_bytes = 2 * self.band_rows
        return F.array(
            *(
                bucket_key(
                    band, F.substring(signature, band * band_bytes + 1, band_bytes)
                )
                for band in range(self.bands)
            )
        )


def bucket_key(band: int, *values: Column | str) -> Column:
    return F.shiftleft(F.xxhash64(*values), _BAND_BITS) + band


def get_band_index(bucket: Column | str) -> Column:
    """Extract the band index from a bucket key."""
    return F.pmod(bucket, F.lit(2**_BAND_BITS))
