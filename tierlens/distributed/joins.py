"""Join helpers that measure a DataFrame before deciding whether to broadcast it."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    NumericType,
    StringType,
)

from tierlens.distributed.staging import materialize
from tierlens.schema import leaves

BROADCAST_BYTES_CONF = "spark.tierlens.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 * 2**20

# The Bloom filter is a table of 64-bit words. Its false positive rate is 0.5%, rising to 12% at maximum load.
_MAX_BLOOM_WORDS = 2**22
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 13


def get_broadcast_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(_DEFAULT_BROADCAST_BYTES)))


def _bloom_bits(key_cols: list[Column], num_words: int) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the four bits it sets in that word."""
    bits = [
        F.call_function(
            "shiftleft", F.lit(1).cast("long"), F.hash(F.lit(seed), *key_cols)
        )
        for seed in range(4)
    ]
    return F.pmod(F.xxhash64(*key_cols), F.lit(num_words)), reduce(
        lambda a, b: a.bitwiseOR(b), bits
    )


@dataclass(frozen=True)
class JoinSide:
    """A materialized DataFrame of known size, used as one side of a join.

    If it is small, `table` carries a broadcast hint and the other side is not shuffled. Otherwise
    both sides are shuffled. Because this side is read directly from storage rather than from an
    aggregate, adaptive query execution can then split skewed partitions.
    """

    stored: DataFrame
    rows: int
    small: bool

    @property
    def table(self) -> DataFrame:
        return F.broadcast(self.stored) if self.small else self.stored

    @property
    def _suits_bloom(self) -> bool:
        return not self.small and self.rows <= _MAX_BLOOM_WORDS * _MAX_KEYS_PER_WORD

    def _bloom(self, keys: list[str]) -> tuple[DataFrame, Column]:
        """Return a Bloom filter of this table's keys and the join condition that selects possible matches."""
        num_words = min(self.rows // _KEYS_PER_WORD + 1, _MAX_BLOOM_WORDS)
        word, mask = _bloom_bits(
            [F.col(key).cast(self.stored.schema[key].dataType) for key in keys],
            num_words,
        )
        bloom_df = self.stored.groupBy(word.alias("bloom_word")).agg(
            F.bit_or(mask).alias("bloom_bits")
        )
        return F.broadcast(bloom_df), (word == F.col("bloom_word")) & (
            mask.bitwiseAND(F.col("bloom_bits")) == mask
        )

    def prefilter(self, other_df: DataFrame, keys: list[str]) -> DataFrame:
        """Drop non-matching rows from `other_df`. False positives may remain, so an exact join must follow.

        `other_df` is not shuffled as long as the keys, or a Bloom filter of them, can be broadcast.
        """
        if self._suits_bloom:
            return other_df.join(*self._bloom(keys), "left_semi")
        return other_df.join(self.table, keys, "left_semi")

    def matched(self, other_df: DataFrame, keys: list[str]) -> DataFrame:
        """Semi join `other_df` with this table. Only rows that pass `prefilter` may be shuffled."""
        candidates_df = (
            self.prefilter(other_df, keys) if self._suits_bloom else other_df
        )
        return candidates_df.join(self.table, keys, "left_semi")

    def unmatched(self, other_df: DataFrame, keys: list[str]) -> DataFrame:
        """Return the rows of `other_df` whose keys are not in this table (anti join).

        Rows rejected by the Bloom filter skip the join and its shuffle, at the cost of scanning `other_df` twice.
        """
        if not self._suits_bloom:
            return other_df.join(self.table, keys, "left_anti")
        bloom_df, might_match = self._bloom(keys)
        false_positives_df = other_df.join(bloom_df, might_match, "left_semi").join(
            self.table, keys, "left_anti"
        )
        return false_positives_df.unionByName(
            other_df.join(bloom_df, might_match, "left_anti")
        )

    def alike(self, df: DataFrame) -> DataFrame:
        """Broadcast or materialize `df` for a join without measuring it. It must be no larger than this table."""
        return F.broadcast(df) if self.small else materialize(df)

    def absent_from(self, history_df: DataFrame, keys: list[str]) -> DataFrame:
        """Return the rows of this table whose keys are not in the much larger `history_df`.

        A plain anti join would shuffle every key in the history, however small this table is, so the
        history is first prefiltered to this table's keys.
        """
        existing_df = self.prefilter(history_df.select(keys), keys)
        return self.stored.join(
            F.broadcast(existing_df.distinct()) if self.small else existing_df,
            keys,
            "left_anti",
        )


def _byte_size_sql(field_path: str, data_type: DataType) -> str:
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({field_path}), 0)"
    if isinstance(data_type, AtomicType):
        return "8L"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24L + 8L * coalesce(array_size({field_path}), 0)"
    raise TypeError(f"cannot measure {field_path} of type {data_type.simpleString()}")


def prepare_join_side(df: DataFrame) -> JoinSide:
    """Materialize `df` and compare its estimated size with the broadcast limit."""
    df = materialize(df)
    row_bytes_sql = " + ".join(
        _byte_size_sql(".".join(f"`{part}`" for part in field_path), data_type)
        for field_path, data_type in leaves(df.schema)
    )
    row_count, size_bytes = df.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes_sql}), 0)"
    ).first()
    return JoinSide(df, row_count, size_bytes <= get_broadcast_limit(df.sparkSession))


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], how: str = "left"
) -> DataFrame:
    """Join `df`, whose keys may be skewed, with `lookup_df`, which is broadcast if it is small enough."""
    return df.join(prepare_join_side(lookup_df).table, keys, how)
