"""Skew joins that salt hot keys explicitly, regardless of the session's adaptive query execution settings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.distributed.joins import prepare_join_side
from tierlens.distributed.ordered import get_large_group_threshold

# A key outside the top N holds less than 1/N of the rows, so it does not need salting.
_MAX_HOT_KEYS = 10_000
_SALTS_PER_PARTITION = 4


def salted_join(
    df: DataFrame,
    counts_df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    salt_cols: list[str],
    how: str = "inner",
) -> DataFrame:
    """Run a salted `inner` or `left` join of `df` with `lookup_df`. `counts_df` holds the row `count` per key.

    Rows with a hot key are salted with a hash of `salt_cols`, and only the `lookup_df` rows for hot keys
    are replicated. Rows with a null key never match and are salted too. Hashing keeps the salts
    deterministic across task retries.
    """
    max_salts = _SALTS_PER_PARTITION * int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    required_salts = F.least(
        F.ceil(F.col("count") / get_large_group_threshold(df)), F.lit(max_salts)
    )
    top_keys_df = (
        counts_df.filter(required_salts > 1)
        .orderBy(F.desc("count"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = prepare_join_side(
        top_keys_df.select(*keys, required_salts.alias("salts"))
    )
    if how == "inner" and not hot_keys.rows:
        return df.join(lookup_df, keys)

    num_salts = F.coalesce("salts", F.lit(1))
    row_hash = F.xxhash64(*(F.col("row")[name] for name in salt_cols))
    keys_not_null = F.expr(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    salted_df = df.select(*keys, F.struct("*").alias("row")).join(
        hot_keys.table, keys, "left"
    )
    salted_df = salted_df.withColumn(
        "salt", F.when(keys_not_null, F.pmod(row_hash, num_salts)).otherwise(row_hash)
    )
    replicated_df = lookup_df.join(hot_keys.table, keys, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    left_cols = (
        F.col("row")[name].alias(name) for name in df.columns if name not in keys
    )
    right_cols = (name for name in lookup_df.columns if name not in keys)
    return salted_df.join(replicated_df.drop("salts"), [*keys, "salt"], how).select(
        *keys, *left_cols, *right_cols
    )


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: list[str],
    salt_cols: list[str],
    how: str = "left",
) -> DataFrame:
    """Join `df` with `lookup_df`, using a broadcast join if its measured size is small and `salted_join` otherwise."""
    lookup = prepare_join_side(lookup_df)
    if lookup.small:
        return df.join(lookup.table, keys, how)
    return salted_join(
        df,
        df.select(keys).dropna().groupBy(keys).count(),
        lookup.stored,
        keys,
        salt_cols,
        how,
    )


def join_wide_table(
    df: DataFrame, wide_df: DataFrame, keys: list[str], salt_cols: list[str]
) -> DataFrame:
    """Run an inner `salted_join`, prefiltering `wide_df` to the join keys in `df` before the shuffle."""
    key_counts = prepare_join_side(df.groupBy(keys).count())
    if not key_counts.rows:
        return df.join(wide_df.limit(0), keys)
    return salted_join(
        df, key_counts.stored, key_counts.prefilter(wide_df, keys), keys, salt_cols
    )
