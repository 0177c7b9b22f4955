"""Cluster documents from LSH buckets without an all-pairs comparison or a cap on bucket size.

Documents with identical shingle sets are first collapsed into one node. Each node is then compared with
two bucket leaders, which connects a large cluster of near duplicates in linear time. Finally, buckets that
still span multiple components are searched exhaustively in tiles of bounded size, so no candidate is missed.
In buckets with many components, a prefix filter first prunes pairs that cannot be similar.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierlens.distributed.components import connected_components
from tierlens.distributed.staging import stage_table
from tierlens.llm.dedup.minhash import MinHash, get_band_index, bucket_key
from tierlens.llm.dedup.prefixes import apply_prefix_filter
from tierlens.llm.dedup.tiles import TILE_COLUMNS, JaccardMatcher
from tierlens.llm.support.skew import join_wide_table, salted_join, salted_lookup

BLOCK_BYTES = 4 * 2**20

_LEADERS_PER_NODE = 2

# Above this many components per bucket, prefix filtering is cheaper than comparing every pair.
_LARGE_BUCKET_SIZE = 64

# Per-row overhead added to the text length, so blocks of short texts also have a bounded row count.
_ROW_BYTES = 4096


def row_hash() -> Column:
    """Return a hash that serves as a document's join key, even when `doc_id` is null or duplicated."""
    return F.xxhash64("doc_id", "text").alias("row_hash")


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one `node` per distinct non-empty shingle set, with its minimum `doc_id` and a representative row hash."""
    shingle_sets = (
        sketches.filter("n_shingles > 0")
        .groupBy("set_digest", "n_shingles", "signature")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min("row_hash").alias("row_hash"),
            F.max("weight").alias("weight"),
            F.count("*").alias("copies"),
        )
    )
    return stage_table(
        shingle_sets.withColumn("node", F.monotonically_increasing_id()), "sets"
    )


def _band_join(shingle_sets: DataFrame, minhash: MinHash) -> DataFrame:
    """Return `(bucket, node, leader)` for buckets with multiple nodes. The leader is the minimum node."""
    entries = shingle_sets.select(
        "node", F.explode(minhash.buckets("signature")).alias("bucket")
    )
    leaders = entries.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("count")
    )
    shared = stage_table(leaders.filter("count > 1"), "leaders")
    return stage_table(
        salted_join(entries, shared, shared.drop("count"), ["bucket"], ["node"]),
        "buckets",
    )


def _build_leader_tiles(members: DataFrame) -> DataFrame:
    """Build two-row tiles pairing each node with the leaders it shares the most buckets with."""
    rank_window = Window.partitionBy("node").orderBy(F.desc("count"), "leader")
    pairs = (
        members.filter("node != leader")
        .repartition("node")
        .groupBy("node", "leader")
        .count()
        .withColumn("block", F.row_number().over(rank_window))
        .filter(F.col("block") <= _LEADERS_PER_NODE)
    )
    return pairs.selectExpr(
        "node AS bucket",
        "block AS left",
        "block AS right",
        "block",
        "explode(array(node, leader)) AS node",
    ).withColumns({"component": F.col("node"), "band": F.lit(0)})


def _find_unresolved_buckets(members: DataFrame, block_bytes: int) -> DataFrame:
    """Return the buckets that still have pairs to compare.

    `heaviest` is the bucket's largest component by weight, and `heavy` is true if it exceeds `block_bytes`.
    """
    component_stats = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"),
        F.bool_or("passive").alias("some"),
        F.bool_and("passive").alias("every"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max_by("component", "weight").alias("heaviest"),
        (F.max("weight") > block_bytes).alias("heavy"),
        F.count("*").alias("components"),
        F.bool_or("some").alias("any_passive"),
        F.bool_and("every").alias("all_passive"),
    )
    return stage_table(
        bucket_stats.filter("components > 1 AND NOT all_passive").drop("all_passive"),
        "census",
    )


def _split_bucket_members(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return the members of `buckets`, flagging as `inside` those that need not be compared with each other.

    A large cluster of near duplicates fills a bucket in almost every band. It is compared with the
    non-cluster members of all those buckets in one `pooled` bucket per leader, and only the non-cluster
    members remain in their original buckets. Passive members are also flagged `inside`, so they are
    compared with the heaviest component's active members in the pooled bucket.
    """
    heavy, pooled, passive = map(F.col, ("heavy", "pooled", "passive"))
    in_heaviest = F.col("component") == F.col("heaviest")
    in_pool = heavy | (F.col("any_passive") & (in_heaviest != passive))
    bucket = F.when(pooled, bucket_key(0, "leader", "heaviest")).otherwise(
        F.col("bucket")
    )
    inside = in_heaviest | (passive & ~pooled)
    return (
        salted_lookup(members, buckets, ["bucket"], ["node"], "inner")
        .withColumn("pooled", F.explode(F.lit([False, True])))
        .filter(F.when(pooled, in_pool).otherwise(~(heavy & in_heaviest)))
        .select(
            bucket.alias("bucket"),
            pooled,
            "node",
            "component",
            "weight",
            inside.alias("inside"),
        )
    )


def _find_unresolved_members(
    members: DataFrame,
    shingle_sets: DataFrame,
    texts: DataFrame,
    matcher: JaccardMatcher,
    block_bytes: int,
) -> DataFrame:
    """Apply `_split_bucket_members` to all buckets with multiple components, prefix filtering large ones first."""
    members = stage_table(members.withColumn("passive", F.lit(False)), "labelled")
    buckets = _find_unresolved_buckets(members, block_bytes)
    is_large = F.col("components") > _LARGE_BUCKET_SIZE
    unresolved = _split_bucket_members(members, buckets.filter(~is_large))
    if not buckets.filter(is_large).isEmpty():
        large_bucket_members = stage_table(
            salted_lookup(
                members, buckets.filter(is_large), ["bucket"], ["node"], "inner"
            ),
            "crowds",
        )
        filtered = apply_prefix_filter(
            large_bucket_members, shingle_sets, texts, matcher
        )
        unresolved = unresolved.union(
            _split_bucket_members(
                filtered, _find_unresolved_buckets(filtered, block_bytes)
            )
        )
    return unresolved.distinct()


def _build_remaining_tiles(members: DataFrame, block_bytes: int) -> DataFrame:
    """Build tiles covering every pair from `_find_unresolved_members` that still needs comparing.

    Members flagged `inside` go in a bucket's last blocks, which are never paired with each other.
    All other members go in its first blocks.
    """
    inside, inner, outer, block = map(F.col, ("inside", "inner", "outer", "block"))
    members = stage_table(members, "open")
    node_hash = F.hash("node")
    block_counts = members.groupBy("bucket").agg(
        *(
            F.ceil(F.sum(condition.cast("long") * F.col("weight")) / block_bytes)
            .cast("int")
            .alias(name)
            for name, condition in (("inner", inside), ("outer", ~inside))
        )
    )
    first_partner = F.when(F.col("pooled") & ~inside, outer).otherwise(0)
    last_partner = F.when(inside, outer).otherwise(outer + inner) - 1
    return (
        salted_lookup(members, block_counts, ["bucket"], ["node"], "inner")
        .filter(first_partner <= last_partner)
        .withColumn(
            "block",
            F.when(inside, outer + F.pmod(node_hash, inner)).otherwise(
                F.pmod(node_hash, outer)
            ),
        )
        .withColumn("partner", F.explode(F.sequence(first_partner, last_partner)))
        .withColumns(
            {"left": F.least(block, "partner"), "right": F.greatest(block, "partner")}
        )
        .select(
            *TILE_COLUMNS,
            "block",
            "node",
            "component",
            get_band_index("bucket").alias("band")
        )
    )


def _repartition_by_tile(df: DataFrame) -> DataFrame:
    # An explicit partition count stops AQE from coalescing partitions that are small but compute-heavy.
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *TILE_COLUMNS).sortWithinPartitions(
        *TILE_COLUMNS, "block"
    )


def _verify_candidate_pairs(
    tiles: DataFrame, shingle_sets: DataFrame, texts: DataFrame, matcher: JaccardMatcher
) -> DataFrame:
    """Prefilter the tiles by signature, then join in the texts and verify the remaining candidates."""
    tiles = stage_table(tiles, "tiles")
    with_signatures = join_wide_table(
        tiles,
        shingle_sets.select("node", "n_shingles", "signature", "row_hash"),
        ["node"],
        TILE_COLUMNS,
    )
    candidates = stage_table(
        _repartition_by_tile(with_signatures).mapInArrow(
            matcher.suspects, with_signatures.schema
        ),
        "suspects",
    )
    with_texts = join_wide_table(candidates, texts, ["row_hash"], TILE_COLUMNS)
    return stage_table(
        _repartition_by_tile(with_texts).mapInArrow(matcher.links, "a long, b long"),
        "links",
    )


def _assign_component_ids(shingle_sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return `(set_digest, component_id)` for shingle sets that have an exact duplicate or a link."""
    grouped = shingle_sets.join(components, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    grouped = stage_table(
        grouped.select(
            "set_digest", "doc_id", F.coalesce("component", "node").alias("component")
        ),
        "groups",
    )
    min_doc_ids = grouped.groupBy("component").agg(
        F.min("doc_id").alias("component_id")
    )
    return salted_lookup(grouped, min_doc_ids, ["component"], ["set_digest"]).select(
        "set_digest", "component_id"
    )


def link_documents(
    documents: DataFrame, matcher: JaccardMatcher, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return `(doc_id, row_hash, n_shingles, signature, component_id)` for each row of `documents`.

    `component_id` is the minimum `doc_id` reachable through verified links, including the row's own.
    Each tile holds two blocks of about `block_bytes` of text.
    """
    texts = documents.select("doc_id", "text", row_hash())
    sketches = texts.select(
        "doc_id",
        "row_hash",
        (F.octet_length("text").cast("long") + _ROW_BYTES).alias("weight"),
        matcher.minhash.sketch("text").alias("sketch"),
    )
    sketches = stage_table(
        sketches.select("doc_id", "row_hash", "weight", "sketch.*"), "sketches"
    )
    shingle_sets = _deduplicate_shingle_sets(sketches)
    texts = texts.drop("doc_id")
    members = _band_join(shingle_sets, matcher.minhash)

    leader_links = _verify_candidate_pairs(
        _build_leader_tiles(members), shingle_sets, texts, matcher
    )
    nodes = shingle_sets.join(
        connected_components(leader_links), "node", "left"
    ).select(
        "node",
        F.least("weight", F.lit(block_bytes)).alias("weight"),
        F.coalesce("component", "node").alias("component"),
    )
    unresolved = _find_unresolved_members(
        members.join(nodes, "node"), shingle_sets, texts, matcher, block_bytes
    )
    remaining_links = _verify_candidate_pairs(
        _build_remaining_tiles(unresolved, block_bytes), shingle_sets, texts, matcher
    )

    component_ids = _assign_component_ids(
        shingle_sets, connected_components(leader_links.union(remaining_links))
    )
    return salted_lookup(sketches, component_ids, ["set_digest"], ["row_hash"]).select(
        "doc_id",
        "row_hash",
        "n_shingles",
        "signature",
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )
