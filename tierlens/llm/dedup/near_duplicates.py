"""Near-duplicate removal using LSH banding, sequential Bayesian pruning and exact verification."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierlens.distributed.joins import prepare_join_side
from tierlens.distributed.ordered import first_per_group
from tierlens.llm.dedup.bayes import SequentialTest
from tierlens.llm.dedup.linking import BLOCK_BYTES, link_documents, row_hash
from tierlens.llm.dedup.minhash import MinHash
from tierlens.llm.dedup.tiles import JaccardMatcher


@dataclass(frozen=True)
class DedupSettings:
    """Settings for near-duplicate detection.

    Documents are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at
    least `percent` percent. There are no false positives. A pair exactly at the threshold is missed by
    LSH banding with probability `(1 - s ** band_rows) ** bands` (5e-6 by default), and by the Bayesian
    test with probability at most `miss_probability`. Both rates drop sharply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_rows: int = 6
    miss_probability: float = 1e-5
    block_bytes: int = BLOCK_BYTES


def _assign_components(documents: DataFrame, settings: DedupSettings) -> DataFrame:
    minhash = MinHash(settings.shingle_words, settings.bands, settings.band_rows)
    pruner = SequentialTest(
        minhash.permutations, settings.percent / 100, settings.miss_probability
    )
    linked = link_documents(
        documents,
        JaccardMatcher(minhash, settings.percent, pruner),
        settings.block_bytes,
    )
    return linked.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def find_near_duplicates(
    documents: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept)` for each row of `documents`.

    `component_id` is the minimum `doc_id` in the connected component, and that document is marked `kept`.
    A text shorter than one shingle counts as a single shingle. A null, empty or blank text has no shingles,
    is never linked and is kept. Texts are never truncated. Duplicate input rows are preserved in the output.
    A row with a null `doc_id` is kept only if every id in its component is null. Other columns are ignored.
    Empty input returns no rows.
    """
    return _assign_components(documents, settings).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: DedupSettings = DedupSettings()
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, preserving all input columns regardless of name.

    Rows with the same `doc_id` and `text` are deduplicated to one. Texts are shuffled only if the table
    of rows to drop is too large to broadcast.
    """
    join_keys = ["id", "row_hash"]
    null_safe_id = F.struct("doc_id").alias("id")
    row_counts = (
        _assign_components(documents, settings)
        .groupBy(null_safe_id, "row_hash", "kept")
        .count()
    )
    duplicates = prepare_join_side(
        row_counts.filter("NOT kept OR count > 1").drop("count")
    )

    keyed_rows = documents.select(null_safe_id, row_hash(), F.struct("*").alias("row"))
    deduplicated = keyed_rows.join(duplicates.table, join_keys, "left_anti")
    repeated_keys = duplicates.stored.filter("kept")
    if not repeated_keys.isEmpty():
        repeated_rows = keyed_rows.join(
            duplicates.alike(repeated_keys), join_keys, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            first_per_group(repeated_rows, join_keys, [F.col("row").cast("string")])
        )
    return deduplicated.select("row.*")
