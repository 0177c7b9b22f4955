import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.building import collect_sorted_rows
from tests.llm.corpus import (
    make_document_table,
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    write_tables,
)
from tierlens.llm import queries
from tierlens.llm.sharding import (
    assign_shards,
    hilbert_index,
    read_shards,
    write_shards,
)


@pytest.fixture
def points(spark):
    """Return a skewed DataFrame with a third of its rows in a single grid cell."""
    return spark.range(0, 3000, 1, 5).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'hot', concat('s', pmod(hash(id), 900) + 100)) AS source",
        "if(id % 3 = 0, 1, pow(pmod(hash(id, 1), 1000), 3)) AS score",
        "pmod(hash(id, 2), 50) + 1 AS bytes",
    )


def assert_contiguous_ranges(sharded_pdf):
    sorted_pdf = sharded_pdf.sort_values(["shard", "slot"])
    assert (sorted_pdf.slot == sorted_pdf.groupby("shard").cumcount()).all()
    assert sorted_pdf.curve_index.is_monotonic_increasing


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 5), (3, 4), (4, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    coordinate_cols = [
        (F.shiftright("id", axis * bits) % 2**bits).alias(f"x{axis}")
        for axis in range(dimensions)
    ]
    grid_df = spark.range(2 ** (dimensions * bits)).select(coordinate_cols)
    curve = np.array(
        collect_sorted_rows(
            grid_df, hilbert_index([F.col(name) for name in grid_df.columns], bits), "*"
        )
    )
    assert curve[:, 0].tolist() == list(range(len(curve)))
    assert (np.abs(np.diff(curve[:, 1:], axis=0)).sum(axis=1) == 1).all()


def reference_hilbert_curve(bits):
    """Return the cells of a square grid in Hilbert order, built from four transformed copies of the lower-order curve."""
    if not bits:
        return [(0, 0)]
    subcurve = reference_hilbert_curve(bits - 1)
    half = 2 ** (bits - 1)
    return [
        *((y, x) for x, y in subcurve),
        *((x, y + half) for x, y in subcurve),
        *((x + half, y + half) for x, y in subcurve),
        *((2 * half - 1 - y, half - 1 - x) for x, y in subcurve),
    ]


def reference_cell_indices(values, num_cells):
    bounds = [
        sorted(values)[math.ceil(i * len(values) / num_cells) - 1]
        for i in range(1, num_cells)
    ]
    return [sum(bound < value for bound in bounds) for value in values]


def test_shards_match_reference_hilbert_sort(points):
    ids, *dimensions = zip(*collect_sorted_rows(points, "doc_id", "source", "score"))
    curve_indices = map(
        reference_hilbert_curve(4).index,
        zip(*(reference_cell_indices(values, 16) for values in dimensions)),
    )
    expected = [
        (doc_id, curve_index, i * 7 // len(ids))
        for i, (curve_index, doc_id) in enumerate(sorted(zip(curve_indices, ids)))
    ]
    sharded_df = assign_shards(points, ["source", "score"], 7, bits=4)
    assert collect_sorted_rows(sharded_df, "doc_id", "curve_index", "shard") == sorted(
        expected
    )


def test_shards_are_balanced_and_independent_of_partitioning(points, either_size):
    sharded_pdf = assign_shards(points, ["source", "score"], 7).toPandas()
    assert_contiguous_ranges(sharded_pdf)
    assert sorted(sharded_pdf.doc_id) == list(range(3000)) and set(
        sharded_pdf.groupby("shard").size()
    ) == {428, 429}
    repartitioned_df = assign_shards(points.repartition(2), ["source", "score"], 7)
    assert collect_sorted_rows(repartitioned_df, "doc_id", "shard", "slot") == sorted(
        zip(sharded_pdf.doc_id, sharded_pdf.shard, sharded_pdf.slot)
    )


def test_shard_weights_are_within_max_row_weight_of_mean(points, as_if_large):
    sharded_pdf = assign_shards(
        points, ["source", "bytes"], 9, weight=F.col("bytes")
    ).toPandas()
    assert_contiguous_ranges(sharded_pdf)
    weights = sharded_pdf.groupby("shard").bytes.sum()
    assert len(weights) == 9 and (weights - weights.mean()).abs().max() <= 50


def test_filter_on_either_dimension_skips_most_files(spark, points, tmp_path):
    dimensions = ["source", "score"]
    path = f"{tmp_path}/shards"
    manifest = write_shards(
        assign_shards(points, dimensions, 48), dimensions, path
    ).collect()
    assert len(list(tmp_path.glob("shards/data/shard=*/*.parquet"))) == 48
    for name, (low, high) in {
        "source": ("s400", "s440"),
        "score": (2e8, 2.5e8),
    }.items():
        overlapping_shards = [
            row
            for row in manifest
            if row.ranges[name].low <= high and row.ranges[name].high >= low
        ]
        assert len(overlapping_shards) <= 14
        expected = collect_sorted_rows(
            points.where(F.col(name).between(low, high)), "doc_id"
        )
        assert (
            expected
            and collect_sorted_rows(
                read_shards(spark, path, {name: (low, high)}), "doc_id"
            )
            == expected
        )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_assign_shards_preserves_edge_case_rows_and_conflicting_columns(spark, rows):
    documents_df = documents(spark, rows).withColumns(
        {"shard": F.lit("old"), "total": F.lit(None).cast("int")}
    )
    sharded_df = assign_shards(documents_df, ["text", "total", "row"], 40)
    assert collect_sorted_rows(sharded_df, "doc_id", "text", "weight") == sort_rows(
        (*row, "extra") for row in rows
    )
    assert len(set(collect_sorted_rows(sharded_df, "shard"))) == len(rows)


def test_hilbert_shards_query_assigns_every_row(spark, tmp_path):
    rows = [
        *((i, generate_text(i % 50, 20)) for i in range(130)),
        *make_edge_case_rows(),
    ]
    sources = pa.array([[None, "a", "b"][i % 3] for i in range(len(rows))])
    table = (
        make_document_table(rows)
        .append_column("lang", sources[::-1])
        .append_column("source", sources)
    )
    result_df = queries.hilbert_shards(spark, write_tables(tmp_path, documents=table))
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [
        (doc_id, len(content) + 16, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert collect_sorted_rows(result_df, "doc_id", "size", "text_crc32") == sort_rows(
        expected
    )
    sharded_pdf = result_df.toPandas()
    assert_contiguous_ranges(sharded_pdf)
    counts = sharded_pdf.groupby("shard").size()
    assert counts.index.tolist() == list(range(40)) and counts.max() - counts.min() == 1
