import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.building import collect_sorted_rows
from tests.comparing import assert_tables_equal
from tests.llm.corpus import run_sql, write_tables
from tierlens.llm import queries, statements
from tierlens.llm.search.cells import Cells, choose_pivots, find_nearest_pivots
from tierlens.llm.search.mtree import NO_CHILD, MTree
from tierlens.llm.search.top_k import build_index, quantise, search_top_k


def brute_force_search(ids, vectors, query, query_id, k):
    ranked = sorted(
        (-score, vec_id)
        for vec_id, score in zip(ids, (vectors @ query).tolist())
        if vec_id != query_id
    )
    return [(vec_id, -score) for score, vec_id in ranked[:k]]


def make_clustered_vectors(rng, num_rows):
    centres = rng.normal(size=(40, 8))
    centres *= 1000 / np.linalg.norm(centres, axis=1, keepdims=True)
    return (
        centres[rng.integers(0, 40, num_rows)] + rng.normal(0, 15, (num_rows, 8))
    ).astype(np.int64)


VECTOR_DISTRIBUTIONS = {
    "uniform": lambda rng: rng.integers(-100, 100, (900, 16)),
    "clustered": lambda rng: make_clustered_vectors(rng, 900),
    "many ties": lambda rng: rng.integers(-1, 2, (900, 3)),
    "all equal": lambda rng: np.full((300, 4), 7),
    "all zero": lambda rng: np.zeros((50, 4), np.int64),
    "unequal norms": lambda rng: rng.integers(-9, 9, (900, 4))
    * rng.integers(0, 999, (900, 1)),
    "beyond doubles": lambda rng: 2**29 + rng.integers(0, 3, (300, 4)),
}


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_mtree_search_matches_brute_force(shape):
    rng = np.random.default_rng(0)
    vectors = VECTOR_DISTRIBUTIONS[shape](rng)
    ids = rng.permutation(len(vectors))
    result_ids, scores = MTree.load(ids, vectors, page_entries=8).search(
        vectors[::5], 5, ids[::5]
    )
    for query, query_id, hit_ids, hit_scores in zip(
        vectors[::5], ids[::5], result_ids, scores
    ):
        assert list(zip(hit_ids, hit_scores)) == brute_force_search(
            ids, vectors, query, query_id, 5
        )


def test_mtree_limits_page_size_and_prunes_most_distance_computations():
    vectors = make_clustered_vectors(np.random.default_rng(0), 8000)
    tree = MTree.load(np.arange(8000), vectors, page_entries=32)
    leaf_ids = [page.ids for page in tree.pages if page.children[0] == NO_CHILD]
    assert sorted(np.concatenate(leaf_ids)) == list(range(8000))
    assert max(len(page.ids) for page in tree.pages) <= 32
    tree.search(vectors[:400], 5)
    assert tree.computed < 0.15 * 400 * 8000


def test_sharded_search_with_query_blocks_matches_brute_force(spark):
    vectors = np.random.default_rng(1).integers(-3, 4, (200, 4))
    vectors[::3] = vectors[0]
    ids = [*range(199), 0]
    vectors[-1] = vectors[0]
    vectors_df = spark.createDataFrame(
        [(vec_id, vector, "extra") for vec_id, vector in zip(ids, vectors.tolist())],
        "vec_id long, vector array<long>, shard string",
    )
    index = build_index(vectors_df, shard_rows=30, page_entries=4)
    expected = [
        (query_id, rank, *hit)
        for query_id in range(0, 199, 9)
        for rank, hit in enumerate(
            brute_force_search(ids, vectors, vectors[query_id], query_id, 3), 1
        )
    ]
    assert (
        collect_sorted_rows(
            search_top_k(index, vectors_df.filter("vec_id % 9 = 0"), 3, block_queries=5)
        )
        == expected
    )


def test_sharded_search_prunes_most_distance_computations_on_clustered_vectors(spark):
    vectors = make_clustered_vectors(np.random.default_rng(2), 8000)
    ids = list(range(8000))
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "vector": vectors.tolist()})
    )
    index = build_index(vectors_df, shard_rows=125, page_entries=32)
    distance_counter = spark.sparkContext.accumulator(0)
    actual = search_top_k(
        index,
        vectors_df.filter("vec_id % 50 = 0"),
        5,
        block_queries=40,
        computed=distance_counter,
    ).collect()
    assert sorted(map(tuple, actual)) == [
        (query_id, rank, *hit)
        for query_id in ids[::50]
        for rank, hit in enumerate(
            brute_force_search(ids, vectors, vectors[query_id], query_id, 5), 1
        )
    ]
    assert (
        index.cells.first_shards[-1] > 40
        and 0 < distance_counter.value < 0.1 * 160 * 8000
    )


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_pruning_keeps_vectors_that_meet_min_score(shape):
    vectors = VECTOR_DISTRIBUTIONS[shape](np.random.default_rng(3))
    ids = np.arange(len(vectors))
    query_vectors = vectors[::10]
    tree = MTree.load(ids, vectors, page_entries=8)
    top_ids, scores = tree.search(query_vectors, 5)
    assert np.array_equal(
        tree.search(query_vectors, 5, floors=scores[:, -1])[0], top_ids
    )

    pivots = choose_pivots(vectors[::3], 12)
    cell_ids, distances = find_nearest_pivots(vectors, pivots)
    radii = np.array(
        [distances[cell_ids == cell].max(initial=0) for cell in range(len(pivots))]
    )
    cells = Cells(pivots, radii, np.arange(len(pivots) + 1))
    for cell in range(len(pivots)):
        assert cells.may_gain(query_vectors, scores[:, -1], cell)[
            (cell_ids[top_ids] == cell).any(axis=1)
        ].all()


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([], []),
        ([(0, [1.0])], []),
        ([(0, []), (1, [])], [(0, 1, 1, 0)]),
        (
            [(0, [128.0]), (1, [-128.0, 5.0]), (2, [32768.0])],
            [(0, 1, 2, 2**22), (0, 2, 1, -(2**14))],
        ),
        (
            [(0, [1.0, 2.0]), (1, [3.0]), (2, []), (None, [9.0])],
            [(0, 1, 1, 3), (0, 2, 2, 0)],
        ),
        (
            [(0, [256.0, 0.0]), (1, [2.56e9, 0.0]), (2, [128.0, 0.0])],
            [(0, 1, 1, 655_360_000_000), (0, 2, 2, 2**15)],
        ),
        ([(0, [1e30, 1e30, 3.0]), (1, [1e38, -1e38, 2.0])], [(0, 1, 1, 6)]),
        (
            [(0, [1.0]), (9, [-1e30]), *((i, [1.0]) for i in range(1, 6))],
            [(0, i, i, 1) for i in range(1, 6)],
        ),
    ],
)
def test_search_handles_small_inputs_and_ragged_or_invalid_vectors(
    spark, rows, expected
):
    vectors_df = quantise(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>"), scale=1
    )
    assert (
        collect_sorted_rows(
            search_top_k(build_index(vectors_df), vectors_df.filter("vec_id = 0"), 5)
        )
        == expected
    )


def test_search_raises_when_top_score_overflows_int64(spark):
    vectors_df = quantise(
        spark.createDataFrame(
            [(0, [1.0]), (3, [1e30])], "vec_id long, embedding array<float>"
        )
    )
    with pytest.raises(Exception, match="vectors 0 and 3 exceeds 64 bits"):
        search_top_k(
            build_index(vectors_df), vectors_df.filter("vec_id = 0"), 5
        ).collect()


def test_top_inner_products_matches_reference_sql(spark, data_root, tmp_path):
    embeddings = pq.read_table(data_root / "sf0.001" / "embeddings.parquet")
    invalid_vectors = [
        None,
        *(
            [0.5] * 63 + [value]
            for value in (None, float("nan"), float("inf"), float("-inf"))
        ),
    ]
    edge_case_rows = [
        {"vec_id": 5000 + 50 * i, "embedding": vector}
        for i, vector in enumerate([*invalid_vectors, [0.0] * 64])
    ]
    data_dir = write_tables(
        tmp_path,
        embeddings=pa.concat_tables(
            [embeddings, pa.Table.from_pylist(edge_case_rows, embeddings.schema)]
        ),
    )
    expected = run_sql(statements.TOP_INNER_PRODUCTS_SQL, data_dir, "embeddings")
    assert_tables_equal(queries.top_inner_products(spark, data_dir).toArrow(), expected)
