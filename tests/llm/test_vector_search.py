import math

import numpy as np
import pytest

from quotelake.llm import impact_search, permutation_index, queries, sql, vectors
from quotelake.llm.arrays import downcast
from tests.llm.support import sql_rows, table, with_conflicting_columns
from tests.support import assert_same_rows, rows

pytestmark = pytest.mark.usefixtures("spark")

INVALID_VECTORS = [
    (9000, None),
    (9001, [1.0, None]),
    (9002, [math.nan, 1.0]),
    (9003, [-math.inf]),
    (None, [1.0, 1.0]),
]
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


def embeddings(records):
    return with_conflicting_columns(
        table("vec_id long, embedding array<float>", records),
        "vector",
        "shard",
        "score",
    )


def brute_force_top_k(matrix: np.ndarray, query_ids, k: int) -> list[tuple]:
    results = []
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        top_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")[: k + 1].tolist()
            if vec_id != query_id
        ][:k]
        results += [
            (query_id, rank, vec_id, scores[vec_id].item())
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return results


def random_vectors(count: int, dim: int, norm_sigma: float) -> np.ndarray:
    """Generate vectors with random directions and log-normal norms with sigma `norm_sigma`."""
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(count, dim))
    return (
        matrix
        / np.linalg.norm(matrix, axis=1, keepdims=True)
        * rng.lognormal(0, norm_sigma, (count, 1))
    ).astype("f4")


@pytest.mark.parametrize(
    ("values", "dtype"),
    [
        ([-128, 127], np.int8),
        ([128], np.int16),
        ([-32769], np.int32),
        ([-(2**63), 2**63 - 1], np.int64),
        ([0.5, -3.0], np.float32),
        ([0.1], np.float64),
        ([1e300], np.float64),
    ],
)
def test_downcast_is_lossless(values, dtype):
    result = downcast(np.array(values))
    assert (result.tolist(), result.dtype) == (values, dtype)


@pytest.mark.parametrize(
    ("shard_rows", "tile_side"), [(600, 16), (25, 3)], ids=["few_shards", "many_tiles"]
)
def test_impact_search_is_exact_with_ties_zeros_and_large_values(
    monkeypatch, shard_rows, tile_side
):
    monkeypatch.setattr(vectors, "QUERY_BLOCK_ROWS", 70)
    monkeypatch.setattr(vectors, "TILE_SIDE_ROWS", tile_side)
    matrix = random_vectors(1500, 12, 1.0)
    matrix[::3], matrix[7], matrix[14], matrix[28, 2:], matrix[35] = (
        matrix[0],
        0,
        matrix[14] * 1e5,
        0,
        -1e-9,
    )
    records = [
        (n, vector[:2] if n == 28 else vector)
        for n, vector in enumerate(matrix.tolist())
    ]
    embeddings_df = embeddings(
        [*records, *records[:9], *INVALID_VECTORS, (9009, [1e30])]
    )
    index = impact_search.build_impact_index(embeddings_df, shard_rows=shard_rows)
    result_df = impact_search.search_impact_index(
        index, embeddings_df.filter("vec_id % 7 = 0"), k=5
    )
    assert rows(result_df) == brute_force_top_k(
        np.floor(64 * matrix.astype(float)).astype(np.int64), range(0, 1500, 7), 5
    )


def test_candidate_search_terminates_early_on_score_bounds():
    high_impacts = np.zeros((1, 100), np.float32)
    high_impacts[0, :3] = 64, 63, 61
    unreadable_band = (None, None)
    bands = [(high_impacts, np.ones(100, np.float32)), unreadable_band]
    [(_, candidates)] = impact_search.find_top_k_candidates(
        np.array([[5]]), bands, np.full(100, 64.0), 1
    )
    assert candidates.tolist() == [0, 1]


def test_cross_shard_threshold_prunes_shard_but_keeps_ties():
    bands = [(np.full((1, 100), 60, np.float32), np.full(100, 3, np.float32))]
    bands.append((np.full((1, 100), 3, np.float32), np.zeros(100, np.float32)))
    thresholds = np.array([7 * 63, 7 * 63 + 1])
    results = impact_search.find_top_k_candidates(
        np.array([[7], [7]]), bands, np.full(100, 63.0), 1, thresholds
    )
    assert [(query, len(candidates)) for query, candidates in results] == [
        (1, 0),
        (0, 100),
    ]


@pytest.mark.parametrize(
    ("spread", "crowd"),
    [(0.0, 0), (0.3, 0), (0.0, 5000)],
    ids=["unit", "any_length", "clustered"],
)
def test_permutation_index_recall_is_at_least_90_percent(spread, crowd):
    matrix = random_vectors(15_000, 64, spread)
    matrix[:crowd] = matrix[-1] + 0.1 * matrix[:crowd]
    embeddings_df = embeddings(enumerate(matrix.tolist()))
    index = permutation_index.build_permutation_index(embeddings_df)
    actual = rows(
        permutation_index.search_permutation_index(
            index, embeddings_df.filter("vec_id % 100 = 0")
        )
    )
    expected = brute_force_top_k(matrix.astype(float), range(0, 15_000, 100), 20)
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[3] for row in actual] == pytest.approx(
        [
            matrix[query_id].astype(float) @ matrix[vec_id]
            for query_id, _, vec_id, _ in actual
        ],
        1e-12,
    )
    assert (
        permutation_index.recall(
            table(RESULT_SCHEMA, actual), table(RESULT_SCHEMA, expected)
        )
        >= 0.9
    )


def test_small_index_returns_all_vectors_and_breaks_ties_by_lowest_id():
    matrix = np.array([[1, 2, 0], [1, 2, 0], [-3, 1, 0], [1, 2, 0], [0.5, 0, 4]])
    records = [
        (0, [1.0, 2.0]),
        *list(enumerate(matrix.tolist()))[1:],
        (4, [9.0]),
        (5, [0.0, -0.0]),
        (6, []),
    ]
    embeddings_df = embeddings(records + INVALID_VECTORS)
    index = permutation_index.build_permutation_index(embeddings_df, shard_rows=1)
    assert_same_rows(
        rows(permutation_index.search_permutation_index(index, embeddings_df)),
        brute_force_top_k(matrix, range(5), 20),
    )


@pytest.mark.parametrize(
    ("build", "search"),
    [
        (impact_search.build_impact_index, impact_search.search_impact_index),
        (
            permutation_index.build_permutation_index,
            permutation_index.search_permutation_index,
        ),
    ],
    ids=["impact", "permutation"],
)
def test_search_returns_no_rows_without_candidates_or_queries(build, search):
    single_df = embeddings([(1, [1.0])])
    empty_df = embeddings([])
    index = build(single_df)
    assert (
        rows(search(index, single_df))
        == rows(search(index, empty_df))
        == rows(search(build(empty_df), single_df))
        == []
    )


def test_exact_neighbours_matches_sql(spark, export):
    assert rows(queries.exact_neighbours(spark, export)) == sql_rows(
        sql.QUANTISED_NEIGHBOURS, export, "embeddings"
    )


def test_approximate_neighbours_recall_is_at_least_90_percent(spark, export):
    matrix = np.array(
        [row[1] for row in rows(queries.read_corpus(spark, export, "embeddings"))]
    )
    expected_df = table(
        RESULT_SCHEMA, brute_force_top_k(matrix, range(0, len(matrix), 20), 20)
    )
    assert (
        permutation_index.recall(
            queries.approximate_neighbours(spark, export), expected_df
        )
        >= 0.9
    )
