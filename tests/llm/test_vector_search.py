import math

import numpy as np
import pytest

from claimspark.llm import vector_search
from claimspark.llm.vector_search import ApproximationFile
from claimspark.session import create_small_df
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import with_conflicting_columns


def make_vectors_df(spark, rows, element_type="bigint"):
    schema = f"vec_id bigint, embedding array<{element_type}>"
    return with_conflicting_columns(create_small_df(spark, rows, schema))


def brute_force_top_k(matrix: np.ndarray, query_ids: range, k: int) -> list[tuple]:
    rows = []
    for query_id in query_ids:
        scores = (matrix @ matrix[query_id]).tolist()
        neighbor_ids = sorted(
            set(range(len(matrix))) - {query_id}, key=lambda i: (-scores[i], i)
        )
        rows += [
            (query_id, rank, i, scores[i]) for rank, i in enumerate(neighbor_ids[:k], 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("bits", "page_size", "k"), [(6, 2048, 5), (1, 3, 5), (3, 50, 12)]
)
def test_integer_search_is_exact_with_ties_and_duplicates(
    scattered, monkeypatch, bits, page_size, k
):
    monkeypatch.setattr(vector_search, "_QUERY_COMPONENTS_PER_TILE", 400)
    matrix = np.random.default_rng(bits).integers(-4, 5, (900, 12))
    matrix[::3], matrix[7], matrix[14] = matrix[0], 0, matrix[14] * 10**6
    vectors = make_vectors_df(scattered, enumerate(matrix.tolist()))
    index = ApproximationFile.build(vectors, bits, page_size)
    result = index.search(vectors.filter("vec_id % 7 = 0"), k)
    assert sorted(collect_rows(result)) == brute_force_top_k(
        matrix, range(0, 900, 7), k
    )


def test_float_search_matches_brute_force_and_prunes_most_pages(spark):
    matrix = np.random.default_rng(0).normal(size=(4000, 32))
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()), "double")
    index = ApproximationFile.build(vectors, page_size=100)
    result = index.search(vectors.filter("vec_id < 20"), k=3)
    assert_same_rows(collect_rows(result), brute_force_top_k(matrix, range(20), 3))

    queries_df = vectors.filter("vec_id < 20").selectExpr(
        "vec_id", "embedding", "32 AS dims", "vec_id AS query", "0 AS block"
    )
    assert (
        index._pages_to_open(queries_df, blocks=1, k=3).count()
        < 20 * index.pages.count() / 3
    )


def test_identical_queries_are_deduplicated_before_search(spark, monkeypatch):
    query_counts = []
    original_best = ApproximationFile._best

    def spy_best(index, queries_df, k):
        query_counts.append(queries_df.count())
        return original_best(index, queries_df, k)

    monkeypatch.setattr(ApproximationFile, "_best", spy_best)
    matrix = np.random.default_rng(0).integers(-4, 5, (600, 6))
    matrix[::2] = 9
    vectors = make_vectors_df(spark, enumerate(matrix.tolist()))
    result = ApproximationFile.build(vectors, page_size=50).search(
        vectors.filter("vec_id % 2 = 0")
    )
    assert sorted(collect_rows(result)) == brute_force_top_k(
        matrix, range(0, 600, 2), 5
    )
    assert query_counts == [1, 5]


def test_handles_duplicate_null_non_finite_and_mismatched_vectors(spark):
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 0.0]),
        (2, [2.0, 0.0]),
        (3, [-1.0, 5.0]),
        (4, [9.0]),
    ]
    rows += [(None, [9.0, 9.0]), (5, None), (6, []), (7, [None, 1.0])]
    rows += [(8, [math.nan, 1.0]), (9, [math.inf, 1.0]), (10, [-math.inf, 1.0])]
    vectors = make_vectors_df(spark, rows, "float")
    assert sorted(collect_rows(ApproximationFile.build(vectors).search(vectors))) == [
        *[(1, 1, 2, 2.0), (1, 2, 2, 2.0), (1, 3, 3, -1.0)],
        *[(2, 1, 1, 2.0), (2, 2, 3, -2.0)],
        *[(3, 1, 1, -1.0), (3, 2, 2, -2.0), (3, 3, 2, -2.0)],
    ]


def test_integer_scores_saturate_instead_of_overflowing(spark):
    vectors = make_vectors_df(
        spark, [(1, [2**40]), (2, [2**40]), (3, [1]), (4, [-(2**40)])]
    )
    result = ApproximationFile.build(vectors).search(vectors.filter("vec_id = 1"))
    limit = 92 * 10**17
    assert sorted(collect_rows(result)) == [
        (1, 1, 2, limit),
        (1, 2, 3, 2**40),
        (1, 3, 4, -limit),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    empty_df = make_vectors_df(spark, [])
    single_row_df = make_vectors_df(spark, [(1, [1])])
    assert collect_rows(ApproximationFile.build(empty_df).search(single_row_df)) == []
    assert collect_rows(ApproximationFile.build(single_row_df).search(empty_df)) == []
