"""Tests for exact top-k inner product search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest

from starwright.llm import inner_products
from starwright.llm.inner_products import find_top_inner_products
from starwright.llm.queries import nearest_embeddings
from tests.builders import make_df, collect_sorted, write_parquet
from tests.comparison import assert_matches_sql

VECTORS_SCHEMA = "vec_id long, vector array<long>"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>, score string, length string"


def test_multi_block_search_with_ties_and_varying_norms_matches_brute_force(spark):
    rng = np.random.default_rng(1)
    matrix = (
        rng.normal(size=(600, 12))
        * np.geomspace(9, 1, 12)
        * rng.lognormal(size=(600, 1))
    ).astype(int)
    matrix[100:300], matrix[20], matrix[40] = matrix[7], 0, -matrix[7]
    vectors = make_df(spark, list(enumerate(matrix.tolist())), VECTORS_SCHEMA)
    expected = []
    for query_id in range(0, 600, 20):
        top_k = sorted(
            (-score, vec_id)
            for vec_id, score in enumerate(matrix @ matrix[query_id])
            if vec_id != query_id
        )[:7]
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    actual = find_top_inner_products(
        vectors.filter("vec_id % 20 = 0"), vectors, 7, query_block=8, candidate_block=64
    )
    assert collect_sorted(actual) == expected


def test_block_query_count_excludes_pruned_queries(spark):
    queries = make_df(spark, [(1,), (1,), (1,), (4,)], "reach long")
    query_counts = (
        spark.range(1, 6)
        .toDF("block")
        .withColumn("demand", inner_products._count_queries_per_block(queries))
    )
    assert collect_sorted(query_counts) == [(1, 4), (2, 1), (3, 1), (4, 1), (5, 0)]


def test_all_queries_can_terminate_after_largest_norm_block(spark):
    vectors = make_df(
        spark, [(i, [100 - i if i < 4 else 1, 0]) for i in range(12)], VECTORS_SCHEMA
    )
    actual = find_top_inner_products(
        vectors.filter("vec_id IN (0, 11)"), vectors, 2, candidate_block=4
    )
    assert collect_sorted(actual) == [
        (0, 1, 1, 9900),
        (0, 2, 2, 9800),
        (11, 1, 0, 100),
        (11, 2, 1, 99),
    ]


def test_bounds_prune_most_full_inner_products(monkeypatch):
    rng = np.random.default_rng(2)
    matrix = (rng.normal(size=(30_000, 32)) * np.geomspace(200, 2, 32)).astype(int)
    matrix = matrix[np.argsort(-np.linalg.norm(matrix, axis=1))]
    indices = np.arange(len(matrix))
    columns = {
        "vec_id": indices,
        "vector": matrix.tolist(),
        "length": np.linalg.norm(matrix, axis=1),
    }
    table = pa.table(
        {
            **columns,
            "place": indices,
            "query": indices,
            "floor": np.full(len(matrix), -np.inf),
        }
    )
    product_counts, einsum = [], np.einsum
    monkeypatch.setattr(
        np,
        "einsum",
        lambda subscripts, a, b: product_counts.append(len(a))
        or einsum(subscripts, a, b),
    )
    inner_products._search_tile(
        table[:100], table, inner_products._Basis(np.eye(32), 12), 5
    )
    assert 0 < sum(product_counts) < 0.05 * 100 * len(matrix)


def test_nearest_embeddings_match_reference_sql(spark, data_dir):
    tables_dir = str(data_dir / "sf0.01")
    assert_matches_sql(
        nearest_embeddings(spark, tables_dir), "llm/nearest_embeddings", tables_dir
    )


def test_large_norm_vectors_work_as_queries_and_candidates(spark, tmp_path):
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1e8, 0.0]), (20, [1e8, 1.0])]
    actual = nearest_embeddings(
        spark,
        write_parquet(tmp_path / "embeddings.parquet", rows, EMBEDDINGS_SCHEMA),
        k=2,
    )
    top_score = 64 * 64 * 10**8
    assert collect_sorted(actual) == [
        (0, 1, 20, top_score),
        (0, 2, 1, 2048),
        (20, 1, 0, top_score),
        (20, 2, 1, top_score // 2 + 2048),
    ]


@pytest.mark.parametrize("component", [1e8, -1e8, 1e30])
def test_raises_on_long_overflow(spark, tmp_path, component):
    tables_dir = write_parquet(
        tmp_path / "embeddings.parquet",
        [(0, [1e8, 1.0]), (6, [component, 1.0])],
        EMBEDDINGS_SCHEMA,
    )
    with pytest.raises(Exception, match="does not fit a long"):
        nearest_embeddings(spark, tables_dir).collect()


@pytest.mark.parametrize("with_rows", [True, False])
def test_excludes_invalid_vectors(spark, tmp_path, with_rows):
    valid = [(0, [1.0, -0.01]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, [-1.0]), (3, [])]
    invalid = [
        (20, None),
        (40, [float("nan"), 1]),
        (4, [float("inf"), 1]),
        (5, [None, 1]),
        (None, [1, 1]),
    ]
    tables_dir = write_parquet(
        tmp_path / "embeddings.parquet",
        valid + invalid if with_rows else [],
        EMBEDDINGS_SCHEMA,
    )
    expected = [(0, 1, 1, 2016), (0, 2, 1, 2016), (0, 3, 3, 0), (0, 4, 2, -4096)]
    assert collect_sorted(nearest_embeddings(spark, tables_dir)) == (
        expected if with_rows else []
    )
