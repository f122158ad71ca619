import functools
import math
import operator

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tickloom.llm import vp_tree
from tickloom.llm.neighbours import EXACT, VectorIndex


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    return df.withColumns(
        {
            name: lit("extra")
            for name in ("shard", "slot", "score", "rank", "dims", "factor")
        }
    )


def make_random_vectors(count, dims):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(count, dims)) * rng.uniform(0.5, 2, (count, 1))
    return list(enumerate(points.astype(np.float32).tolist()))


def brute_force_neighbours(rows, k):
    def is_valid(vec_id, vector):
        return (
            vec_id is not None
            and vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )

    rows = [row for row in rows if is_valid(*row)]
    for query_id, query in (row for row in rows if row[0] % 20 == 0):
        candidates = [
            (vec_id, vector)
            for vec_id, vector in rows
            if vec_id != query_id and len(vector) == len(query)
        ]
        scores = [
            (-functools.reduce(operator.add, map(operator.mul, query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_exact_search_matches_brute_force_with_ties_and_edge_cases(spark):
    rows = make_random_vectors(600, 3)
    rows += [(1000 + i, rows[7][1]) for i in range(300)] + [
        rows[3],
        (None, [9.0, 9.0, 9.0]),
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [9.0, None, 9.0],
        [math.nan, 9.0, 9.0],
        [9.0, -math.inf, 9.0],
        [1.0],
        [-2.0],
    ]
    rows += [(2000 + 20 * i, vector) for i, vector in enumerate(edge_cases)]
    df = make_vectors_df(spark, rows)
    index = VectorIndex.build(df, shard_rows=350, leaf_size=8)
    result_df = index.search(df.where("vec_id % 20 = 0"), 20, EXACT, block_rows=30)
    assert sorted(result_df.collect()) == sorted(brute_force_neighbours(rows, 20))


def test_saved_index_is_searchable_without_rebuild(spark, workspace):
    rows = make_random_vectors(200, 5)
    df = make_vectors_df(spark, rows)
    index = VectorIndex.from_table(
        workspace.save("index", VectorIndex.build(df, shard_rows=70, leaf_size=8).rows)
    )
    assert index.shards == 3
    assert sorted(index.search(df.where("vec_id % 20 = 0"), 5).collect()) == sorted(
        brute_force_neighbours(rows, 5)
    )


def test_tuned_pruning_factor_meets_recall_target(spark):
    rows = make_random_vectors(3000, 24)
    df = make_vectors_df(spark, rows)
    index = VectorIndex.build(df, shard_rows=1500, leaf_size=16)
    queries = df.where("vec_id % 20 = 0")
    factor = index.tune(queries, 10, 0.9)
    actual = {
        (row.query_id, row.vec_id)
        for row in index.search(queries, 10, factor).collect()
    }
    expected = {(row[0], row[2]) for row in brute_force_neighbours(rows, 10)}
    assert (
        factor > EXACT
        and 0.9
        <= len(actual & expected) / len(expected)
        == index.recall(queries, 10, [factor])[factor]
    )


def test_larger_pruning_factor_compares_fewer_points():
    points = np.random.default_rng(0).normal(size=(4000, 4))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    order, radii = vp_tree.build_tree_layout(points, 16)
    tree = vp_tree.VantagePointTree(order, points[order], radii)
    comparisons = [
        tree.search(np.arange(50), points[:50], np.full(50, factor), 5)[
            "compared"
        ].mean()
        for factor in (0, 1, 3)
    ]
    assert (
        comparisons[0] == 4000 and comparisons[0] / 4 > comparisons[1] > comparisons[2]
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0, 2.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    df = make_vectors_df(spark, rows)
    index = VectorIndex.build(df)
    assert index.search(df, 20, index.tune(df, 20, 0.95)).collect() == []
