"""Tests for the Voronoi-partitioned k-NN join against a brute-force reference."""

import numpy as np
import pytest

from fieldtally.llm import plans, plans_sql
from fieldtally.llm.neighbours import find_nearest_neighbours, route_to_tiles
from tests.llm.corpus import run_corpus_sql, make_df, with_conflicting_columns
from tests.support import assert_same_rows, rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_neighbours(queries, data, k):
    neighbours = []
    for query_id, query in queries:
        candidates = (row for row in data if row[0] != query_id)
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(scored[:k], 1)
        ]
    return sorted(neighbours)


def make_clustered_vectors(count):
    rng = np.random.default_rng(0)
    centroids = 1_000 * np.vstack([np.eye(6), -np.eye(6)])
    points = centroids[rng.integers(12, size=count)] + rng.normal(0, 40, (count, 6))
    return list(enumerate(points.astype(int).tolist()))


def make_tied_vectors(count):
    points = np.random.default_rng(1).integers(-2, 3, (count, 3))
    points[::3], points[1::50] = (1, 2, 0), 0
    return list(enumerate(points.tolist()))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "data",
    [make_clustered_vectors(600), make_tied_vectors(600)],
    ids=["clusters", "ties"],
)
def test_matches_brute_force_with_small_tiles(spark, data):
    input_dfs = make_df(spark, data[::7], VECTORS_SCHEMA), make_df(
        spark, data, VECTORS_SCHEMA
    )
    neighbours_df = find_nearest_neighbours(
        *input_dfs, k=5, pivots=24, tile_queries=8, tile_rows=64
    )
    assert rows(neighbours_df) == brute_force_neighbours(data[::7], data, 5)


def test_routing_prunes_irrelevant_query_groups(spark):
    vectors_df = make_df(
        spark, make_clustered_vectors(1_200), "id bigint, vector array<bigint>"
    )
    queries_df, candidates_df = route_to_tiles(
        vectors_df.filter("id % 10 = 0"),
        vectors_df,
        5,
        48,
        tile_queries=12,
        tile_rows=10**6,
    )
    num_groups = queries_df.select("group").distinct().count()
    assert num_groups >= 10
    assert candidates_df.count() < 0.25 * num_groups * 1_200


def test_handles_edge_case_vectors(spark):
    large_value = 3 * 10**9
    valid_rows = [
        (1, [1, 2]),
        (2, []),
        (3, [0, 0, 7]),
        (4, [-1]),
        (5, [large_value, 1]),
        (6, [large_value, 2]),
    ]
    edge_cases = [
        *valid_rows,
        (1, [1, 2]),
        (4, [9]),
        (7, None),
        (8, [1, None]),
        (None, [5, 5]),
    ]
    vectors_df = with_conflicting_columns(
        make_df(spark, edge_cases, VECTORS_SCHEMA), "cell", "group"
    )
    assert rows(
        find_nearest_neighbours(vectors_df, vectors_df)
    ) == brute_force_neighbours(valid_rows, valid_rows, 10)


def test_scores_overflowing_int64_are_clamped_and_tie(spark):
    vectors_df = make_df(
        spark, [(1, [2**40]), (2, [2**40]), (3, [2**50]), (4, [1])], VECTORS_SCHEMA
    )
    assert rows(
        find_nearest_neighbours(vectors_df.filter("vec_id = 1"), vectors_df, k=1)
    ) == [(1, 1, 2, 2**63 - 1)]


def test_empty_join_side_returns_no_rows(spark):
    vectors_df = make_df(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = make_df(spark, [], VECTORS_SCHEMA)
    assert (
        rows(find_nearest_neighbours(vectors_df, empty_df))
        == rows(find_nearest_neighbours(empty_df, vectors_df))
        == []
    )


def test_report_rounds_down_and_skips_invalid_embeddings(spark, tmp_path):
    embeddings = [
        (0, [1.0]),
        (1, [-0.0001]),
        (2, [np.nan]),
        (3, [-np.inf]),
        (100, [None]),
    ]
    embeddings_df = make_df(spark, embeddings, "vec_id bigint, embedding array<float>")
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    assert rows(plans.top_neighbours(spark, str(tmp_path))) == [(0, 1, 1, -1_024)]


def test_report_matches_reference_sql(spark, sample):
    report = plans.top_neighbours(spark, sample).toArrow()
    assert_same_rows(report, run_corpus_sql(sample, plans_sql.TOP_NEIGHBOURS))
