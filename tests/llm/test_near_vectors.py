"""Tests for cover trees, dual-tree traversal and near-duplicate vector clustering."""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from auditloom.llm import cover_tree, jobs
from auditloom.llm.near_vectors import group_near_vectors, find_similar_pairs
from auditloom.plain_sql import load_sql_query
from tests.compare import assert_matches_sql
from tests.llm.corpus import (
    connected_components,
    extra_columns_preserved,
    create_df,
    collect_records,
    with_extra_columns,
)


def make_clustered_vectors(seed, count, dimensions):
    """Generate unit vectors around a few cluster centers with varying amounts of noise."""
    rng = np.random.default_rng(seed)
    centers = np.random.default_rng(0).normal(size=(6, dimensions))[
        rng.integers(6, size=count)
    ]
    noise_scale = rng.choice([1e-9, 0.01, 0.2, 0.4, 3], (count, 1))
    vectors = centers + noise_scale * rng.normal(size=(count, dimensions))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def embeddings(spark, rows):
    return create_df(
        spark,
        rows,
        vec_id=pa.int64(),
        embedding=pa.list_(pa.float64()),
        label=pa.int32(),
    )


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree, _ = cover_tree.build_tree(make_clustered_vectors(1, 300, 4))
    for start, end, first_child, num_children, radius in tree.nodes:
        distances = np.linalg.norm(tree.points[start:end] - tree.points[start], axis=1)
        assert distances.max() <= radius + 1e-7
        if radius > 1e-5:
            child_scale = 2 ** (np.ceil(np.log2(radius)) - 1)
            children = tree.nodes[first_child : first_child + num_children]
            assert (
                children["start"][0] == start
                and children["radius"].max() <= child_scale + 1e-7
            )
            centers = tree.points[children["start"]]
            assert all(
                np.linalg.norm(a - b) > child_scale - 1e-7
                for a, b in combinations(centers, 2)
            )


@pytest.mark.parametrize("dimensions", [1, 2, 5, 64])
@pytest.mark.parametrize("cosine", [0.1, 0.93, 0.9999])
def test_traversal_finds_each_pair_once(dimensions, cosine):
    left, right = (
        cover_tree.build_tree(make_clustered_vectors(s, 100 + s, dimensions))[0]
        for s in (1, 2)
    )
    adjacency = left.points @ right.points.T >= cosine
    pairs = np.hstack(
        [np.stack(batch) for batch in cover_tree.find_point_pairs(left, right, cosine)]
    )
    assert sorted(pairs.T.tolist()) == np.argwhere(adjacency).tolist()

    weights = np.arange(203) % 3 + 1
    weighted_degrees, component_ids = cover_tree.link_summary(
        left, right, weights, cosine
    )
    assert weighted_degrees.tolist() == [
        *(adjacency @ weights[101:]),
        *(weights[:101] @ adjacency),
    ]
    expected = connected_components(
        range(203), (np.argwhere(adjacency) + [0, 101]).tolist()
    )
    assert component_ids.tolist() == list(expected.values())


def test_links_dense_cluster_without_visiting_child_nodes():
    vectors = 1 + 0.01 * np.random.default_rng(0).normal(size=(500, 16))
    tree, _ = cover_tree.build_tree(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    )
    assert (
        sum(len(rows) for rows, _ in cover_tree.find_linked_nodes(tree, tree, 0.93))
        == 1
    )


def test_clusters_and_pairs_match_brute_force_cosine_similarity(spark, monkeypatch):
    monkeypatch.setattr("auditloom.llm.near_vectors.CELL_VECTORS", 60)
    vectors = make_clustered_vectors(3, 400, 6)[[*range(400), *[8] * 200]]
    labels = (np.arange(600) % 4 == 1) & (np.arange(600) < 400)
    df = embeddings(spark, zip(range(600), (3 * vectors).tolist(), map(int, labels)))
    adjacency = (
        (vectors @ vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(600, dtype=bool)
    )
    component_ids = connected_components(range(600), np.argwhere(adjacency).tolist())

    result = collect_records(
        group_near_vectors(df, 0.93).drop("embedding", "label"), "vec_id"
    )
    expected = [
        (n, adjacency[n].sum(), component_ids[n], component_ids[n] == n)
        for n in range(600)
    ]
    assert [tuple(row.values()) for row in result] == expected

    similar_pairs = [
        (*pair, False) for pair in np.argwhere(np.triu(adjacency[:400, :400])).tolist()
    ]
    duplicate_pairs = [(8, duplicate_id, True) for duplicate_id in range(400, 600)]
    assert sorted(map(tuple, find_similar_pairs(df, 0.93).collect())) == sorted(
        similar_pairs + duplicate_pairs
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None), (22, [1.0, 0.0, 0.0], 0)]
    rows += [(30, [1e300, 0.0], 0), (30, [1e300, 0.0], 0), (None, [1e-300, -1e-302], 0)]
    df = with_extra_columns(embeddings(spark, rows), "kept", "cell", "vector", "point")
    result = collect_records(group_near_vectors(df, 0.93), "vec_id", "kept")
    singletons = [(0, vec_id, True) for vec_id, *_ in rows[:-3]]
    clustered = [(2, 30, False), (2, 30, True), (2, 30, False)]
    assert [
        (r["n_links"], r["component_id"], r["kept"]) for r in result
    ] == singletons + clustered
    assert extra_columns_preserved(result)


def test_job_matches_reference_sql(spark, tmp_path):
    vectors = [
        *make_clustered_vectors(4, 200, 8).tolist(),
        None,
        [0.0] * 8,
        [float("nan")] * 8,
    ]
    df = embeddings(
        spark, [(n, vector, n % 3 or None) for n, vector in enumerate(vectors)]
    )
    df.write.parquet(str(tmp_path / "embeddings.parquet"))
    query = load_sql_query("llm", "near_duplicate_vectors")
    assert_matches_sql(jobs.near_duplicate_vectors(spark, tmp_path), query, tmp_path)


def test_handles_empty_input(spark):
    assert group_near_vectors(embeddings(spark, []), 0.93).isEmpty()
