"""Test embedding clustering against all-pairs cosine similarity. All vectors are synthetic."""

import math
from collections import Counter
from itertools import combinations, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.support import make_df, rows
from toxledger.llm import arrays, meetings
from toxledger.llm.embeddings import lists
from toxledger.llm.embeddings.groups import cluster_embeddings
from toxledger.llm.embeddings.pivots import (
    NUM_INDEXED_PIVOTS,
    PivotIndex,
    count_shared_pivots,
)
from toxledger.llm.workers import prepare_workers

SCHEMA = "vec_id long, label int, embedding array<double>"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def perturb_vectors(
    rng: np.random.Generator, vectors: np.ndarray, low: float, high: float
) -> np.ndarray:
    """Return a random neighbor of each vector, with cosine similarity from ``low`` to ``high``."""
    noise = rng.normal(size=vectors.shape)
    noise = unit(noise - vectors * (noise * vectors).sum(axis=1, keepdims=True))
    cosines = rng.uniform(low, high, (len(vectors), 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * noise


def generate_vector_cluster(
    rng: np.random.Generator, count: int, low: float, high: float
) -> np.ndarray:
    return perturb_vectors(
        rng, np.tile(unit(rng.normal(size=64)), (count, 1)), low, high
    )


def table(spark, vectors: np.ndarray, labels: np.ndarray):
    return make_df(
        spark, SCHEMA, zip(range(len(labels)), labels.tolist(), vectors.tolist())
    )


def brute_force_groups(vectors: np.ndarray, labels: np.ndarray) -> list[tuple]:
    adjacency = (unit(vectors) @ unit(vectors).T >= 0.93) & (labels[:, None] == labels)
    components, ids = None, np.arange(len(labels))
    propagated = ids
    while not np.array_equal(propagated, components):
        components = propagated
        propagated = np.where(adjacency, propagated, len(ids)).min(axis=1)
    columns = ids, adjacency.sum(axis=1) - 1, components, components == ids
    return list(zip(*(column.tolist() for column in columns)))


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Return the fraction of expected edges found, asserting there are no false positives."""
    for (vec_id, degree, component, _), (_, true_degree, true_component, _) in zip(
        actual, expected
    ):
        assert (
            degree <= true_degree and expected[component][2] == true_component
        ), vec_id
    return sum(row[1] for row in actual) / sum(row[1] for row in expected)


@pytest.mark.parametrize(
    "options", [{}, {"block_size": 12}, {"max_pivots": 4, "block_size": 150}]
)
def test_clusters_match_brute_force(spark, options):
    rng = np.random.default_rng(1)
    chain = [unit(rng.normal(size=(1, 64)))]
    for _ in range(25):
        chain.append(perturb_vectors(rng, chain[-1], 0.96, 0.97))
    singletons = unit(rng.normal(size=(150, 64)))
    below_threshold = perturb_vectors(rng, singletons[:40], 0.9, 0.9299)
    cluster = generate_vector_cluster(rng, 200, 0.975, 1)
    vectors = np.concatenate(
        [
            *chain,
            singletons,
            below_threshold,
            cluster,
            cluster[:30],
            8 * singletons[[5] * 60],
        ]
    )
    vectors = rng.permutation(vectors)
    labels = (rng.random(len(vectors)) < 0.1).astype(int)
    actual_df = cluster_embeddings(table(spark, vectors, labels), **options)
    assert rows(actual_df) == brute_force_groups(vectors, labels)


def test_recall_of_pairs_at_the_threshold(spark):
    rng = np.random.default_rng(2)
    originals = unit(rng.normal(size=(2_500, 64)))
    vectors = np.concatenate(
        [originals, perturb_vectors(rng, originals, 0.9301, 0.932)]
    )
    labels = np.zeros(len(vectors), int)
    actual = rows(cluster_embeddings(table(spark, vectors, labels)))
    assert recall(actual, brute_force_groups(vectors, labels)) > 0.99


def test_recall_in_dense_clusters_near_the_threshold(spark):
    rng = np.random.default_rng(3)
    vectors = np.concatenate(
        [generate_vector_cluster(rng, 1_000, 0.945, 0.955) for _ in range(3)]
    )
    labels = np.zeros(len(vectors), int)
    actual = rows(cluster_embeddings(table(spark, vectors, labels)))
    assert recall(actual, brute_force_groups(vectors, labels)) > 0.98


def test_large_near_duplicate_cluster_skips_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(4)
    materialized_dfs = []
    original_materialize = lists.materialize
    monkeypatch.setattr(
        lists,
        "materialize",
        lambda df: materialized_dfs.append(original_materialize(df))
        or materialized_dfs[-1],
    )
    vectors = np.concatenate(
        [generate_vector_cluster(rng, 3_000, 0.99, 1), rng.normal(size=(3_000, 64))]
    )
    actual = rows(
        cluster_embeddings(table(spark, vectors, np.zeros(len(vectors), int)))
    )
    assert Counter(row[1] for row in actual) == {2_999: 3_000, 0: 3_000}
    assert materialized_dfs[-1].count() < 300, "few entries should need their embedding"


def test_handles_edge_case_vectors(spark):
    valid_vector = [3.0, 4.0]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [3.0, None],
        [3.0, math.nan],
        [math.inf, 4.0],
    ]
    records = [(vec_id, 1, vector) for vec_id, vector in enumerate(invalid_vectors * 2)]
    records += [
        (20, None, valid_vector),
        (21, None, valid_vector),
        (None, 1, valid_vector),
        (30, 2, valid_vector),
    ]
    records += [
        (-(2**62), 1, valid_vector),
        (41, 1, valid_vector),
        (41, 1, valid_vector),
        (41, 0, [9.0, -9.0]),
    ]
    records += [
        (42, 1, [3e300, 4e300]),
        (43, 1, [3e-300, 4e-300]),
        (44, 1, [-3.0, -4.0]),
    ]
    records += [
        (50, 1, [3.0, 4.0, 0.0]),
        (51, 1, [3.0, 4.0, 0.1]),
        (60, 1, [5.0]),
        (61, 1, [1.0]),
    ]
    colliding_columns = dict.fromkeys(
        "scope nearest weight leader block first links".split(), lit("x")
    )
    vectors_df = make_df(spark, SCHEMA, records).withColumns(colliding_columns)

    expected = [(vec_id, 0, vec_id, True) for vec_id in [*range(12), 20, 21, 30, 44]]
    for cluster in ([-(2**62), 41, 42, 43], [50, 51], [60, 61]):
        expected += [
            (vec_id, len(cluster) - 1, cluster[0], vec_id == cluster[0])
            for vec_id in cluster
        ]
    assert rows(cluster_embeddings(vectors_df)) == sorted(expected)
    assert rows(cluster_embeddings(vectors_df.where("vec_id = 0"))) == [(0, 0, 0, True)]


def test_pivot_index_ranks_nearest_pivots_and_prunes_most_pairs():
    vectors = unit(np.random.default_rng(5).normal(size=(3_000, 64)))
    index = PivotIndex.fit(vectors, 500, 0.93, 0.997)
    nearest, _ = index.describe(vectors[-300:])
    assert np.array_equal(nearest, np.argsort(-vectors[-300:] @ index.pivots.T)[:, :32])
    shared_counts = count_shared_pivots(nearest, nearest, len(index.pivots))
    assert np.array_equal(
        shared_counts[0],
        [len(set(nearest[0]) & set(pivot_ids)) for pivot_ids in nearest],
    )
    assert (
        np.triu(shared_counts >= index.min_shared, 1).sum() < 20
        and index.min_shared > NUM_INDEXED_PIVOTS
    )


def test_bucket_pairs_are_compared_once_except_within_main_clique(spark):
    cliques = [None] * 9 + [7] * 30 + [8] * 3
    records = [("big", member_id, clique) for member_id, clique in enumerate(cliques)]
    records += [("pair", 50, None), ("pair", 51, 9), ("lone", 60, None)]
    records += [("kin", 70, 1), ("kin", 71, 1)]
    members_df = make_df(spark, "bucket string, member long, clique long", records)
    sizes_df = meetings.compute_comparable_bucket_sizes(members_df, ["bucket"], lit(1))
    block_pairs_df = meetings.invite(
        meetings.with_bucket_sizes(members_df, sizes_df, ["bucket"]), "member", 5
    )

    def list_pairs(block_pair: pa.Table, num_left: int) -> pa.Table:
        ids = block_pair["member"].to_pylist()
        pairs = [(a, b) for a in ids[:num_left] for b in ids[num_left:]] or list(
            combinations(ids, 2)
        )
        return pa.table({"pair": pa.array(map(sorted, pairs), pa.list_(pa.int64()))})

    prepare_workers(spark)
    actual = meetings.compare_block_pairs(
        block_pairs_df, ["bucket"], list_pairs, "pair array<long>"
    ).collect()
    expected = [
        (a, b)
        for a, b in combinations(range(42), 2)
        if not cliques[a] == cliques[b] == 7
    ]
    assert sorted(tuple(row.pair) for row in actual) == [*expected, (50, 51)]


@given(
    st.lists(st.tuples(st.sampled_from(["a", "", None]), st.sampled_from([0, None]))),
    st.lists(st.integers(0, 12)),
)
def test_key_groups_are_independent_of_batch_boundaries(keys, boundaries):
    schema = pa.schema(
        {"name": pa.string(), "number": pa.int32(), "place": pa.list_(pa.int64())}
    )
    records = [
        dict(zip(schema.names, (*key, [position]))) for position, key in enumerate(keys)
    ]
    full_batch = pa.RecordBatch.from_pylist(records, schema)
    batches = (
        full_batch[start:stop]
        for start, stop in pairwise([0, *sorted(boundaries), None])
    )
    actual = [
        group.to_pylist()
        for group in meetings.iter_key_groups(batches, ["name", "number"])
    ]
    assert actual == [
        list(group) for _, group in groupby(records, itemgetter("name", "number"))
    ]


@given(
    st.lists(st.integers(0, 30), min_size=12, max_size=12),
    st.lists(st.integers(0, 143)),
)
def test_connected_components_take_the_minimum_label(labels, encoded_edges):
    expected, edges = list(labels), [divmod(edge, 12) for edge in encoded_edges]
    for a, b in edges:
        low, high = sorted((expected[a], expected[b]))
        expected = [low if label == high else label for label in expected]
    left, right = np.array(edges, int).reshape(-1, 2).T
    assert (
        arrays.connected_component_labels(np.array(labels), left, right).tolist()
        == expected
    )
