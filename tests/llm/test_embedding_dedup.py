import math

import numpy as np
import pytest

from dockledger.llm.embedding_dedup import (
    CollisionSearch,
    count_collisions,
    cluster_embeddings,
)
from dockledger.session import create_local_df
from tests.llm.corpora import get_component_min_ids, with_colliding_columns
from tests.support import assert_same_rows, collect_tuples


def embeddings(spark, rows):
    return with_colliding_columns(
        create_local_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_collision_counts_match_brute_force():
    search = CollisionSearch()
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((256, 8)))
    projected = vectors @ search.directions(8, search.projections).T
    expected = (np.abs(projected[:50, None] - projected) <= search.half_window).sum(
        axis=2
    )
    assert (count_collisions(vectors[:50], vectors, search) == expected).all()


def test_few_unrelated_pairs_reach_verification():
    search = CollisionSearch()
    vectors = normalize_rows(np.random.default_rng(0).standard_normal((1000, 64)))
    assert (
        count_collisions(vectors[:500], vectors[500:], search)
        >= search.least_collisions
    ).mean() < 0.001


def test_links_and_clusters_match_brute_force_with_many_near_duplicates(spark):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.standard_normal((150, 32)))
    chain = [base[:1]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(chain[-1], 0.97, rng))
    dense_cluster = make_vectors_at_cosine(np.tile(base[1], (100, 1)), 0.99, rng)
    vectors = np.vstack(
        [base, *chain, dense_cluster, dense_cluster[:10], 7 * base[2:5]]
    )
    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    ids = list(range(len(vectors)))
    components = get_component_min_ids(ids, np.argwhere(adjacency).tolist())
    expected = [
        (n, int(adjacency[n].sum()) - 1, components[n], n == components[n]) for n in ids
    ]
    search = CollisionSearch(cell_rows=40, block_rows=40)
    assert_same_rows(
        cluster_embeddings(embeddings(spark, enumerate(vectors.tolist())), search),
        expected,
    )


def test_high_recall_just_above_threshold_and_no_links_just_below(spark):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.standard_normal((1500, 64)))
    vectors = np.vstack(
        [
            base,
            make_vectors_at_cosine(base[:1000], 0.950001, rng),
            make_vectors_at_cosine(base[1000:], 0.949999, rng),
        ]
    )
    link_counts = dict(
        collect_tuples(
            cluster_embeddings(embeddings(spark, enumerate(vectors.tolist()))),
            "vec_id",
            "n_links",
        )
    )
    assert sum(link_counts[n] for n in range(1000)) >= 990
    assert sum(link_counts[n] for n in range(1000, 1500)) == 0


@pytest.mark.parametrize("dealings_at_once", [2, 100])
def test_deduplicates_links_across_bucketing_rounds(spark, dealings_at_once):
    rng = np.random.default_rng(3)
    base = normalize_rows(rng.standard_normal((100, 64)))
    embeddings_df = embeddings(
        spark,
        enumerate(np.vstack([base, make_vectors_at_cosine(base, 0.999, rng)]).tolist()),
    )
    search = CollisionSearch(cell_rows=50, dealings_at_once=dealings_at_once)
    assert search.dealing_shape(200)[0] > 2
    assert_same_rows(
        cluster_embeddings(embeddings_df, search),
        [(n, 1, n % 100, n < 100) for n in range(200)],
    )


def test_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_rows = [
        (10, [1e300, 1e300]),
        (11, [1e-300, 1e-300]),
        (None, [1.0, 1.0]),
        (12, [1.0] * 3),
        (12, [1.0] * 3),
    ]
    assert_same_rows(
        cluster_embeddings(
            embeddings(spark, [*enumerate(invalid_vectors), *valid_rows])
        ),
        [(n, 0, n, True) for n in range(len(invalid_vectors))]
        + [
            (10, 2, 10, True),
            (11, 2, 10, False),
            (None, 2, 10, False),
            (12, 1, 12, True),
            (12, 1, 12, True),
        ],
    )


def test_empty_input(spark):
    assert cluster_embeddings(embeddings(spark, [])).count() == 0


def test_rejects_recall_of_one():
    with pytest.raises(ValueError):
        CollisionSearch(recall=1)
