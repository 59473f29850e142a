"""Tests for the permutation index against exact nearest-neighbour search."""

import math

import numpy as np
import pyarrow as pa
import pytest

from rostrum.llm import queries
from rostrum.llm.neighbours import PermutationIndex
from tests.comparison import assert_same_rows
from tests.llm.corpus import read_rows, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours: list, vectors: np.ndarray, query_stride: int) -> float:
    """Return mean recall@10, asserting ten exact, sorted distances per query. IDs are row indices."""
    recalls = []
    for query_id in range(0, len(vectors), query_stride):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        _, ranks, ids, scores = zip(
            *sorted(row for row in neighbours if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(distances[list(ids)], abs=1e-12)
        recalls.append(np.isin(np.argsort(distances, kind="stable")[:10], ids).mean())
    return np.mean(recalls)


def test_nearest_neighbours_report_recall(spark, medium_dir):
    vectors = np.array(
        [row["embedding"] for row in read_rows(medium_dir, "embeddings")]
    )
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, medium_dir).collect(), vectors, 100
        )
        >= 0.9
    )


def test_recall_across_shards_and_blocks_with_dense_cluster_and_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr("rostrum.llm.neighbours.QUERIES_PER_BLOCK", 200)
    vectors = np.random.default_rng(1).normal(size=(9000, 64))
    vectors[::3] = vectors[0] + vectors[::3] / 100
    vectors[1::30] = vectors[40]
    df = spark.createDataFrame(
        pa.table({"vec_id": range(9000), "embedding": list(vectors)})
    )
    neighbours = (
        PermutationIndex.build(df).search(df.filter("vec_id % 20 = 0")).collect()
    )
    assert compute_recall(neighbours, vectors, 20) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
        [1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (1, [4.0, 4.0]),
    ]
    rows = [
        *valid_rows,
        (None, [1.0, 0.0]),
        *((100 * i + 100, v) for i, v in enumerate(invalid_vectors)),
    ]
    df = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    neighbours = PermutationIndex.build(df).search(df.filter("vec_id % 100 = 0"))
    assert_same_rows(neighbours, [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, 5.0)])
    assert PermutationIndex.build(df.limit(0)).search(df).isEmpty()
