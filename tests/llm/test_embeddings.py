"""Tests that the subspace join finds exactly the same edges as an all-pairs comparison."""

import numpy as np
import pytest

from doctriage.llm import embeddings, queries, queries_sql
from tests.llm.support import run_sql, find_connected_components, with_clashing_columns
from tests.support import rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def deduplicate_brute_force(records):
    def normalize(vector, label):
        values = np.array(vector or [0], float)
        if label is not None and np.isfinite(values).all() and values.any():
            values = values / np.abs(values).max()
            return values / np.linalg.norm(values)

    normalized = [
        (key, normalize(vector, label), label) for key, vector, label in records
    ]
    valid_rows = [(i, *row) for i, row in enumerate(normalized) if row[1] is not None]
    edges = [
        (i, key_a, key_b)
        for i, key_a, vec_a, label_a in valid_rows
        for j, key_b, vec_b, label_b in valid_rows
        if i != j
        and label_a == label_b
        and len(vec_a) == len(vec_b)
        and vec_a @ vec_b >= 0.93
    ]
    roots = find_connected_components(
        [key for key, *_ in records], [edge[1:] for edge in edges]
    )
    degrees = np.bincount([i for i, *_ in edges], minlength=len(records)).tolist()
    return [
        (key, n, roots[key], roots[key] == key)
        for (key, *_), n in zip(records, degrees)
    ]


@pytest.mark.parametrize("tile", [2048, 20])
def test_matches_brute_force_near_threshold_and_on_edge_cases(spark, monkeypatch, tile):
    monkeypatch.setattr(embeddings, "VECTORS_PER_TILE", tile)
    rng = np.random.default_rng(tile)
    centroids = rng.normal(size=(12, 20))[rng.geometric(0.4, 330) % 12]
    noisy = centroids + rng.normal(size=centroids.shape) * rng.uniform(0, 0.4, (330, 1))
    records = [
        (key, vector.tolist(), int(key % 11 == 0)) for key, vector in enumerate(noisy)
    ]
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 1.0],
        [1e300, 1e300],
        [1e-300, 1e-300],
        [1.0],
    ]
    records += [(400 + key, vector, 0) for key, vector in enumerate(edge_cases * 2)]
    records += [
        records[1],
        (-1, records[2][1], 0),
        (500, records[3][1], None),
        (501, records[3][1], None),
    ]
    df = with_clashing_columns(
        spark.createDataFrame(records, SCHEMA), "content", "node", "kept"
    )
    rows.assert_same_rows(
        embeddings.find_near_duplicate_vectors(df), deduplicate_brute_force(records)
    )


@pytest.mark.parametrize("tile", [2048, 300])
def test_groups_dense_cluster_and_long_chain_without_broadcast(
    spark, monkeypatch, set_option, tile
):
    monkeypatch.setattr(embeddings, "COORDINATES_PER_TILE", 12 * tile)
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = np.random.default_rng(tile)
    dense = rng.normal(size=12) + rng.normal(size=(450, 12)) * 0.1
    chain = [rng.normal(size=12)]
    for step in rng.normal(size=(400, 12)):
        chain.append(chain[-1] / np.linalg.norm(chain[-1]) + 0.08 * step)
    vectors = rng.permutation(np.vstack([dense, dense[:20], chain]))
    records = [(key, vector.tolist(), 0) for key, vector in enumerate(vectors)]
    actual_df = embeddings.find_near_duplicate_vectors(
        spark.createDataFrame(records, SCHEMA)
    )
    rows.assert_same_rows(actual_df, deduplicate_brute_force(records))


def test_handles_null_ids_and_empty_input(spark):
    null_ids_df = spark.createDataFrame([(None, [1.0], 1)] * 2, SCHEMA)
    assert (
        rows.to_tuples(embeddings.find_near_duplicate_vectors(null_ids_df))
        == [(None, 0, None, True)] * 2
    )
    assert embeddings.find_near_duplicate_vectors(null_ids_df.limit(0)).collect() == []


def test_matches_reference_sql_on_sample_data(spark, small_folder):
    expected = run_sql(small_folder, "embeddings", queries_sql.EMBEDDING_GROUPS)
    rows.assert_same_rows(queries.embedding_groups(spark, small_folder), expected)
