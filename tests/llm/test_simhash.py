"""Tests for SimHash fingerprints, BK-trees and near-duplicate groups against brute-force results."""

import random
import re
from itertools import combinations

import numpy as np
import xxhash

from doctriage.llm import bk_trees, components, queries, simhash
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    prose,
    find_connected_components,
    with_clashing_columns,
    split_words,
)
from tests.support import rows


def compute_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        words[i : i + 3] for i in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def groups(fingerprints):
    pairs = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return find_connected_components(fingerprints, pairs)


def generate_clustered_fingerprints(count):
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints = list(
            dict.fromkeys([*fingerprints, rng.choice(fingerprints) ^ flip_mask])
        )
    return fingerprints


def test_matches_brute_force_on_sample_data(spark, small_folder):
    fingerprints = {
        row["doc_id"]: compute_simhash(row["text"])
        for row in rows.read(small_folder, "documents")
    }
    expected = [
        (key, f"{fingerprints[key]:016x}", root)
        for key, root in groups(fingerprints).items()
    ]
    rows.assert_same_rows(queries.simhash_groups(spark, small_folder), expected)


def test_bk_tree_finds_all_pairs_within_radius():
    fingerprints = generate_clustered_fingerprints(400)
    signed = np.array(fingerprints, np.uint64).view(np.int64)
    tree_ids = np.arange(400) % 2
    actual = set(
        zip(
            *bk_trees.search(
                bk_trees.build_forest(tree_ids, signed), tree_ids, signed, 3
            )
        )
    )
    pairs = ((a, b) for a in range(400) for b in range(a % 2, 400, 2))
    assert actual == {
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    }


def test_splitting_shards_preserves_connected_components(
    spark, monkeypatch, set_option
):
    monkeypatch.setattr(simhash, "NODES_PER_PIECE", 16)
    set_option("spark.sql.autoBroadcastJoinThreshold", "20k")
    fingerprints = dict(enumerate(generate_clustered_fingerprints(500)))
    signed = [
        (node, value - (value >> 63 << 64)) for node, value in fingerprints.items()
    ]
    edges_df = simhash.find_near_duplicate_edges(
        spark.createDataFrame(signed, "node long, fingerprint long"), 2
    )
    assert find_connected_components(fingerprints, rows.to_tuples(edges_df)) == groups(
        fingerprints
    )


def test_finds_components_of_chains_spanning_partitions(spark, monkeypatch, set_option):
    monkeypatch.setattr(components, "_EDGES_IN_MEMORY", 100)
    set_option("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    nodes = random.Random(1).sample(range(-500, 500), 300)
    edges = [
        (max(pair), min(pair))
        for i, pair in enumerate(zip(nodes, nodes[1:]))
        if i % 120
    ]
    expected = [
        pair
        for pair in find_connected_components(nodes, edges).items()
        if pair[0] != pair[1]
    ]
    actual_df = components.connected_components(
        spark.createDataFrame(edges, components.EDGES)
    )
    rows.assert_same_rows(actual_df, expected)


def test_handles_edge_cases(spark):
    texts = [
        None,
        "",
        " \t",
        "One",
        "ONE",
        "one  two",
        "É a b c",
        "é a b c",
        "x y " * 70_000,
    ]
    documents = [
        *enumerate(texts),
        (3, "One"),
        (None, "One"),
        (20, prose(900, 0)),
        (21, prose(901, 0)),
    ]
    df = with_clashing_columns(
        spark.createDataFrame(documents, DOCUMENT_SCHEMA), "fingerprint"
    )
    fingerprints = {key: compute_simhash(text) for key, text in documents}
    roots = groups(
        {key: value for key, value in fingerprints.items() if key is not None}
    )
    actual = rows.to_tuples(simhash.near_duplicate_groups(df))
    expected = [(key, fingerprints[key], roots.get(key)) for key, _ in documents]
    rows.assert_same_rows(
        [(key, value % 2**64, root) for key, value, root in actual], expected
    )

    deduplicated_df = simhash.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    rows.assert_same_rows(
        deduplicated_df.select("doc_id"), [(key,) for key in {None, *roots.values()}]
    )


def test_handles_empty_input(spark):
    assert (
        simhash.drop_near_duplicates(
            spark.createDataFrame([], DOCUMENT_SCHEMA)
        ).collect()
        == []
    )
