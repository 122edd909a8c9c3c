"""Group near-duplicate documents using SimHash fingerprints indexed in sharded BK-trees.

Fingerprints are deduplicated first, so exact duplicates share a single node. The 64 bits are split
into ``max_distance + 2`` blocks, at least two of which must match between linked fingerprints. Each
pair of blocks and its value form a *band* with its own tree, so a fingerprint probes only a few
small trees. The trees of a shard are packed into one row. These rows are broadcast if together they
fit the session's broadcast threshold, and otherwise shuffled to only the tasks that probe them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.llm import arrays, bk_trees
from doctriage.llm.columns import named
from doctriage.llm.components import (
    EDGES,
    connected_components,
    to_edge_batch,
    to_star_edges,
)
from doctriage.llm.words import split_words, hash_strings, iter_chunk_slices
from doctriage.operators.joins import lookup_join
from doctriage.operators.partitions import repartition_small_input
from doctriage.session import get_shuffle_partitions
from doctriage.sources.scratch import stage_to_parquet

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
HASH_SEED = 42

# Caps the average fingerprint count per row of trees. Shards with a hot band are split into pieces.
NODES_PER_PIECE = 16_384
_PROBES_AT_ONCE = 256

_TREE_ARRAYS = ("bands", "nodes", *bk_trees.Forest._fields)
_TREES = "shard long, piece long, " + ", ".join(
    f"{name} array<long>" for name in _TREE_ARRAYS
)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed long: the bits set in over half of its shingle hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle is treated as a single shingle.
    Null texts and texts without words have fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        results = [
            _compute_fingerprints(texts[chunk], shingle_words)
            for chunk in iter_chunk_slices(texts)
        ]
        return pa.array(np.concatenate(results))

    return simhash(text.cast("string"))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row; other columns are ignored.

    Documents are linked if their fingerprints are within Hamming distance ``max_distance``, and a
    component is identified by its smallest id. Texts without words are linked like any other.
    Duplicate rows are preserved. Rows with a null id are never linked and get a null component.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 62:
        raise ValueError(
            "shingle_words must be positive and max_distance between 0 and 62"
        )
    df = repartition_small_input(documents.select(F.col("doc_id").cast("long"), "text"))
    simhash = fingerprint(F.col("text"), shingle_words).alias("fingerprint")
    df = stage_to_parquet(df.select("doc_id", simhash))
    nodes = stage_to_parquet(
        df.dropna().groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    roots = connected_components(find_near_duplicate_edges(nodes, max_distance))
    components = nodes.join(roots, "node", "left").select(
        "fingerprint", F.coalesce("root", "node").alias("component_id")
    )
    component_id = F.when(F.isnotnull("doc_id"), F.col("component_id")).alias(
        "component_id"
    )
    with_components = lookup_join(
        df, stage_to_parquet(components), ["fingerprint"], "left"
    )
    return with_components.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` in each near-duplicate group, with all its columns.

    If several rows share that id, the first by text is kept. All rows with a null id are kept.
    """
    groups = near_duplicate_groups(documents, shingle_words, max_distance)
    canonical_ids = groups.filter(F.col("doc_id") == F.col("component_id")).select(
        "doc_id"
    )
    first_row = F.min_by(F.struct(*map(named, documents.columns)), F.struct("text"))
    deduplicated = documents.groupBy("doc_id").agg(first_row.alias("row"))
    canonical_docs = deduplicated.join(canonical_ids, "doc_id", "semi").select("row.*")
    return canonical_docs.union(documents.filter(F.isnull("doc_id")))


def find_near_duplicate_edges(nodes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges that connect all nodes within Hamming distance ``max_distance`` of each other.

    ``nodes`` has one ``node`` per distinct ``fingerprint``. Each task reduces its matches to star
    edges, so a dense group does not emit every pair.
    """
    masks = _build_band_masks(max_distance)
    num_partitions = get_shuffle_partitions(nodes.sparkSession)
    num_shards = max(
        num_partitions, math.ceil(2 * len(masks) * nodes.count() / NODES_PER_PIECE)
    )
    bands = [
        F.xxhash64(F.lit(mask), F.col("fingerprint").bitwiseAND(mask)) for mask in masks
    ]
    entries = nodes.withColumn("band", F.explode(F.array(*bands)))
    entries = entries.withColumn("shard", F.pmod("band", F.lit(num_shards)))
    num_pieces = F.ceil(F.count("*") / NODES_PER_PIECE).alias("pieces")
    piece_counts = stage_to_parquet(entries.groupBy("shard").agg(num_pieces))
    entries = lookup_join(entries, piece_counts, ["shard"])
    entries = entries.withColumn("piece", F.pmod(F.xxhash64("fingerprint"), "pieces"))
    trees = stage_to_parquet(
        entries.groupBy("shard", "piece").applyInArrow(_build_bk_trees, _TREES)
    )

    probes = trees.select(
        "shard",
        F.explode(F.sequence(F.lit(0), "piece")).alias("piece"),
        F.struct("bands", "fingerprints", "nodes").alias("probes"),
    )
    probes_with_trees = lookup_join(probes, trees, ["shard", "piece"])
    return probes_with_trees.mapInArrow(partial(_probe_bk_trees, max_distance), EDGES)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    doc_indices = words.owners()
    remaining = words.remaining()
    starts = np.flatnonzero(
        remaining >= np.minimum(words.counts(), shingle_words)[doc_indices]
    )
    shingle_codes = [
        pa.array(
            words.codes.take(starts + offset, mode="clip"),
            mask=remaining[starts] <= offset,
        )
        for offset in range(shingle_words)
    ]
    shingles = pc.binary_join_element_wise(
        *map(words.vocabulary.take, shingle_codes), " ", null_handling="skip"
    )
    hash_bytes = hash_strings(shingles, HASH_SEED).view(np.uint8).reshape(-1, 8)

    # Counting byte values takes 8 passes over the hashes, whereas counting bits would take 64.
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bin_offsets = doc_indices[starts] * 256
    majority_bits = []
    for byte_column in hash_bytes.T:
        byte_counts = np.bincount(
            bin_offsets + byte_column, minlength=len(texts) * 256
        ).reshape(-1, 256)
        majority_bits.append(
            2 * (byte_counts @ byte_to_bits) > byte_counts.sum(axis=1, keepdims=True)
        )
    return np.packbits(np.hstack(majority_bits), axis=1).view(np.int64).ravel()


def _build_band_masks(max_distance: int) -> list[int]:
    """Build signed bitmasks such that, for any ``max_distance`` bits, some mask excludes them all."""
    num_blocks = max_distance + 2
    block_masks = [
        sum(1 << bit for bit in range(first_bit, 64, num_blocks))
        for first_bit in range(num_blocks)
    ]
    masks = np.array(
        [left | right for left, right in combinations(block_masks, 2)], np.uint64
    )
    return masks.view(np.int64).tolist()


def _build_bk_trees(entries: pa.Table) -> pa.Table:
    """Build the BK-trees for one piece of a shard and pack them into a single row."""
    if entries["pieces"][0].as_py() == 1:
        # Most fingerprints are in singleton bands, which can only be pruned in an unsplit shard.
        _, bands, band_sizes = np.unique(
            entries["band"], return_inverse=True, return_counts=True
        )
        entries = entries.filter(band_sizes[bands] > 1)
    bands = entries["band"].to_numpy()
    nodes = entries["node"].to_numpy()
    forest = bk_trees.build_forest(bands, entries["fingerprint"].to_numpy())
    row = entries.select(["shard", "piece"]).slice(0, 1)
    for name, values in zip(_TREE_ARRAYS, (bands, nodes, *forest)):
        row = row.append_column(
            name, arrays.to_list_array(np.array([0, len(values)]), values)[: len(row)]
        )
    return row


def _probe_bk_trees(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_struct_array():
            _, tree_nodes, *forest_arrays = (
                row[name].values.to_numpy() for name in _TREE_ARRAYS
            )
            forest = bk_trees.Forest(*forest_arrays)
            bands, fingerprints, nodes = (
                field.values.to_numpy() for field in row["probes"].values()
            )
            edges = np.empty((2, 0), np.int64)
            for start in range(0, len(nodes), _PROBES_AT_ONCE):
                chunk = slice(start, start + _PROBES_AT_ONCE)
                probe_indices, match_indices = bk_trees.search(
                    forest, bands[chunk], fingerprints[chunk], radius
                )
                edges = to_star_edges(
                    np.hstack(
                        [
                            edges,
                            [nodes[chunk][probe_indices], tree_nodes[match_indices]],
                        ]
                    )
                )
            yield to_edge_batch(edges)
