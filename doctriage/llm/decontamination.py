"""Find training documents that contain a benchmark item, verbatim or edited.

Rare n-grams of the items serve as seeds. At each seed hit in a document, the surrounding passage is
aligned with the item using Smith-Waterman. Texts are tokenized into lower-cased runs of letters and
digits; in scripts that are written without spaces, each character counts as a word.

A seed is rare if its words are unlikely to co-occur by chance, given their corpus frequencies. The
n-gram's own count would be the wrong measure: an item that leaked a million times would lose its
seeds. The items are broadcast in size-bounded blocks, so the search never shuffles the corpus; each
block costs two corpus scans.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.llm import arrays
from doctriage.llm.alignment import MATCH, Sequences, align, compute_aligned_lengths
from doctriage.llm.columns import named, sanitize_text
from doctriage.llm.tasks import broadcast
from doctriage.llm.words import (
    TokenBatch,
    split_terms,
    iter_chunk_slices,
    rolling_hashes,
)
from doctriage.operators.joins import lookup_join
from doctriage.operators.partitions import repartition_small_input
from doctriage.sources.scratch import stage_to_parquet

BLOCK_BYTES = 16 * 1024 * 1024

_BYTES_PER_ITEM = 16
_CELLS_AT_ONCE = 500_000
_HITS_AT_ONCE = 500_000
_MATCHES = (
    "doc_id long, text_hash long, item_id long, score long, similarity double,"
    " start long, length long"
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for selecting seeds and for reporting an alignment as a leak.

    An n-gram of ``seed_words`` words is a seed if its probability at a given position is at most
    ``max_chance``, however many items share it. The ``min_seeds`` rarest n-grams of an item are
    always seeds, as is the rarest in every window long enough to be a leak. An item shorter than
    ``seed_words`` is its own seed. This guarantees that no verbatim leak is missed.

    An alignment is a leak if it scores at least as high as a verbatim copy of a ``min_similarity``
    fraction of the item. That length is clamped between ``min_words`` and ``enough_words``, and
    never exceeds the item's length.
    """

    seed_words: int = 3
    max_chance: float = 1e-9
    min_seeds: int = 8
    min_similarity: float = 0.5
    min_words: int = 8
    enough_words: int = 13

    def needed_scores(self, item_lengths: np.ndarray) -> np.ndarray:
        """Return the minimum leak score for items of the given lengths, in words."""
        required_words = np.clip(
            self.min_similarity * item_lengths, self.min_words, self.enough_words
        )
        return MATCH * np.minimum(required_words, item_lengths)


class _SeedIndex(NamedTuple):
    """An inverted index of the seeds in one block of benchmark items.

    The seeds for ``keys[i]`` are at ``offsets[i]:offsets[i+1]``. An n-gram repeated within an item
    is stored once, with its first and last position in the item. ``widths`` holds the distinct seed
    lengths, in words.
    """

    item_ids: pa.Array
    items: Sequences
    widths: np.ndarray
    keys: np.ndarray
    offsets: np.ndarray
    seed_items: np.ndarray
    first_places: np.ndarray
    last_places: np.ndarray


def find_leaks(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per passage of a document (``doc_id``, ``text``) that matches an item.

    Each row has ``doc_id``, ``text_hash``, the benchmark ``item_id``, the alignment ``score``, its
    ``similarity`` (1 for a full verbatim copy) and the passage's ``start`` and ``length`` in words.
    Null and empty texts match nothing. Duplicate documents produce duplicate rows, items are
    deduplicated, and null ids are preserved.
    """
    texts = repartition_small_input(
        documents.select(_row_join_key().alias("identity"), sanitize_text())
    )
    texts = texts.select("identity.*", "text")
    spark, leak_dfs = documents.sparkSession, []
    for items in _partition_benchmark(benchmark):
        tokens = split_terms(items["text"].combine_chunks())
        frequencies = _compute_word_frequencies(texts, tokens.vocabulary)
        item_ids = items["item_id"].combine_chunks()
        index = broadcast(spark, _index(item_ids, tokens, frequencies, rules))
        leak_dfs.append(
            stage_to_parquet(
                texts.mapInArrow(partial(_find_partition_leaks, index, rules), _MATCHES)
            )
        )
        index.destroy()
    return reduce(DataFrame.union, leak_dfs)


def flag_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return ``doc_id``, a ``contaminated`` flag, ``n_items`` and the worst leak for each row.

    The worst leak has the highest similarity, with ties broken by lowest item id, then earliest
    start. Its columns are null for a clean document. Nulls and duplicates are handled as in
    ``find_leaks``.
    """
    worst_leak = F.min_by(
        F.struct("item_id", "similarity", "start", "length"),
        F.struct(-F.col("similarity"), "item_id", "start", "length"),
    )
    leaks = find_leaks(documents, benchmark, rules)
    leak_summary = leaks.groupBy(F.struct("doc_id", "text_hash").alias("identity")).agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        worst_leak.alias("worst"),
    )
    rows = documents.select(_row_join_key().alias("identity"))
    return lookup_join(
        rows, stage_to_parquet(leak_summary), ["identity"], "left"
    ).select(
        "identity.doc_id",
        F.isnotnull("n_items").alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "worst.*",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop rows in which ``find_leaks`` finds a leak, preserving all columns and duplicates."""
    leaks = find_leaks(documents, benchmark, rules)
    contaminated_keys = leaks.select(F.struct("doc_id", "text_hash").alias("identity"))
    row_struct = F.struct(*map(named, documents.columns))
    rows = documents.select(_row_join_key().alias("identity"), row_struct.alias("row"))
    return lookup_join(
        rows, contaminated_keys, ["identity"], "anti", has_copies=True
    ).select("row.*")


def _row_join_key() -> Column:
    """Build a join key that distinguishes documents even if their ids are null or duplicated."""
    doc_id = F.col("doc_id").cast("long").alias("doc_id")
    return F.struct(doc_id, F.xxhash64("text").alias("text_hash"))


def _partition_benchmark(benchmark: DataFrame) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into blocks of up to about ``BLOCK_BYTES``."""
    items = benchmark.select(F.col("item_id").cast("long"), sanitize_text()).dropna(
        subset="text"
    )
    items = items.distinct()
    total_bytes = (
        items.agg(F.sum(F.octet_length("text") + _BYTES_PER_ITEM)).first()[0] or 1
    )
    n_blocks = math.ceil(total_bytes / BLOCK_BYTES)
    for block in range(n_blocks):
        yield items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        ).toArrow()


def _compute_word_frequencies(texts: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Return the relative corpus frequency of each word in ``vocabulary``."""
    vocab_broadcast = broadcast(texts.sparkSession, vocabulary)

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        oov_id = len(vocab_broadcast.value)
        counts = np.zeros(oov_id + 1, np.int64)
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                tokens = split_terms(batch["text"][chunk])
                word_ids = (
                    pc.index_in(tokens.vocabulary, vocab_broadcast.value)
                    .fill_null(oov_id)
                    .to_numpy()
                )
                np.add.at(counts, word_ids, np.bincount(tokens.codes))
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "uses": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_words, "word long, uses long"
    )
    totals = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")).toArrow()
    vocab_broadcast.destroy()
    counts = np.ones(len(vocabulary) + 1)
    counts[totals["word"].to_numpy()] += totals["uses"].to_numpy()
    return counts[:-1] / counts.sum()


def _index(
    item_ids: pa.Array, tokens: TokenBatch, frequencies: np.ndarray, rules: LeakRules
) -> _SeedIndex:
    hashes = tokens.hashes()
    token_items = tokens.owners()
    item_widths = np.minimum(tokens.counts(), rules.seed_words)
    starts = np.flatnonzero(tokens.remaining() >= item_widths[token_items])
    items = token_items[starts]
    widths = np.unique(item_widths[items])
    keys = np.zeros(len(starts), np.uint64)
    probs = np.ones(len(starts))
    for width in widths:
        has_width = item_widths[items] == width
        keys[has_width] = rolling_hashes(hashes, width)[starts[has_width]]
        for offset in range(width):
            probs[has_width] *= frequencies[tokens.codes[starts[has_width] + offset]]

    by_rarity = np.lexsort((probs, items))
    is_seed = probs <= rules.max_chance
    is_seed[by_rarity] |= (
        np.arange(len(items)) - np.searchsorted(items, items) < rules.min_seeds
    )
    min_leak_words = np.ceil(rules.needed_scores(tokens.counts()) / MATCH).astype(
        np.int64
    )
    window_sizes = np.maximum(min_leak_words - item_widths + 1, 1)
    is_seed[_find_rarest_in_windows(probs, items, window_sizes[items])] = True
    seeds = np.flatnonzero(is_seed)
    seeds = seeds[np.argsort(keys[seeds], kind="stable")]
    keys, items, positions = (
        keys[seeds],
        items[seeds],
        starts[seeds] - tokens.offsets[items[seeds]],
    )
    group_offsets = np.union1d(arrays.run_offsets(keys), arrays.run_offsets(items))
    first_idx = group_offsets[:-1]
    last_idx = group_offsets[1:] - 1
    key_offsets = arrays.run_offsets(keys[first_idx])
    sequences = Sequences(hashes, tokens.offsets[:-1], tokens.counts())
    postings = items[first_idx], positions[first_idx], positions[last_idx]
    return _SeedIndex(
        item_ids, sequences, widths, np.unique(keys), key_offsets, *postings
    )


def _find_rarest_in_windows(
    probs: np.ndarray, items: np.ndarray, window_sizes: np.ndarray
) -> np.ndarray:
    """Return the index of the rarest n-gram in each sliding window that fits within its item.

    The window starting at n-gram ``i`` covers ``window_sizes[i]`` n-grams.
    """
    remaining = np.searchsorted(items, items, "right") - np.arange(len(items))
    first_idx = np.flatnonzero(remaining >= window_sizes)
    rarest = first_idx
    last_idx = first_idx + window_sizes[first_idx] - 1
    for offset in range(1, window_sizes.max(initial=0)):
        candidates = np.minimum(first_idx + offset, last_idx)
        rarest = np.where(probs[candidates] < probs[rarest], candidates, rarest)
    return rarest


def _find_partition_leaks(
    index: Broadcast, rules: LeakRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"]):
            yield from _find_batch_leaks(batch[chunk], index.value, rules)


def _find_batch_leaks(
    rows: pa.RecordBatch, index: _SeedIndex, rules: LeakRules
) -> Iterator[pa.RecordBatch]:
    tokens = split_terms(rows["text"])
    hashes = tokens.hashes()
    for hits, seeds in _find_seed_hits(tokens, hashes, index):
        passages = _build_candidate_passages(tokens, index, hits, seeds)
        yield from _align_passages(rows, tokens, hashes, passages, index, rules)


def _align_passages(
    rows: pa.RecordBatch,
    tokens: TokenBatch,
    hashes: np.ndarray,
    passages: tuple[np.ndarray, ...],
    index: _SeedIndex,
    rules: LeakRules,
) -> Iterator[pa.RecordBatch]:
    """Align candidate passages with their items and yield those that reach the leak threshold."""
    row_indices, items, starts, stops = passages

    def build_pairs(selection: slice | np.ndarray) -> tuple[Sequences, Sequences]:
        values, item_starts, item_lengths = index.items
        patterns = Sequences(
            values, item_starts[items[selection]], item_lengths[items[selection]]
        )
        return patterns, Sequences(
            hashes, starts[selection], stops[selection] - starts[selection]
        )

    for chunk in arrays.slice_by_size(stops - starts, _CELLS_AT_ONCE):
        scores, ends = align(*build_pairs(chunk))
        pattern_lengths = index.items.lengths[items[chunk]]
        is_leak = scores >= rules.needed_scores(pattern_lengths)
        if not is_leak.any():
            continue
        leaks = chunk.start + np.flatnonzero(is_leak)
        ends = ends[is_leak]
        lengths = compute_aligned_lengths(*build_pairs(leaks), ends)
        yield pa.record_batch(
            {
                "doc_id": rows["doc_id"].take(row_indices[leaks]),
                "text_hash": rows["text_hash"].take(row_indices[leaks]),
                "item_id": index.item_ids.take(items[leaks]),
                "score": scores[is_leak],
                "similarity": (scores / (MATCH * pattern_lengths))[is_leak],
                "start": starts[leaks]
                + ends
                - lengths
                - tokens.offsets[row_indices[leaks]],
                "length": lengths,
            }
        )


def _find_seed_hits(
    tokens: TokenBatch, hashes: np.ndarray, index: _SeedIndex
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all matching (token position, seed) pairs, chunked by item.

    Each item has at most one pair per position, so memory use does not grow with the number of
    items that share a seed.
    """
    hits = hit_keys = np.zeros(0, np.int64)
    for width in index.widths:
        key_indices = arrays.index_in(rolling_hashes(hashes, width), index.keys)
        positions = np.flatnonzero((key_indices >= 0) & (tokens.remaining() >= width))
        hits = np.append(hits, positions)
        hit_keys = np.append(hit_keys, key_indices[positions])
    keys, hit_counts = np.unique(hit_keys, return_counts=True)
    hits = hits[np.argsort(hit_keys)]
    hit_offsets = arrays.lengths_to_offsets(hit_counts)[:-1]

    fan_out = index.offsets[keys + 1] - index.offsets[keys]
    seeds = arrays.concat_ranges(index.offsets[keys], fan_out)
    by_item = np.argsort(index.seed_items[seeds])
    seeds = seeds[by_item]
    hit_offsets = np.repeat(hit_offsets, fan_out)[by_item]
    hit_counts = np.repeat(hit_counts, fan_out)[by_item]
    item_offsets = arrays.run_offsets(index.seed_items[seeds])
    for item_slice in arrays.slice_by_size(
        arrays.segment_sums(hit_counts, item_offsets), _HITS_AT_ONCE
    ):
        chunk = slice(item_offsets[item_slice.start], item_offsets[item_slice.stop])
        yield hits[
            arrays.concat_ranges(hit_offsets[chunk], hit_counts[chunk])
        ], np.repeat(seeds[chunk], hit_counts[chunk])


def _build_candidate_passages(
    tokens: TokenBatch, index: _SeedIndex, hits: np.ndarray, seeds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return (row, item, start, stop) arrays of the passages around seed hits, merging overlaps."""
    items = index.seed_items[seeds]
    before = index.last_places[seeds]
    after = index.items.lengths[items] - index.first_places[seeds]
    row_indices = np.searchsorted(tokens.offsets, hits, "right") - 1

    # Insertions may have doubled the length of a copy on either side of the seed.
    starts = np.maximum(hits - 2 * before, tokens.offsets[row_indices])
    stops = np.minimum(hits + 2 * after, tokens.offsets[row_indices + 1])
    order = np.lexsort((starts, items))
    row_indices = row_indices[order]
    items = items[order]
    starts = starts[order]
    stops = stops[order]
    item_shifts = items * len(tokens.codes)
    max_stops = np.maximum.accumulate(stops + item_shifts)
    is_start = starts + item_shifts >= np.concatenate([[0], max_stops])[:-1]
    return (
        row_indices[is_start],
        items[is_start],
        starts[is_start],
        (max_stops - item_shifts)[np.roll(is_start, -1)],
    )
