"""Deduplicate substrings across documents using fixed-size blocks as anchors.

A repeat of ``w`` words always contains a full block of ``(w + 1) // 2`` words from the earlier
document, regardless of block alignment. The search therefore has three steps:

1. Index the non-overlapping blocks of all documents and probe them with every rolling window.
2. Extend each hit left and right into every possible ``w``-word window. Extensions are compared by
   fingerprint rather than pairwise, so a block shared by ``k`` documents costs ``O(k)``.
3. Merge overlapping extensions that also occur in an earlier document into maximal repeats.

Documents are shuffled once into shards of bounded size, and the index is partitioned into the same
number of buckets. Each shard sends each bucket one packed row of distinct keys. This limits skew:
even a passage found in a third of all documents adds at most one entry per shard.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from doctriage.llm import arrays
from doctriage.llm.columns import named
from doctriage.llm.words import WHITESPACE_PATTERN, WORD, split_words, rolling_hashes
from doctriage.session import get_shuffle_partitions

MIN_REPEAT_WORDS = 50
SHARD_BYTES = 6 * 1024 * 1024
_SHARDS_PER_TASK = 16

# A probe packs a partial hash and two flags into 32 bits. Its bucket encodes more of the hash.
# Bucket size does not grow with the corpus, so neither does the false positive rate. Step 2 rejects
# the false positives.
_KEY_BITS = 30
_IS_BLOCK, _RECURS, _FLAG_BITS = 1, 2, 2

_ROUTING_SCHEMA = "shard int, bucket int"
_PROBES_SCHEMA = f"{_ROUTING_SCHEMA}, probes array<int>"
_HITS_SCHEMA = f"{_ROUTING_SCHEMA}, anchors array<long>"
_SOURCES_SCHEMA = f"{_ROUTING_SCHEMA}, starts array<int>, doc_ids array<long>"
_EXTENSIONS_SCHEMA = (
    f"{_SOURCES_SCHEMA}, fingerprints array<long>, recurs array<boolean>"
)
_RESULT_SCHEMA = (
    "text string, n_words long, n_removed long,"
    " repeats array<struct<start: long, length: long, source_doc_id: long>>"
)

_WORD_AND_SPACE = re.compile(f"{WORD}{WHITESPACE_PATTERN}*".encode())


def remove_repeats(
    documents: DataFrame, min_words: int = MIN_REPEAT_WORDS
) -> DataFrame:
    """Remove from ``text`` every span of ``min_words`` words also found under a smaller ``doc_id``.

    All rows are returned, with these columns added or replaced:

    * ``text``: the remaining text, with its original whitespace. Unchanged (including null) if
      nothing is removed, and empty if everything is removed.
    * ``n_words`` and ``n_removed``: the input word count and the number of words removed.
    * ``repeats``: for each removed span, its 0-based word offset, its length and the earliest
      document that contains its beginning.

    Repeats are detected in the original input, not the deduplicated output. Repetition within one
    ``doc_id`` is ignored, so duplicate rows get identical results. Rows with a null id are left
    unchanged and never used as a source. Spans are considered equal if their 64-bit fingerprints
    and their buckets match.
    """
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    text_bytes = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    min_shards = math.ceil(text_bytes / SHARD_BYTES)
    num_tasks = max(
        get_shuffle_partitions(documents.sparkSession),
        math.ceil(min_shards / _SHARDS_PER_TASK),
    )
    num_shards = num_tasks * max(1, math.ceil(min_shards / num_tasks))
    search = _AnchorSearch(min_words, num_shards)

    def repartition_and_group(key: str, rows: DataFrame) -> GroupedData:
        return rows.repartitionById(num_tasks, key).groupBy(key)

    passthrough_columns = [name for name in documents.columns if name != "text"]
    sharded = documents.select(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(num_shards))
        .cast("int")
        .alias("shard"),
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.struct(*map(named, passthrough_columns)).alias("others"),
    )
    shards = repartition_and_group("shard", sharded)

    def apply_per_bucket(step: Callable, packed: DataFrame, schema: str) -> DataFrame:
        return repartition_and_group("bucket", packed).applyInArrow(
            lambda bucket: step(bucket), schema
        )

    def apply_per_shard(
        step: Callable, packed: DataFrame, schema: str | StructType
    ) -> DataFrame:
        cogrouped = shards.cogroup(repartition_and_group("shard", packed))
        return cogrouped.applyInArrow(lambda rows, matches: step(rows, matches), schema)

    probes = shards.applyInArrow(lambda rows: search.list_probes(rows), _PROBES_SCHEMA)
    hits = apply_per_bucket(search.probe_blocks, probes, _HITS_SCHEMA)
    extensions = apply_per_shard(search.extend_hits, hits, _EXTENSIONS_SCHEMA)
    sources = apply_per_bucket(search.find_sources, extensions, _SOURCES_SCHEMA)
    result_schema = StructType.fromDDL(_RESULT_SCHEMA).add(sharded.schema["others"])
    deduplicated = apply_per_shard(search.cut_repeats, sources, result_schema)

    columns = {name: F.col("others")[name] for name in documents.columns}
    columns |= {name: F.col(name) for name in result_schema.names[:-1]}
    return deduplicated.select(
        *(column.alias(name) for name, column in columns.items())
    )


class _Shard:
    """A shard's documents, sorted deterministically so word positions are stable across tasks."""

    def __init__(self, rows: pa.Table, block_words: int) -> None:
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.words = split_words(self.rows["text"].combine_chunks())
        self.owners = self.words.owners()
        self.doc_ids = self.rows["doc_id"].fill_null(0).to_numpy()
        self.room = (
            self.words.remaining()
            * self.rows["doc_id"].is_valid().to_numpy()[self.owners]
        )
        self.block_hashes = rolling_hashes(self.words.hashes(), block_words)


@dataclass(frozen=True)
class _AnchorSearch:
    """The search steps, which alternate between document shards and index buckets."""

    min_words: int
    buckets: int

    @property
    def block_words(self) -> int:
        return (self.min_words + 1) // 2

    def list_probes(self, rows: pa.Table) -> pa.Table:
        """Return a shard's distinct rolling windows, flagging those that are blocks or recur."""
        shard = _Shard(rows, self.block_words)
        starts = np.flatnonzero(shard.room >= self.block_words)
        is_block = (
            starts - shard.words.offsets[shard.owners[starts]]
        ) % self.block_words == 0
        probes = np.sort(
            self._anchors(shard)[starts] << _FLAG_BITS | is_block * _IS_BLOCK
        )
        run_offsets = arrays.run_offsets(probes >> _FLAG_BITS)
        probes = probes[run_offsets[1:] - 1] | (np.diff(run_offsets) > 1) * _RECURS
        buckets = probes >> (_KEY_BITS + _FLAG_BITS)
        return _pack_entries(shard.number, buckets, probes=probes.astype(np.int32))

    def probe_blocks(self, packed: pa.Table) -> pa.Table:
        """Return, per shard, the windows that match a block occurring more than once."""
        bucket = packed["bucket"][0].as_py()
        probes = arrays.flatten_lists(packed["probes"]).view(np.uint32)
        keys = probes >> _FLAG_BITS
        block_indices = arrays.index_in(keys, keys[probes & _IS_BLOCK > 0])
        matched = np.flatnonzero(block_indices >= 0)
        counts = np.bincount(
            block_indices[matched], 1 + (probes[matched] & _RECURS > 0)
        )
        hits = matched[counts[block_indices[matched]] > 1]
        anchors = bucket << _KEY_BITS | keys[hits].astype(np.int64)
        return _pack_entries(
            _get_source_shards(packed, "probes")[hits], bucket, anchors=anchors
        )

    def extend_hits(self, rows: pa.Table, hits: pa.Table) -> pa.Table:
        """Return each distinct extension of a shard's hits with the first document containing it."""
        shard = _Shard(rows, self.block_words)
        is_hit = (
            arrays.index_in(self._anchors(shard), arrays.flatten_lists(hits["anchors"]))
            >= 0
        )
        hit_prefix_sums = arrays.lengths_to_offsets(is_hit)
        starts = np.flatnonzero(shard.room >= self.min_words)
        starts = starts[
            hit_prefix_sums[starts + self.block_words] > hit_prefix_sums[starts]
        ]

        fingerprints = arrays.combine_hashes(*self._halves(shard, starts))
        _, first_indices, counts = np.unique(
            fingerprints, return_index=True, return_counts=True
        )
        head_hashes, tail_hashes = self._halves(shard, starts[first_indices])
        buckets = self._bucket_of(arrays.combine_hashes(tail_hashes, head_hashes))
        order = np.lexsort((first_indices, buckets))
        starts = starts[first_indices[order]]
        return _pack_entries(
            shard.number,
            buckets[order],
            starts=starts.astype(np.int32),
            doc_ids=shard.doc_ids[shard.owners[starts]],
            fingerprints=fingerprints[first_indices[order]].view(np.int64),
            recurs=counts[order] > 1,
        )

    def find_sources(self, packed: pa.Table) -> pa.Table:
        """Return, per shard, the earliest document for each extension it may need to remove."""
        doc_ids = arrays.flatten_lists(packed["doc_ids"])
        fingerprints, group_ids = np.unique(
            arrays.flatten_lists(packed["fingerprints"]), return_inverse=True
        )
        min_doc_ids = np.full(len(fingerprints), np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, group_ids, doc_ids)
        is_candidate = (min_doc_ids[group_ids] < doc_ids) | arrays.flatten_lists(
            packed["recurs"]
        )
        return _pack_entries(
            _get_source_shards(packed, "starts")[is_candidate],
            packed["bucket"][0].as_py(),
            starts=arrays.flatten_lists(packed["starts"])[is_candidate],
            doc_ids=min_doc_ids[group_ids[is_candidate]],
        )

    def cut_repeats(self, rows: pa.Table, sources: pa.Table) -> pa.Table:
        """Return a shard's documents with repeated spans removed."""
        shard = _Shard(rows, self.block_words)
        starts, lengths, source_ids = self._maximal_repeats(shard, sources)
        offsets = np.searchsorted(starts, shard.words.offsets)
        starts = starts - shard.words.offsets[shard.owners[starts]]

        texts = shard.rows["text"].cast(pa.binary()).to_pylist()
        for row in np.flatnonzero(np.diff(offsets)):
            row_spans = slice(offsets[row], offsets[row + 1])
            texts[row] = _remove_spans(
                texts[row], starts[row_spans], lengths[row_spans]
            )
        repeats = pa.StructArray.from_arrays(
            [starts, lengths, source_ids], ["start", "length", "source_doc_id"]
        )
        return pa.table(
            {
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": shard.words.counts(),
                "n_removed": arrays.segment_sums(lengths, offsets),
                "repeats": arrays.to_list_array(offsets, repeats),
                "others": shard.rows["others"],
            }
        )

    def _maximal_repeats(
        self, shard: _Shard, sources: pa.Table
    ) -> tuple[np.ndarray, ...]:
        """Merge extensions found in earlier documents; return span starts, lengths and source ids."""
        source_hashes = arrays.combine_hashes(
            *self._halves(shard, arrays.flatten_lists(sources["starts"]))
        )
        starts = np.flatnonzero(shard.room >= self.min_words)
        matches = arrays.index_in(
            arrays.combine_hashes(*self._halves(shard, starts)), source_hashes
        )
        starts = starts[matches >= 0]
        source_ids = arrays.flatten_lists(sources["doc_ids"])[matches[matches >= 0]]
        has_earlier_source = source_ids < shard.doc_ids[shard.owners[starts]]
        starts = starts[has_earlier_source]
        source_ids = source_ids[has_earlier_source]

        is_start = np.diff(shard.owners[starts], prepend=-1) != 0
        is_start |= np.diff(starts, prepend=0) > self.min_words
        is_end = np.roll(is_start, -1)
        return (
            starts[is_start],
            starts[is_end] + self.min_words - starts[is_start],
            source_ids[is_start],
        )

    def _anchors(self, shard: _Shard) -> np.ndarray:
        """Return the packed bucket and key of the block-sized window at each position."""
        keys = shard.block_hashes.view(np.int64) & ((1 << _KEY_BITS) - 1)
        return self._bucket_of(shard.block_hashes) << _KEY_BITS | keys

    def _halves(
        self, shard: _Shard, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return hashes of the two block-sized windows that cover the extension at each start."""
        tail_starts = starts + self.min_words - self.block_words
        return shard.block_hashes[starts], shard.block_hashes[tail_starts]

    def _bucket_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> _KEY_BITS).view(np.int64) % self.buckets


def _pack_entries(
    shards: int | np.ndarray, buckets: int | np.ndarray, **values: np.ndarray
) -> pa.Table:
    """Pack consecutive entries with the same shard and bucket into one row of list columns."""
    run_offsets = arrays.run_offsets(shards if np.ndim(shards) else buckets)
    shards, buckets = (
        np.int32(ids[run_offsets[:-1]]) for ids in np.broadcast_arrays(shards, buckets)
    )
    packed = {
        name: arrays.to_list_array(run_offsets, entries)
        for name, entries in values.items()
    }
    return pa.table({"shard": shards, "bucket": buckets, **packed})


def _get_source_shards(packed: pa.Table, column: str) -> np.ndarray:
    """Return the shard id of each entry in a packed list column."""
    return np.repeat(
        packed["shard"].to_numpy(), pc.list_value_length(packed[column]).to_numpy()
    )


def _remove_spans(text: bytes, starts: np.ndarray, lengths: np.ndarray) -> bytes:
    words = _WORD_AND_SPACE.findall(text)
    for start, length in zip(starts[::-1], lengths[::-1]):
        del words[start : start + length]
    return b"".join(words).rstrip()
