"""Vectorised Smith-Waterman local alignment for batches of word sequence pairs."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from doctriage.llm.arrays import lengths_to_offsets, concat_ranges

MATCH, MISMATCH, GAP = 2, -1, -1


class Sequences(NamedTuple):
    """Sequences stored as slices of a shared array of word IDs."""

    values: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray


def align(patterns: Sequences, passages: Sequences) -> tuple[np.ndarray, np.ndarray]:
    """Return each pair's best local alignment score and its end position in the passage.

    Sequences must be non-empty. The scoring matrices of all pairs are concatenated and filled row
    by row, so memory scales with total passage length. Ties resolve to the earliest end position.
    """
    order = np.argsort(-patterns.lengths, kind="stable")
    pattern_lengths = patterns.lengths[order]
    pattern_starts = patterns.starts[order]
    passage_lengths = passages.lengths[order]
    offsets = lengths_to_offsets(passage_lengths)
    pair_ids = np.repeat(np.arange(len(order)), passage_lengths)
    passage_words = passages.values[
        concat_ranges(passages.starts[order], passage_lengths)
    ]

    # A cumulative maximum with this bias applies gap penalties along a row. The jump between pairs
    # stops scores from leaking into the next matrix.
    gap_bias = (
        -GAP * np.arange(len(passage_words)) + pair_ids * MATCH * pattern_lengths[0]
    )
    row = np.zeros(len(passage_words), np.int64)
    column_max = np.zeros(len(passage_words), np.int64)
    for row_index in range(pattern_lengths[0]):
        num_active = np.searchsorted(-pattern_lengths, -row_index)
        cells = slice(offsets[num_active])
        pattern_words = np.repeat(
            patterns.values[pattern_starts[:num_active] + row_index],
            passage_lengths[:num_active],
        )
        diagonal = np.roll(row[cells], 1)
        diagonal[offsets[:num_active]] = 0
        diagonal += np.where(passage_words[cells] == pattern_words, MATCH, MISMATCH)
        row = np.maximum(np.maximum(diagonal, row[cells] + GAP), 0)
        row = np.maximum.accumulate(row + gap_bias[cells]) - gap_bias[cells]
        np.maximum(column_max[cells], row, out=column_max[cells])

    scores = np.maximum.reduceat(column_max, offsets[:-1])
    max_positions = np.flatnonzero(column_max == scores[pair_ids])
    ends = (
        max_positions[np.searchsorted(max_positions, offsets[:-1])] - offsets[:-1] + 1
    )
    inverse_order = np.argsort(order)
    return scores[inverse_order], ends[inverse_order]


def compute_aligned_lengths(
    patterns: Sequences, passages: Sequences, ends: np.ndarray
) -> np.ndarray:
    """Count the passage words spanned by each ``align`` result by aligning in reverse."""
    return align(
        _reverse_sequences(patterns),
        _reverse_sequences(passages._replace(lengths=ends)),
    )[1]


def _reverse_sequences(sequences: Sequences) -> Sequences:
    values, starts, lengths = sequences
    return Sequences(values[::-1], len(values) - starts - lengths, lengths)
