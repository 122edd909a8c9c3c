"""Interpolated Kneser-Ney character models (Chen and Goodman, 1998), stored in sorted hash arrays.

Each n-gram is a row of code points: a context followed by the character to predict.
"""

from __future__ import annotations

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from doctriage.llm import arrays
from doctriage.llm.words import to_code_points, map_characters

_SPACE_CODE = ord(" ")

# The lowest order backs off to a uniform distribution over roughly this many letters.
_ALPHABET_SIZE = 1 << 16

# The 64-bit prime of the FNV hash family.
_HASH_PRIME = np.uint64(0x100000001B3)


class NGrams(NamedTuple):
    """Dictionary-encoded n-grams; text ``i`` has ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


class SortedTable(NamedTuple):
    """A lookup table keyed by sorted 64-bit hashes and queried by binary search."""

    keys: np.ndarray
    values: np.ndarray

    def get(self, keys: np.ndarray, default: float) -> np.ndarray:
        """Return the value for each key, or ``default`` if the key is missing."""
        if len(self.keys) == 0:
            return np.full(len(keys), default)
        indices = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.values[indices], default)


class Level(NamedTuple):
    """Discounted probabilities and per-context backoff weights for one n-gram order."""

    probabilities: SortedTable
    leftovers: SortedTable


def extract_char_ngrams(texts: pa.Array, order: int) -> NGrams:
    """Extract lowercase character n-grams, collapsing each run of non-letters to one space.

    Texts are left-padded with spaces. Null texts and texts without letters produce no n-grams.
    """
    padding = " " * (order - 1)
    strings = texts.fill_null("").to_numpy(zero_copy_only=False)
    padded = [
        f"{padding}{text} " if any(map(str.isalpha, text)) else padding
        for text in strings
    ]
    code_points, offsets = to_code_points(padded)
    symbols = map_characters(code_points, _encode_character)
    is_letter = symbols != _SPACE_CODE
    is_predicted = is_letter | np.roll(is_letter, 1)
    counts = arrays.segment_sums(is_predicted, offsets)

    keep_mask = is_predicted.copy()
    keep_mask[(offsets[:-1, None] + np.arange(order - 1)).ravel()] = True
    symbols, ngram_ends = symbols[keep_mask], np.flatnonzero(is_predicted[keep_mask])
    keys = _hash_columns([np.roll(symbols, lag) for lag in range(order)], len(symbols))
    encoded = pa.array(keys[ngram_ends]).dictionary_encode()
    codes = encoded.indices.to_numpy()
    distinct_ends = np.zeros(len(encoded.dictionary), np.int64)
    distinct_ends[codes] = ngram_ends
    distinct = symbols[distinct_ends[:, None] + np.arange(1 - order, 1)]
    return NGrams(distinct, codes, arrays.lengths_to_offsets(counts))


def estimate_discount(n1: int, n2: int) -> float:
    """Estimate an order's discount from the number of n-grams seen exactly once and twice."""
    return (n1 + 1) / (n1 + 1 + 2 * (n2 + 1))


def fit_level(
    ngrams: np.ndarray, counts: np.ndarray, discount: float | None = None
) -> Level:
    """Fit one order of the model from its distinct n-grams.

    ``counts`` are raw counts at the highest order. At lower orders they are continuation counts:
    the number of distinct characters that precede the n-gram. Given the ``discount`` for the whole
    order, it can be fitted in shards, provided that n-grams with the same context share a shard.
    """
    keys = _hash_columns(ngrams.T, len(ngrams))
    observed = np.flatnonzero(counts > 0)
    observed = observed[np.argsort(keys[observed])]
    keys = keys[observed]
    ngrams = ngrams[observed]
    counts = counts[observed]
    if discount is None:
        discount = estimate_discount(np.sum(counts == 1), np.sum(counts == 2))
    contexts, context_ids = np.unique(
        _hash_columns(ngrams.T[:-1], len(ngrams)), return_inverse=True
    )
    totals = np.bincount(context_ids, counts)
    return Level(
        SortedTable(keys, (counts - discount) / totals[context_ids]),
        SortedTable(contexts, discount * np.bincount(context_ids) / totals),
    )


def get_lookup_keys(ngrams: np.ndarray) -> list[np.ndarray]:
    """Return the distinct keys ``compute_surprisal`` looks up, per table and in level order."""
    suffixes = (ngrams.T[-length:] for length in range(1, ngrams.shape[1] + 1))
    key_columns = (part for columns in suffixes for part in (columns, columns[:-1]))
    return [
        pa.array(_hash_columns(columns, len(ngrams))).unique().to_numpy()
        for columns in key_columns
    ]


def compute_surprisal(model: list[Level], ngrams: np.ndarray) -> np.ndarray:
    """Return the surprisal, in bits, of the last character of each n-gram.

    ``model`` lists its levels from the lowest order to the highest.
    """
    probabilities = np.full(len(ngrams), 1 / _ALPHABET_SIZE)
    for length, level in enumerate(model, start=1):
        columns = ngrams.T[-length:]
        probabilities *= level.leftovers.get(
            _hash_columns(columns[:-1], len(ngrams)), 1.0
        )
        probabilities += level.probabilities.get(
            _hash_columns(columns, len(ngrams)), 0.0
        )
    return -np.log2(probabilities)


def _hash_columns(columns: np.ndarray | list[np.ndarray], num_rows: int) -> np.ndarray:
    hashes = np.ones(num_rows, np.uint64)
    for column in columns:
        hashes ^= column
        hashes *= _HASH_PRIME
        hashes ^= hashes >> np.uint64(29)
    return hashes


def _encode_character(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE_CODE
    )
