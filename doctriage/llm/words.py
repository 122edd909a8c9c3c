"""Word and character utilities, as Spark expressions and vectorized batch operations.

A word is a sequence of characters other than the six ASCII whitespace characters. Null text has
no words.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from doctriage.llm.arrays import combine_hashes, lengths_to_offsets, slice_by_size

WORD = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# Process text in chunks of this size, since the derived arrays use many times as much memory.
_CHUNK_BYTES = 2 * 1024 * 1024

_ASCII_SEPARATORS = string.punctuation.encode() + bytes([*range(32), 127])
_SEPARATORS_TO_SPACES = bytes.maketrans(
    _ASCII_SEPARATORS, b" " * len(_ASCII_SEPARATORS)
)
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pN\pM]+"
_UNSEGMENTED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*"
)


def word_count(text: Column) -> Column:
    """Count the words in a text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


class TokenBatch(NamedTuple):
    """Flat, dictionary-encoded tokens: text ``i`` has ``codes[offsets[i]:offsets[i + 1]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of tokens in each text."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def remaining(self) -> np.ndarray:
        """Return the token count from each position (inclusive) to the end of its text."""
        return np.repeat(self.offsets[1:], self.counts()) - np.arange(len(self.codes))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across batches."""
        return hash_strings(self.vocabulary)[self.codes]


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that chunk a text column by byte size without splitting any text."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), _CHUNK_BYTES)


def split_words(texts: pa.Array) -> TokenBatch:
    """Split each text on ASCII whitespace, without normalizing the words."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    encoded = parts.values.filter(is_word).dictionary_encode()
    offsets = lengths_to_offsets(is_word)[parts.offsets.to_numpy()]
    return TokenBatch(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def split_terms(texts: pa.Array) -> TokenBatch:
    """Tokenize each text into lowercase alphanumeric terms.

    In scripts written without spaces, each character and its combining marks form one term.
    """
    lowercased = pc.replace_substring_regex(
        pc.utf8_lower(texts.fill_null("")), _NON_ASCII_SEPARATOR_PATTERN, " "
    )
    segmented = pc.replace_substring_regex(
        lowercased, _UNSEGMENTED_SCRIPT_PATTERN, r" \0 "
    )
    normalized = [raw.translate(_SEPARATORS_TO_SPACES) for raw in _as_bytes(segmented)]
    return split_words(pa.array(normalized, pa.binary()).view(pa.string()))


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return the unsigned XXH64 hash of each string's UTF-8 bytes."""
    digests = map(xxhash.xxh64_intdigest, _as_bytes(strings), [seed] * len(strings))
    return np.fromiter(digests, np.uint64, len(strings))


def rolling_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash the ``window_size`` values starting at each position; invalid where fewer remain."""
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        hashes = combine_hashes(hashes, np.roll(hashes, -step))
        span += step
    return hashes


def to_code_points(strings: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all strings, and the string offsets."""
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32)
    return code_points, lengths_to_offsets(
        np.fromiter(map(len, strings), np.int64, len(strings))
    )


def map_characters(
    code_points: np.ndarray, convert: Callable[[str], int]
) -> np.ndarray:
    """Map each character through ``convert``, calling it once per distinct character."""
    lookup_table = np.zeros(int(code_points.max(initial=0)) + 1, np.uint32)
    lookup_table[code_points] = 1
    distinct_points = np.flatnonzero(lookup_table)
    lookup_table[distinct_points] = [
        convert(chr(code_point)) for code_point in distinct_points
    ]
    return lookup_table[code_points]


def _as_bytes(strings: pa.Array) -> np.ndarray:
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
