"""Heuristic labelling functions that vote on whether a text is prose, and hashed word features.

The heuristics use word shape and repetition, so they apply to any space-delimited language. They
overlap intentionally: their agreement is used to estimate the accuracy of each one.
"""

from __future__ import annotations

import math
import unicodedata
from collections.abc import Callable, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa

from doctriage.llm import arrays
from doctriage.llm.label_model import BAD, GOOD
from doctriage.llm.words import TokenBatch, to_code_points, map_characters, split_words

_LOWER, _UPPER, _DIGIT, _STOP, _EXCLAMATION, _PUNCTUATION, _SYMBOL = (
    1 << bit for bit in range(7)
)

# Sentence terminators, and characters that Unicode classes as punctuation but are rare in prose.
_STOPS, _EXCLAMATIONS, _ODD_PUNCTUATION = ".?。？।", "!¡！", "#%&*@\\_•·"

# Smooth ratios with this many ordinary pseudo-words, so that short texts give only weak evidence.
_PRIOR_WORDS = 5

# A bigram repeated within this many words counts as a loop. More distant repeats are normal in
# long texts and are left to deduplication.
_REPETITION_WORDS = 8


class HashedFeatures(NamedTuple):
    """Features of text ``i`` are ``hashes[:, offsets[i]:offsets[i + 1]]``, valued ``scales[i]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    scales: np.ndarray

    def buckets(self, num_buckets: int) -> np.ndarray:
        """Map each hash to a bucket index in ``[0, num_buckets)``."""
        return (self.hashes % np.uint64(num_buckets)).view(np.int64)


class Aspect(Protocol):
    """A representation of a batch of texts, used as input to labellers and a scorer."""

    words: TokenBatch

    def features(self) -> HashedFeatures:
        """Return the scorer's input features for each text."""


class WordProfile:
    """Shape and repetition features for each word in a batch of texts."""

    def __init__(self, texts: pa.Array) -> None:
        self.words = words = split_words(texts)
        self.owners = words.owners()
        code_points, offsets = to_code_points(
            words.vocabulary.to_numpy(zero_copy_only=False).tolist()
        )
        char_classes = map_characters(code_points, _classify_character)
        class_masks = np.bitwise_or.reduceat(char_classes, offsets[:-1])
        self.kinds = class_masks[words.codes]
        first_class = char_classes[offsets[:-1]]
        last_class = char_classes[offsets[1:] - 1]
        self.shapes = (class_masks << 16 | first_class << 8 | last_class)[words.codes]

        self.follows = np.diff(self.owners, prepend=-1) == 0
        doc_term_ids = _dictionary_encode(
            self.owners * len(words.vocabulary) + words.codes
        )
        self.uses = np.bincount(doc_term_ids)[doc_term_ids]
        self.is_echo = self.follows & (doc_term_ids == np.roll(doc_term_ids, 1))
        self.is_fresh = ~self.is_echo
        for lag in range(2, _REPETITION_WORDS + 1):
            is_repeat = doc_term_ids[lag:] == doc_term_ids[:-lag]
            self.is_fresh[lag + 1 :] &= ~(is_repeat[1:] & is_repeat[:-1])
        self.is_plain = self.has(_LOWER) & ~self.has(_DIGIT | _EXCLAMATION | _SYMBOL)

    def has(self, class_mask: int) -> np.ndarray:
        """Return whether each word contains a character from any class in ``class_mask``."""
        return self.kinds & class_mask > 0

    def share(self, mask: np.ndarray, prior: float = 0.0) -> np.ndarray:
        """Return the fraction of each text's words in ``mask``, smoothed towards ``prior``."""
        smoothed_counts = (
            arrays.segment_sums(mask, self.words.offsets) + prior * _PRIOR_WORDS
        )
        return smoothed_counts / (self.words.counts() + _PRIOR_WORDS)

    def is_dominant(self) -> np.ndarray:
        """Return whether each word makes up over a quarter of its text, after smoothing."""
        return 4 * self.uses > self.words.counts()[self.owners] + 4 * _PRIOR_WORDS

    def features(self) -> HashedFeatures:
        """Hash three features per word: the word, its shape bigram, and shape with novelty."""
        shapes = self.shapes.astype(np.uint64)
        novelty = (1 + self.is_fresh + 2 * self.is_echo).astype(np.uint64)
        hashes = [
            self.words.hashes(),
            arrays.combine_hashes(shapes, np.roll(shapes, 1) * self.follows),
            arrays.combine_hashes(shapes, novelty),
        ]
        scales = 1 / np.maximum(self.words.counts(), 1)
        return HashedFeatures(np.stack(hashes), self.words.offsets, scales)


class Labeller(NamedTuple):
    """A labelling function on a metric (higher is worse) that abstains between two thresholds."""

    name: str
    measure: Callable[[Aspect], np.ndarray]
    bad_above: float
    good_below: float = -math.inf


FORM_LABELLERS = (
    Labeller("symbols", lambda profile: profile.share(profile.has(_SYMBOL)), 0.2),
    Labeller(
        "no_letters", lambda profile: profile.share(~profile.has(_LOWER | _UPPER)), 0.3
    ),
    Labeller(
        "capitals",
        lambda profile: profile.share(profile.has(_UPPER) & ~profile.has(_LOWER)),
        0.3,
    ),
    Labeller(
        "exclamations", lambda profile: profile.share(profile.has(_EXCLAMATION)), 0.25
    ),
    Labeller("echoes", lambda profile: profile.share(profile.is_echo), 0.2),
    Labeller(
        "dominant_word", lambda profile: profile.share(profile.is_dominant()), 0.2
    ),
    Labeller("loops", lambda profile: profile.share(~profile.is_fresh), 0.35),
    Labeller(
        "odd_words",
        lambda profile: profile.share(~profile.is_plain | profile.is_echo),
        0.35,
        0.2,
    ),
    Labeller(
        "monotony",
        lambda profile: profile.share(~(profile.is_plain & profile.is_fresh)),
        0.4,
        0.2,
    ),
    Labeller(
        "sentence_length",
        lambda profile: 1
        / profile.share(profile.is_plain & profile.has(_STOP) & ~profile.is_echo, 0.1),
        100,
    ),
)


def votes(labellers: Sequence[Labeller], aspect: Aspect) -> np.ndarray:
    """Return the text-by-labeller vote matrix. All labellers abstain on empty texts."""
    vote_matrix = np.zeros((len(aspect.words.counts()), len(labellers)), np.int8)
    for column, labeller in zip(vote_matrix.T, labellers):
        metric = labeller.measure(aspect)
        column[metric < labeller.good_below] = GOOD
        column[metric > labeller.bad_above] = BAD
    vote_matrix[aspect.words.counts() == 0] = 0
    return vote_matrix


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy()


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return _UPPER if category == "Lu" else _LOWER
    if category[0] == "N":
        return _DIGIT
    if character in _STOPS:
        return _STOP
    if character in _EXCLAMATIONS:
        return _EXCLAMATION
    return (
        _PUNCTUATION
        if category[0] in "PZ" and character not in _ODD_PUNCTUATION
        else _SYMBOL
    )
