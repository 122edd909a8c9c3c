"""Heuristic labelling functions for toxicity, and hashed features for abusive words.

A word is considered abusive if it is a known English insult, or if it starts with a stem that is
far more frequent in documents that moderators reported as toxic than in those they cleared. Stems
match inflected forms and extend the heuristics to any language with moderation reports.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctriage.llm import arrays
from doctriage.llm.columns import sanitize_text
from doctriage.llm.labellers import HashedFeatures, Labeller, WordProfile
from doctriage.llm.words import WHITESPACE_PATTERN, hash_strings
from doctriage.operators.partitions import repartition_small_input
from doctriage.sources.scratch import stage_to_parquet

MAX_STEMS = 10_000

# English nouns used almost exclusively as personal insults, and their plurals.
INSULTS = tuple(
    noun + suffix
    for noun in (
        "asshole",
        "bastard",
        "cretin",
        "dimwit",
        "dumbass",
        "halfwit",
        "idiot",
        "imbecile",
        "jackass",
        "loser",
        "lowlife",
        "moron",
        "nitwit",
        "scum",
        "scumbag",
    )
    for suffix in ("", "s")
)

_STEM_LENGTHS = range(3, 9)
_MIN_USES, _MIN_LIFT = 5, 30
_PUNCTUATION = r"[^\pL\pN\pM\x20\x09-\x0D]+"

# Length normalization: this many words weigh as much as one abusive word in the score's denominator.
_SMOOTHING_WORDS = 100

# Each sliding window of this many words is also scored, so long texts cannot dilute local abuse.
_WINDOW_WORDS = 300


def learn_toxic_stems(
    documents: DataFrame, reports: DataFrame, max_documents: int
) -> tuple[str, ...]:
    """Return the most frequent word prefixes that indicate toxic documents, up to ``MAX_STEMS``.

    ``reports`` has ``doc_id`` and ``toxic`` (0 or 1) for a subset of the documents. Up to
    ``max_documents`` reports are sampled by hash, with each class capped at half that limit.
    Reports with nulls or no matching document are ignored, and conflicting labels resolve to toxic.
    """
    is_toxic = F.max(F.col("toxic").cast("boolean")).alias("toxic")
    labels = reports.groupBy("doc_id").agg(is_toxic).dropna()
    hash_ordered = labels.orderBy(F.xxhash64("doc_id"), "doc_id")
    toxic, cleared = (
        hash_ordered.filter(predicate).limit(max_documents // 2)
        for predicate in ("toxic", "NOT toxic")
    )
    labelled = documents.select("doc_id", "text").join(
        F.broadcast(toxic.union(cleared)), "doc_id"
    )

    words = F.split(
        F.regexp_replace(F.lower(sanitize_text()), _PUNCTUATION, ""),
        f"{WHITESPACE_PATTERN}+",
    )
    doc_words = repartition_small_input(labelled).select(
        "toxic", F.explode(F.array_distinct(words)).alias("word")
    )
    class_counts = F.count_if("toxic").alias("toxic"), F.count_if(
        ~F.col("toxic")
    ).alias("cleared")
    word_counts = stage_to_parquet(doc_words.groupBy("word").agg(*class_counts))
    class_sums = F.sum("toxic").alias("toxic"), F.sum("cleared").alias("cleared")
    total_toxic, total_cleared = word_counts.agg(*class_sums).first()
    if not total_toxic or not total_cleared:
        return ()

    prefixes = word_counts.withColumn("length", F.explode(F.lit(list(_STEM_LENGTHS))))
    prefixes = prefixes.filter(F.col("length") <= F.length("word"))
    stems = prefixes.groupBy(F.left("word", "length").alias("stem")).agg(*class_sums)
    lift = (F.col("toxic") / total_toxic) / ((F.col("cleared") + 1) / total_cleared)
    toxic_stems = stems.filter((F.col("toxic") >= _MIN_USES) & (lift >= _MIN_LIFT))
    return tuple(
        row.stem for row in toxic_stems.orderBy(F.desc("toxic"), "stem").take(MAX_STEMS)
    )


class ToneProfile:
    """Per-word abuse flags for a batch of texts."""

    def __init__(self, profile: WordProfile, stems: tuple[str, ...]) -> None:
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(profile.words.vocabulary), _PUNCTUATION, ""
        )
        self.words = profile.words
        self.owners = profile.owners
        self.bare = normalized
        stem_matches = [
            _is_in(pc.utf8_slice_codeunits(normalized, 0, n), stems)
            for n in _STEM_LENGTHS
        ]
        self.is_insult = _is_in(normalized, INSULTS)[self.words.codes]
        self.is_reported = np.any(stem_matches, axis=0)[self.words.codes]
        self.is_abusive = self.is_insult | self.is_reported

    def intensity(self, is_flagged: np.ndarray, distinct: bool = False) -> np.ndarray:
        """Score each text from 0 to 1 by its density of flagged words. A single one scores 0.

        The score is the maximum over the full text and all its sliding windows. With ``distinct``,
        a repeated word counts only once per text or window.
        """
        positions = np.flatnonzero(is_flagged)
        word_counts = self.words.counts()
        doc_indices = self.owners[positions]
        prev_indices = np.full(len(positions), -1)
        if distinct:
            keys = doc_indices * len(self.bare) + self.words.codes[positions]
            order = np.argsort(keys, kind="stable")
            is_repeat = np.diff(keys[order]) == 0
            prev_indices[order[1:][is_repeat]] = order[:-1][is_repeat]

        # Each flagged word starts a window and counts in windows ``first_window`` through its own.
        min_starts = np.maximum(
            positions - _WINDOW_WORDS + 1, self.words.offsets[doc_indices]
        )
        first_window = np.maximum(
            np.searchsorted(positions, min_starts), prev_indices + 1
        )
        window_counts = np.cumsum(
            np.bincount(first_window, minlength=len(positions))
        ) - np.arange(len(positions))
        max_counts = np.zeros(len(word_counts), np.int64)
        np.maximum.at(max_counts, doc_indices, window_counts)
        doc_scores = _compute_intensity(
            np.bincount(doc_indices[prev_indices < 0], minlength=len(word_counts)),
            word_counts,
        )
        return np.maximum(
            doc_scores,
            _compute_intensity(max_counts, np.minimum(word_counts, _WINDOW_WORDS)),
        )

    def features(self) -> HashedFeatures:
        """Return a word-specific hash and a shared hash per abusive word, scaled by intensity."""
        word_hashes = hash_strings(self.bare.take(self.words.codes[self.is_abusive]))
        counts = arrays.segment_sums(self.is_abusive, self.words.offsets)
        scales = self.intensity(self.is_abusive) / np.maximum(counts, 1)
        return HashedFeatures(
            np.stack([word_hashes, np.zeros_like(word_hashes)]),
            arrays.lengths_to_offsets(counts),
            scales,
        )


TONE_LABELLERS = (
    Labeller("insults", lambda profile: profile.intensity(profile.is_insult), 0.25),
    Labeller(
        "reported_stems", lambda profile: profile.intensity(profile.is_reported), 0.25
    ),
    Labeller("abuse", lambda profile: profile.intensity(profile.is_abusive), 0.25, 0.2),
    Labeller(
        "varied_abuse",
        lambda profile: profile.intensity(profile.is_abusive, distinct=True),
        0.25,
        0.02,
    ),
)


def _compute_intensity(
    flagged_counts: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    return np.maximum(flagged_counts - 1, 0) / np.maximum(
        flagged_counts + word_counts / _SMOOTHING_WORDS, 1
    )


def _is_in(strings: pa.Array, value_set: tuple[str, ...]) -> np.ndarray:
    return pc.is_in(strings, pa.array(value_set, strings.type)).to_numpy(
        zero_copy_only=False
    )
