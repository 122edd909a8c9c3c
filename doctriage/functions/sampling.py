"""Deterministic hash-based sampling that depends only on a key and a seed.

``randomSplit`` results change with the file layout or the cluster, and duplicates of a document
can land in both splits. Hashing the key avoids both problems and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEED = 100
TRAIN, TEST = "train", "test"


def assign_fold(key: Column, num_folds: int, seed: int = SEED) -> Column:
    """Assign a fold in ``[0, num_folds)`` using the first 32 bits of the MD5 of ``seed:key``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("long") % num_folds).cast(
        "int"
    )


def split(key: Column, train_tenths: int = 7, seed: int = SEED) -> Column:
    """Assign about ``train_tenths`` out of every ten keys to ``train`` and the rest to ``test``."""
    return F.when(assign_fold(key, 10, seed) < train_tenths, TRAIN).otherwise(TEST)


def stable_id(*key_cols: str) -> Column:
    """Hash ``key_cols`` into a non-negative 63-bit id that is stable across runs."""
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 1)
