"""HyperLogLog sketches and Bloom filters for sets of URLs."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.sources.scratch import checkpoint

# 2 ** 15 HyperLogLog registers give a standard error of 0.6%. Small sets take far less space.
_HLL_PRECISION = 15

# Six bits per key and an average of three keys per 64-bit word give a 0.2% false positive rate.
_BITS_PER_KEY = 6
_KEYS_PER_WORD = 3


def estimate_distinct_urls(link_log: DataFrame) -> DataFrame:
    """Count rows and estimate distinct URLs and linking pages, per run and overall (null run)."""

    def build_sketch(column: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        hashed = F.when(F.col(column).isNotNull(), F.xxhash64(column))
        return F.hll_sketch_agg(hashed, _HLL_PRECISION).alias(column)

    per_run = checkpoint(
        link_log.groupBy("run_id").agg(
            F.count("*").alias("n_rows"), build_sketch("url"), build_sketch("from_page")
        )
    )
    overall = per_run.agg(
        F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        *(F.hll_union_agg(column).alias(column) for column in ("url", "from_page")),
    )
    return per_run.unionByName(overall, allowMissingColumns=True).select(
        "run_id",
        "n_rows",
        F.hll_sketch_estimate("url").alias("approx_urls"),
        F.hll_sketch_estimate("from_page").alias("approx_pages"),
    )


def _with_word_and_mask(df: DataFrame, keys: Sequence[str], n_words: int) -> DataFrame:
    """Add each key's Bloom filter ``word`` index and its bit ``mask`` within that word."""
    bit_hash = F.xxhash64(F.lit("bits"), *keys)
    one = F.lit(1).cast("long")
    bits = (
        F.call_function(
            "shiftleft", one, F.shiftright(bit_hash, 6 * i).bitwiseAND(63).cast("int")
        )
        for i in range(_BITS_PER_KEY)
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bits)
    return df.withColumns(
        {"word": F.pmod(F.xxhash64(*keys), F.lit(n_words)), "mask": mask}
    )


def build_bloom_filter(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build a blocked Bloom filter of the members' keys, as a table of 64-bit words.

    All bits of a key are in one word, so building is an aggregation and probing is a join. The
    filter grows by less than three bytes per key and never has to fit on a single machine.
    """
    n_words = max(1024, math.ceil(members.count() / _KEYS_PER_WORD))
    return (
        _with_word_and_mask(members, keys, n_words)
        .groupBy("word")
        .agg(
            F.bit_or("mask").alias("bits"), F.lit(n_words).cast("long").alias("n_words")
        )
    )


def probe_bloom_filter(
    bloom: DataFrame, candidates: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``: whether the Bloom filter might contain each candidate.

    ``candidates`` must be distinct and contain only the key columns.
    """
    first_row = bloom.select("n_words").first()
    if first_row is None:
        return candidates.withColumn(output_col, F.lit(False))
    hashed = _with_word_and_mask(candidates, candidates.columns, first_row.n_words)
    all_bits_set = F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    # Distinct keys hash evenly over the words, so this join has no hot key.
    probed = hashed.join(bloom.select("word", "bits"), "word", "left")
    return probed.select(*candidates.columns, all_bits_set.alias(output_col))
