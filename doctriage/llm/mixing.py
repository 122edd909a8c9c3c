"""Mix sources to target weights by allocating fixed-size blocks of words.

Blocks are apportioned with the Sainte-Lague method, first across sources by target and then across
each source's shards by size. Each shard concatenates its documents in a seeded order, treats them
as a circular sequence, and samples its quota of consecutive blocks from a seeded starting block.
Repeat counts within a shard therefore differ by at most one, and only the documents at the two
ends of the sampled range are truncated.

Each shard holds about the square root of the total document count, regardless of source skew, so a
hot source is sorted across many tasks. Results do not depend on the cluster or input partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from doctriage.functions.binding import let
from doctriage.llm.apportionment import allocate_capped_shares, allocate_sainte_lague
from doctriage.llm.columns import named
from doctriage.llm.words import WHITESPACE_PATTERN, WORD, word_count
from doctriage.operators.joins import lookup_join
from doctriage.operators.partitions import repartition_small_input
from doctriage.sources.scratch import stage_to_parquet


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    ``weights`` maps sources to weights; unlisted sources get 0. A plain sequence is assigned
    round-robin to the sources in code point order, nulls last. The mix has ``scale`` times the
    corpus word count, unless that would repeat every weighted source more than ``max_epochs`` times.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (5, 2, 1)
    scale: float = 1.5
    max_epochs: int = 2
    block_words: int = 16
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(self.scale, *weights) < 0:
            raise ValueError(
                "there must be weights, and neither they nor the scale below 0"
            )
        if min(self.max_epochs, self.block_words) < 1:
            raise ValueError("max_epochs and block_words must be at least 1")


def plan_mix(documents: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Compute how many words to sample from each row, ignoring extra input columns.

    Returns ``doc_id``, ``size`` (in words), ``source_size``, the source's ``target``, ``taken``
    (including repeats) and ``source``. Null is treated as a regular source. Null and empty texts
    have size 0. Duplicate rows and rows with a null id count as separate documents.
    """
    allocations = _allocate_documents(
        documents, recipe, F.col("doc_id")
    ).withColumnRenamed("carried", "doc_id")
    source = F.col("source.name").alias("source")
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", source
    )


def mix_documents(documents: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Build the mix described by ``plan_mix``, with one row per sampled document and epoch.

    Input columns are preserved, and ``epoch`` (zero-based) and ``n_words`` are added or replaced.
    If the sampled word count is not a multiple of a document's size, the ``text`` of its last row
    contains only the words that the sampled blocks cover one extra time, in their original order.
    If the sampled range both starts and ends in the document, these may be its prefix and suffix.
    Texts without words are excluded.
    """
    allocations = _allocate_documents(
        documents, recipe, F.struct(*map(named, documents.columns))
    )
    size = F.col("size")
    n_sampled = F.col("taken")
    text = F.col("carried.text")
    epochs = F.when(
        n_sampled > 0, F.sequence(F.lit(0), ((n_sampled - 1) / size).cast("int"))
    )
    n_words = F.least(size, n_sampled - F.col("epoch") * size)
    n_skipped = F.col("skipped")
    n_wrapped = F.greatest(n_skipped + n_words - size, F.lit(0))

    def slice_words(words: Column) -> Column:
        remaining = F.slice(
            words, (n_skipped + 1).cast("int"), (n_words - n_wrapped).cast("int")
        )
        return F.concat(F.slice(words, 1, n_wrapped.cast("int")), remaining)

    sampled_words = let(
        F.regexp_extract_all(text, F.lit(f"{WORD}{WHITESPACE_PATTERN}*"), 0),
        slice_words,
    )
    columns = {name: F.col("carried")[name] for name in documents.columns} | {
        "text": F.when(n_words == size, text).otherwise(
            F.array_join(sampled_words, "")
        ),
        "epoch": F.col("epoch"),
        "n_words": n_words,
    }
    exploded = allocations.withColumn("epoch", F.explode(epochs))
    return exploded.select(*(column.alias(name) for name, column in columns.items()))


def _allocate_documents(
    documents: DataFrame, recipe: MixConfig, payload: Column
) -> DataFrame:
    """Return each document with its source's statistics and its sampled word count, ``taken``.

    If the shard's sampled range starts in a document, ``skipped`` counts its words before the start.
    """
    # Wrap the source in a struct so that joins are null-safe and nulls sort last.
    source = F.struct(
        F.isnull("source").alias("missing"), F.col("source").alias("name")
    )
    df = repartition_small_input(documents).select(
        payload.alias("carried"),
        source.alias("source"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(recipe.seed), "doc_id", "text").alias("draw"),
    )
    sources = documents.select(source.alias("source"))
    n_shards = F.ceil(
        F.col("count") / F.sqrt(F.sum("count").over(Window.partitionBy()))
    )
    shard_counts = stage_to_parquet(
        sources.groupBy("source").count().select("source", n_shards.alias("shards"))
    )
    df = lookup_join(df, shard_counts, ["source"], keys_like=sources)
    df = df.withColumn("shard", F.pmod("draw", "shards"))
    shard_sizes = stage_to_parquet(
        df.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"))
    )
    df = lookup_join(
        df,
        stage_to_parquet(_compute_shard_quotas(shard_sizes, recipe)),
        ["source", "shard"],
    )

    size = F.col("size")
    shard_window = Window.partitionBy("source", "shard").orderBy("draw", "size")
    cumulative_size = F.sum("size").over(
        shard_window.rowsBetween(Window.unboundedPreceding, 0)
    )

    def count_words_before(position: Column) -> Column:
        """Count a document's words before ``position``, across all passes over the shard."""
        remainder = position % F.col("shard_size")
        full_passes = ((position - remainder) / F.col("shard_size")).cast("long")
        return full_passes * size + F.least(
            F.greatest(remainder - F.col("offset"), F.lit(0)), size
        )

    n_sampled = F.when(
        size > 0, count_words_before(F.col("stop")) - count_words_before(F.col("start"))
    )
    relative_start = F.col("start") - F.col("offset")
    n_skipped = F.when(relative_start.between(0, size - 1), relative_start).otherwise(0)
    df = df.withColumn("offset", cumulative_size - size)
    return df.withColumns({"taken": n_sampled.otherwise(0), "skipped": n_skipped})


def _compute_shard_quotas(shards: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each shard's sampled range as ``start`` and ``stop`` word offsets that wrap around."""
    global_window = Window.partitionBy()
    sources = shards.groupBy("source").agg(F.sum("shard_size").alias("source_size"))
    sources = sources.withColumns(
        {
            "weight": _source_weight(recipe.weights),
            "cap": F.col("source_size") * float(recipe.max_epochs),
            "budget": F.sum("source_size").over(global_window) * float(recipe.scale),
        }
    )
    sources = allocate_capped_shares(sources, F.col("budget"), "target")
    total_blocks = F.ceil(F.sum("target").over(global_window) / recipe.block_words)
    sources = allocate_sainte_lague(
        sources.withColumn("blocks", total_blocks), "target", "blocks", "source"
    )
    sources = sources.select(
        "source", "source_size", "target", F.col("seats").alias("blocks")
    )
    shards = shards.join(sources, "source")
    quotas = allocate_sainte_lague(shards, "shard_size", "blocks", "shard", ["source"])

    shard_blocks = F.greatest(
        F.ceil(F.col("shard_size") / recipe.block_words), F.lit(1)
    )
    first_block = F.pmod(
        F.xxhash64(F.lit(recipe.seed), "source", "shard"), shard_blocks
    )
    start = first_block * recipe.block_words
    length = F.least(
        F.col("seats") * recipe.block_words, F.col("shard_size") * recipe.max_epochs
    )
    quotas = quotas.withColumns({"start": start, "stop": start + length})
    return quotas.drop("blocks", "seats")


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        name = F.col("source.name")
        cases = (
            F.when(name.eqNullSafe(source), float(weight))
            for source, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    weight_index = (F.row_number().over(Window.orderBy("source")) - 1) % len(weights)
    return F.lit([float(weight) for weight in weights])[weight_index]
