"""Identify languages using one Kneser-Ney character model per language.

Each text is assigned the language whose model gives the lowest cross-entropy. Spark counts the
n-grams of all labelled texts, pre-aggregating within each task. A tenth of the texts is also
counted separately as a validation set. Models fitted without that set are evaluated on it to
calibrate the confidence score and the cross-entropy above which a text is rejected as unknown.

No n-grams are pruned. A small model is broadcast. A large one is stored as a table and joined to
each chunk of texts on the keys that chunk needs. Both strategies give the same results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from doctriage.llm import arrays, kneser_ney
from doctriage.llm.columns import named, sanitize_text
from doctriage.llm.tasks import broadcast
from doctriage.llm.words import to_code_points, iter_chunk_slices
from doctriage.operators.joins import lookup_join
from doctriage.operators.partitions import repartition_small_input
from doctriage.sources.scratch import stage_to_parquet

UNDETERMINED = "und"
ORDER = 4
MAX_NGRAMS = 2_000_000
FALSE_REJECTION_RATE = 0.005

_TRIAL_FOLDS, _MIN_TRIAL_TEXTS = 10, 5

# Penalise each doubling or halving of the sharpness (in squared error), so that a single outlier
# cannot determine the choice.
_SHARPNESS_CHOICES = 2.0 ** np.arange(-6, 2.5, 0.5)
_SHARPNESS_COSTS = 0.25 * np.abs(np.log2(_SHARPNESS_CHOICES))

_BINS_PER_BIT = 100
_COUNTS_IN_MEMORY = 500_000
_PREDICTION = "lang_pred string, score double, cross_entropy double, rejected boolean"
_ENTRIES = "language int, table int, key long, value double"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language character models and rejection thresholds, with a confidence scaling factor."""

    languages: list[str]
    models: list[list[kneser_ney.Level]]
    max_entropies: np.ndarray
    sharpness: float = 1.0

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each text and language, and each text's scored length."""
        ngrams = kneser_ney.extract_char_ngrams(texts, len(self.models[0]))
        total_bits = [
            arrays.segment_sums(
                kneser_ney.compute_surprisal(model, ngrams.distinct)[ngrams.codes],
                ngrams.offsets,
            )
            for model in self.models
        ]
        lengths = np.diff(ngrams.offsets)
        return np.stack(total_bits, axis=1) / np.maximum(lengths, 1)[:, None], lengths


@dataclass(frozen=True)
class StoredLanguageModel:
    """A ``LanguageModel`` whose parameters are the rows of ``entries``, staged in shared storage.

    In each row, ``language`` is an index into ``languages`` and ``table`` is an index into the
    tables of all levels, ordered as in ``kneser_ney.get_lookup_keys``.
    """

    languages: list[str]
    order: int
    entries: DataFrame
    max_entropies: np.ndarray
    sharpness: float = 1.0


def fit_language_model(
    labelled_df: DataFrame,
    order: int = ORDER,
    max_ngrams: int = MAX_NGRAMS,
    false_rejection_rate: float = FALSE_REJECTION_RATE,
) -> LanguageModel | StoredLanguageModel:
    """Fit a model on ``text`` and ``lang``, ignoring rows with a null in either or no letters.

    A model with more than ``max_ngrams`` n-grams is fitted in shards and stored instead of being
    held in memory; its results are the same.
    About ``false_rejection_rate`` of the texts in a known language will be rejected. Rejection is
    disabled for languages with too few validation texts.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    # Split on the text hash so that duplicates cannot leak between training and validation.
    is_validation = F.pmod(F.xxhash64("text"), F.lit(_TRIAL_FOLDS)) == 0
    rows = labelled_df.select(
        F.col("lang").cast("string"), sanitize_text(), is_validation.alias("in_trial")
    )
    rows = repartition_small_input(rows.dropna())
    counts = stage_to_parquet(_compute_kneser_ney_counts(rows, order))
    if (num_ngrams := counts.count()) > max_ngrams:
        fit = partial(
            _build_stored_model, counts, math.ceil(num_ngrams / _COUNTS_IN_MEMORY)
        )
    else:
        fit = partial(_build_in_memory_model, counts.toArrow())
    model = fit("all", order)
    if not model.languages:
        return model
    calibration_model = fit("outside_trial", order)
    thresholds, sharpness = _calibrate(
        rows.filter("in_trial"), calibration_model, false_rejection_rate
    )
    return replace(model, max_entropies=thresholds, sharpness=sharpness)


def identify_language(
    documents: DataFrame, model: LanguageModel | StoredLanguageModel
) -> DataFrame:
    """Add or replace four prediction columns, computed only from each row's full ``text``.

    * ``lang_pred``: the most likely language, with ties broken by code point order.
    * ``score``: the probability that the prediction is correct among the known languages.
    * ``cross_entropy``: the bits per character under the predicted language.
    * ``rejected``: whether the cross-entropy exceeds that language's rejection threshold.

    Null texts, texts without letters, and all texts if the model has no languages, are rejected as
    ``und`` with score 0 and null cross-entropy. With a stored model, a stream must be processed one
    micro-batch at a time.
    """
    if isinstance(model, StoredLanguageModel):
        return _identify_by_join(documents, model)
    broadcast_model = broadcast(documents.sparkSession, model)

    @F.arrow_udf(_PREDICTION)
    def predict_language(texts: pa.Array) -> pa.Array:
        predictions = [
            _predict(broadcast_model.value, texts[chunk])
            for chunk in iter_chunk_slices(texts)
        ]
        return pa.concat_arrays(predictions)

    prediction = predict_language(sanitize_text())
    field_names = predict_language.returnType.names
    return repartition_small_input(documents).withColumns(
        {name: prediction[name] for name in field_names}
    )


def _identify_by_join(documents: DataFrame, model: StoredLanguageModel) -> DataFrame:
    def predict_batch(submodel: LanguageModel, rows: pa.RecordBatch) -> pa.RecordBatch:
        return rows.select(["digest"]).append_column(
            "prediction", _predict(submodel, rows["text"])
        )

    digest = F.unhex(F.sha2(F.coalesce(sanitize_text(), F.lit("")), 256)).alias(
        "digest"
    )
    texts = repartition_small_input(documents.select(digest, sanitize_text()))
    schema = f"digest binary, prediction struct<{_PREDICTION}>"
    predictions = stage_to_parquet(_map_chunks(texts, model, predict_batch, schema))
    rows = documents.select(
        digest, F.struct(*map(named, documents.columns)).alias("row")
    )
    columns = {name: F.col("row")[name] for name in documents.columns}
    field_names = predictions.schema["prediction"].dataType.names
    columns |= {name: F.col("prediction")[name] for name in field_names}
    joined = lookup_join(rows, predictions, ["digest"], "left", has_copies=True)
    return joined.select(*(column.alias(name) for name, column in columns.items()))


def _map_chunks(
    rows: DataFrame,
    model: StoredLanguageModel,
    batch_fn: Callable[[LanguageModel, pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to each chunk of rows, with the subset of the model its texts need."""
    order = model.order
    model_template = LanguageModel(
        model.languages, [], model.max_entropies, model.sharpness
    )

    def process_chunk(chunk: pa.Table, entries: pa.Table) -> pa.Table:
        submodel = replace(
            model_template,
            models=_build_levels(entries, len(model_template.languages), order),
        )
        batches = chunk.combine_chunks().to_batches()
        return pa.Table.from_batches([batch_fn(submodel, batch) for batch in batches])

    chunks = stage_to_parquet(
        rows.mapInArrow(_assign_chunk_ids, f"{rows.schema.toDDL()}, piece long")
    )
    lookup_keys = chunks.select("piece", "text").mapInArrow(
        partial(_emit_lookup_keys, order), "piece long, table int, key long"
    )
    entries = lookup_keys.join(model.entries.hint("merge"), ["table", "key"])
    return (
        chunks.groupBy("piece")
        .cogroup(entries.groupBy("piece"))
        .applyInArrow(process_chunk, schema)
    )


def _assign_chunk_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[chunk] for batch in batches for chunk in iter_chunk_slices(batch["text"])
    )
    for chunk_id, rows in enumerate(
        chunks, start=TaskContext.get().partitionId() << 32
    ):
        yield rows.append_column(
            "piece", pa.array(np.full(len(rows), chunk_id, np.int64))
        )


def _emit_lookup_keys(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunk_offsets = arrays.run_offsets(batch["piece"].to_numpy())
        for start, stop in zip(chunk_offsets, chunk_offsets[1:]):
            ngrams = kneser_ney.extract_char_ngrams(batch["text"][start:stop], order)
            for table_id, keys in enumerate(
                kneser_ney.get_lookup_keys(ngrams.distinct)
            ):
                chunk_ids = pa.repeat(batch["piece"][start], len(keys))
                table_ids = np.full(len(keys), table_id, np.int32)
                yield pa.record_batch(
                    {"piece": chunk_ids, "table": table_ids, "key": keys.view(np.int64)}
                )


def _build_levels(
    entries: pa.Table, num_languages: int, order: int
) -> list[list[kneser_ney.Level]]:
    """Build character models from a subset of stored entries. Duplicate entries are allowed."""
    table_ids = entries["language"].to_numpy() * 2 * order + entries["table"].to_numpy()
    keys = entries["key"].to_numpy().view(np.uint64)
    values = entries["value"].to_numpy()
    sort_order = np.lexsort((keys, table_ids))
    bounds = np.searchsorted(
        table_ids[sort_order], np.arange(1, num_languages * 2 * order)
    )
    tables = [
        kneser_ney.SortedTable(keys[idx], values[idx])
        for idx in np.split(sort_order, bounds)
    ]
    levels = list(map(kneser_ney.Level, tables[::2], tables[1::2]))
    return [levels[start : start + order] for start in range(0, len(levels), order)]


def _compute_kneser_ney_counts(rows: DataFrame, order: int) -> DataFrame:
    """Count n-grams of each order per language, in ``all`` and ``outside_trial`` (training) texts.

    The highest order uses raw counts; lower orders use continuation counts.
    """
    schema = "lang string, in_trial boolean, gram string, uses long"
    partial_counts = rows.mapInArrow(partial(_count_ngrams, order), schema)
    train_count = F.sum(F.when(F.col("in_trial"), 0).otherwise(F.col("uses")))
    raw_counts = partial_counts.groupBy("lang", "gram").agg(
        F.sum("uses").alias("all"), train_count.alias("outside_trial")
    )
    raw_counts = stage_to_parquet(raw_counts)
    suffixes = F.explode(
        F.array(*(F.right("gram", F.lit(length)) for length in range(2, order + 1)))
    )
    distinct_suffixes = raw_counts.withColumn("gram", suffixes).groupBy("lang", "gram")
    distinct_suffixes = distinct_suffixes.agg(
        (F.max("outside_trial") > 0).alias("is_outside")
    )
    continuation_counts = distinct_suffixes.groupBy(
        "lang", F.substr("gram", F.lit(2)).alias("gram")
    ).agg(F.count("*").alias("all"), F.count_if("is_outside").alias("outside_trial"))
    return raw_counts.unionByName(continuation_counts)


def _count_ngrams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(tables: list[pa.Table]) -> list[pa.RecordBatch]:
        groups = pa.concat_tables(tables).group_by(
            ["lang", "in_trial", "gram"], use_threads=False
        )
        return (
            groups.aggregate([("uses", "sum")])
            .rename_columns({"uses_sum": "uses"})
            .to_batches()
        )

    buffer = []
    for lang, is_validation, texts in _chunk_by_label(batches):
        ngrams = kneser_ney.extract_char_ngrams(texts, order)
        num_ngrams = len(ngrams.distinct)
        strings = pa.array(
            ngrams.distinct.view(f"<U{order}").ravel().tolist(), pa.string()
        )
        counts = np.bincount(ngrams.codes)
        columns = [
            pa.repeat(lang, num_ngrams),
            pa.repeat(is_validation, num_ngrams),
            strings,
            counts,
        ]
        buffer.append(pa.table(columns, ["lang", "in_trial", "gram", "uses"]))
        if sum(map(len, buffer)) > _COUNTS_IN_MEMORY:
            yield from aggregate_counts(buffer)
            buffer = []
    if buffer:
        yield from aggregate_counts(buffer)


def _chunk_by_label(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield ``(lang, is_validation, texts)`` chunks, grouping each batch by language and split."""
    for batch in batches:
        rows = pa.table(batch).append_column("row", pa.array(np.arange(len(batch))))
        groups = rows.group_by(["lang", "in_trial"], use_threads=False).aggregate(
            [("row", "list")]
        )
        for lang, is_validation, indices in zip(
            groups["lang"], groups["in_trial"], groups["row_list"]
        ):
            texts = batch["text"].take(indices.values)
            for chunk in iter_chunk_slices(texts):
                yield lang, is_validation, texts[chunk]


def _build_in_memory_model(counts: pa.Table, column: str, order: int) -> LanguageModel:
    def fit_order(rows: pa.Table, length: int) -> kneser_ney.Level:
        rows = rows.filter(pc.equal(pc.utf8_length(rows["gram"]), length))
        return _fit_level(rows, column, length)

    languages = sorted(counts["lang"].unique().to_pylist())
    by_language = (counts.filter(pc.equal(counts["lang"], lang)) for lang in languages)
    models = [
        [fit_order(rows, length) for length in range(1, order + 1)]
        for rows in by_language
    ]
    return LanguageModel(languages, models, np.full(len(languages), np.inf))


def _build_stored_model(
    counts: DataFrame, shards: int, column: str, order: int
) -> StoredLanguageModel:
    """Fit each order of each language in shards, hash-partitioning the n-grams by context."""
    counts = counts.withColumn("length", F.length("gram"))
    count_of_counts = counts.groupBy("lang", "length").agg(
        *(F.count_if(F.col(column) == n) for n in (1, 2))
    )
    discounts = {
        row[:2]: kneser_ney.estimate_discount(*row[2:])
        for row in count_of_counts.collect()
    }
    languages = sorted({lang for lang, _ in discounts})

    def fit_shard(rows: pa.Table) -> pa.Table:
        lang = rows["lang"][0].as_py()
        length = rows["length"][0].as_py()
        level = _fit_level(rows, column, length, discounts[lang, length])
        tables = []
        for table_id, (keys, values) in enumerate(level, start=2 * (length - 1)):
            id_columns = (
                np.full(len(keys), n, np.int32)
                for n in (languages.index(lang), table_id)
            )
            columns = [*id_columns, keys.view(np.int64), values]
            tables.append(pa.table(columns, ["language", "table", "key", "value"]))
        return pa.concat_tables(tables)

    shard = F.pmod(F.xxhash64(F.left("gram", F.col("length") - 1)), F.lit(shards))
    groups = counts.withColumn("shard", shard).groupBy("lang", "length", "shard")
    entries = stage_to_parquet(groups.applyInArrow(fit_shard, _ENTRIES))
    return StoredLanguageModel(
        languages, order, entries, np.full(len(languages), np.inf)
    )


def _fit_level(
    rows: pa.Table, column: str, length: int, discount: float | None = None
) -> kneser_ney.Level:
    ngrams = to_code_points(rows["gram"].to_numpy().tolist())[0].reshape(-1, length)
    return kneser_ney.fit_level(ngrams, rows[column].to_numpy(), discount)


def _compute_validation_histogram(
    rows: DataFrame, model: LanguageModel | StoredLanguageModel
) -> list[Row]:
    """Count texts and sum squared errors at each sharpness, by language and cross-entropy bin."""
    supported_df = rows.filter(F.col("lang").isin(model.languages))
    schema = "language long, bin long, errors array<double>"

    def collect_histogram(results: DataFrame) -> list[Row]:
        error_sums = [F.sum(F.col("errors")[i]) for i in range(len(_SHARPNESS_CHOICES))]
        return (
            results.groupBy("language", "bin").agg(F.count("*"), *error_sums).collect()
        )

    if isinstance(model, StoredLanguageModel):
        return collect_histogram(
            _map_chunks(supported_df, model, _evaluate_validation_batch, schema)
        )
    broadcast_model = broadcast(rows.sparkSession, model)

    def evaluate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                yield _evaluate_validation_batch(broadcast_model.value, batch[chunk])

    histogram = collect_histogram(supported_df.mapInArrow(evaluate_partition, schema))
    broadcast_model.destroy()
    return histogram


def _calibrate(
    rows: DataFrame, model: LanguageModel | StoredLanguageModel, rejection_rate: float
) -> tuple[np.ndarray, float]:
    """Return per-language rejection thresholds and the sharpness with the least penalised error."""
    histogram = _compute_validation_histogram(rows, model)
    thresholds = model.max_entropies.copy()
    if not histogram:
        return thresholds, model.sharpness
    table = np.array(sorted(histogram))
    for language in np.unique(table[table[:, 0] >= 0, 0]):
        bins, counts = table[table[:, 0] == language, 1:3].T
        empirical_quantile = np.quantile(
            bins, 1 - rejection_rate, weights=counts, method="inverted_cdf"
        )
        # Small samples underestimate the tail, so extrapolate it with a normal approximation.
        stddev = np.sqrt(np.cov(bins, fweights=counts.astype(int), ddof=0))
        normal_quantile = (
            np.average(bins, weights=counts)
            + NormalDist().inv_cdf(1 - rejection_rate) * stddev
        )
        if counts.sum() >= _MIN_TRIAL_TEXTS:
            thresholds[int(language)] = (
                max(empirical_quantile, normal_quantile) / _BINS_PER_BIT
            )
    return thresholds, float(
        _SHARPNESS_CHOICES[np.argmin(table[:, 3:].sum(axis=0) + _SHARPNESS_COSTS)]
    )


def _evaluate_validation_batch(
    model: LanguageModel, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Return each text's language index (-1 if misclassified), bin and error at each sharpness."""
    entropies, lengths = model.cross_entropies(rows["text"])
    labels = (
        pc.index_in(rows["lang"], pa.array(model.languages)).to_numpy().astype(np.int64)
    )
    is_correct = entropies.argmin(axis=1) == labels
    errors = [
        (_compute_confidence(entropies, lengths, sharpness) - is_correct) ** 2
        for sharpness in _SHARPNESS_CHOICES
    ]
    results = {
        "language": np.where(is_correct, labels, -1),
        "bin": np.ceil(entropies.min(axis=1) * _BINS_PER_BIT).astype(np.int64),
        "errors": arrays.to_list_array(
            np.arange(len(rows) + 1) * len(errors), np.ravel(errors, "F")
        ),
    }
    return pa.record_batch(results).filter(lengths > 0)


def _compute_confidence(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    """Return the softmax probability of the best language.

    Margins are scaled by ``sqrt(length)``, as the standard error of a mean shrinks at that rate.
    """
    margins = (entropies - entropies.min(axis=1, keepdims=True)) * np.sqrt(lengths)[
        :, None
    ]
    return 1 / np.exp(-sharpness * margins).sum(axis=1)


def _predict(model: LanguageModel, texts: pa.Array) -> pa.Array:
    if model.languages:
        entropies, lengths = model.cross_entropies(texts)
    else:
        entropies = np.zeros((len(texts), 1))
        lengths = np.zeros(len(texts))
    is_blank = lengths == 0
    min_entropies = entropies.min(axis=1)
    predicted_ids = np.where(is_blank, len(model.languages), entropies.argmin(axis=1))
    prediction = {
        "lang_pred": pa.array([*model.languages, UNDETERMINED]).take(predicted_ids),
        "score": _compute_confidence(entropies, lengths, model.sharpness) * ~is_blank,
        "cross_entropy": pa.array(min_entropies, mask=is_blank),
        "rejected": min_entropies
        > np.append(model.max_entropies, -np.inf)[predicted_ids],
    }
    return pa.record_batch(prediction).to_struct_array()
