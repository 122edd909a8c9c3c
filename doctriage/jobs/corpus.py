"""Jobs that validate, update and split the stored corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctriage.functions.sampling import TEST, TRAIN
from doctriage.operators import cleaning, validation
from doctriage.operators.extracts import merge_into_corpus
from doctriage.sources.schemas import CORPUS
from doctriage.sources.tables import Table, publish, publish_tables

TRAINING_VIEW = "labelled_documents"


def reindex_corpus(corpus: DataFrame, output: str) -> DataFrame:
    """Write the corpus as ``reindexed``, flagging rows whose ``pdf_id`` is unique."""
    return publish(validation.with_id_is_unique(corpus), f"{output}/reindexed")


def validate_corpus(corpus: DataFrame, output: str) -> DataFrame:
    """Write rows that fail validation to ``offenders`` and return the violation count per rule."""
    invalid_rows = publish(validation.find_invalid_rows(corpus), f"{output}/offenders")
    total_rows = corpus.agg(F.count("*")).scalar()
    return validation.count_rule_violations(invalid_rows).withColumn(
        "total_rows", total_rows
    )


def upsert_corpus(
    initial_corpus: DataFrame, extracts: DataFrame, output: str
) -> DataFrame:
    """Upsert the latest texts into the ``corpus`` table, seeded from ``initial_corpus`` if absent.

    Returns the merged rows with the ``action`` this merge applied to each. Every stored row records
    its ``last_action`` and the table version in which it happened (``changed_in``), so merging the
    same extracts again is idempotent.
    """
    table = Table(initial_corpus.sparkSession, f"{output}/corpus")
    current_version = table.current()
    corpus, next_version = (
        (table.read(), current_version.number + 1)
        if current_version
        else (initial_corpus, 1)
    )
    if "changed_in" not in corpus.columns:
        corpus = corpus.withColumns(
            {"last_action": F.lit("loaded"), "changed_in": F.lit(0)}
        )

    action = F.col("action")
    audit_columns = {
        name: F.when(action == "unchanged", F.col(name)).otherwise(value)
        for name, value in {"last_action": action, "changed_in": next_version}.items()
    }
    merged = (
        merge_into_corpus(corpus, extracts).withColumns(audit_columns).drop("action")
    )
    merge_action = F.when(
        F.col("changed_in") == next_version, F.col("last_action")
    ).otherwise("unchanged")
    return table.publish(merged, version=next_version).select(
        *CORPUS.names, merge_action.alias("action")
    )


def publish_training_set(
    corpus: DataFrame, output: str, view_name: str = TRAINING_VIEW
) -> DataFrame:
    """Write the cleaned documents to ``labelled`` and register the temp view ``view_name``."""
    labelled = publish(
        cleaning.prepare_training_documents(corpus), f"{output}/labelled"
    )
    labelled.createOrReplaceTempView(view_name)
    return labelled


def split_corpus(corpus: DataFrame, output: str) -> DataFrame:
    """Write the ``train`` and ``test`` tables and return each ``pdf_id``'s split assignment."""
    documents = cleaning.with_split(cleaning.prepare_training_documents(corpus))
    columns_by_split = {TRAIN: documents.columns, TEST: documents.columns}
    train, test = publish_tables(documents, F.col("split"), output, columns_by_split)
    return (
        train.union(test)
        .groupBy("pdf_id", "split")
        .agg(F.count("*").alias("n_rows"), (F.max("label") == 1).alias("has_form"))
        .select("pdf_id", "n_rows", "has_form", "split")
    )
