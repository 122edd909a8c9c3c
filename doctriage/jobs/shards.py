"""Jobs that convert worker records into Parquet shards, a merged corpus and a ranking.

Jobs take ``parsed`` records, including duplicates, from ``operators.shards.parse_records``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doctriage.concurrency import run_concurrently
from doctriage.jobs.steps import JobCheckpoints
from doctriage.model import FormModel
from doctriage.operators import cleaning, links, reports, scoring, shards
from doctriage.operators.extracts import to_corpus_rows
from doctriage.operators.ordering import with_rank
from doctriage.sources.delimited import read_worker_files, write_worker_files
from doctriage.sources.schemas import CORPUS
from doctriage.sources.scratch import checkpoint
from doctriage.sources.shard_files import (
    repartition_by_shard,
    read_parquet_shards,
    write_shards,
)
from doctriage.sources.tables import Table, Versions, publish, publish_tables


def _store_shards(
    valid_records: DataFrame, runs: DataFrame | None, table: Table
) -> None:
    write_shards(
        repartition_by_shard(shards.with_shard_name(valid_records, runs), "record_no"),
        table,
    )


def write_worker_shards(
    extracts: DataFrame, link_log: DataFrame, runs: DataFrame, output: str
) -> DataFrame:
    """Write each worker's attempts, with their referring pages, as delimited ``worker_files``.

    Returns the records read back from those files, with empty fields as null.
    """
    corpus_rows = to_corpus_rows(
        extracts, checkpoint(links.distinct_pdf_links(link_log, runs))
    )
    output_dir = write_worker_files(corpus_rows, f"{output}/worker_files")
    parsed = shards.parse_records(read_worker_files(extracts.sparkSession, output_dir))
    return shards.good_records(parsed).drop("record_no")


def convert_shards(parsed: DataFrame, runs: DataFrame | None, output: str) -> DataFrame:
    """Write valid records as Parquet ``shards`` and malformed records to ``quarantine``.

    Returns the ``manifest`` table. The input is read once into a ``working`` staging table, which
    moves to ``retired`` only after all other outputs are written. An interrupted job resumes from
    the staging table, unless its input has changed.
    """
    spark = parsed.sparkSession
    checkpoints = JobCheckpoints(spark, output, "convert", [parsed, runs])
    staged_records = checkpoints.keep(
        "working", lambda: shards.deduplicate_records(parsed)
    )
    valid_records = shards.good_records(staged_records)
    *_, manifest = run_concurrently(
        spark,
        [
            lambda: checkpoints.run(
                ["shards"],
                lambda: _store_shards(valid_records, runs, checkpoints.table("shards")),
            ),
            lambda: checkpoints.store(
                "quarantine", lambda: shards.bad_records(staged_records)
            ),
            lambda: checkpoints.keep(
                "manifest", lambda: shards.build_manifest(staged_records, runs)
            ),
        ],
    )
    checkpoints.table("working").hand_over(
        Versions(spark, f"{checkpoints.output}/retired")
    )
    checkpoints.finish()
    return manifest


def unify_shards(
    spark: SparkSession,
    locations: Sequence[str],
    output: str,
    *,
    convert_types: bool = False,
) -> DataFrame:
    """Concatenate the Parquet shards under ``locations`` into one ``corpus`` table."""
    shard_rows = read_parquet_shards(spark, locations, convert_types=convert_types)
    return publish(shard_rows.drop("shard_name"), f"{output}/corpus")


def merge_shards(parsed: DataFrame, output: str) -> DataFrame:
    """Write valid records as Parquet ``shards``, merge them into one ``corpus`` and return it."""
    spark = parsed.sparkSession
    location = f"{output}/shards"
    valid_records = shards.deduplicate_records(shards.good_records(parsed))
    _store_shards(valid_records, None, Table(spark, location))
    return unify_shards(spark, [location], output)


def rank_shards(
    parsed: DataFrame, model: FormModel, output: str, *, refit_idf: bool = True
) -> DataFrame:
    """Write ``quarantine``, ``corpus``, ``scores``, ``ranks`` and the CSV ``ranking``.

    Returns the ranks. See ``score.corpus_scores`` for ``refit_idf``. An interrupted job resumes
    from the last completed table, unless its records or model have changed.
    """
    if refit_idf:
        model = model.with_frequencies(None)
    checkpoints = JobCheckpoints(
        parsed.sparkSession, output, "rank", [parsed, model.digest()]
    )
    checkpoints.run(
        ["corpus", "quarantine"],
        lambda: _store_corpus_and_quarantine(parsed, checkpoints.output),
    )
    documents = cleaning.prepare_scoring_documents(
        checkpoints.table("corpus").read()
    ).select(*shards.RECORD_KEY, "pdf_id", "from_page", "pdf_url", "text")
    scores = checkpoints.keep("scores", lambda: scoring.score(documents, model))
    ranks = checkpoints.keep("ranks", lambda: with_rank(scores, ["prob"]))
    checkpoints.table("ranking").store_csv(reports.sort_by_score(ranks))
    checkpoints.finish()
    return ranks


def _store_corpus_and_quarantine(parsed: DataFrame, output: str) -> None:
    """Write valid records to ``corpus`` and malformed ones to ``quarantine``, parsing each once."""
    records = shards.deduplicate_records(
        parsed.filter(shards.is_valid_record() | shards.is_malformed_record())
    )
    reason = F.when(shards.is_malformed_record(), F.col("verdict")).alias("reason")
    output_rows = records.select(
        *shards.RECORD_KEY, *CORPUS.names, reason, "raw_record"
    )
    columns_by_table = {
        "corpus": [*shards.RECORD_KEY, *CORPUS.names],
        "quarantine": [*shards.RECORD_KEY, "reason", "raw_record"],
    }
    target_table = F.when(F.isnull("reason"), "corpus").otherwise("quarantine")
    publish_tables(output_rows, target_table, output, columns_by_table)
