"""The command line. Every location is a local path or a Hadoop URI, such as ``s3a://...``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doctriage.catalog import get_named_queries
from doctriage.functions import sampling, urls
from doctriage.jobs import collect, corpus, downloads, score, shards, train
from doctriage.operators import reports
from doctriage.operators.downloads import to_extract_attempts, extract_text
from doctriage.operators.shards import DEFAULT_PREFIX, parse_records
from doctriage.operators.training import (
    DEFAULT_SETTINGS,
    Settings,
    build_coefficient_table,
)
from doctriage.session import build_session
from doctriage.sources import inputs, schemas
from doctriage.sources.delimited import read_worker_files, stream_worker_lines
from doctriage.sources.models import CURRENT_MODEL_NAME, load_model
from doctriage.sources.pdf_files import read_pdf_files
from doctriage.sources.shard_files import read_parquet_shards
from doctriage.sources.tables import publish
from doctriage.streaming.ingest import ingest_worker_files

Arguments = argparse.Namespace


def _read_extraction_attempts(spark: SparkSession, args: Arguments) -> DataFrame:
    if not args.downloads:
        return inputs.read_table(spark, args.extracts, schemas.PDF_EXTRACTS)
    files = inputs.read_table(spark, args.extracts, schemas.PDF_DOWNLOADS)
    return to_extract_attempts(extract_text(files))


def _collect(spark: SparkSession, args: Arguments) -> DataFrame:
    """Walk sites through their stored fetches and write the text of their PDFs as shards."""
    if args.runs:
        runs = inputs.read_table(spark, args.runs, schemas.CRAWL_RUNS)
    else:
        given = [name for name in schemas.CRAWL_RUNS.names if hasattr(args, name)]
        runs = spark.range(1).select(
            *(F.lit(getattr(args, name)).alias(name) for name in given)
        )
        own_site = urls.site(F.col("start_page"))
        runs = runs.withColumn("site_domain", F.coalesce("site_domain", own_site))
    fetches = inputs.read_table(spark, args.fetches, schemas.PAGE_FETCHES)
    if args.downloads:
        files = inputs.read_table(spark, args.extracts, schemas.PDF_DOWNLOADS)
        return collect.collect_from_downloads(
            runs, fetches, files, args.output, args.skip_words
        )
    extracts = _read_extraction_attempts(spark, args)
    return collect.collect_corpus(runs, fetches, extracts, args.output, args.skip_words)


def _extract(spark: SparkSession, args: Arguments) -> DataFrame:
    """Turn downloaded PDF files into corpus rows."""
    if args.files:
        files = read_pdf_files(spark, args.downloads)
    else:
        files = inputs.read_table(spark, args.downloads, schemas.PDF_DOWNLOADS)
    return downloads.extract_pdf_text(files, args.output)


def _read_parsed_shards(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.delimited:
        return parse_records(read_worker_files(spark, args.shards))
    return parse_records(inputs.read_table(spark, args.shards, schemas.SHARD_RECORDS))


def _convert(spark: SparkSession, args: Arguments) -> DataFrame:
    """Convert the PDF workers' delimited shards to Parquet, and set bad records aside."""
    runs = (
        inputs.read_table(spark, args.runs, schemas.CRAWL_RUNS) if args.runs else None
    )
    return shards.convert_shards(_read_parsed_shards(spark, args), runs, args.output)


def _watch(spark: SparkSession, args: Arguments) -> DataFrame:
    """Append the PDF workers' delimited files to a corpus as they arrive, each file once."""
    lines = stream_worker_lines(spark, args.shards)
    return ingest_worker_files(lines, args.output).run(args.interval)


def _merge(spark: SparkSession, args: Arguments) -> DataFrame:
    """Unify sets of Parquet shards into one corpus."""
    return shards.unify_shards(
        spark, args.shards, args.output, convert_types=args.convert_types
    )


def _update(spark: SparkSession, args: Arguments) -> DataFrame:
    """Merge the newest text of each PDF into a corpus, and count what changed."""
    initial = inputs.read_corpus(spark, args.corpus)
    merged = corpus.upsert_corpus(
        initial, _read_extraction_attempts(spark, args), args.output
    )
    return merged.groupBy("action").count()


def _validate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Check a corpus against its schema and rules."""
    return corpus.validate_corpus(inputs.read_corpus(spark, args.corpus), args.output)


def _read_corpus(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.convert_types:
        return read_parquet_shards(spark, [args.corpus], convert_types=True)
    return inputs.read_corpus(spark, args.corpus)


def _build_settings(args: Arguments) -> Settings:
    return Settings(args.reg_param, args.elastic_net, args.max_iter, args.balanced)


def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train the classifier on a corpus, report on it, and save the model."""
    stop_words = inputs.read_stop_words(spark, args.stop_words)
    documents = _read_corpus(spark, args)
    settings = _build_settings(args)
    train.train_classifier(
        documents, stop_words, args.model, args.output, settings, args.seed
    )
    return inputs.read_dataset(spark, f"{args.output}/counts")


def _export(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train on a whole corpus and save the model as a Spark ML pipeline."""
    stop_words = inputs.read_stop_words(spark, args.stop_words)
    documents = _read_corpus(spark, args)
    folder = train.export_model(
        documents, stop_words, args.model, _build_settings(args)
    )
    if folder is None:
        raise SystemExit(f"{args.corpus} holds no text to train on")
    return build_coefficient_table(spark, load_model(spark, folder)).orderBy(
        F.desc("coefficient")
    )


def _score(spark: SparkSession, args: Arguments) -> DataFrame:
    """Rank the PDFs of a corpus by their probability of being a form."""
    model = load_model(spark, args.model, args.model_name, args.stop_words)
    documents = _read_corpus(spark, args)
    scores = score.score_corpus(
        documents, model, args.output, refit_idf=not args.saved_idf
    )
    return reports.build_result_list(scores)


def _rank(spark: SparkSession, args: Arguments) -> DataFrame:
    """Go from the PDF workers' delimited shards to the ranking in one job."""
    model = load_model(spark, args.model, args.model_name, args.stop_words)
    parsed = _read_parsed_shards(spark, args)
    refit_idf = not args.saved_idf
    return shards.rank_shards(parsed, model, args.output, refit_idf=refit_idf).orderBy(
        "rank"
    )


def _import(spark: SparkSession, args: Arguments) -> DataFrame:
    """Unify Parquet shards from another tool into one corpus, and rank it."""
    model = load_model(spark, args.model, args.model_name, args.stop_words)
    scores = score.import_and_score(
        spark, args.shards, model, args.output, convert_types=args.convert_types
    )
    return reports.build_result_list(scores)


def _query(spark: SparkSession, args: Arguments) -> DataFrame:
    """Run a named query over a data folder."""
    options = {
        name: getattr(args, name)
        for name in ("output", "interval")
        if hasattr(args, name)
    }
    return args.query(spark, args.data_dir, **options)


def _show(spark: SparkSession, args: Arguments) -> DataFrame:
    """Print a stored table, or the result of SQL over it."""
    inputs.read_dataset(spark, args.table).createOrReplaceTempView("data")
    return spark.sql(args.sql)


def build_parser() -> argparse.ArgumentParser:
    """A parser whose result holds the chosen command as ``run``."""
    parser = argparse.ArgumentParser(
        "doctriage", description="Find the forms among crawled PDFs."
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    display = argparse.ArgumentParser(add_help=False)
    display.add_argument(
        "--rows", type=int, default=20, help="rows of the result to print"
    )
    display.add_argument(
        "--width", type=int, default=40, help="characters to print per cell"
    )
    display.add_argument(
        "--save", metavar="TABLE", help="also store the whole result there"
    )
    display.add_argument(
        "--quiet", action="store_true", help="print no progress messages"
    )

    def add(run: Callable[..., DataFrame], *locations: str) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        summary = run.__doc__
        command = commands.add_parser(
            name, help=summary, description=summary, parents=[display]
        )
        command.set_defaults(run=run)
        for location in locations:
            command.add_argument(location)
        return command

    collecting = add(_collect, "fetches", "extracts", "output")
    _add_crawl_options(collecting)
    extracting = add(_extract, "downloads", "output")
    extracting.add_argument(
        "--files",
        action="store_true",
        help="downloads are a folder of PDF files, not a table",
    )
    converting = add(_convert, "shards", "output")
    converting.add_argument(
        "--runs", help="table of crawl runs, for their file prefixes"
    )
    watching = add(_watch, "shards", "output")
    watching.add_argument("--interval", help="keep running, with a batch this often")
    merging = add(_merge)
    merging.add_argument("shards", nargs="+")
    merging.add_argument("output")
    importing = add(_import)
    importing.add_argument("shards", nargs="+")
    importing.add_argument("model")
    importing.add_argument("output")
    updating = add(_update, "corpus", "extracts", "output")
    add(_validate, "corpus", "output")
    training = add(_train, "corpus", "model", "output")
    training.add_argument(
        "--seed", type=int, default=sampling.SEED, help="decides the 70/30 split"
    )
    exporting = add(_export, "corpus", "model")
    scoring = add(_score, "corpus", "model", "output")
    ranking = add(_rank, "shards", "model", "output")
    showing = add(_show, "table")
    showing.add_argument(
        "--sql", default="TABLE data", help="a query; the table is named data"
    )

    for command in (collecting, updating):
        command.add_argument(
            "--downloads",
            action="store_true",
            help="extracts are downloads, yet to be read",
        )
    for command in (converting, ranking):
        command.add_argument(
            "--delimited",
            action="store_true",
            help="shards are text files, not a record table",
        )
    for command in (training, exporting):
        _add_fit_options(command)
    for command in (merging, importing, training, exporting, scoring):
        command.add_argument(
            "--convert-types",
            action="store_true",
            help="accept guessed types, as pandas writes",
        )
    for command in (training, exporting, scoring, ranking, importing):
        command.add_argument(
            "--stop-words", help="table or text file; default: English"
        )
    for command in (scoring, ranking):
        command.add_argument(
            "--saved-idf",
            action="store_true",
            help="use the model's document frequencies, if any",
        )
    for command in (scoring, ranking, importing):
        command.add_argument(
            "--model-name", default=CURRENT_MODEL_NAME, help="row of a table of models"
        )

    queries = commands.add_parser("query", help=_query.__doc__)
    _add_named_queries(queries, display)
    return parser


def _add_crawl_options(command: argparse.ArgumentParser) -> None:
    source = command.add_mutually_exclusive_group(required=True)
    source.add_argument("--runs", help="table of crawl runs")
    source.add_argument("--start-page", help="where a single run starts")
    command.add_argument(
        "--skip-words", nargs="*", default=urls.SKIP_WORDS, metavar="WORD"
    )
    single = command.add_argument_group("a single run")
    single.add_argument("--run-id", type=int, default=1)
    single.add_argument(
        "--site-domain", help="host to stay on; default: that of the start page"
    )
    single.add_argument("--web-processes", type=int, default=2)
    single.add_argument("--pages-per-process", type=int, default=15_000)
    single.add_argument("--pdf-processes", type=int, default=2)
    single.add_argument("--pdfs-per-process", type=int, default=4_000)
    single.add_argument("--file-prefix", default=DEFAULT_PREFIX)


def _add_fit_options(command: argparse.ArgumentParser) -> None:
    fit = command.add_argument_group("the logistic regression")
    fit.add_argument(
        "--reg-param", type=float, default=DEFAULT_SETTINGS.reg_param, help="penalty"
    )
    fit.add_argument(
        "--elastic-net",
        type=float,
        default=DEFAULT_SETTINGS.elastic_net,
        help="its L1 share",
    )
    fit.add_argument("--max-iter", type=int, default=DEFAULT_SETTINGS.max_iter)
    fit.add_argument(
        "--balanced", action="store_true", help="weigh both classes equally"
    )


def _add_named_queries(
    parser: argparse.ArgumentParser, display: argparse.ArgumentParser
) -> None:
    names = parser.add_subparsers(required=True, metavar="name")
    for name, query in get_named_queries().items():
        summary = query.__doc__
        takes = inspect.signature(query).parameters
        command = names.add_parser(
            name, help=summary, description=summary, parents=[display]
        )
        command.set_defaults(run=_query, query=query)
        command.add_argument("data_dir")
        if "output" in takes:
            command.add_argument("--output", help="where to store the query's tables")
        if "interval" in takes:
            command.add_argument(
                "--interval", help="keep running, with a batch this often"
            )


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("doctriage").setLevel(
        logging.WARNING if args.quiet else logging.INFO
    )
    result = args.run(build_session(), args)
    if args.save:
        result = publish(result, args.save)
    result.show(args.rows, truncate=args.width)
