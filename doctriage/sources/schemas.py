"""Declared schemas of the input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_INT = IntegerType()
_DOUBLE = DoubleType()
_STRING = StringType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# One row per PDF. Shard records have the same fields in the same order.
CORPUS = _schema(
    pdf_id=_LONG,
    text=_STRING,
    from_page=_STRING,
    pdf_url=_STRING,
    num_pages=_INT,
    num_pages_scraped=_INT,
    is_fillable=_STRING,
)

# Corpus columns extracted from the PDF itself rather than from crawl metadata.
EXTRACTED_COLUMNS = ("text", "num_pages", "num_pages_scraped", "is_fillable")

CRAWL_RUNS = _schema(
    run_id=_LONG,
    start_page=_STRING,
    site_domain=_STRING,
    web_processes=_INT,
    pages_per_process=_INT,
    pdf_processes=_INT,
    pdfs_per_process=_INT,
    file_prefix=_STRING,
    started_at=_TIME,
)

PAGE_FETCHES = _schema(
    fetch_id=_LONG,
    run_id=_LONG,
    crawler=_INT,
    url=_STRING,
    fetched_at=_TIME,
    http_status=_INT,
    html=_STRING,
)

LINK_LOG = _schema(
    link_id=_LONG, run_id=_LONG, from_page=_STRING, url=_STRING, found_at=_TIME
)

VISIT_QUEUE = _schema(run_id=_LONG, url=_STRING, queued_at=_TIME)

PDF_DOWNLOADS = _schema(
    download_id=_LONG,
    run_id=_LONG,
    pdf_url=_STRING,
    downloaded_at=_TIME,
    http_status=_INT,
    body=BinaryType(),
)

PDF_EXTRACTS = _schema(
    extract_id=_LONG,
    run_id=_LONG,
    worker=_INT,
    pdf_url=_STRING,
    scraped_at=_TIME,
    text=_STRING,
    num_pages=_INT,
    num_pages_scraped=_INT,
    is_fillable=_STRING,
)

SHARD_RECORDS = _schema(
    run_id=_LONG, worker=_INT, record_no=_LONG, written_at=_TIME, raw_record=_STRING
)

STOP_WORDS = _schema(word=_STRING)

SAVED_MODELS = _schema(
    model_name=_STRING,
    saved_at=_TIME,
    intercept=_DOUBLE,
    coefficients=ArrayType(_DOUBLE),
)


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""


def require_columns(actual: StructType, expected: StructType, source: str) -> None:
    """Raise ``SchemaError`` listing every expected column that is missing or has the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = []
    for field in expected:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            errors.append(f"{field.name} is missing")
        elif actual_types[field.name] != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    if errors:
        raise SchemaError(f"{source}: {'; '.join(errors)}")
