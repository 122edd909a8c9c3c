"""Parse WARC (ISO 28500) web archive records and their HTTP messages with Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Latin-1 maps each byte to one character, so character offsets equal byte offsets in the record.
_BYTE_ENCODING = "ISO-8859-1"
_BLANK_LINE = "\r\n\r\n"
_VERSION_PREFIX = "WARC/1."

# Query parameters used only for traffic attribution.
_TRACKING_PARAM = r"(?i)^(?:utm_[a-z]+|gclid|fbclid)="


def read_warc(spark: SparkSession, location: str) -> DataFrame:
    """Read plain or gzipped WARC files at ``location`` into a binary ``record`` column.

    Files are streamed, and uncompressed files are also split across tasks. Records are delimited by
    a blank line followed by the next version line, so a payload that is itself an uncompressed
    archive is truncated there; ``parse_records`` then sets ``complete`` to false.
    """
    chunks = spark.read.option("lineSep", _BLANK_LINE + _VERSION_PREFIX).text(location)
    chunk = F.col("value").cast("binary")
    prefix = F.lit(_VERSION_PREFIX.encode())
    record = F.when(F.startswith(chunk, prefix), chunk).otherwise(
        F.concat(prefix, chunk)
    )
    return chunks.select(record.alias("record"))


def parse_records(records: DataFrame) -> DataFrame:
    """Parse each ``record`` into columns, using null for missing or malformed fields.

    The columns are ``record_id``, ``warc_type``, ``url``, ``captured_at``, ``profile``, the HTTP
    ``status``, the HTTP ``headers`` as text lines, the raw ``payload``, and ``complete``, which is
    true if the record has its declared length and is not marked as truncated.
    """
    record = F.col("record").cast("binary")
    df = records.select(record.alias("record"), _header_block(record).alias("fields"))
    fields = F.col("fields")
    content_length = header(fields, "Content-Length").try_cast("int")
    block = F.substring(
        "record", F.length(fields) + len(_BLANK_LINE) + 1, content_length
    )
    df = df.select(fields, content_length.alias("declared"), block.alias("block"))
    block = F.col("block")
    df = df.withColumn(
        "http", F.when(F.startswith(block, F.lit(b"HTTP/")), _header_block(block))
    )

    http = F.col("http")
    is_complete = (F.length(block) == F.col("declared")) & F.isnull(
        header(fields, "WARC-Truncated")
    )
    body_start = F.coalesce(F.length(http) + len(_BLANK_LINE), F.lit(0)) + 1
    return df.select(
        header(fields, "WARC-Record-ID").alias("record_id"),
        F.lower(header(fields, "WARC-Type")).alias("warc_type"),
        F.btrim(header(fields, "WARC-Target-URI"), F.lit("<>")).alias("url"),
        header(fields, "WARC-Date").try_cast("timestamp").alias("captured_at"),
        header(fields, "WARC-Profile").alias("profile"),
        F.regexp_extract(http, r"^\S+ +(\d{3})", 1).try_cast("int").alias("status"),
        F.regexp_replace(http, r"\A[^\n]*+\n?|\r\n(?=[ \t])", "").alias("headers"),
        F.substr(block, body_start).alias("payload"),
        F.coalesce(is_complete, F.lit(False)).alias("complete"),
    )


def header(lines: Column, name: str) -> Column:
    """Return the first value of header ``name`` (case-insensitive), or null if absent or empty."""
    value = F.regexp_extract(lines, rf"(?im)^{name}:[ \t]*+([^\r\n]*+)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def canonical_url(url: Column) -> Column:
    """Normalize a URL so that equivalent URLs share the same key.

    Strips the scheme, user info, default port, leading ``www.``, fragment and tracking parameters.
    Lowercases the host, replaces an empty path with ``/``, and sorts the remaining parameters.
    """
    url_pattern = (
        r"(?is)^\s*(?:https?://)?(?:[^/?#]*@)?(?:www\.)?([^/?#]*)([^?#]*)\??([^#]*)"
    )
    host, path, query = (
        F.regexp_extract(url, url_pattern, group) for group in (1, 2, 3)
    )
    params = F.filter(
        F.split(query, "&"), lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM)
    )
    return F.concat(
        F.regexp_replace(F.lower(host), r"\.?(?::(?:80|443)?)?$", ""),
        F.regexp_replace(path, "^$", "/"),
        F.regexp_replace(F.array_join(F.sort_array(params), "&"), "^(?=.)", "?"),
    )


def _header_block(message: Column) -> Column:
    """Return the text before the first blank line."""
    raw = F.substring_index(message.cast("string"), _BLANK_LINE, 1)
    return F.decode(raw.cast("binary"), _BYTE_ENCODING)
