"""Resolve "not modified" revisit records in a web archive to their original content.

On an HTTP 304 response, a crawler stores only the headers. The body is taken from the latest
earlier full response for the same URL, provided their validators match, and the stored headers are
updated following HTTP caching rules (RFC 9111, sections 3.2 and 4.3.4).

The as-of join shuffles headers only. Payloads are shuffled once, when joined to their revisits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.functions.binding import let, evaluate_once
from doctriage.llm.asof import asof_join
from doctriage.llm.warc import canonical_url, header
from doctriage.operators.joins import lookup_join
from doctriage.sources.scratch import stage_to_parquet

RESOLVED = "resolved"
UNVERIFIED = "unverified"
CHANGED = "changed"
NO_RESPONSE = "no_response"

# Headers that a 304 must not overwrite: they describe the stored payload or a single connection.
PROTECTED_HEADERS = (
    "connection",
    "content-encoding",
    "content-length",
    "content-range",
    "content-type",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in the output of ``warc.parse_records``.

    Each row has the revisit's ``record_id``, ``url`` and ``captured_at``, the ``original_id`` and
    ``original_at`` of the latest strictly earlier complete response with status 200, and an
    ``outcome``:

    * ``resolved``: the ETags match or, if either is missing, the Last-Modified dates match.
    * ``unverified``: the two records have no validator type in common.
    * ``changed``: the validators differ, so the revisited version is not in the archive.
    * ``no_response``: no such response exists, or the revisit has no URL or timestamp.

    ``headers`` (merged lines) and ``payload`` are populated for the first two outcomes and null
    otherwise. Timestamp ties between responses are broken by highest id. Duplicate responses count
    once, duplicate revisits are preserved, and other columns are ignored.
    """
    warc_type = F.col("warc_type")
    status = F.col("status")
    is_full_response = (warc_type == "response") & (status == 200) & F.col("complete")
    is_revisit = (warc_type == "revisit") & F.col("profile").endswith(
        "/server-not-modified"
    )
    is_revisit |= warc_type.isin("revisit", "response") & (status == 304)
    # Ids should be unique, but add a hash so a reused id cannot attach another page's payload.
    record_key = F.struct(
        "record_id", F.xxhash64("url", "captured_at", "headers").alias("hash")
    )

    index = records.select(
        evaluate_once(F.when(is_revisit, False).when(is_full_response, True)).alias(
            "is_full"
        ),
        record_key.alias("identity"),
        "url",
        "captured_at",
        "headers",
    )
    index = stage_to_parquet(
        index.dropna(subset="is_full").withColumn(
            "address", canonical_url(F.col("url"))
        )
    )
    responses = index.filter("is_full").select(
        "address", "captured_at", "identity", "headers"
    )
    revisits = index.filter(~F.col("is_full"))
    matched = asof_join(revisits, responses, "address", "captured_at", "original")

    new_headers = F.col("headers")
    stored_headers = F.col("original.headers")
    is_match = _validators_match(stored_headers, new_headers)
    outcome = F.when(F.isnull("original"), NO_RESPONSE).when(is_match, RESOLVED)
    matched = matched.withColumn(
        "outcome", outcome.when(~is_match, CHANGED).otherwise(UNVERIFIED)
    )
    is_usable = F.col("outcome").isin(RESOLVED, UNVERIFIED)
    outcomes = matched.select(
        "identity.record_id",
        "url",
        "captured_at",
        F.col("original.identity.record_id").alias("original_id"),
        F.col("original.captured_at").alias("original_at"),
        "outcome",
        F.when(is_usable, merge_headers(stored_headers, new_headers)).alias("headers"),
        F.when(is_usable, F.col("original.identity")).alias("identity"),
    )
    payloads = records.filter(is_full_response).select(
        record_key.alias("identity"), "payload"
    )
    with_payloads = lookup_join(
        stage_to_parquet(outcomes), payloads, ["identity"], "left", has_copies=True
    )
    return with_payloads.drop("identity")


def merge_headers(stored_headers: Column, new_headers: Column) -> Column:
    """Merge header lines. Each unprotected new header replaces all stored headers of that name."""

    def split_lines(headers: Column) -> Column:
        return F.array_remove(F.split(F.coalesce(headers, F.lit("")), r"\r?\n"), "")

    def parse_name(line: Column) -> Column:
        return F.lower(F.substring_index(line, ":", 1))

    def drop_headers(names: Column, headers: Column) -> Column:
        return let(
            names,
            lambda excluded: F.filter(
                headers, lambda line: ~F.array_contains(excluded, parse_name(line))
            ),
        )

    connection = F.lower(F.coalesce(header(new_headers, "Connection"), F.lit("")))
    hop_by_hop = F.split(connection, r"\s*,\s*")
    updates = drop_headers(
        F.concat(F.lit(list(PROTECTED_HEADERS)), hop_by_hop), split_lines(new_headers)
    )
    merged = let(
        updates,
        lambda new: F.concat(
            drop_headers(F.transform(new, parse_name), split_lines(stored_headers)), new
        ),
    )
    return F.array_join(merged, "\r\n")


def _validators_match(stored_headers: Column, new_headers: Column) -> Column:
    """Compare validators, or return null if none is shared. ETags use weak comparison, as for GET."""
    etags = [
        F.regexp_replace(header(headers, "ETag"), "^W/", "")
        for headers in (stored_headers, new_headers)
    ]
    dates = [
        header(headers, "Last-Modified") for headers in (stored_headers, new_headers)
    ]
    return F.coalesce(etags[0] == etags[1], dates[0] == dates[1])
