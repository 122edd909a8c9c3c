"""URL parsing, crawl filters and RFC 3986 reference resolution.

Crawled URLs can contain spaces, non-ASCII characters and invalid syntax, which ``parse_url``
rejects. These expressions accept any string.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# A crawl skips every URL that contains one of these words.
SKIP_WORDS = (
    "department",
    "spec",
    "council",
    "please",
    "311",
    "phone",
    "press",
    "release",
    "news",
)

_SCHEME = r"[A-Za-z][A-Za-z0-9+.\-]*+:"
_ORIGIN = rf"(?:{_SCHEME})?+(?://[^/?]*+)?+"


def normalize_host(host: Column) -> Column:
    """Normalize a hostname for comparison: lowercase it and strip a leading ``www.``."""
    return F.regexp_replace(F.lower(host), r"^www\.", "")


def site(url: Column) -> Column:
    """Return the normalized host, or an empty string if the URL is null or has no host."""
    host = F.regexp_extract(url, r"://(?i:www\.)?([^/:?#]*)", 1)
    return F.coalesce(F.lower(host), F.lit(""))


def extract_section(url: Column) -> Column:
    """Return the lowercased first path segment (usually an office name), or an empty string."""
    return F.coalesce(
        F.lower(F.regexp_extract(url, r"://[^/?#]*/?([^/?#]*)", 1)), F.lit("")
    )


def is_web_url(lower_url: Column) -> Column:
    """Check whether a lowercased URL uses HTTP or HTTPS."""
    return lower_url.startswith("https://") | lower_url.startswith("http://")


def extract_web_host(lower_url: Column) -> Column:
    """Return the ``site`` of a lowercased HTTP(S) URL with a cheaper regex; empty otherwise."""
    return F.regexp_extract(lower_url, r"^https?://(?:www\.)?+([^/:?#]*+)", 1)


def is_pdf(lower_url: Column) -> Column:
    """Check whether the path of a lowercased HTTP(S) URL ends in ``.pdf``."""
    before_query = F.substring_index(F.substring_index(lower_url, "?", 1), "#", 1)
    # Both are prefixes of the URL, so string comparison is equivalent to comparing lengths.
    has_path = F.substring_index(lower_url, "/", 3) < before_query
    return before_query.endswith(".pdf") & has_path


def has_skip_word(lower_url: Column, skip_words: Sequence[str] = SKIP_WORDS) -> Column:
    """Check a lowercased URL for any skip word. A single regex would be five times slower."""
    return reduce(
        operator.or_, (lower_url.contains(w.lower()) for w in skip_words), F.lit(False)
    )


def parse_base_url(page_url: Column) -> Column:
    """Parse the URL components that relative links inherit. Compute this once per page."""
    page = F.substring_index(page_url, "#", 1)
    document = F.substring_index(page, "?", 1)
    # A URL with no path resolves to the host's root directory.
    is_bare_host = page.rlike(rf"^(?:{_SCHEME})?+//[^/?]*+(?!/)")
    directory = F.when(is_bare_host, F.concat(document, F.lit("/"))).otherwise(
        F.regexp_extract(page, rf"^{_ORIGIN}(?:[^?]*/)?", 0)
    )
    return F.struct(
        page.alias("page"),
        document.alias("document"),
        directory.alias("directory"),
        F.regexp_extract(page, f"^{_ORIGIN}", 0).alias("origin"),
        F.regexp_extract(page, f"^{_SCHEME}", 0).alias("scheme"),
    )


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against a base from ``parse_base_url`` and strip the fragment.

    Case, ports, spaces and percent-encoding are preserved.
    """
    prefix = (
        F.when(href.startswith("//"), base["scheme"])
        .when(href.startswith("/"), base["origin"])
        .when(href.startswith("?"), base["document"])
        .when(href.startswith("#") | (href == ""), base["page"])
        .when(href.rlike(f"^{_SCHEME}"), "")
        .otherwise(base["directory"])
    )
    return F.concat(prefix, F.substring_index(href, "#", 1))


def remove_dot_segments(url: Column, href: Column) -> Column:
    """Normalize the ``.`` and ``..`` path segments in the ``resolve_url`` result for ``href``.

    If ``href`` has no path, the base URL's path is left unchanged.
    """

    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == ".", acc)
            .when(segment == "..", F.regexp_replace(acc, r"/[^/]*+\z", ""))
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    origin, path, query = (
        F.regexp_extract(url, rf"^(?s)({_ORIGIN})/([^?]*+)(.*)", group)
        for group in (1, 2, 3)
    )
    # A path that ends in a dot segment refers to a directory, so it keeps a trailing slash.
    segments = F.split(F.regexp_replace(path, r"(?<![^/])\.\.?\z", "$0/"), "/")
    has_dots = url.contains("/.") & url.rlike(f"^{_ORIGIN}/") & href.rlike("^[^?#]")
    normalized = F.concat(
        origin, F.aggregate(segments, F.lit(""), apply_segment), query
    )
    return F.when(has_dots, normalized).otherwise(url)
