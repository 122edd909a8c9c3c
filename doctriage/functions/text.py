"""Expressions for tokenizing, previewing and labeling documents."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from doctriage.functions.binding import let

# The values of ``is_fillable`` that the PDF workers write.
FILLABLE = "Fillable PDF."
NOT_FILLABLE = "Not fillable."
UNREADABLE = "Unreadable PDF."

# In Java regexes this matches only ASCII letters, digits and underscores.
WORD = r"\w+"

_WINDOWS_1252 = {
    chr(code): bytes([code]).decode("cp1252", "ignore") or chr(code)
    for code in range(128, 160)
}


def words(text: Column) -> Column:
    """Tokenize lowercased text into runs of ASCII letters, digits and underscores, in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)


def remove_stop_words(column: str, stop_words: Sequence[str]) -> Column:
    """Remove stop words from a column of ``words`` tokens, preserving order and duplicates."""
    # Entries that are not valid tokens can never match, and valid ones need no escaping. A SQL
    # string sends the list to the JVM in one call, whereas ``isin`` makes several per word.
    entries = sorted({word.lower() for word in stop_words})
    in_list = "', '".join(
        entry for entry in entries if re.fullmatch(WORD, entry, re.ASCII)
    )
    return F.expr(f"filter(`{column}`, word -> word NOT IN ('{in_list}'))")


def count_terms(tokens: Column) -> Column:
    """Compute term frequencies as (``term``, ``uses``) structs without a shuffle."""

    def run_length_encode(sorted_tokens: Column) -> Column:
        def to_counts(run_ends: Column) -> Column:
            return F.transform(
                run_ends,
                lambda end, run_index: F.struct(
                    sorted_tokens[end].alias("term"),
                    (end - F.coalesce(F.get(run_ends, run_index - 1), F.lit(-1))).alias(
                        "uses"
                    ),
                ),
            )

        def index_if_run_end(token: Column, index: Column) -> Column:
            return F.when(~token.eqNullSafe(F.get(sorted_tokens, index + 1)), index)

        return let(
            F.filter(F.transform(sorted_tokens, index_if_run_end), F.isnotnull),
            to_counts,
        )

    return let(F.sort_array(tokens), run_length_encode)


def is_blank(text: Column) -> Column:
    """Check whether text is empty or only whitespace, as is typical of scanned pages."""
    return ~text.rlike(r"[^ \t\n\r\f]")


def decode_windows_1252(text: Column) -> Column:
    """Map control codes 128 to 159 to their Windows-1252 quotes, dashes and symbols."""
    translated = F.translate(
        text, "".join(_WINDOWS_1252), "".join(_WINDOWS_1252.values())
    )
    return F.when(F.length(text) == F.octet_length(text), text).otherwise(translated)


def truncate_text(text: Column, width: int = 40) -> Column:
    """Truncate text to ``width`` characters for display, ending in an ellipsis if shortened."""
    truncated = F.concat(F.substring(text, 1, width - 3), F.lit("..."))
    return F.when(F.length(text) <= width, text).otherwise(truncated)


def weak_label(is_fillable: Column) -> Column:
    """Return 1 for a fillable PDF, else 0. The label is weak because print-only forms get 0."""
    return is_fillable.eqNullSafe(FILLABLE).cast("int")
