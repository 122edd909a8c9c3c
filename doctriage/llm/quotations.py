"""Convert email and forum messages into chat conversations by matching quoted text.

Lines that start with ``>`` quote an earlier message, with one extra marker per nesting level.
Email clients wrap and trim quoted text, so passages are compared as sentences, lowercased and
reduced to letters and digits. Each quoted passage is joined on its hash to the latest earlier
message in the thread that authored it. Most replies quote a message in full and are matched with a
single hash over all its sentences; only the rest fall back to sentence-level matching.

Messages are parsed before they are grouped, so the joins shuffle only hashes of the quotations.
All logic uses Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from doctriage.llm.asof import asof_join
from doctriage.operators.joins import lookup_join
from doctriage.operators.ordering import with_row_number
from doctriage.operators.partitions import repartition_small_input
from doctriage.sources.scratch import stage_to_parquet

MESSAGES_PER_PART = 256

# The widely used ChatML template for a single message: role, then text.
CHAT_TEMPLATE = "<|im_start|>%s\n%s<|im_end|>\n"
DEFAULT_ROLE = "user"

_HEADERS = ("message_id", "thread_id", "sent", "role")

_QUOTE_PREFIX = r"[ \t]*+>[> \t]*+"
_ATTRIBUTION = rf"(?md)^[^\n]*+(?<=wrote:|writes:|schrieb:|écrit :|escribió:)\n++(?={_QUOTE_PREFIX})"
_QUOTED_LINE = rf"(?md)^{_QUOTE_PREFIX}.*+\n?"
_SAME_LEVEL_QUOTE_BLOCK = rf"(?md)^({_QUOTE_PREFIX})(.++(?:\n\1(?![> \t]).++)*+)"
# Matches a sentence end or a blank line. A single leading character class rejects most input early.
_PASSAGE_END = r"[.!?。\n](?:(?<!\n)\s++|(?<=\n)[ \t]*+\n)"


def strip_quotations(text: Column) -> Column:
    """Remove quoted lines and their attribution lines. Null becomes an empty string."""
    unquoted = F.regexp_replace(_remove_attributions(text), _QUOTED_LINE, "\n")
    return F.btrim(F.regexp_replace(unquoted, r"\n{3,}", "\n\n"), F.lit(" \t\n"))


def extract_quotations(text: Column) -> Column:
    """Extract the quoted paragraphs of a message as structs of nesting ``level`` and ``text``."""

    def parse_paragraph(paragraph: Column) -> Column:
        level = F.regexp_count(
            F.regexp_extract(paragraph, f"^{_QUOTE_PREFIX}", 0), F.lit(">")
        )
        content = F.regexp_replace(paragraph, f"(?md)^{_QUOTE_PREFIX}", "")
        return F.struct(level.alias("level"), content.alias("text"))

    paragraphs = F.regexp_extract_all(
        _remove_attributions(text), F.lit(_SAME_LEVEL_QUOTE_BLOCK), 0
    )
    return F.transform(paragraphs, parse_paragraph)


def link_replies(messages: DataFrame) -> DataFrame:
    """Link each message to its parent and assign its position in a conversation.

    ``messages`` needs ``message_id``, ``thread_id``, ``sent`` (any orderable type), ``role`` and
    ``text``; other columns are ignored. The result has these columns, with quotations stripped
    from ``text``, plus:

    * ``reply_to``: the latest earlier message that the least nested quotations match in full.
      Falls back to the message that authored the largest share of the least nested quotations
      that can be matched, with ties going to the later message. A reply whose parent is missing
      therefore links to its grandparent.
    * ``conversation_id``: the root of the reply chain, and ``depth``: the distance to that root.
    * ``position``: the 1-based rank within the conversation, ordered by depth, time and id.

    Messages with equal timestamps are ordered by id, and null timestamps sort first. A null
    ``thread_id`` is treated as a regular thread, and null text as empty. Rows with a null id are
    dropped. Rows are deduplicated by id, keeping the first by thread, time, role and text hash.
    """
    df = repartition_small_input(
        messages.filter(F.isnotnull("message_id")).select(*_HEADERS, "text")
    )
    quoted = F.transform(
        extract_quotations(F.col("text")),
        lambda quote: _hash_sentences(quote.text, quote.level),
    )
    df = df.withColumns(
        {
            "digest": F.xxhash64("text"),
            "quoted": F.flatten(quoted),
            "text": strip_quotations(F.col("text")),
        }
    )
    parsed = stage_to_parquet(
        df.withColumn("written", _hash_sentences(F.col("text"), F.lit(0)).passage)
    )

    links = _find_parents(
        stage_to_parquet(_deduplicate_messages(parsed, "quoted", "written"))
    )
    sort_columns = ["depth", "sent", "message_id"]
    ranked = with_row_number(
        _resolve_roots(links), "position", sort_columns, ["conversation_id"]
    )
    return _deduplicate_messages(parsed, "text").join(ranked.drop("sent"), "message_id")


def format_conversations(
    linked: DataFrame,
    template: str = CHAT_TEMPLATE,
    messages_per_part: int = MESSAGES_PER_PART,
) -> DataFrame:
    """Aggregate ``link_replies`` output into conversations with ``messages`` and chat ``text``.

    Conversations longer than ``messages_per_part`` are split across rows with a 0-based ``part``
    number. A null role defaults to ``DEFAULT_ROLE``.
    """
    role = F.coalesce("role", F.lit(DEFAULT_ROLE)).alias("role")
    message = F.struct("position", "message_id", "reply_to", role, "text")
    part = F.floor((F.col("position") - 1) / messages_per_part).alias("part")
    parts = linked.groupBy("thread_id", "conversation_id", part)
    parts = parts.agg(F.sort_array(F.collect_list(message)).alias("messages"))
    formatted = F.transform(
        "messages", lambda msg: F.format_string(template, msg.role, msg.text)
    )
    return parts.withColumns(
        {"n_messages": F.size("messages"), "text": F.array_join(formatted, "")}
    )


def _remove_attributions(text: Column) -> Column:
    normalized = F.replace(F.coalesce(text, F.lit("")), F.lit("\r\n"), F.lit("\n"))
    return F.regexp_replace(normalized, _ATTRIBUTION, "")


def _hash_sentences(text: Column, level: Column) -> Column:
    """Return the thread-scoped hash, nesting level and byte length of each distinct sentence."""

    def hash_sentence(sentence: Column) -> Column:
        passage_hash = F.xxhash64("thread_id", sentence).alias("passage")
        return F.struct(
            passage_hash, level.alias("level"), F.octet_length(sentence).alias("length")
        )

    delimited = F.regexp_replace(F.lower(text), _PASSAGE_END, "\0")
    # Most characters to remove are spaces, and a literal replace is much cheaper than a regex.
    without_spaces = F.replace(delimited, F.lit(" "))
    sentences = F.split(F.regexp_replace(without_spaces, r"[^\pL\pN\x00]++", ""), "\0")
    return F.transform(F.array_remove(F.array_distinct(sentences), ""), hash_sentence)


def _deduplicate_messages(parsed: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by ``message_id``, returning the headers and the requested ``columns``.

    The same row is selected regardless of which columns are requested.
    """
    first_row = F.min(F.struct(*_HEADERS[1:], "digest", *columns)).alias("first")
    return (
        parsed.groupBy("message_id")
        .agg(first_row)
        .select("message_id", "first.*")
        .drop("digest")
    )


def _message_sort_key() -> Column:
    return F.struct("sent", "message_id").alias("moment")


def _find_parents(messages: DataFrame) -> DataFrame:
    """Return ``message_id``, ``sent`` and ``reply_to`` for every message."""
    full_matches = stage_to_parquet(_match_full_quotes(messages))
    unmatched_ids = full_matches.filter(F.col("quotes") & F.isnull("reply_to")).select(
        "message_id"
    )
    unmatched = lookup_join(messages, unmatched_ids, ["message_id"], "semi")
    partial_matches = _match_partial_quotes(unmatched, messages).withColumnRenamed(
        "reply_to", "most_quoted"
    )
    reply_to = F.coalesce("reply_to", "most_quoted").alias("reply_to")
    return full_matches.join(partial_matches, "message_id", "left").select(
        "message_id", "sent", reply_to
    )


def _match_full_quotes(messages: DataFrame) -> DataFrame:
    """Flag messages with quotations (``quotes``) and find the fully quoted one (``reply_to``)."""

    def combine_hashes(passages: Column) -> Column:
        combined_hash = F.xxhash64(F.array_distinct(passages))
        return F.when(F.size(passages) > 0, combined_hash).alias("passage")

    least_nested = F.filter(
        "quoted", lambda quote: quote.level == F.col("least")
    ).passage
    quoted = messages.withColumn("least", F.array_min("quoted.level"))
    quoted = quoted.select(_message_sort_key(), combine_hashes(least_nested))
    authored = messages.select(_message_sort_key(), combine_hashes(F.col("written")))
    return asof_join(quoted, authored, "passage", "moment", "original").select(
        "moment.*",
        F.isnotnull("passage").alias("quotes"),
        F.col("original.moment.message_id").alias("reply_to"),
    )


def _match_partial_quotes(replies: DataFrame, messages: DataFrame) -> DataFrame:
    """Return ``message_id`` and ``reply_to`` for replies with at least one matched sentence."""
    quoted = stage_to_parquet(replies.select(_message_sort_key(), F.inline("quoted")))
    authored = messages.select(
        _message_sort_key(), F.explode("written").alias("passage")
    )
    authored = lookup_join(
        authored, quoted.select("passage"), ["passage"], "semi", has_copies=True
    )
    matched = asof_join(quoted, authored, "passage", "moment", "original")
    by_original = matched.dropna(subset="original").groupBy(
        "moment.message_id", "level", "original"
    )
    quoted_lengths = by_original.agg(F.sum("length").alias("length"))
    best_match = F.max(F.struct(-F.col("level"), "length", "original"))
    return quoted_lengths.groupBy("message_id").agg(
        best_match.original.moment.message_id.alias("reply_to")
    )


def _resolve_roots(links: DataFrame) -> DataFrame:
    """Add ``conversation_id`` and ``depth`` by pointer jumping, in O(log(depth)) iterations.

    Once a message's root is resolved, it stays in the join only while another message points to
    it. Later iterations therefore process only the few deep threads that need them.
    """
    is_root, hop = F.isnull("reply_to"), F.col("step")
    initial_state = {
        "above": F.coalesce("reply_to", "message_id"),
        "depth": (~is_root).cast("long"),
    }
    hop_columns = F.col("message_id").alias("above"), F.struct(
        "above", "depth", "done"
    ).alias("step")
    state = stage_to_parquet(links.withColumns({**initial_state, "done": is_root}))
    hops = state.select(*hop_columns)
    resolved = state.filter("done")
    while not (unresolved := state.filter(~F.col("done"))).isEmpty():
        joined = stage_to_parquet(lookup_join(unresolved, hops, ["above"]))
        state = joined.withColumns(
            {"above": hop.above, "depth": F.col("depth") + hop.depth, "done": hop.done}
        ).drop("step")
        referenced_hops = joined.filter(hop.done).select("above", "step").distinct()
        hops = state.select(*hop_columns).union(referenced_hops)
        resolved = resolved.unionByName(state.filter("done"))
    return resolved.drop("done").withColumnRenamed("above", "conversation_id")
