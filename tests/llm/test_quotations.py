"""Tests for reconstructing conversations from quoted text. All messages are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from doctriage.llm.asof import asof_join
from doctriage.llm.quotations import format_conversations, link_replies
from tests.llm.support import prose, with_clashing_columns
from tests.support import rows

SCHEMA = "message_id long, thread_id string, sent int, role string, text string"
LONG_TEXT = prose(20_000, 0)
MESSAGES = [
    (9, "a", 1, "user", "Is the pool open on Sunday? And who has the key?"),
    (
        8,
        "a",
        2,
        "assistant",
        "Ann wrote:\r\n> is the POOL open\r\n> on Sunday?\r\n\r\nYes, from nine.",
    ),
    (
        7,
        "a",
        3,
        None,
        "> > Is the pool open on Sunday?\n> Yes, from nine.\nThanks, 2 > 1.",
    ),
    (6, "a", 4, "assistant", "The warden.\n\n> And who has the key?\n\nAsk there."),
    (5, "a", 5, "user", ">> The warden.\n> A message that was lost.\nReally?"),
    (5, "a", 5, "user", ">> The warden.\n> A message that was lost.\nReally?"),
    (10, "b", 6, "user", "> Yes, from nine.\nAnother thread."),
    (11, None, None, "user", "Same words."),
    (12, None, 1, "user", "Same words."),
    (13, None, 1, "user", "> Same words.\n> Not yet written."),
    (14, None, 2, "user", "Not yet written."),
    (15, "c", 1, "user", None),
    (16, "c", 2, "user", LONG_TEXT),
    (17, "c", 3, "user", f"> {LONG_TEXT}\nToo long."),
    (None, "c", 4, "user", "No id."),
    *((n, "chain", n, "user", f"> Step {n - 1}.\nStep {n}.") for n in range(100, 112)),
]


@pytest.fixture(scope="module")
def linked(spark):
    df = spark.createDataFrame(MESSAGES, SCHEMA)
    return link_replies(
        with_clashing_columns(df, "quoted", "depth", "position")
    ).cache()


def test_links_replies_to_parents(linked):
    actual_df = linked.select(
        "message_id", "reply_to", "conversation_id", "depth", "position", "text"
    )
    expected = [
        (9, None, 9, 0, 1, MESSAGES[0][-1]),
        (8, 9, 9, 1, 2, "Yes, from nine."),
        (6, 9, 9, 1, 3, "The warden.\n\nAsk there."),
        (7, 8, 9, 2, 4, "Thanks, 2 > 1."),
        (5, 6, 9, 2, 5, "Really?"),
        (10, None, 10, 0, 1, "Another thread."),
        (11, None, 11, 0, 1, "Same words."),
        (12, None, 12, 0, 1, "Same words."),
        (13, 12, 12, 1, 2, ""),
        (14, None, 14, 0, 1, "Not yet written."),
        (15, None, 15, 0, 1, ""),
        (16, None, 16, 0, 1, LONG_TEXT),
        (17, 16, 16, 1, 2, "Too long."),
        *(
            (n, n - 1 if n > 100 else None, 100, n - 100, n - 99, f"Step {n}.")
            for n in range(100, 112)
        ),
    ]
    rows.assert_same_rows(actual_df, expected)


def test_splits_long_conversations_into_parts(linked):
    parts_df = (
        format_conversations(linked, "%s: %s\n", 3)
        .filter("conversation_id = 9")
        .orderBy("part")
    )
    assert [row.n_messages for row in parts_df.collect()] == [3, 2]
    assert parts_df.collect()[1].text == "user: Thanks, 2 > 1.\nuser: Really?\n"


def test_full_quote_links_to_original_and_partial_quote_to_latest_match(spark):
    messages = [
        (1, "a", 1, "user", "The meeting is moved to the town hall. Agreed?"),
        (2, "a", 2, "user", "The meeting is moved to the town hall. So I hear."),
        (
            3,
            "a",
            3,
            "user",
            "> The meeting is moved\n> to the town hall.\nFine.\n> Agreed?\nYes.",
        ),
        (4, "a", 4, "user", "> The meeting is moved to the town hall.\nWhy?"),
    ]
    linked_df = link_replies(spark.createDataFrame(messages, SCHEMA))
    expected = [(1, None), (2, None), (3, 1), (4, 2)]
    rows.assert_same_rows(linked_df.select("message_id", "reply_to"), expected)


def test_duplicate_id_takes_text_and_parent_from_same_row(spark, set_option):
    set_option("spark.sql.autoBroadcastJoinThreshold", "-1")
    messages = [
        (1, "a", 1, "user", "Tea? It is fresh."),
        (2, "a", 2, "user", "Coffee? It is strong."),
        *(
            (message_id, "a", 3, "user", f"> {drink}?\n{drink} for {message_id}.")
            for message_id in range(3, 13)
            for drink in ("Tea", "Coffee")
        ),
    ]
    replies = (
        link_replies(spark.createDataFrame(messages, SCHEMA))
        .filter("depth = 1")
        .collect()
    )
    assert sorted(row.message_id for row in replies) == list(range(3, 13))
    assert {(row.reply_to, row.text.split()[0]) for row in replies} == {
        (1, "Tea"),
        (2, "Coffee"),
    }


def test_resolves_roots_of_deep_and_branching_threads(spark):
    rng, messages, expected = random.Random(0), [], []
    for message_id in range(400):
        parent = (
            None
            if message_id % 150 == 0
            else max(message_id - rng.choice([1, 1, 1, 2, 5]), 0)
        )
        root, depth = (message_id, -1) if parent is None else expected[parent][2:]
        messages.append(
            (
                message_id,
                "a",
                message_id,
                "user",
                f"> Note {parent}.\nNote {message_id}.",
            )
        )
        expected.append((message_id, parent, root, depth + 1))
    linked_df = link_replies(spark.createDataFrame(messages, SCHEMA))
    actual_df = linked_df.select("message_id", "reply_to", "conversation_id", "depth")
    rows.assert_same_rows(actual_df, expected)


def test_handles_empty_input(spark):
    assert (
        format_conversations(link_replies(spark.createDataFrame([], SCHEMA))).collect()
        == []
    )


def test_asof_join_splits_skewed_key_across_partitions(spark):
    rng = random.Random(0)

    def generate_events():
        keys = rng.choices([None, 1, 2, 3], [1, 3, 30, 3], k=400)
        return [
            (key, rng.choice([None, *range(150)]), event_id)
            for event_id, key in enumerate(keys)
        ]

    def find_latest_before(key, time):
        earlier = (
            row[1:]
            for row in right
            if None not in (key, time, row[1]) and row[0] == key and row[1] < time
        )
        return max(earlier, default=(None, None))

    left = generate_events()
    right = generate_events()[:60]
    input_dfs = (
        spark.createDataFrame(events, "key int, time int, number int")
        for events in (left, right)
    )
    joined_df = asof_join(*input_dfs, "key", "time", "found")
    expected = [
        (event_id, *find_latest_before(key, time)) for key, time, event_id in left
    ]
    rows.assert_same_rows(joined_df.selectExpr("number AS asked", "found.*"), expected)
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 100
    )
