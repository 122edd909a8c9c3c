"""Synthetic document generators and simple reference implementations for the operator tests."""

import random
import re

import duckdb
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = "doc_id long, text string"


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(count, seed):
    """Generate ``count`` random words that are unlikely to repeat."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices("abcdefghijklmnopé", k=rng.randint(4, 8)))
        for _ in range(count)
    ]


def prose(count, seed):
    """Generate text of ``count`` random words in ten-word sentences."""
    words = generate_words(count, seed)
    return " ".join(
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, count, 10)
    )


def insert_extras(text, extras):
    """Insert one of ``extras`` before every 40th word, in round-robin order."""
    words = text.split()
    for i, pos in enumerate(range(0, len(words), 40)):
        words[pos] = f"{extras[i % len(extras)]} {words[pos]}"
    return " ".join(words)


def with_clashing_columns(df, *names):
    """Add columns that may collide with internal ones, each with its own name as its value."""
    extra_cols = (
        f"'{name}' AS `{name}`" for name in (*names, "row", "_key", "_salt", "a.b")
    )
    return df.selectExpr("*", *extra_cols)


def find_connected_components(nodes, edges):
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for src, dst in edges:
        low, high = sorted((find_root(src), find_root(dst)))
        parents[high] = low
    return {node: find_root(node) for node in nodes}


def run_sql(folder, table, statement):
    with duckdb.connect() as conn:
        conn.register(table, pq.read_table(f"{folder}/{table}.parquet"))
        return conn.sql(statement).to_arrow_table()
