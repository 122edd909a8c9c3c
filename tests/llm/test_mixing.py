"""Tests for apportionment, source targets and data mixing against reference implementations."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from doctriage.llm import mixing, queries
from doctriage.llm.apportionment import allocate_sainte_lague
from tests.llm.support import generate_words, with_clashing_columns, split_words
from tests.support import rows

SCHEMA = "doc_id long, text string, source string"


def compute_targets(sizes):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}, {}
    while True:
        remaining_budget, total_weight = 1.5 * sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights.values())
        targets = {
            source: remaining_budget * weight / total_weight
            for source, weight in weights.items()
        }
        newly_capped = {
            source: 2.0 * sizes[source]
            for source in targets
            if targets[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in newly_capped
        }


def assert_meets_targets(plan, documents):
    sizes, allocated_words = Counter(), Counter()
    for _, text, source in documents:
        sizes[source] += len(split_words(text))
    targets = compute_targets(sizes)
    expected = [
        (doc_id, len(split_words(text)), sizes[name], targets[name])
        for doc_id, text, name in documents
    ]
    rows.assert_same_rows([row[:4] for row in plan], expected)
    for row in plan:
        assert 0 <= row.taken <= 2 * row.size
        allocated_words[row.source] += row.taken
    assert allocated_words == pytest.approx(
        targets, rel=0.002, abs=2 * mixing.MixConfig().block_words
    )


def test_sainte_lague_allocates_seats_by_highest_quotient(spark):
    rng, parties, expected = random.Random(0), [], []
    for group in range(60):
        votes = [
            rng.choice([0, 1, 3, 3, 9, rng.randrange(500)])
            for _ in range(rng.randint(1, 12))
        ]
        total_seats, seats = rng.randrange(80), [0] * len(votes)
        for _ in range(total_seats if any(votes) else 0):
            seats[
                max(
                    range(len(votes)),
                    key=lambda i: Fraction(votes[i], 2 * seats[i] + 1),
                )
            ] += 1
        parties += [
            (group, party, count, total_seats) for party, count in enumerate(votes)
        ]
        expected += [
            (group, party, seat_count) for party, seat_count in enumerate(seats)
        ]
    df = spark.createDataFrame(parties, "group int, party int, votes long, house long")
    actual_df = allocate_sainte_lague(df, "votes", "house", "party", ["group"])
    rows.assert_same_rows(actual_df.select("group", "party", "seats"), expected)


def test_meets_targets_on_sample_data(spark, sample_folder):
    documents = [
        (r["doc_id"], r["text"], r["source"])
        for r in rows.read(sample_folder, "documents")
    ]
    assert_meets_targets(queries.source_mix(spark, sample_folder).collect(), documents)


def compute_expected_mix_rows(df, config):
    """Count the expected (doc_id, epoch, words) rows by scanning each allocated range word by word."""
    expected = Counter()
    for row in mixing._allocate_documents(
        df, config, F.struct("doc_id", "text")
    ).collect():
        sample_counts = Counter(
            i % row.shard_size - row.offset for i in range(row.start, row.stop)
        )
        words = split_words(row.carried.text)
        for epoch in range(config.max_epochs):
            if sampled_words := tuple(
                word for i, word in enumerate(words) if sample_counts[i] > epoch
            ):
                expected[row.carried.doc_id, epoch, sampled_words] += 1
    return expected


def count_mix_rows(mix):
    return Counter((row.doc_id, row.epoch, tuple(split_words(row.text))) for row in mix)


@pytest.mark.parametrize("scale", [0.4, 1.5])
def test_partially_sampled_document_yields_selected_blocks(spark, scale):
    documents = [
        (n, " ".join(generate_words(150 + n, n)), f"source {min(n, 12)}")
        for n in range(30)
    ]
    df = spark.createDataFrame(documents, SCHEMA)
    config = mixing.MixConfig(scale=scale)
    mix = mixing.mix_documents(df, config).collect()
    assert count_mix_rows(mix) == compute_expected_mix_rows(df, config)
    assert any(not documents[row.doc_id][1].startswith(row.text) for row in mix)


def test_mix_matches_plan_regardless_of_partitioning(spark):
    sources = ["hot", "hot", "Zebra", "hot", "é", None, "", "hot"]
    documents = [
        (n, "\n".join(generate_words(n % 90, n)), sources[n % 8]) for n in range(400)
    ]
    documents += [
        documents[7],
        (None, "no id", "é"),
        (500, None, "blank"),
        (501, "w " * 50_000, "long"),
    ]
    df = with_clashing_columns(
        spark.createDataFrame(documents, SCHEMA), "size", "shard", "epoch"
    )
    plan = mixing.plan_mix(df).collect()
    assert_meets_targets(plan, documents)

    planned_counts = Counter()
    actual_counts = Counter()
    for row in plan:
        planned_counts[row.doc_id] += row.taken
    mix = mixing.mix_documents(df.repartition(3)).collect()
    assert count_mix_rows(mix) == compute_expected_mix_rows(df, mixing.MixConfig())
    for row in mix:
        assert len(split_words(row.text)) == row.n_words
        assert row.size == "size"
        actual_counts[row.doc_id] += row.n_words
    assert actual_counts == planned_counts


def test_explicit_weights_exclude_unlisted_sources(spark):
    documents = [(n, "w " * 64, ["a", None, "c"][n % 3]) for n in range(30)]
    config = mixing.MixConfig({"a": 3, None: 1}, scale=0.5, seed=7)
    plan_df = mixing.plan_mix(spark.createDataFrame(documents, SCHEMA), config)
    rows.assert_same_rows(
        plan_df.groupBy("source").sum("taken"), [("a", 720), (None, 240), ("c", 0)]
    )
