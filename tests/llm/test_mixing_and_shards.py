"""Mixing to target weights and dealing out to shards."""

from __future__ import annotations

import pytest
from corpus_samples import SCHEMA, odd_rows, prose
from pyspark.sql import functions as F

from chorus.llm import mixing, sharding


def shared_out(sizes, weights, total, most=2.0):
    """Targets by giving out the rest again and again."""
    target, full = dict.fromkeys(sizes, 0.0), set()
    while len(full) < len(sizes) and (rest := total - sum(target.values())) > 1e-9:
        free = sum(weights[s] for s in sizes if s not in full)
        for s in set(sizes) - full:
            target[s] += rest * weights[s] / free
        for s in sizes:
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                full.add(s)
    return target


def test_targets_are_met_to_the_word(spark):
    rows = odd_rows() + [(1, prose(1, 50), "en", "s0")]
    docs = spark.createDataFrame(rows, SCHEMA)
    placed, sizes = mixing.located(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    targets = {r.source_name: r for r in mixing.source_targets(sizes).collect()}
    own = {r.source_name: r.source_size for r in sizes.collect()}
    names = ["s0", "s1", "s2", ""]  # a missing source comes last
    expected = shared_out(own, dict(zip(names, (3, 1, 2, 3))), 1.5 * sum(own.values()))
    assert {s: t.target for s, t in targets.items()} == pytest.approx(expected)
    taken = {r.source_name: r.words for r in mixing.taken_parts(placed, mixing.mixture(mixing.source_targets(sizes)))
             .groupBy("source_name").agg(F.sum("part_words").alias("words")).collect()}
    assert taken == {s: round(t) for s, t in expected.items()}


def test_mixed_texts_hold_the_words_taken(spark):
    docs = spark.createDataFrame(odd_rows(), SCHEMA)
    original = {r[0]: (r[1] or "").split() for r in odd_rows()}
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    rows = mixed.collect()
    total = sum(map(len, original.values()))
    assert sum(len(r.text.split()) for r in rows) == pytest.approx(1.5 * total, abs=4)
    assert all(set(r.text.split()) <= set(original[r.doc_id]) for r in rows)


def test_blocks_fill_every_slot(spark, monkeypatch):
    rows = [r for r in odd_rows() if r[0] != 9]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA + ", parts string, shard int")
    blocks = mixing.mixed_blocks(docs).collect()
    assert sorted((r.shard, r.slot) for r in blocks) == [(0, i) for i in range(len(blocks))]
    assert all(r.words == len(r.text.split()) <= mixing.BLOCK_WORDS for r in blocks)
    streams, taken = {}, {}
    for r in rows:
        streams.setdefault(r[3], set()).update((r[1] or "").split())
    for r in blocks:
        assert set(r.text.split()) <= streams[r.source]
        taken[r.source] = taken.get(r.source, 0) + r.words
    placed, sizes = mixing.located(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")))
    targets = {r.source_name or None: round(r.target) for r in mixing.source_targets(sizes).collect()}
    assert taken == targets


def test_columns_with_the_operators_own_names(spark):
    rows = [(*r, "a", 2, "b", 3) for r in odd_rows()[:8]]
    docs = spark.createDataFrame(rows, SCHEMA + ", parts string, pass int, all_words string, taken_id int")
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert {tuple(r)[4:] for r in mixed.collect()} == {("a", 2, "b", 3)}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)]])
def test_mix_of_tables_without_words(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    assert mixing.mixed_documents(docs).count() == mixing.mixed_blocks(docs).count() == 0


@pytest.mark.parametrize("count", [1, 7, 200])
def test_permutations_hit_each_place_once(spark, count):
    places = spark.range(count).select(mixing.shuffled(F.col("id"), F.lit(count), F.lit(5)).alias("place"))
    assert sorted(r.place for r in places.collect()) == list(range(count))


def test_shards_are_even_and_gapless(spark):
    # One key holds a third of the rows, and the table has columns of the operator's own names.
    rows = [(0 if i % 3 == 0 else i, i, "x", 7) for i in range(1000)]
    dealt = sharding.sharded(spark.createDataFrame(rows, "doc_id long, rank long, bin string, shard int"), 6).collect()
    slots = {s: sorted(r.slot for r in dealt if r.shard == s) for s in range(6)}
    assert all(v == list(range(len(v))) and len(v) in (166, 167) for v in slots.values())
    assert sorted(r["rank"] for r in dealt) == list(range(1000))
    assert sharding.sharded(spark.createDataFrame([], SCHEMA), 6).count() == 0


def test_a_key_of_many_rows_is_numbered_by_many_tasks(spark, monkeypatch):
    docs = spark.createDataFrame([(0 if i % 3 else i, i) for i in range(3000)], "doc_id long, number long")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        whole = sharding.sharded(docs, 6).collect()
        monkeypatch.setattr(sharding, "LARGE_BIN", 100, raising=False)
        dealt = sharding.sharded(docs, 6).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len({r.task for r in dealt if r.doc_id == 0}) > 1
    assert sorted(r[:-1] for r in dealt) == sorted(tuple(r) for r in whole)


def test_one_more_shard_moves_few_bins():
    counts = dict.fromkeys(range(0, sharding.BINS, 16), 3)
    where = [{(b, r): s for b, a, e, s, _ in sharding.place_bins(counts, n) for r in range(a, e)} for n in (10, 11)]
    assert sum(where[0][k] != where[1][k] for k in where[0]) < 0.35 * len(where[0])
