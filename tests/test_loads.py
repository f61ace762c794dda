"""What a load does with each record, and streams of loads on one store."""

from __future__ import annotations

import datetime as dt
import os
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from chorus.plans import enrich, ingest, store_jobs
from chorus.schemas import EXPORT_PROFILES
from chorus.sources import exports
from chorus.sources.profiles import PROFILES
from chorus.sources.store import FeedbackStore
from chorus.streaming import enrich as stream_enrich
from chorus.streaming import ingest as stream_ingest
from folders import data_root

NOW = dt.datetime(2025, 6, 24, 2, 0)


def plain_counts(folder):
    """Per export: records, blank, invalid, stored, repeated, inserted."""
    raw = pd.read_parquet(os.path.join(folder, "raw_feedback.parquet"))
    stored = {(s, i) for s, i in zip(raw.source, raw.source_id) if i is not None}
    counts = {}
    for table, profile in EXPORT_PROFILES.items():
        p, seen, fates = PROFILES[profile], set(), []
        for record in pd.read_parquet(os.path.join(folder, f"{table}.parquet")).to_dict("records"):
            sid = brute.cell(record.get(p.id_col)) if p.id_col else None
            rating = brute.rating(brute.cell(record.get(p.rating_col))) if p.rating_col else None
            if not brute.has_text(brute.cell(record.get(p.text_col))):
                fates.append("blank")
            elif rating is not None and not 1 <= rating <= 5:
                fates.append("invalid")
            elif sid is not None and (p.source, sid) in stored:
                fates.append("stored")
            elif sid is not None and sid in seen:
                fates.append("repeated")
            else:
                seen.add(sid)
                fates.append("inserted")
        counts[table] = (len(fates), *(fates.count(f) for f in ingest.FATES))
    return counts


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_every_record_is_accounted_for(spark, name):
    folder = os.path.join(data_root(), name)
    store = store_jobs.seeded_store(spark, folder)
    load = ingest.ingest_exports(store, exports.all_canonical(spark, folder), NOW)
    got = {r.export: tuple(r)[1:] for r in ingest.reconciliation(load.fates, [*EXPORT_PROFILES, "empty"]).collect()}
    assert got.pop("empty") == (0,) * 6
    assert got == plain_counts(folder)
    assert all(records == sum(fates) for records, *fates in got.values())
    assert load.quarantined.count() == sum(c[2] for c in got.values())


def test_a_load_moves_the_text_once(spark, tiny_dir):
    rows = exports.all_canonical(spark, tiny_dir)
    fates = spark.createDataFrame([], "export string, _file string, _row long, source string, source_id string, fate string")
    plans = []

    class Recorder:
        def append(self, table, frame, run):
            plans.append(frame._jdf.queryExecution().optimizedPlan())

    def below(node):
        yield node
        for i in range(node.children().size()):
            yield from below(node.children().apply(i))

    ingest.append_inserted(Recorder(), rows, fates, 0, NOW, "run")
    joins = [n for n in below(plans[0]) if n.nodeName() == "Join" and "raw_text" in n.output().mkString(" ")]
    assert len(joins) == 1


def test_appending_puts_invalid_rows_aside(spark, sf_dir):
    store = store_jobs.seeded_store(spark, sf_dir)
    batch = exports.cleaned(exports.canonical_export(spark, sf_dir, "amazon_reviews"))
    ingest.append_new_feedback(store, batch, NOW)
    aside = store.quarantine().collect()
    assert len(aside) == plain_counts(sf_dir)["amazon_reviews"][2] > 0
    assert all(r.violations == ["rating_range"] and r.row >= 1 for r in aside)


def files_below(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def test_a_preview_writes_no_file(spark, tiny_dir):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    before = files_below(folder)
    assert ingest.ingest_preview(exports.all_canonical(spark, tiny_dir)).count() > 0
    assert files_below(folder) == before


def land(folder, name, records, at):
    """A made-up export file that arrived at a given time."""
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as f:
        f.write("source_id,raw_text,rating\n" + "".join(f"{i},{text},4\n" for i, text in records))
    os.utime(path, (at, at))


def test_two_streams_share_a_store(spark, scratch_dir):
    store = FeedbackStore.create(spark, os.path.join(scratch_dir, "store"))
    start = int(time.time()) - 1000
    streams = [(os.path.join(scratch_dir, f"landing{n}"), os.path.join(scratch_dir, f"checkpoint{n}")) for n in (1, 2)]
    # The file that comes second by name was there first.
    land(streams[0][0], "b.csv", [("1", "first"), ("2", "second")], start)
    land(streams[0][0], "a.csv", [("1", "too late"), ("3", "third")], start + 10)
    land(streams[1][0], "a.csv", [("3", "known"), ("4", "fourth")], start)
    ids = {}
    for landing, checkpoint in [*streams, *streams]:
        stream_ingest.stream_ingest_exports(spark, landing, store, checkpoint).awaitTermination()
        rows = {r.raw_text: r.feedback_id for r in store.raw().collect()}
        assert rows.items() >= ids.items()
        ids = rows
    assert sorted(ids, key=ids.get) == ["first", "second", "third", "fourth"] and len(set(ids.values())) == 4


def test_two_labelling_streams_keep_each_others_rows(spark, scratch_dir, tiny_dir):
    store = store_jobs.seeded_store(spark, tiny_dir, os.path.join(scratch_dir, "store"))
    before = store.labels().count()
    pending = enrich.pending_items(store).count()
    for n in (1, 2):
        stream_enrich.stream_enrich_pending(spark, store, os.path.join(scratch_dir, f"checkpoint{n}")).awaitTermination()
        assert store.labels().count() == before + pending
    # The items move to a new generation; new ones are still seen, and no other again.
    raw = store.read_with_batch("raw_feedback")
    store.replace_feedback(raw=raw.withColumn("raw_text", F.upper("raw_text")))
    added = ingest.ingest_exports(store, exports.all_canonical(spark, tiny_dir), NOW).count
    stream_enrich.stream_enrich_pending(spark, store, os.path.join(scratch_dir, "checkpoint1")).awaitTermination()
    assert store.labels().count() == before + pending + added
