"""Repairs and relabelling of a store, against plain Python and across stops."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from chorus.operators import quality
from chorus.plans import enrich, store_jobs, upkeep
from chorus.schemas import SENTIMENTS, TOPICS
from chorus.sources.tables import raw_and_labels
from folders import data_root

NOW = dt.datetime(2025, 6, 24, 2, 0)
LATER = dt.datetime(2025, 6, 25, 2, 0)


@pytest.fixture(params=["sf0.001", "odd"])
def store(request, spark, scratch_dir):
    return store_jobs.seeded_store(spark, os.path.join(data_root(), request.param), os.path.join(scratch_dir, "store"))


def valid(label) -> bool:
    fits = lambda x, low: x is None or low <= x <= 1
    return (label.sentiment in SENTIMENTS and label.topic_label in TOPICS and fits(label.sentiment_score, -1)
            and fits(label.topic_confidence, 0) and len(label.ai_model_used or "") <= 100
            and len(label.processing_version or "") <= 20)


def plain_faults(items, labels):
    found, firsts, kept = [], {}, {}
    for item in sorted(items, key=lambda r: r.feedback_id):
        key = (item.source, item.source_id)
        if item.source_id is not None and firsts.setdefault(key, item.feedback_id) != item.feedback_id:
            found.append(("raw_feedback", item.feedback_id, "repeated_item"))
        else:
            kept[item.feedback_id] = item
    by_item = defaultdict(list)
    for label in labels:
        if label.feedback_id in kept and valid(label):
            by_item[label.feedback_id].append((label.processed_at, label.processed_id))
    for label in labels:
        if label.feedback_id not in kept:
            found.append(("processed_feedback", label.processed_id, "item_missing"))
        elif not valid(label):
            found.append(("processed_feedback", label.processed_id, "invalid"))
        elif max(by_item[label.feedback_id])[1] != label.processed_id:
            found.append(("processed_feedback", label.processed_id, "superseded"))
    found += [("raw_feedback", i, "flag") for i, item in kept.items() if item.is_processed != (i in by_item)]
    return sorted(found)


def test_a_repaired_store_keeps_its_rules(spark, store):
    raw, labels = store.feedback()
    items, rows = raw.collect(), labels.collect()
    want = plain_faults(items, rows)
    assert {reason for *_, reason in want} >= {"item_missing", "invalid", "superseded", "flag", "repeated_item"}
    assert sorted(map(tuple, upkeep.repair_store(store).collect())) == want
    after, left = store.feedback()
    assert quality.orphan_labels(left, after).count() == 0 and quality.duplicate_keys(after, left).count() == 0
    flags = {i for table, i, reason in want if reason == "flag"}
    gone = {(table, i) for table, i, reason in want if reason != "flag"}
    assert {r.feedback_id: r for r in after.collect()} == {
        r.feedback_id: spark.createDataFrame([r], raw.schema).withColumn("is_processed", F.lit(not r.is_processed)).first()
        if r.feedback_id in flags else r for r in items if ("raw_feedback", r.feedback_id) not in gone}
    assert {r.processed_id for r in left.collect()} == {
        r.processed_id for r in rows if ("processed_feedback", r.processed_id) not in gone}
    generation = store.generation()
    assert upkeep.repair_store(store).count() == 0 and store.generation() == generation


def test_readers_see_a_stopped_repair_not_at_all(store, monkeypatch):
    before = [t.count() for t in store.feedback()]

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(type(store), "_mark_generation", stop)
        with pytest.raises(RuntimeError):
            upkeep.repair_store(store, run="first")
    assert [t.count() for t in store.feedback()] == before
    found = upkeep.repair_store(store, run="first").count()
    assert found > 0 and upkeep.repair_store(store, run="first").count() == found
    assert upkeep.repair_store(store).count() == 0


@pytest.fixture()
def stars():
    def model(batch):
        """Made-up labels by rating; items without one are labelled against the rules."""
        named = batch["rating"].map(lambda r: "unknown" if r is None else "positive" if r > 3 else "negative")
        return batch.assign(sentiment=named, sentiment_score=0.5, topic_label="Other", topic_confidence=0.9,
                            extracted_keywords=[["word"]] * len(batch), summary_sentence=None)

    return model


def test_relabelled_items_have_one_new_row(store, stars):
    raw, labels = store.feedback()
    ratings = {r.feedback_id: r.rating for r in raw.collect()}
    earlier = defaultdict(list)
    for r in labels.collect():
        earlier[r.feedback_id].append(r)
    changes = upkeep.relabel_store(store, stars, "stars", "v9", NOW, portions=2).collect()
    newest = {i: max(rows, key=lambda r: (r.processed_at, r.processed_id)) for i, rows in earlier.items()}
    assert sorted(map(tuple, changes)) == sorted(
        (i, newest[i].sentiment, newest[i].topic_label, "positive" if ratings[i] > 3 else "negative", "Other", len(rows))
        for i, rows in earlier.items() if ratings.get(i) is not None)
    after = store.labels().collect()
    assert len({r.processed_id for r in after}) == len(after)
    done = {r.feedback_id for r in changes}
    new = [r for r in after if r.feedback_id in done]
    assert len(new) == len(done) and {(r.ai_model_used, r.processing_version) for r in new} == {("stars", "v9")}
    assert sorted(r.processed_id for r in after if r.feedback_id not in done) == sorted(
        r.processed_id for i, rows in earlier.items() if i not in done for r in rows)
    log = store.run_log().first()
    assert log.rows_processed == len(done)
    assert log.rows_failed == sum(i in ratings and ratings[i] is None for i in earlier)
    assert upkeep.relabel_store(store, stars, "stars", "v9", LATER, portions=1).count() == 0


def test_relabelling_goes_on_where_it_stopped(store, stars, monkeypatch):
    judged = enrich.judged_labels
    calls = []

    def stopping(*args):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return judged(*args)

    before = store.labels().count()
    monkeypatch.setattr(enrich, "judged_labels", stopping)
    with pytest.raises(RuntimeError):
        upkeep.relabel_store(store, stars, "stars", "v9", NOW, run="first", portions=4)
    assert store.labels().count() == before and store.run_log().first().status == "failed"
    changes = upkeep.relabel_store(store, stars, "stars", "v9", LATER, run="first", portions=4)
    assert len(calls) == 5  # portions 1 and 2, the stopped one, and then 3 and 4
    times = store.labels().filter("ai_model_used = 'stars'").groupBy("processed_at").count().collect()
    assert {r.processed_at for r in times} == {NOW, LATER} and sum(r["count"] for r in times) == changes.count()
    assert store.run_log().filter("status = 'success'").count() == 1
