"""Faults that a feedback store has to survive: equal times, bad models, old stores."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chorus.plans import enrich, ingest, store_jobs
from chorus.sources import exports, profiles
from chorus.sources.store import FeedbackStore

NOW = dt.datetime(2025, 6, 24, 2, 0)


@pytest.fixture()
def store(spark, tiny_dir, scratch_dir):
    return store_jobs.seeded_store(spark, tiny_dir, os.path.join(scratch_dir, "store"))


def test_two_loads_with_one_time_are_both_kept(spark, tiny_dir, store):
    before = store.raw().count()
    loads = [ingest.append_new_feedback(store, exports.cleaned(exports.canonical_export(spark, tiny_dir, t)), NOW)[1]
             for t in ("clothing_reviews", "manual_feedback")]
    assert min(loads) > 0 and store.raw().count() == before + sum(loads)


def test_an_existing_store_is_opened_not_replaced(spark, tiny_dir, store):
    with pytest.raises(FileExistsError):
        FeedbackStore.create(spark, store.root)
    gone = store.raw().limit(5).select("feedback_id").checkpoint()
    raw, labels = store.feedback()
    store.replace_feedback(raw.join(gone, "feedback_id", "left_anti").withColumn("batch", F.lit("seed")),
                           labels.withColumn("batch", F.lit("seed")))
    again = store_jobs.seeded_store(spark, tiny_dir, store.root)
    assert again.raw().join(gone, "feedback_id", "left_semi").count() == 0


def test_one_raising_item_and_one_bad_score_cost_two_items(store):
    ids = sorted(r.feedback_id for r in enrich.pending_items(store).select("feedback_id").collect())
    raising, bad = ids[0], ids[-1]

    def model(batch):
        if raising in set(batch["feedback_id"]):
            raise ValueError("unreadable item")
        scores = [12.5 if i == bad else 0.5 for i in batch["feedback_id"]]
        return batch.assign(sentiment="positive", sentiment_score=scores, topic_label="Other",
                            topic_confidence=0.9, extracted_keywords=[["word"]] * len(batch), summary_sentence="Fine.")

    _, done, failed = enrich.enrich_with_model(store, model, "odd", NOW)
    assert (done, failed) == (len(ids) - 2, 2)
    flags = {r.feedback_id: r.is_processed for r in store.raw().collect()}
    assert not flags[raising] and not flags[bad] and flags[ids[1]]


def test_a_stopped_labelling_run_is_logged_with_its_whole_error(store, monkeypatch):
    def stop(items):
        raise RuntimeError("x" * 10_000)

    monkeypatch.setattr(enrich, "label_items", stop)
    with pytest.raises(RuntimeError):
        enrich.enrich_pending(store, NOW)
    run = store.run_log().first()
    assert run.status == "failed" and run.error_message == "x" * 10_000


def test_original_headings_are_understood(spark):
    rows = spark.createDataFrame([("7", "It broke", "2")], "`Ticket ID` string, `Ticket Description` string, "
                                 "`Customer Satisfaction Rating` string")
    row = profiles.normalize(rows, "support").first()
    assert (row.source_id, row.raw_text, float(row.rating)) == ("7", "It broke", 2.0)
