"""Summaries and trends that follow new rows instead of being computed anew."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from chorus.operators import reports
from chorus.operators.enriched import feedback_enriched
from chorus.plans import snapshots, store_jobs
from chorus.sources.tables import raw_and_labels
from chorus.streaming import trend
from folders import data_root

LAST, NOW, LATER = (dt.datetime(2025, 6, day) for day in (16, 24, 25))
VALUES = ("week_start", "source", "total_feedback", "positive_count", "neutral_count", "negative_count", "positive_pct",
          "negative_pct", "avg_sentiment_score", "top_topic", "top_topic_count")


def by_key(rows):
    return {(r.week_start, r.source): r for r in rows.collect()}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_a_refresh_rewrites_changed_weeks_only(spark, scratch_dir, name):
    folder, root = os.path.join(data_root(), name), os.path.join(scratch_dir, "store")
    store = store_jobs.seeded_store(spark, folder, root)
    raw, labels = store.feedback()
    old = by_key(snapshots.weekly_summary_rows(feedback_enriched(
        raw.filter(F.col("ingested_at") <= LAST), labels.filter(F.col("processed_at") <= LAST)), LAST))
    changes = by_key(store_jobs.refresh_weekly_summary_job(spark, folder, LAST, root, NOW))
    stored = by_key(store.weekly_summary())
    full = by_key(snapshots.weekly_summary_rows(feedback_enriched(raw, labels), NOW))
    plain = lambda rows: {k: tuple(str(r[c]) for c in VALUES) for k, r in rows.items()}
    assert plain(stored) == plain(full)
    was = plain(old)
    assert set(changes) == {k for k, v in plain(stored).items() if was.get(k) != v} and changes
    for key, r in changes.items():
        assert r.new_total_feedback == stored[key].total_feedback and stored[key].computed_at == NOW
        assert r.old_total_feedback == (old[key].total_feedback if key in old else None)
        assert r.old_top_topic == (old[key].top_topic if key in old else None)
    gained = {week for week, _ in changes}
    assert all(r.computed_at == LAST for (week, _), r in stored.items() if week not in gained)
    assert snapshots.refresh_changed_weeks(store, LAST, LATER).count() == 0
    assert by_key(store.weekly_summary()) == stored


def test_one_late_row_changes_one_week(spark, tiny_dir, scratch_dir):
    store = store_jobs.seeded_store(spark, tiny_dir, os.path.join(scratch_dir, "store"))
    snapshots.refresh_weekly_summary(store, NOW)
    raw, labels = store.feedback()
    item = raw.join(labels, "feedback_id", "left_semi").filter("feedback_date IS NOT NULL").orderBy("feedback_id").first()
    late = labels.filter(F.col("feedback_id") == item.feedback_id).limit(1) \
        .withColumn("processed_at", F.lit(LATER)).withColumn("processed_id", F.lit(10 ** 12))
    store.append("processed_feedback", late, "late")
    changes = snapshots.refresh_changed_weeks(store, NOW, LATER).collect()
    monday = item.feedback_date - dt.timedelta(days=item.feedback_date.weekday())
    assert {(r.week_start, r.source) for r in changes} == {(monday, None), (monday, item.source)}


def test_labels_count_once_and_wait_for_their_items(spark, sf_dir, scratch_dir):
    raw, labels = raw_and_labels(spark, sf_dir)
    table = os.path.join(scratch_dir, "trend")
    early = raw.filter(F.col("feedback_id") % 3 != 0)
    parts = [labels.filter(F.col("processed_id") % 2 == n) for n in (0, 1)]
    trend.merge_labels(spark, table, 0, parts[0], early)
    trend.merge_labels(spark, table, 1, parts[1], early)
    want = [tuple(r) for r in reports.weekly_sentiment_trend(feedback_enriched(raw, labels)).collect()]
    assert [tuple(r) for r in trend.read_trend(spark, table, raw).collect()] == want
    partly = [tuple(r) for r in reports.weekly_sentiment_trend(feedback_enriched(early, labels)).collect()]
    assert [tuple(r) for r in trend.read_trend(spark, table).collect()] == partly
    # The batch is repeated after all items have come, then one without labels follows.
    for epoch in (1, 1, 2):
        trend.merge_labels(spark, table, epoch, parts[1] if epoch == 1 else labels.limit(0), raw)
        assert [tuple(r) for r in trend.read_trend(spark, table).collect()] == want
