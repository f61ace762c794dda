"""Loads, snapshots, alerts and deletes on a feedback store in a temp folder."""

from __future__ import annotations

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

import brute
from chorus.operators import reports
from chorus.operators.enriched import feedback_enriched
from chorus.plans import ingest, snapshots, store_jobs
from chorus.sources import exports
from chorus.sources.profiles import PROFILES
from chorus.schemas import EXPORT_PROFILES
from chorus.sources.store import FeedbackStore
from compare import spark_rows

NOW = dt.datetime(2025, 6, 24, 2, 0, 0)
LATER = dt.datetime(2025, 6, 25, 2, 0, 0)
DAY = dt.date(2025, 6, 18)


@pytest.fixture()
def store(spark, tiny_dir, scratch_dir):
    return store_jobs.seeded_store(spark, tiny_dir, os.path.join(scratch_dir, "store"))


def expected_quarantine(folder: str) -> int:
    """Brute-force count of cleaned export rows breaking the rating rule."""
    bad = 0
    for table, profile in EXPORT_PROFILES.items():
        p = PROFILES[profile]
        for rec in pd.read_parquet(os.path.join(folder, f"{table}.parquet")).to_dict("records"):
            if not brute.has_text(brute.cell(rec.get(p.text_col))) or not p.rating_col:
                continue
            rating = brute.rating(brute.cell(rec.get(p.rating_col)))
            bad += rating is not None and not (1 <= rating <= 5)
    return bad


def expected_load(folder: str) -> list[tuple]:
    """Brute-force load: cleaned, valid, first per key, not stored."""
    raw = pd.read_parquet(os.path.join(folder, "raw_feedback.parquet"))
    stored = {(s, i) for s, i in zip(raw.source, raw.source_id) if i is not None}
    out = []
    for table, profile in EXPORT_PROFILES.items():
        p = PROFILES[profile]
        seen = set()
        for rec in pd.read_parquet(os.path.join(folder, f"{table}.parquet")).to_dict("records"):
            text = brute.cell(rec.get(p.text_col))
            if not brute.has_text(text):
                continue
            sid = brute.cell(rec.get(p.id_col)) if p.id_col else None
            rating = brute.rating(brute.cell(rec.get(p.rating_col))) if p.rating_col else None
            if rating is not None and not (1 <= rating <= 5):
                continue
            if sid is not None:
                if (p.source, sid) in stored or (p.source, sid) in seen:
                    continue
                seen.add((p.source, sid))
            out.append((p.source, sid, text[:10_000]))
    return sorted(out, key=repr)


def test_ingest_exports_laws(spark, tiny_dir, store):
    before_max = store.raw().agg(F.max("feedback_id")).first()[0]
    before = store.raw().count()
    result = ingest.ingest_exports(store, exports.all_canonical(spark, tiny_dir), NOW, run="first")
    rows = result.appended.collect()
    assert sorted(((r.source, r.source_id, r.raw_text) for r in rows), key=repr) == \
        expected_load(tiny_dir)
    ids = [r.feedback_id for r in rows]
    assert len(set(ids)) == len(ids) and min(ids) == before_max + 1
    assert max(ids) == before_max + len(ids)
    assert all(r.ingested_at == NOW and r.is_processed is False for r in rows)
    assert store.raw().count() == before + result.count
    run = store.run_log().collect()
    assert len(run) == 1 and run[0].rows_ingested == result.count and run[0].status == "success"
    assert result.quarantined.count() == expected_quarantine(tiny_dir)

    # A restart of the same load replaces its own partition: nothing twice.
    again = ingest.ingest_exports(store, exports.all_canonical(spark, tiny_dir), NOW, run="first")
    assert again.count == result.count and store.raw().count() == before + result.count
    assert store.run_log().count() == 1

    # A later load of the same files adds only rows without an id.
    later = ingest.ingest_exports(store, exports.all_canonical(spark, tiny_dir), LATER)
    assert later.count == sum(1 for r in rows if r.source_id is None)
    assert store.run_log().count() == 2


def test_ingest_fail_mode_rejects_whole_exports(spark, sf_dir, scratch_dir):
    store = store_jobs.seeded_store(spark, sf_dir, os.path.join(scratch_dir, "store"))
    result = ingest.ingest_exports(store, exports.all_canonical(spark, sf_dir), NOW,
                                   on_error="fail")
    assert result.status == "failed" and "rejected exports" in result.error
    loaded = {r.source for r in result.appended.select("source").distinct().collect()}
    bad = {t for t in result.error.split(": ")[1].split(", ")}
    assert not loaded & {PROFILES[EXPORT_PROFILES[t]].source for t in bad}
    assert store.run_log().first().status == "failed"


def test_append_new_feedback_twice(spark, tiny_dir, store):
    batch = exports.cleaned(exports.canonical_export(spark, tiny_dir, "manual_feedback"))
    first, n1 = ingest.append_new_feedback(store, batch, NOW)
    second, n2 = ingest.append_new_feedback(store, batch, LATER)
    assert n1 > 0 and n2 == sum(1 for r in first.collect() if r.source_id is None)
    empty, n0 = ingest.append_new_feedback(store, batch.limit(0), dt.datetime(2025, 7, 1))
    assert n0 == 0


def test_surrogate_keys(spark, tiny_dir):
    rows = store_jobs.surrogate_keys_job(spark, tiny_dir).orderBy("position").collect()
    top = pd.read_parquet(os.path.join(tiny_dir, "raw_feedback.parquet")).feedback_id.max()
    n = len(pd.read_parquet(os.path.join(tiny_dir, "manual_feedback.parquet")))
    assert [r.position for r in rows] == list(range(1, n + 1))
    assert [r.feedback_id for r in rows] == [top + i for i in range(1, n + 1)]


def test_numbering_does_not_depend_on_partitioning(spark, tiny_dir):
    from chorus.operators.ordering import number_rows
    base = exports.read_export(spark, tiny_dir, "amazon_reviews")
    a = spark_rows(number_rows(base, block_size=7).select("Id", "position").orderBy("position"))
    b = spark_rows(number_rows(base.repartition(5), block_size=3).select("Id", "position")
                   .orderBy("position"))
    assert a == b and [r[1] for r in a] == list(range(1, len(a) + 1))


def test_weekly_summary(spark, store):
    table = snapshots.refresh_weekly_summary(store, NOW)
    rows = table.collect()
    per_week = {}
    for r in rows:
        if r.source is not None:
            per_week.setdefault(r.week_start, [0, 0, 0, 0])
            for i, c in enumerate(("total_feedback", "positive_count", "neutral_count",
                                   "negative_count")):
                per_week[r.week_start][i] += r[c]
    overall = {r.week_start: [r.total_feedback, r.positive_count, r.neutral_count,
                              r.negative_count] for r in rows if r.source is None}
    assert overall == per_week
    assert len({r.summary_id for r in rows}) == len(rows)
    trend = spark_rows(reports.weekly_sentiment_trend(
        feedback_enriched(store.raw(), store.labels())))
    mine = sorted((r.week_start, r.source, r.total_feedback, r.positive_count, r.neutral_count,
                   r.negative_count, r.positive_pct, r.negative_pct, r.avg_sentiment_score)
                  for r in rows if r.source is not None)
    assert mine == sorted(trend)
    # A rerun of some weeks replaces only those weeks.
    week = rows[0].week_start
    snapshots.refresh_weekly_summary(store, LATER, weeks=[week])
    after = store.weekly_summary().collect()
    assert len(after) == len(rows)
    assert all((r.computed_at == LATER) == (r.week_start == week) for r in after)


def test_spike_alerts_once_and_acknowledge(spark, sf_dir, scratch_dir):
    store = store_jobs.seeded_store(spark, sf_dir, os.path.join(scratch_dir, "store"))
    table, rejects = snapshots.spike_alerts(store, DAY, NOW)
    alerts = table.collect()
    assert alerts and all(0 < r.pct_change < 10_000 and not r.is_acknowledged for r in alerts)
    again, _ = snapshots.spike_alerts(store, DAY, LATER)
    assert again.count() == len(alerts)
    assert all(r.pct_change is None or r.pct_change >= 10_000 for r in rejects.collect())
    pick = spark.createDataFrame([(alerts[0].week_start, alerts[0].topic_label),
                                  (DAY, "no such topic")], "week_start date, topic_label string")
    acked = {r.alert_id: r for r in snapshots.acknowledge_alerts(store, pick).collect()}
    assert acked[alerts[0].alert_id].is_acknowledged
    assert all(not acked[r.alert_id].is_acknowledged for r in alerts[1:])
    twice = {r.alert_id: r for r in snapshots.acknowledge_alerts(store, pick).collect()}
    assert twice == acked
    # Acknowledgements survive a later detection run.
    kept, _ = snapshots.spike_alerts(store, DAY, LATER)
    assert {r.alert_id: r.is_acknowledged for r in kept.collect()} == \
        {k: v.is_acknowledged for k, v in acked.items()}


def test_cascade_delete(spark, store):
    raw_ids = [r.feedback_id for r in store.raw().select("feedback_id").collect()]
    orphan = store.labels().join(store.raw(), "feedback_id", "left_anti").select("feedback_id")
    chosen = [i for i in raw_ids if i % 7 == 0] + [r.feedback_id for r in orphan.collect()] + [-5]
    ids = spark.createDataFrame([(i,) for i in chosen], "feedback_id long")
    labels_before = store.labels().count()
    raw_before = store.raw().count()
    removed = snapshots.cascade_delete(store, ids).collect()
    raw_removed = {r.row_id for r in removed if r.table_name == "raw_feedback"}
    lab_removed = {r.row_id for r in removed if r.table_name == "processed_feedback"}
    assert raw_removed == {i for i in raw_ids if i % 7 == 0}
    assert store.raw().count() == raw_before - len(raw_removed)
    assert store.labels().count() == labels_before - len(lab_removed)
    assert store.labels().join(ids, "feedback_id", "left_semi").count() == 0
    assert snapshots.cascade_delete(store, ids).count() == 0


def test_new_store_is_empty(spark, scratch_dir):
    store = FeedbackStore.create(spark, os.path.join(scratch_dir, "empty"))
    assert store.raw().count() == 0 and store.labels().count() == 0
    assert store.alerts().count() == 0 and store.weekly_summary().count() == 0
    assert store.run_log().count() == 0 and store.quarantine().count() == 0


def test_defaults_fill_omitted_columns(spark):
    from chorus.schemas import RUN_LOG
    from chorus.sources.store import conform
    row = spark.createDataFrame([(7,)], "run_id long")
    got = conform(row, RUN_LOG, "run_log", NOW).first()
    assert (got.run_started_at, got.status, got.triggered_by, got.rows_ingested) == \
        (NOW, "running", "manual", 0)


def test_sql_views(spark, sf_dir):
    from chorus.plans import jobs
    from chorus.plans.views import VIEW_NAMES
    rows = jobs.sql_views_job(spark, sf_dir).collect()
    assert rows and all(spark.catalog.tableExists(v) for v in VIEW_NAMES)
    assert spark.sql("SELECT count(*) FROM vw_keyword_frequency").first()[0] > 0


def test_dry_run_writes_nothing(spark, tiny_dir, store):
    before = store.raw().count()
    preview = ingest.ingest_exports(store, exports.all_canonical(spark, tiny_dir), NOW,
                                    dry_run=True)
    rows = preview.collect()
    assert rows and all(1 <= r.position <= 3 for r in rows)
    assert store.raw().count() == before and store.run_log().count() == 0


def test_unfinished_generation_is_invisible(spark, store):
    raw_before = store.raw().count()
    labels_before = store.labels().count()
    # A delete that stopped after writing the next item table but before its
    # marker: readers still see the previous, complete pair.
    half = store.read_with_batch("raw_feedback").limit(5)
    half.write.mode("overwrite").partitionBy("batch").parquet(
        f"{store.root}/gen={store.generation() + 1}/raw_feedback")
    assert store.raw().count() == raw_before and store.labels().count() == labels_before
