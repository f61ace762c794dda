"""Dashboard panel datasets against their stated SQL on the report day."""

from __future__ import annotations

import datetime as dt

import pytest

from chorus.operators import windows
from chorus.plans import dashboard as db
from chorus.plans import jobs
from compare import assert_same_rows, spark_rows

DAY = dt.date(2025, 6, 18)

CASES = [
    (jobs.dashboard_slice_job, db.slice_sql(DAY), False),
    (jobs.dashboard_kpis_job, db.dashboard_kpis_sql(DAY), True),
    (jobs.sentiment_trend_series_job, db.sentiment_trend_series_sql(DAY), True),
    (jobs.top_topics_job, db.top_topics_sql(DAY), True),
    (jobs.topic_detail_job, db.topic_detail_sql(DAY), True),
    (jobs.source_share_job, db.source_share_sql(DAY), True),
    (jobs.alert_feed_job, db.alert_feed_sql(windows.topic_spikes_sql(DAY)), True),
    (jobs.keyword_cloud_job, db.keyword_cloud_sql(DAY), True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_panel_matches_sql(spark, sf_dir, duck, job, sql, ordered):
    assert_same_rows(job(spark, sf_dir, as_of=DAY), duck, sql, ordered)


def test_hidden_series_leave_shares_unchanged(spark, sf_dir):
    every = {(r[0], r[1]): r[2] for r in spark_rows(jobs.sentiment_trend_series_job(spark, sf_dir, DAY))}
    some = spark_rows(jobs.sentiment_trend_series_job(spark, sf_dir, DAY, sentiments=["negative"]))
    assert some and all(r[1] == "negative" and every[(r[0], r[1])] == r[2] for r in some)


def test_period_must_be_supported(spark, sf_dir):
    with pytest.raises(ValueError):
        jobs.dashboard_slice_job(spark, sf_dir, DAY, weeks=5)


def test_source_filter_narrows_the_slice(spark, sf_dir):
    rows = jobs.dashboard_slice_job(spark, sf_dir, DAY, source="yelp")
    assert {r.source for r in rows.select("source").distinct().collect()} == {"yelp"}


def test_kpis_for_one_channel_match_sql(spark, sf_dir, duck):
    df = jobs.dashboard_kpis_job(spark, sf_dir, as_of=DAY, source="yelp")
    assert_same_rows(df, duck, db.dashboard_kpis_sql(DAY, source="yelp"))
