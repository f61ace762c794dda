"""The report jobs against their stated SQL, run in DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt

import pytest

from chorus.operators import enriched, reports, topk, windows
from chorus.plans import jobs
from compare import assert_same_rows

REPORT_DAY = dt.date(2025, 6, 18)

CASES = [
    (jobs.weekly_sentiment_trend_job, reports.WEEKLY_SENTIMENT_TREND_SQL, True),
    (jobs.topic_distribution_job, reports.TOPIC_DISTRIBUTION_SQL, True),
    (jobs.keyword_frequency_job, reports.KEYWORD_FREQUENCY_SQL, True),
    (jobs.source_summary_job, reports.SOURCE_SUMMARY_SQL, True),
    (jobs.source_negativity_job, reports.SOURCE_NEGATIVITY_SQL, True),
    (jobs.model_audit_job, reports.MODEL_AUDIT_SQL, True),
    (jobs.weekday_volume_job, reports.WEEKDAY_VOLUME_SQL, True),
    (jobs.processing_backlog_job, reports.PROCESSING_BACKLOG_SQL, True),
    (jobs.sentiment_share_job, reports.SENTIMENT_SHARE_SQL, True),
    (jobs.negative_spikes_job, windows.NEGATIVE_SPIKES_SQL, True),
    (jobs.rolling_sentiment_job, windows.ROLLING_SENTIMENT_SQL, True),
    (jobs.rolling_net_sentiment_job, windows.ROLLING_NET_SENTIMENT_SQL, True),
    (jobs.top_negative_topics_job, topk.TOP_NEGATIVE_TOPICS_SQL, True),
    (jobs.worst_products_job, topk.WORST_PRODUCTS_SQL, True),
    (jobs.feedback_enriched_job, enriched.FEEDBACK_ENRICHED_SQL, False),
    (jobs.topic_share_trend_job, windows.TOPIC_SHARE_TREND_SQL, True),
    (jobs.product_sentiment_trend_job, windows.PRODUCT_SENTIMENT_TREND_SQL, True),
    (jobs.model_rating_agreement_job, reports.MODEL_RATING_AGREEMENT_SQL, True),
    (jobs.channel_response_backlog_job, reports.CHANNEL_RESPONSE_BACKLOG_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, sf_dir, duck, job, sql, ordered):
    assert_same_rows(job(spark, sf_dir), duck, sql, ordered)


def test_topic_spikes_matches_sql(spark, sf_dir, duck):
    df = jobs.topic_spikes_job(spark, sf_dir, as_of=REPORT_DAY)
    assert_same_rows(df, duck, windows.topic_spikes_sql(REPORT_DAY))


def test_top_negative_keywords_matches_sql(spark, sf_dir, duck):
    df = jobs.top_negative_keywords_job(spark, sf_dir, as_of=REPORT_DAY)
    assert_same_rows(df, duck, topk.top_negative_keywords_sql(REPORT_DAY))
