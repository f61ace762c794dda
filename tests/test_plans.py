"""Plan checks: reports read no text, run no Python, and push filters down."""

from __future__ import annotations

import datetime as dt

import pytest

from chorus.plans import jobs

DAY = dt.date(2025, 6, 18)

REPORTS = [
    jobs.weekly_sentiment_trend_job, jobs.topic_distribution_job, jobs.keyword_frequency_job,
    jobs.source_summary_job, jobs.source_negativity_job, jobs.model_audit_job,
    jobs.weekday_volume_job, jobs.processing_backlog_job, jobs.sentiment_share_job,
    jobs.negative_spikes_job, jobs.rolling_sentiment_job, jobs.rolling_net_sentiment_job,
    jobs.top_negative_topics_job, jobs.worst_products_job, jobs.duplicate_keys_job,
    jobs.orphan_labels_job,
]
DATED = [jobs.topic_spikes_job, jobs.top_negative_keywords_job, jobs.dashboard_kpis_job,
         jobs.top_topics_job, jobs.source_share_job, jobs.keyword_cloud_job]


def plan_of(df) -> str:
    # Show scan metadata (pushed filters, read schema) in full.
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", REPORTS + DATED, ids=lambda j: j.__name__)
def test_reports_read_no_text_and_run_no_python(spark, sf_dir, job):
    df = job(spark, sf_dir, DAY) if job in DATED else job(spark, sf_dir)
    plan = plan_of(df)
    assert "raw_text" not in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_slice_filters_reach_the_scan(spark, sf_dir):
    plan = plan_of(jobs.dashboard_slice_job(spark, sf_dir, DAY))
    assert "GreaterThanOrEqual(feedback_date,2025-04-21)" in plan
    assert "LessThan(feedback_date,2025-06-16)" in plan


def test_labelling_runs_no_python(spark, sf_dir):
    from chorus.plans import enrich
    raw = spark.read.parquet(f"{sf_dir}/raw_feedback.parquet")
    plan = plan_of(enrich.label_items(raw))
    assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_materialized_master_dataset_prunes_months(spark, sf_dir, scratch_dir):
    from chorus.plans import dashboard, layout
    from chorus.operators.enriched import feedback_enriched
    from compare import spark_rows
    raw = spark.read.parquet(f"{sf_dir}/raw_feedback.parquet")
    labels = spark.read.parquet(f"{sf_dir}/processed_feedback.parquet")
    live = feedback_enriched(raw, labels)
    layout.write_enriched(live, f"{scratch_dir}/enriched")
    stored = layout.read_enriched(spark, f"{scratch_dir}/enriched")
    assert stored.columns == live.columns
    sliced = dashboard.dashboard_slice(stored, DAY)
    plan = plan_of(sliced)
    assert "PartitionFilters: [isnotnull(month_start" in plan
    assert sorted(spark_rows(sliced), key=repr) == \
        sorted(spark_rows(dashboard.dashboard_slice(live, DAY)), key=repr)


def test_kpis_read_each_table_once(spark, sf_dir):
    plan = plan_of(jobs.dashboard_kpis_job(spark, sf_dir, DAY))
    assert plan.count("FileScan parquet") == 2
