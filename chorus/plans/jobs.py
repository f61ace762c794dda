"""Runnable jobs over a data folder: each takes ``(spark, folder)``.

``folder`` holds the stored tables as ``<name>.parquet``.  Report jobs are
pure reads; jobs that write (loads, labelling, snapshots, alerts) work on a
feedback store, by default a fresh one under the cluster's checkpoint
directory seeded from the folder's tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.dates import epoch_seconds_to_date, text_to_date, today_utc
from chorus.functions.text import rating_value
from chorus.operators import enriched as en
from chorus.operators import (drivers, evaluation, phases, phrases, quality, reports, themes, topk, triage,
                              windows)
from chorus.operators.ordering import FILE_COL, ROW_COL
from chorus.plans import dashboard
from chorus.sources import exports
from chorus.sources.tables import raw_and_labels, read_table


def enriched_view(spark: SparkSession, folder: str) -> DataFrame:
    raw, labels = raw_and_labels(spark, folder)
    return en.feedback_enriched(raw, labels)


def feedback_enriched_job(spark: SparkSession, folder: str) -> DataFrame:
    return enriched_view(spark, folder)


def weekly_sentiment_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_sentiment_trend(enriched_view(spark, folder))


def topic_distribution_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.topic_distribution(enriched_view(spark, folder))


def keyword_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.keyword_frequency(read_table(spark, folder, "processed_feedback"))


def source_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.source_summary(enriched_view(spark, folder))


def source_negativity_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.source_negativity(enriched_view(spark, folder))


def model_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.model_audit(read_table(spark, folder, "processed_feedback"))


def weekday_volume_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_volume(enriched_view(spark, folder))


def processing_backlog_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.processing_backlog(read_table(spark, folder, "raw_feedback"))


def sentiment_share_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sentiment_share(read_table(spark, folder, "processed_feedback"))


def topic_spikes_job(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return windows.topic_spikes(enriched_view(spark, folder), as_of)


def negative_spikes_job(spark: SparkSession, folder: str) -> DataFrame:
    return windows.negative_spikes(enriched_view(spark, folder))


def rolling_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    return windows.rolling_sentiment(enriched_view(spark, folder))


def rolling_net_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    return windows.rolling_net_sentiment(enriched_view(spark, folder))


def top_negative_topics_job(spark: SparkSession, folder: str) -> DataFrame:
    return topk.top_negative_topics(read_table(spark, folder, "processed_feedback"))


def top_negative_keywords_job(spark: SparkSession, folder: str,
                              as_of: dt.date | None = None) -> DataFrame:
    return topk.top_negative_keywords(enriched_view(spark, folder), as_of)


def worst_products_job(spark: SparkSession, folder: str) -> DataFrame:
    return topk.worst_products(enriched_view(spark, folder))


# Dashboard panels: as_of defaults to today, weeks to 8, all channels and sentiments.

def dashboard_slice_job(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                        weeks: int = 8, source: str | None = None, sentiments=None) -> DataFrame:
    return dashboard.dashboard_slice(enriched_view(spark, folder), as_of, weeks, source, sentiments)


def dashboard_kpis_job(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                       weeks: int = 8, source: str | None = None) -> DataFrame:
    return dashboard.dashboard_kpis(enriched_view(spark, folder), as_of, weeks, source)


def sentiment_trend_series_job(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                               weeks: int = 8, source: str | None = None,
                               sentiments=None) -> DataFrame:
    return dashboard.sentiment_trend_series(enriched_view(spark, folder), as_of, weeks, source,
                                            sentiments)


def top_topics_job(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                   weeks: int = 8, source: str | None = None, sentiments=None) -> DataFrame:
    return dashboard.top_topics(dashboard_slice_job(spark, folder, as_of, weeks, source, sentiments))


def topic_detail_job(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                     weeks: int = 8, source: str | None = None, sentiments=None) -> DataFrame:
    return dashboard.topic_detail(dashboard_slice_job(spark, folder, as_of, weeks, source,
                                                      sentiments))


def source_share_job(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                     weeks: int = 8, source: str | None = None, sentiments=None) -> DataFrame:
    return dashboard.source_share(dashboard_slice_job(spark, folder, as_of, weeks, source,
                                                      sentiments))


def alert_feed_job(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return dashboard.alert_feed(topic_spikes_job(spark, folder, as_of))


def keyword_cloud_job(spark: SparkSession, folder: str, as_of: dt.date | None = None,
                      weeks: int = 8, source: str | None = None) -> DataFrame:
    return dashboard.keyword_cloud(dashboard_slice_job(spark, folder, as_of, weeks, source))


# Channel exports: mapping, cleaning and rule checks over the export tables.

def _normalized(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return exports.canonical_only(exports.canonical_export(spark, folder, table))


def normalize_amazon_job(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized(spark, folder, "amazon_reviews")


def normalize_twitter_job(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized(spark, folder, "airline_tweets")


def normalize_support_job(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized(spark, folder, "support_tickets")


def normalize_yelp_job(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized(spark, folder, "yelp_reviews")


def normalize_clothing_job(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized(spark, folder, "clothing_reviews")


def normalize_sample_job(spark: SparkSession, folder: str) -> DataFrame:
    return _normalized(spark, folder, "manual_feedback")


def _distinct_cells(spark: SparkSession, folder: str, cells: dict[str, tuple[str, ...]]) -> DataFrame:
    frames = [read_table(spark, folder, table).select(F.col(c).alias("value"))
              for table, cols in cells.items() for c in cols]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.filter(F.col("value").isNotNull()).distinct()


def coerce_rating_job(spark: SparkSession, folder: str) -> DataFrame:
    cells = {"amazon_reviews": ("Score",), "support_tickets": ("customer_satisfaction_rating",),
             "yelp_reviews": ("stars",), "clothing_reviews": ("rating",),
             "manual_feedback": ("rating",)}
    values = _distinct_cells(spark, folder, cells)
    return values.select("value", rating_value(F.col("value")).alias("rating"))


def parse_epoch_date_job(spark: SparkSession, folder: str) -> DataFrame:
    values = _distinct_cells(spark, folder, {"amazon_reviews": ("Time",)})
    return values.select("value", epoch_seconds_to_date(F.col("value")).alias("feedback_date"))


def parse_text_date_job(spark: SparkSession, folder: str) -> DataFrame:
    cells = {"support_tickets": ("date_of_purchase",), "yelp_reviews": ("date",),
             "manual_feedback": ("feedback_date",)}
    values = _distinct_cells(spark, folder, cells)
    return values.select("value", text_to_date(F.col("value")).alias("feedback_date"))


def drop_blank_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return exports.canonical_only(quality.drop_blank_text(exports.all_canonical(spark, folder)))


def blank_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.blank_counts(exports.all_canonical(spark, folder))


def truncate_text_job(spark: SparkSession, folder: str) -> DataFrame:
    return exports.canonical_only(exports.cleaned(exports.all_canonical(spark, folder)))


def validate_raw_job(spark: SparkSession, folder: str) -> DataFrame:
    # The texts are judged where they are read; only their places are numbered.
    judged = quality.validate_raw(exports.cleaned(exports.all_canonical(spark, folder)))
    return exports.positioned(judged.select("export", FILE_COL, ROW_COL, "violations")).select("export", "row", "violations")


def validate_processed_job(spark: SparkSession, folder: str) -> DataFrame:
    return quality.validate_processed(read_table(spark, folder, "processed_feedback"))


def duplicate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    raw, labels = raw_and_labels(spark, folder)
    return quality.duplicate_keys(raw, labels)


def orphan_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    raw, labels = raw_and_labels(spark, folder)
    return quality.orphan_labels(labels, raw)


def pending_queue_job(spark: SparkSession, folder: str, k: int | None = None) -> DataFrame:
    return quality.pending_queue(read_table(spark, folder, "raw_feedback"), k)


def sql_views_job(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the report views and read one back through SQL."""
    from chorus.plans.views import register_views
    raw, labels = raw_and_labels(spark, folder)
    register_views(spark, raw, labels)
    return spark.sql("SELECT source, sum(total_feedback) AS total_feedback "
                     "FROM vw_weekly_sentiment_trend GROUP BY source ORDER BY source")


def topic_share_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return windows.topic_share_trend(enriched_view(spark, folder))


def product_sentiment_trend_job(spark: SparkSession, folder: str) -> DataFrame:
    return windows.product_sentiment_trend(enriched_view(spark, folder))


def model_rating_agreement_job(spark: SparkSession, folder: str) -> DataFrame:
    return reports.model_rating_agreement(enriched_view(spark, folder))


def channel_response_backlog_job(spark: SparkSession, folder: str) -> DataFrame:
    raw, labels = raw_and_labels(spark, folder)
    return reports.channel_response_backlog(raw, labels)


def emerging_phrases_job(spark: SparkSession, folder: str, as_of: dt.date | None = None) -> DataFrame:
    return phrases.emerging_phrases(read_table(spark, folder, "raw_feedback"), as_of or today_utc())


def evaluate_models_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.evaluate_models(read_table(spark, folder, "processed_feedback"),
                                      read_table(spark, folder, "item_annotations"))


def discover_themes_job(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    return themes.discover_themes(read_table(spark, folder, "raw_feedback"), k)


def calibrate_confidence_job(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.calibrated_confidence(read_table(spark, folder, "processed_feedback"),
                                            read_table(spark, folder, "item_annotations"))


def product_turning_points_job(spark: SparkSession, folder: str, min_reviews: int = 5) -> DataFrame:
    return phases.product_phases(enriched_view(spark, folder), min_reviews)


def rating_drivers_job(spark: SparkSession, folder: str) -> DataFrame:
    return drivers.rating_drivers(*raw_and_labels(spark, folder))


def explain_topic_spikes_job(spark: SparkSession, folder: str, as_of: dt.date | None = None, k: int = 10) -> DataFrame:
    return drivers.explain_topic_spikes(enriched_view(spark, folder), as_of or today_utc(), k)


def route_tickets_job(spark: SparkSession, folder: str) -> DataFrame:
    return triage.route_tickets(read_table(spark, folder, "support_tickets"), *raw_and_labels(spark, folder),
                                read_table(spark, folder, "annotated_feedback"))


def suspect_labels_job(spark: SparkSession, folder: str) -> DataFrame:
    return triage.suspect_labels(*raw_and_labels(spark, folder), read_table(spark, folder, "annotated_feedback"))
