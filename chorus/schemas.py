"""Table layouts and value domains of the feedback store."""

from __future__ import annotations

from pyspark.sql import types as T

# Channels a stored item may come from.
SOURCES = ("amazon_review", "twitter", "support_ticket", "yelp", "clothing_review", "manual")

SENTIMENTS = ("positive", "neutral", "negative")

# The topic taxonomy, in its documented order (used to break ties).
TOPICS = (
    "UI/UX Issue", "Performance Issue", "Bug / Error", "Billing Issue",
    "Feature Request", "Feature Praise", "Customer Support", "General Positive",
    "General Negative", "Shipping / Delivery", "Other",
)

SEVERITIES = ("info", "warning", "critical")
RUN_STATUSES = ("running", "success", "failed")

PROCESSING_VERSION = "v1.0"

RAW_FEEDBACK = T.StructType([
    T.StructField("feedback_id", T.LongType(), False),
    T.StructField("source", T.StringType(), False),
    T.StructField("source_id", T.StringType(), True),
    T.StructField("raw_text", T.StringType(), False),
    T.StructField("rating", T.DecimalType(2, 1), True),
    T.StructField("author", T.StringType(), True),
    T.StructField("feedback_date", T.DateType(), True),
    T.StructField("product_name", T.StringType(), True),
    T.StructField("ingested_at", T.TimestampType(), False),
    T.StructField("is_processed", T.BooleanType(), False),
])

PROCESSED_FEEDBACK = T.StructType([
    T.StructField("processed_id", T.LongType(), False),
    T.StructField("feedback_id", T.LongType(), False),
    T.StructField("sentiment", T.StringType(), False),
    T.StructField("sentiment_score", T.DecimalType(4, 3), True),
    T.StructField("topic_label", T.StringType(), False),
    T.StructField("topic_confidence", T.DecimalType(4, 3), True),
    T.StructField("extracted_keywords", T.ArrayType(T.StringType(), True), True),
    T.StructField("summary_sentence", T.StringType(), True),
    T.StructField("ai_model_used", T.StringType(), True),
    T.StructField("processed_at", T.TimestampType(), False),
    T.StructField("processing_version", T.StringType(), True),
])

WEEKLY_SUMMARY = T.StructType([
    T.StructField("summary_id", T.LongType(), False),
    T.StructField("week_start", T.DateType(), False),
    T.StructField("source", T.StringType(), True),
    T.StructField("total_feedback", T.LongType(), False),
    T.StructField("positive_count", T.LongType(), False),
    T.StructField("neutral_count", T.LongType(), False),
    T.StructField("negative_count", T.LongType(), False),
    T.StructField("positive_pct", T.DecimalType(5, 2), True),
    T.StructField("negative_pct", T.DecimalType(5, 2), True),
    T.StructField("avg_sentiment_score", T.DecimalType(5, 3), True),
    T.StructField("top_topic", T.StringType(), True),
    T.StructField("top_topic_count", T.LongType(), True),
    T.StructField("computed_at", T.TimestampType(), False),
])

TOPIC_SPIKE_ALERTS = T.StructType([
    T.StructField("alert_id", T.LongType(), False),
    T.StructField("detected_at", T.TimestampType(), False),
    T.StructField("week_start", T.DateType(), False),
    T.StructField("topic_label", T.StringType(), False),
    T.StructField("current_count", T.LongType(), False),
    T.StructField("previous_count", T.LongType(), False),
    T.StructField("pct_change", T.DecimalType(6, 2), False),
    T.StructField("severity", T.StringType(), False),
    T.StructField("is_acknowledged", T.BooleanType(), False),
])

RUN_LOG = T.StructType([
    T.StructField("run_id", T.LongType(), False),
    T.StructField("run_started_at", T.TimestampType(), False),
    T.StructField("run_completed_at", T.TimestampType(), True),
    T.StructField("rows_ingested", T.LongType(), True),
    T.StructField("rows_processed", T.LongType(), True),
    T.StructField("rows_failed", T.LongType(), True),
    T.StructField("status", T.StringType(), False),
    T.StructField("error_message", T.StringType(), True),
    T.StructField("triggered_by", T.StringType(), True),
])

# Canonical columns every channel profile maps to, before ids and stamps.
CANONICAL_COLUMNS = ("source", "source_id", "raw_text", "rating", "author",
                     "feedback_date", "product_name")

# Channel export tables and the profile that reads each.
EXPORT_PROFILES = {
    "amazon_reviews": "amazon",
    "airline_tweets": "twitter",
    "support_tickets": "support",
    "yelp_reviews": "yelp",
    "clothing_reviews": "clothing",
    "manual_feedback": "sample",
}
