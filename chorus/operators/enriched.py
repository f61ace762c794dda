"""The master dataset: stored items joined to their label rows.

Both sides grow with the data, so the join is a plain equi-join on
``feedback_id`` and the planner (with adaptive execution) chooses between a
sort-merge and a broadcast join from the measured sizes.  Reports built on
top of it select only the columns they need; column pruning then keeps the
item text out of their scans.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.dates import day_of_week, month_start, week_start

RAW_COLUMNS = ("feedback_id", "source", "raw_text", "rating", "author", "feedback_date",
               "product_name", "ingested_at")
LABEL_COLUMNS = ("sentiment", "sentiment_score", "topic_label", "topic_confidence",
                 "extracted_keywords", "summary_sentence", "processed_at", "ai_model_used")

HIGH_CONFIDENCE = Decimal("0.800")


def feedback_enriched(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per label row whose item is stored, with calendar fields."""
    joined = raw.select(*RAW_COLUMNS).join(
        labels.select("feedback_id", *LABEL_COLUMNS), "feedback_id", "inner")
    day = F.col("feedback_date")
    conf = F.col("topic_confidence")
    return joined.select(
        *RAW_COLUMNS, *LABEL_COLUMNS,
        week_start(day).alias("week_start"),
        month_start(day).alias("month_start"),
        F.year(day).alias("feedback_year"),
        F.month(day).alias("feedback_month"),
        day_of_week(day).alias("day_of_week"),
        F.when(F.col("sentiment") == "positive", 1)
         .when(F.col("sentiment") == "neutral", 0)
         .when(F.col("sentiment") == "negative", -1).alias("sentiment_numeric"),
        F.when(conf >= F.lit(HIGH_CONFIDENCE), 1)
         .when(conf < F.lit(HIGH_CONFIDENCE), 0).alias("is_high_confidence"),
    )


FEEDBACK_ENRICHED_SQL = """
SELECT r.feedback_id, r.source, r.raw_text, r.rating, r.author, r.feedback_date,
       r.product_name, r.ingested_at, p.sentiment, p.sentiment_score, p.topic_label,
       p.topic_confidence, p.extracted_keywords, p.summary_sentence, p.processed_at,
       p.ai_model_used,
       CAST(date_trunc('week', r.feedback_date) AS DATE) AS week_start,
       CAST(date_trunc('month', r.feedback_date) AS DATE) AS month_start,
       CAST(year(r.feedback_date) AS INTEGER) AS feedback_year,
       CAST(month(r.feedback_date) AS INTEGER) AS feedback_month,
       CAST(dayofweek(r.feedback_date) AS INTEGER) AS day_of_week,
       CAST(CASE p.sentiment WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0
            WHEN 'negative' THEN -1 END AS INTEGER) AS sentiment_numeric,
       CAST(p.topic_confidence >= 0.800 AS INTEGER) AS is_high_confidence
FROM raw_feedback r JOIN processed_feedback p ON r.feedback_id = p.feedback_id
"""
