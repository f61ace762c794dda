"""Grouped reports over the master dataset and the label table.

All of them are single aggregations whose group keys have few values
(weeks, channels, topics, models), so Spark's partial aggregation collapses
each task's rows before the shuffle and a skewed key costs nothing extra.
Shares and means use the exact integer rounding of ``functions.numeric``.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus import sqltext as sq
from chorus.functions.numeric import count_where, exact_mean, pct

SCORE_SCALE = 3  # sentiment_score and topic_confidence are decimal(4,3)



def is_sentiment(value: str):
    return F.col("sentiment") == value


def _sentiment_counts() -> list:
    return [
        F.count(F.lit(1)).alias("total_feedback"),
        count_where(is_sentiment("positive")).alias("positive_count"),
        count_where(is_sentiment("neutral")).alias("neutral_count"),
        count_where(is_sentiment("negative")).alias("negative_count"),
        exact_mean(F.col("sentiment_score"), SCORE_SCALE, 3, "decimal(4,3)")
        .alias("avg_sentiment_score"),
    ]


def weekly_sentiment_trend(enriched: DataFrame) -> DataFrame:
    """Per (week, source) over dated rows: sentiment counts, shares, mean score."""
    agg = (enriched.filter(F.col("feedback_date").isNotNull())
           .groupBy("week_start", "source").agg(*_sentiment_counts()))
    return agg.select(
        "week_start", "source", "total_feedback", "positive_count", "neutral_count",
        "negative_count",
        pct(F.col("positive_count"), F.col("total_feedback")).alias("positive_pct"),
        pct(F.col("negative_count"), F.col("total_feedback")).alias("negative_pct"),
        "avg_sentiment_score",
    ).orderBy(F.col("week_start").desc(), F.col("source").asc())


WEEKLY_SENTIMENT_TREND_SQL = f"""
WITH {sq.ENRICHED_CTE},
g AS (
    SELECT week_start, source, count(*) AS total_feedback,
           {sq.count_where("sentiment = 'positive'")} AS positive_count,
           {sq.count_where("sentiment = 'neutral'")} AS neutral_count,
           {sq.count_where("sentiment = 'negative'")} AS negative_count,
           {sq.mean("sentiment_score", 3, 3, "DECIMAL(4,3)")} AS avg_sentiment_score
    FROM enriched WHERE feedback_date IS NOT NULL GROUP BY week_start, source
)
SELECT week_start, source, CAST(total_feedback AS BIGINT) AS total_feedback,
       positive_count, neutral_count, negative_count,
       {sq.pct("positive_count", "total_feedback")} AS positive_pct,
       {sq.pct("negative_count", "total_feedback")} AS negative_pct,
       avg_sentiment_score
FROM g ORDER BY week_start DESC, source
"""


def topic_distribution(enriched: DataFrame) -> DataFrame:
    """Per (topic, sentiment, week, source), undated rows included."""
    agg = enriched.groupBy("topic_label", "sentiment", "week_start", "source").agg(
        F.count(F.lit(1)).alias("feedback_count"),
        exact_mean(F.col("topic_confidence"), SCORE_SCALE, 3, "decimal(4,3)").alias("avg_confidence"),
        exact_mean(F.col("sentiment_score"), SCORE_SCALE, 3, "decimal(4,3)").alias("avg_sentiment_score"),
    )
    return agg.orderBy(F.col("week_start").desc_nulls_first(), F.col("feedback_count").desc(),
                       "topic_label", "sentiment", "source")


TOPIC_DISTRIBUTION_SQL = f"""
WITH {sq.ENRICHED_CTE}
SELECT topic_label, sentiment, week_start, source, CAST(count(*) AS BIGINT) AS feedback_count,
       {sq.mean("topic_confidence", 3, 3, "DECIMAL(4,3)")} AS avg_confidence,
       {sq.mean("sentiment_score", 3, 3, "DECIMAL(4,3)")} AS avg_sentiment_score
FROM enriched GROUP BY topic_label, sentiment, week_start, source
ORDER BY week_start DESC NULLS FIRST, feedback_count DESC, topic_label, sentiment, source
"""


def counted_keywords(labels: DataFrame, min_chars: int, *keep: str) -> DataFrame:
    """One row per counted keyword occurrence (NULL and short elements skipped)."""
    exploded = labels.select(*keep, F.explode("extracted_keywords").alias("keyword"))
    return exploded.filter(F.col("keyword").isNotNull() & (F.length("keyword") >= min_chars))


def keyword_frequency(labels: DataFrame) -> DataFrame:
    """Keyword occurrences of 3+ characters per (keyword, sentiment, topic)."""
    counted = counted_keywords(labels, 3, "sentiment", "topic_label")
    agg = counted.groupBy("keyword", "sentiment", "topic_label").agg(
        F.count(F.lit(1)).alias("frequency"))
    return agg.orderBy(F.col("frequency").desc(), "keyword", "sentiment", "topic_label")


KEYWORD_FREQUENCY_SQL = """
SELECT kw AS keyword, sentiment, topic_label, CAST(count(*) AS BIGINT) AS frequency
FROM (SELECT unnest(extracted_keywords) AS kw, sentiment, topic_label FROM processed_feedback) k
WHERE kw IS NOT NULL AND length(kw) >= 3
GROUP BY kw, sentiment, topic_label
ORDER BY frequency DESC, keyword, sentiment, topic_label
"""


def source_summary(enriched: DataFrame) -> DataFrame:
    """Per channel: volume, sentiment counts, mean score and date range."""
    agg = enriched.groupBy("source").agg(
        F.count(F.lit(1)).alias("total_feedback"),
        count_where(is_sentiment("positive")).alias("positive_count"),
        count_where(is_sentiment("negative")).alias("negative_count"),
        exact_mean(F.col("sentiment_score"), SCORE_SCALE, 3, "decimal(4,3)").alias("avg_sentiment_score"),
        F.min("feedback_date").alias("earliest_feedback"),
        F.max("feedback_date").alias("latest_feedback"),
    )
    return agg.orderBy(F.col("total_feedback").desc(), "source")


SOURCE_SUMMARY_SQL = f"""
WITH {sq.ENRICHED_CTE}
SELECT source, CAST(count(*) AS BIGINT) AS total_feedback,
       {sq.count_where("sentiment = 'positive'")} AS positive_count,
       {sq.count_where("sentiment = 'negative'")} AS negative_count,
       {sq.mean("sentiment_score", 3, 3, "DECIMAL(4,3)")} AS avg_sentiment_score,
       min(feedback_date) AS earliest_feedback, max(feedback_date) AS latest_feedback
FROM enriched GROUP BY source ORDER BY total_feedback DESC, source
"""


def source_negativity(enriched: DataFrame) -> DataFrame:
    """Per channel: negative count, its share and the mean score."""
    agg = enriched.groupBy("source").agg(
        F.count(F.lit(1)).alias("total"),
        count_where(is_sentiment("negative")).alias("negative"),
        exact_mean(F.col("sentiment_score"), SCORE_SCALE, 3, "decimal(4,3)").alias("avg_score"),
    )
    return agg.select(
        "source", "total", "negative",
        pct(F.col("negative"), F.col("total")).alias("negative_pct"), "avg_score",
    ).orderBy(F.col("negative_pct").desc(), "source")


SOURCE_NEGATIVITY_SQL = f"""
WITH {sq.ENRICHED_CTE},
g AS (SELECT source, CAST(count(*) AS BIGINT) AS total,
             {sq.count_where("sentiment = 'negative'")} AS negative,
             {sq.mean("sentiment_score", 3, 3, "DECIMAL(4,3)")} AS avg_score
      FROM enriched GROUP BY source)
SELECT source, total, negative, {sq.pct("negative", "total")} AS negative_pct, avg_score
FROM g ORDER BY negative_pct DESC, source
"""

VERY_HIGH_CONFIDENCE = Decimal("0.900")


def model_audit(labels: DataFrame) -> DataFrame:
    """Per labelling model (NULL included): confidence and magnitude means."""
    conf = F.col("topic_confidence")
    agg = labels.groupBy("ai_model_used").agg(
        F.count(F.lit(1)).alias("total_processed"),
        exact_mean(conf, SCORE_SCALE, 3, "decimal(4,3)").alias("avg_topic_confidence"),
        exact_mean(F.abs(F.col("sentiment_score")), SCORE_SCALE, 3, "decimal(4,3)")
        .alias("avg_sentiment_magnitude"),
        count_where(conf >= F.lit(VERY_HIGH_CONFIDENCE)).alias("high_confidence_count"),
    )
    return agg.select(
        "ai_model_used", "total_processed", "avg_topic_confidence", "avg_sentiment_magnitude",
        "high_confidence_count",
        pct(F.col("high_confidence_count"), F.col("total_processed")).alias("high_confidence_pct"),
    ).orderBy(F.col("total_processed").desc(), F.col("ai_model_used").asc_nulls_last())


MODEL_AUDIT_SQL = f"""
WITH g AS (
    SELECT ai_model_used, CAST(count(*) AS BIGINT) AS total_processed,
           {sq.mean("topic_confidence", 3, 3, "DECIMAL(4,3)")} AS avg_topic_confidence,
           {sq.mean("abs(sentiment_score)", 3, 3, "DECIMAL(4,3)")} AS avg_sentiment_magnitude,
           {sq.count_where("topic_confidence >= 0.900")} AS high_confidence_count
    FROM processed_feedback GROUP BY ai_model_used)
SELECT ai_model_used, total_processed, avg_topic_confidence, avg_sentiment_magnitude,
       high_confidence_count,
       {sq.pct("high_confidence_count", "total_processed")} AS high_confidence_pct
FROM g ORDER BY total_processed DESC, ai_model_used NULLS LAST
"""


def weekday_volume(enriched: DataFrame) -> DataFrame:
    """Dated volume and mean score per day of week (Sunday = 0)."""
    dated = enriched.filter(F.col("feedback_date").isNotNull())
    agg = dated.groupBy(F.col("day_of_week").alias("day_num")).agg(
        F.rpad(F.date_format(F.min("feedback_date"), "EEEE"), 9, " ").alias("day_name"),
        F.count(F.lit(1)).alias("total_feedback"),
        exact_mean(F.col("sentiment_score"), SCORE_SCALE, 3, "decimal(4,3)").alias("avg_sentiment"),
    )
    return agg.select("day_name", "day_num", "total_feedback", "avg_sentiment").orderBy("day_num")


WEEKDAY_VOLUME_SQL = f"""
WITH {sq.ENRICHED_CTE}
SELECT rpad(dayname(min(feedback_date)), 9, ' ') AS day_name,
       CAST(dayofweek(feedback_date) AS INTEGER) AS day_num,
       CAST(count(*) AS BIGINT) AS total_feedback,
       {sq.mean("sentiment_score", 3, 3, "DECIMAL(4,3)")} AS avg_sentiment
FROM enriched WHERE feedback_date IS NOT NULL
GROUP BY dayofweek(feedback_date) ORDER BY day_num
"""


def processing_backlog(raw: DataFrame) -> DataFrame:
    """One row: stored, processed and pending counts with the processed share."""
    flag = F.col("is_processed")
    agg = raw.agg(
        F.count(F.lit(1)).alias("total_raw"),
        F.sum(F.when(flag, 1).otherwise(0)).cast("long").alias("processed"),
        F.sum(F.when(~flag, 1).otherwise(0)).cast("long").alias("pending"),
    )
    return agg.select("total_raw", "processed", "pending",
                      pct(F.col("processed"), F.col("total_raw")).alias("processing_pct"))


PROCESSING_BACKLOG_SQL = f"""
WITH g AS (
    SELECT CAST(count(*) AS BIGINT) AS total_raw,
           CAST(sum(CASE WHEN is_processed THEN 1 ELSE 0 END) AS BIGINT) AS processed,
           CAST(sum(CASE WHEN NOT is_processed THEN 1 ELSE 0 END) AS BIGINT) AS pending
    FROM raw_feedback)
SELECT total_raw, processed, pending, {sq.pct("processed", "total_raw")} AS processing_pct FROM g
"""


def sentiment_share(labels: DataFrame) -> DataFrame:
    """Label rows per sentiment and their share of all label rows."""
    counts = labels.groupBy("sentiment").agg(F.count(F.lit(1)).alias("total"))
    # The window runs over the aggregate: one row per sentiment value.
    grand = F.sum("total").over(Window.partitionBy())
    return counts.select(
        "sentiment", "total", pct(F.col("total"), grand).alias("pct"),
    ).orderBy(F.col("total").desc(), "sentiment")


SENTIMENT_SHARE_SQL = f"""
WITH g AS (SELECT sentiment, CAST(count(*) AS BIGINT) AS total FROM processed_feedback GROUP BY sentiment)
SELECT sentiment, total, {sq.pct("total", "sum(total) OVER ()")} AS pct FROM g
ORDER BY total DESC, sentiment
"""


def rating_sentiment(rating):
    """The sentiment a star rating implies: 1-2 negative, 3 neutral, 4-5 positive."""
    return F.when(rating < 3, "negative").when(rating < 4, "neutral").otherwise("positive")


def model_rating_agreement(enriched: DataFrame) -> DataFrame:
    """Per labelling model (NULL included): rated label rows, how many agree
    with the sentiment the star rating implies, and the agreement share."""
    rated = enriched.filter(F.col("rating").isNotNull())
    agg = rated.groupBy("ai_model_used").agg(
        F.count(F.lit(1)).alias("rated_rows"),
        count_where(F.col("sentiment") == rating_sentiment(F.col("rating"))).alias("agreeing"))
    return agg.select("ai_model_used", "rated_rows", "agreeing",
                      pct(F.col("agreeing"), F.col("rated_rows")).alias("agreement_pct")) \
        .orderBy(F.col("rated_rows").desc(), F.col("ai_model_used").asc_nulls_last())


MODEL_RATING_AGREEMENT_SQL = f"""
WITH {sq.ENRICHED_CTE},
g AS (SELECT ai_model_used, CAST(count(*) AS BIGINT) AS rated_rows,
             {sq.count_where("sentiment = CASE WHEN rating < 3 THEN 'negative' WHEN rating < 4 THEN 'neutral' ELSE 'positive' END")} AS agreeing
      FROM enriched WHERE rating IS NOT NULL GROUP BY ai_model_used)
SELECT ai_model_used, rated_rows, agreeing, {sq.pct("agreeing", "rated_rows")} AS agreement_pct
FROM g ORDER BY rated_rows DESC, ai_model_used NULLS LAST
"""


# Age buckets for unlabelled items, by whole days behind the latest load.
BACKLOG_BUCKETS = ((1, "under 1 day"), (7, "1 to 6 days"), (30, "7 to 29 days"))
OLDEST_BUCKET = "30 days or more"


def channel_response_backlog(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Per channel and age bucket: stored items with no label row yet.

    Age is measured in whole days from the item's load to the latest load in
    the table, so the report depends on the data, not on the clock.
    """
    newest = raw.agg(F.max("ingested_at")).first()[0]
    pending = raw.select("feedback_id", "source", "ingested_at") \
        .join(labels.select("feedback_id"), "feedback_id", "left_anti")
    days = F.floor((F.unix_micros(F.lit(newest)) - F.unix_micros("ingested_at"))
                   / F.lit(86_400_000_000)).cast("long")
    bucket = F.lit(OLDEST_BUCKET)
    order = F.lit(len(BACKLOG_BUCKETS))
    for i, (bound, name) in reversed(list(enumerate(BACKLOG_BUCKETS))):
        bucket = F.when(days < bound, F.lit(name)).otherwise(bucket)
        order = F.when(days < bound, F.lit(i)).otherwise(order)
    return pending.groupBy("source", bucket.alias("age_bucket"), order.alias("_order")) \
        .agg(F.count(F.lit(1)).alias("pending"),
             F.min("ingested_at").alias("oldest_ingested_at")) \
        .orderBy("source", "_order").drop("_order")


CHANNEL_RESPONSE_BACKLOG_SQL = """
WITH p AS (SELECT r.source, r.ingested_at,
             CAST(floor((epoch_us((SELECT max(ingested_at) FROM raw_feedback))
                         - epoch_us(r.ingested_at)) / 86400000000) AS BIGINT) AS d
      FROM raw_feedback r
      WHERE NOT EXISTS (SELECT 1 FROM processed_feedback l WHERE l.feedback_id = r.feedback_id)),
b AS (SELECT source, ingested_at,
             CASE WHEN d < 1 THEN 'under 1 day' WHEN d < 7 THEN '1 to 6 days'
                  WHEN d < 30 THEN '7 to 29 days' ELSE '30 days or more' END AS age_bucket,
             CASE WHEN d < 1 THEN 0 WHEN d < 7 THEN 1 WHEN d < 30 THEN 2 ELSE 3 END AS o
      FROM p)
SELECT source, age_bucket, CAST(count(*) AS BIGINT) AS pending,
       min(ingested_at) AS oldest_ingested_at
FROM b GROUP BY source, age_bucket, o ORDER BY source, o
"""
