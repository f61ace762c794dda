"""Ranked reports: a full aggregation followed by a bounded top-k.

``orderBy(...).limit(k)`` plans as ``TakeOrderedAndProject``: each task keeps
its own best k rows and only those reach the final merge.  Ties are broken
by the group key so the result is deterministic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus import sqltext as sq
from chorus.functions.dates import today_utc
from chorus.functions.numeric import count_where, exact_mean
from chorus.operators.reports import counted_keywords


def top_negative_topics(labels: DataFrame, k: int = 10) -> DataFrame:
    """The k topics with the most negative label rows."""
    agg = labels.filter(F.col("sentiment") == "negative").groupBy("topic_label").agg(
        F.count(F.lit(1)).alias("negative_count"),
        exact_mean(F.col("sentiment_score"), 3, 3, "decimal(4,3)").alias("avg_sentiment_score"),
        exact_mean(F.col("topic_confidence"), 3, 3, "decimal(4,3)").alias("avg_confidence"),
    )
    return agg.orderBy(F.col("negative_count").desc(), "topic_label").limit(k)


TOP_NEGATIVE_TOPICS_SQL = f"""
SELECT topic_label, CAST(count(*) AS BIGINT) AS negative_count,
       {sq.mean("sentiment_score", 3, 3, "DECIMAL(4,3)")} AS avg_sentiment_score,
       {sq.mean("topic_confidence", 3, 3, "DECIMAL(4,3)")} AS avg_confidence
FROM processed_feedback WHERE sentiment = 'negative'
GROUP BY topic_label ORDER BY negative_count DESC, topic_label LIMIT 10
"""


def top_negative_keywords(enriched: DataFrame, as_of: dt.date | None = None,
                          k: int = 30) -> DataFrame:
    """Most frequent 4+ character keywords of negative feedback dated from the
    first of ``as_of``'s month onward (no upper bound)."""
    first = (as_of or today_utc()).replace(day=1)
    rows = enriched.filter((F.col("sentiment") == "negative")
                           & (F.col("feedback_date") >= F.lit(first)))
    counted = counted_keywords(rows, 4)
    agg = counted.groupBy("keyword").agg(F.count(F.lit(1)).alias("frequency"))
    return agg.orderBy(F.col("frequency").desc(), "keyword").limit(k)


def top_negative_keywords_sql(as_of: dt.date) -> str:
    first = as_of.replace(day=1).isoformat()
    return f"""
SELECT kw AS keyword, CAST(count(*) AS BIGINT) AS frequency
FROM (SELECT unnest(p.extracted_keywords) AS kw
      FROM raw_feedback r JOIN processed_feedback p ON r.feedback_id = p.feedback_id
      WHERE p.sentiment = 'negative' AND r.feedback_date >= DATE '{first}') k
WHERE kw IS NOT NULL AND length(kw) >= 4
GROUP BY kw ORDER BY frequency DESC, keyword LIMIT 30
"""


def worst_products(enriched: DataFrame, min_reviews: int = 5, k: int = 20) -> DataFrame:
    """Named products with enough labelled rows and the lowest mean score."""
    agg = enriched.filter(F.col("product_name").isNotNull()).groupBy("product_name").agg(
        F.count(F.lit(1)).alias("review_count"),
        exact_mean(F.col("rating"), 1, 2, "decimal(3,2)").alias("avg_star_rating"),
        exact_mean(F.col("sentiment_score"), 3, 3, "decimal(4,3)").alias("avg_ai_sentiment"),
        count_where(F.col("sentiment") == "positive").alias("positive_count"),
        count_where(F.col("sentiment") == "negative").alias("negative_count"),
    )
    return agg.filter(F.col("review_count") >= min_reviews) \
        .orderBy(F.col("avg_ai_sentiment").asc_nulls_last(), "product_name").limit(k)


WORST_PRODUCTS_SQL = f"""
WITH {sq.ENRICHED_CTE}
SELECT product_name, CAST(count(*) AS BIGINT) AS review_count,
       {sq.mean("rating", 1, 2, "DECIMAL(3,2)")} AS avg_star_rating,
       {sq.mean("sentiment_score", 3, 3, "DECIMAL(4,3)")} AS avg_ai_sentiment,
       {sq.count_where("sentiment = 'positive'")} AS positive_count,
       {sq.count_where("sentiment = 'negative'")} AS negative_count
FROM enriched WHERE product_name IS NOT NULL GROUP BY product_name
HAVING count(*) >= 5
ORDER BY avg_ai_sentiment ASC NULLS LAST, product_name LIMIT 20
"""
