"""Frequent keywords in bounded memory, from the engine's frequent-items sketch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.operators.reports import counted_keywords


def approx_keyword_frequency(labels: DataFrame, report_share: float = 0.001,
                             drop_share: float = 0.0005, tracked: int = 262_144) -> DataFrame:
    """Keywords (3+ characters) holding at least ``report_share`` of all
    counted occurrences, none below ``drop_share``, with their estimated frequency.

    Estimates are off by at most 3.5 / ``tracked`` of all occurrences.
    """
    middle = (report_share + drop_share) / 2
    sketch = counted_keywords(labels, 3).agg(
        F.expr(f"approx_top_k(keyword, {int(1 / middle) + 1}, {tracked})").alias("top"),
        F.count("keyword").alias("total"))
    return sketch.select("total", F.explode("top").alias("top")) \
        .select(F.col("top.item").alias("keyword"), F.col("top.count").cast("double").alias("frequency"), "total") \
        .filter(F.col("frequency") >= F.col("total") * middle).drop("total") \
        .orderBy(F.col("frequency").desc(), "keyword")


# Expected result while the distinct keywords fit the sketch: exact counts of the
# keywords at or above the midpoint share (0.075%).
APPROX_KEYWORD_FREQUENCY_SQL = """
WITH k AS (SELECT unnest(extracted_keywords) AS keyword FROM processed_feedback),
c AS (SELECT keyword, count(*) AS n, sum(count(*)) OVER () AS total FROM k
      WHERE keyword IS NOT NULL AND length(keyword) >= 3 GROUP BY keyword)
SELECT keyword, CAST(n AS DOUBLE) AS frequency FROM c WHERE n >= 0.00075 * total
ORDER BY frequency DESC, keyword
"""
