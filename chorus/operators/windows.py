"""Week-over-week comparisons and trailing means.

Each job first aggregates to one row per week (or per week and topic) and
only then applies its window, so the windows see a table bounded by the
calendar, not by the data: a single ordered partition of a few hundred
weekly rows at any scale.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus import sqltext as sq
from chorus.functions.dates import monday_of
from chorus.functions.numeric import count_where, exact_mean, pct, round_ratio, unscaled

CRITICAL_RISE = 50
WARNING_RISE = 20


def topic_spikes(enriched: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Each topic's count in the week of ``as_of`` against its previous
    observed week, with percent change and severity of the rise."""
    # Without a date, the week follows the day on which the query runs.
    week = F.lit(monday_of(as_of)) if as_of else F.trunc(F.current_date(), "week")
    # Only weeks up to the current one matter: an upper bound on the date is
    # safe below the comparison and reaches the Parquet scan.
    upto = enriched.filter(F.col("feedback_date") < F.date_add(week, 7))
    weekly = upto.groupBy("week_start", "topic_label").agg(F.count(F.lit(1)).alias("cnt"))
    # One aggregation per topic over its weekly counts: this week's count and
    # the count of the latest earlier week with rows (max by week).
    earlier = F.when(F.col("week_start") < week,
                     F.struct(F.col("week_start").alias("w"), F.col("cnt").alias("c")))
    both = weekly.groupBy("topic_label").agg(
        F.max(F.when(F.col("week_start") == week, F.col("cnt"))).alias("current_count"),
        F.max(earlier).getField("c").alias("prev_cnt")) \
        .filter(F.col("current_count").isNotNull()) \
        .withColumn("week_start", week)
    prev = F.coalesce(F.col("prev_cnt"), F.lit(0)).cast("long")
    rise = F.col("current_count") - F.col("previous_count")
    return both.select(
        "week_start", "topic_label", "current_count", prev.alias("previous_count"),
    ).select(
        "week_start", "topic_label", "current_count", "previous_count",
        round_ratio(rise * 100, F.col("previous_count"), 2, "decimal(12,2)").alias("pct_change"),
        F.when(rise >= CRITICAL_RISE, "critical").when(rise >= WARNING_RISE, "warning")
        .otherwise("info").alias("severity"),
    ).orderBy(F.col("pct_change").desc_nulls_last(), "topic_label")


def topic_spikes_sql(as_of: dt.date) -> str:
    week = monday_of(as_of).isoformat()
    return f"""
WITH {sq.ENRICHED_CTE},
weekly AS (SELECT week_start, topic_label, count(*) AS cnt FROM enriched
           WHERE week_start IS NOT NULL GROUP BY week_start, topic_label),
lagged AS (SELECT week_start, topic_label, cnt,
                  lag(cnt) OVER (PARTITION BY topic_label ORDER BY week_start) AS prev
           FROM weekly WHERE week_start <= DATE '{week}')
SELECT week_start, topic_label, CAST(cnt AS BIGINT) AS current_count,
       CAST(coalesce(prev, 0) AS BIGINT) AS previous_count,
       {sq.round_ratio("100 * (cnt - coalesce(prev, 0))", "coalesce(prev, 0)", 2, "DECIMAL(12,2)")}
           AS pct_change,
       CASE WHEN cnt - coalesce(prev, 0) >= 50 THEN 'critical'
            WHEN cnt - coalesce(prev, 0) >= 20 THEN 'warning' ELSE 'info' END AS severity
FROM lagged WHERE week_start = DATE '{week}'
ORDER BY pct_change DESC NULLS LAST, topic_label
"""


SPIKE = "\U0001F6A8 SPIKE"
WATCH = "⚠️  WATCH"
NORMAL = "✅ NORMAL"
SPIKE_POINTS = 15
WATCH_POINTS = 5


def _weekly_order():
    return Window.orderBy(F.col("week_start").asc_nulls_last())


def negative_spikes(enriched: DataFrame) -> DataFrame:
    """Weekly negative share (undated rows as a NULL week) against the
    previous week in calendar order, classed as spike, watch or normal."""
    weekly = enriched.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("total"), count_where(F.col("sentiment") == "negative").alias("neg"))
    with_pct = weekly.select("week_start", "total",
                             pct(F.col("neg"), F.col("total")).alias("neg_pct"))
    lagged = with_pct.withColumn("prev_neg_pct", F.lag("neg_pct").over(_weekly_order()))
    rise = F.col("neg_pct") - F.coalesce(F.col("prev_neg_pct"), F.lit(0))
    return lagged.select(
        "week_start", "total", "neg_pct", "prev_neg_pct",
        (F.col("neg_pct") - F.coalesce(F.col("prev_neg_pct"), F.col("neg_pct")))
        .cast("decimal(6,2)").alias("delta_pct"),
        F.when(rise >= SPIKE_POINTS, SPIKE).when(rise >= WATCH_POINTS, WATCH)
        .otherwise(NORMAL).alias("status"),
    ).orderBy(F.col("week_start").desc_nulls_first())


NEGATIVE_SPIKES_SQL = f"""
WITH {sq.ENRICHED_CTE},
weekly AS (SELECT week_start, CAST(count(*) AS BIGINT) AS total,
                  {sq.pct("sum(CASE WHEN sentiment = 'negative' THEN 1 ELSE 0 END)", "count(*)")} AS neg_pct
           FROM enriched GROUP BY week_start),
lagged AS (SELECT *, lag(neg_pct) OVER (ORDER BY week_start ASC NULLS LAST) AS prev_neg_pct FROM weekly)
SELECT week_start, total, neg_pct, prev_neg_pct,
       CAST(neg_pct - coalesce(prev_neg_pct, neg_pct) AS DECIMAL(6,2)) AS delta_pct,
       CASE WHEN neg_pct - coalesce(prev_neg_pct, 0) >= 15 THEN '{SPIKE}'
            WHEN neg_pct - coalesce(prev_neg_pct, 0) >= 5 THEN '{WATCH}'
            ELSE '{NORMAL}' END AS status
FROM lagged ORDER BY week_start DESC NULLS FIRST
"""


def _trailing_mean(col: str, places: int = 3):
    frame = _weekly_order().rowsBetween(-3, 0)
    c = F.col(col)
    return round_ratio(F.sum(unscaled(c, 3)).over(frame), F.count(c).over(frame) * 1000,
                       places, "decimal(4,3)")


def rolling_sentiment(enriched: DataFrame) -> DataFrame:
    """Weekly mean score and its mean over the row and the 3 rows before it."""
    weekly = enriched.groupBy("week_start").agg(
        exact_mean(F.col("sentiment_score"), 3, 3, "decimal(4,3)").alias("avg_score"))
    return weekly.select("week_start", "avg_score",
                         _trailing_mean("avg_score").alias("rolling_4wk_avg")) \
        .orderBy(F.col("week_start").desc_nulls_first())


ROLLING_SENTIMENT_SQL = f"""
WITH {sq.ENRICHED_CTE},
weekly AS (SELECT week_start, {sq.mean("sentiment_score", 3, 3, "DECIMAL(4,3)")} AS avg_score
           FROM enriched GROUP BY week_start),
w AS (SELECT week_start, avg_score,
             sum(CAST(avg_score * 1000 AS BIGINT)) OVER f AS s, count(avg_score) OVER f AS c
      FROM weekly WINDOW f AS (ORDER BY week_start ASC NULLS LAST ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))
SELECT week_start, avg_score, {sq.round_ratio("s", "c * 1000", 3, "DECIMAL(4,3)")} AS rolling_4wk_avg
FROM w ORDER BY week_start DESC NULLS FIRST
"""


def rolling_net_sentiment(enriched: DataFrame) -> DataFrame:
    """Dashboard net score 2 x (pos% - neg%) / 100 - 1 per dated week, with
    its trailing four-row mean."""
    weekly = enriched.filter(F.col("feedback_date").isNotNull()).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(F.col("sentiment") == "positive").alias("pos"),
        count_where(F.col("sentiment") == "negative").alias("neg"))
    p = pct(F.col("pos"), F.col("n"))
    q = pct(F.col("neg"), F.col("n"))
    # (p - q) in hundredths is an integer u; the score is u / 5000 - 1.
    u = unscaled(p - q, 2)
    scored = weekly.select("week_start", round_ratio(u - 5000, F.lit(5000), 3, "decimal(4,3)")
                           .alias("weekly_score"))
    return scored.select("week_start", "weekly_score",
                         _trailing_mean("weekly_score").alias("rolling_score")) \
        .orderBy("week_start")


ROLLING_NET_SENTIMENT_SQL = f"""
WITH {sq.ENRICHED_CTE},
weekly AS (SELECT week_start,
                  {sq.pct("sum(CASE WHEN sentiment = 'positive' THEN 1 ELSE 0 END)", "count(*)")} AS p,
                  {sq.pct("sum(CASE WHEN sentiment = 'negative' THEN 1 ELSE 0 END)", "count(*)")} AS q
           FROM enriched WHERE feedback_date IS NOT NULL GROUP BY week_start),
scored AS (SELECT week_start,
                  {sq.round_ratio("CAST((p - q) * 100 AS BIGINT) - 5000", "5000", 3, "DECIMAL(4,3)")} AS weekly_score
           FROM weekly),
w AS (SELECT week_start, weekly_score,
             sum(CAST(weekly_score * 1000 AS BIGINT)) OVER f AS s, count(weekly_score) OVER f AS c
      FROM scored WINDOW f AS (ORDER BY week_start ROWS BETWEEN 3 PRECEDING AND CURRENT ROW))
SELECT week_start, weekly_score, {sq.round_ratio("s", "c * 1000", 3, "DECIMAL(4,3)")} AS rolling_score
FROM w ORDER BY week_start
"""


def topic_share_trend(enriched: DataFrame) -> DataFrame:
    """Each topic's weekly share of dated feedback and its change in points
    against the topic's previous observed week."""
    dated = enriched.filter(F.col("feedback_date").isNotNull())
    per_topic = dated.groupBy("week_start", "topic_label").agg(F.count(F.lit(1)).alias("n"))
    # Windows over the weekly aggregate: one row per (week, topic).
    week_total = F.sum("n").over(Window.partitionBy("week_start"))
    shares = per_topic.select("week_start", "topic_label", "n",
                              pct(F.col("n"), week_total).alias("share_pct"))
    prev = F.lag("share_pct").over(Window.partitionBy("topic_label").orderBy("week_start"))
    return shares.select(
        "week_start", "topic_label", F.col("n").alias("feedback_count"), "share_pct",
        (F.col("share_pct") - prev).cast("decimal(6,2)").alias("share_change"),
    ).orderBy(F.col("week_start").desc(), F.col("share_pct").desc(), "topic_label")


TOPIC_SHARE_TREND_SQL = f"""
WITH {sq.ENRICHED_CTE},
t AS (SELECT week_start, topic_label, count(*) AS n FROM enriched
      WHERE feedback_date IS NOT NULL GROUP BY week_start, topic_label),
s AS (SELECT week_start, topic_label, n,
             {sq.pct("n", "sum(n) OVER (PARTITION BY week_start)")} AS share_pct FROM t)
SELECT week_start, topic_label, CAST(n AS BIGINT) AS feedback_count, share_pct,
       CAST(share_pct - lag(share_pct) OVER (PARTITION BY topic_label ORDER BY week_start)
            AS DECIMAL(6,2)) AS share_change
FROM s ORDER BY week_start DESC, share_pct DESC, topic_label
"""


def product_sentiment_trend(enriched: DataFrame, min_rows: int = 5) -> DataFrame:
    """Weekly mean score per named product, for weeks where the product has
    at least ``min_rows`` labelled rows."""
    named = enriched.filter(F.col("product_name").isNotNull() & F.col("feedback_date").isNotNull())
    weekly = named.groupBy("product_name", "week_start").agg(
        F.count(F.lit(1)).alias("review_count"),
        exact_mean(F.col("sentiment_score"), 3, 3, "decimal(4,3)").alias("avg_score"),
        count_where(F.col("sentiment") == "negative").alias("negative_count"))
    return weekly.filter(F.col("review_count") >= min_rows) \
        .orderBy("product_name", "week_start")


PRODUCT_SENTIMENT_TREND_SQL = f"""
WITH {sq.ENRICHED_CTE}
SELECT product_name, week_start, CAST(count(*) AS BIGINT) AS review_count,
       {sq.mean("sentiment_score", 3, 3, "DECIMAL(4,3)")} AS avg_score,
       {sq.count_where("sentiment = 'negative'")} AS negative_count
FROM enriched WHERE product_name IS NOT NULL AND feedback_date IS NOT NULL
GROUP BY product_name, week_start HAVING count(*) >= 5 ORDER BY product_name, week_start
"""
