"""Datasets behind the feedback dashboard panels.

Every panel reads the slice: the chosen number of whole weeks before the
week of ``as_of``, optionally one channel and a set of sentiments.  The
slice filter is a range on ``feedback_date`` (never on the derived week), so
it reaches the Parquet scan as a pushed filter.  Panels aggregate to a few
rows per topic, week or channel before any ranking.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus import sqltext as sq
from chorus.functions.dates import monday_of, today_utc
from chorus.functions.numeric import count_where, pct, round_ratio, unscaled
from chorus.schemas import SENTIMENTS

PERIODS = (4, 8, 12)
SLICE_COLUMNS = ("feedback_id", "source", "week_start", "sentiment", "sentiment_score",
                 "topic_label", "topic_confidence", "extracted_keywords", "ai_model_used")


def _window(as_of: dt.date | None, weeks: int) -> tuple[dt.date, dt.date]:
    if weeks not in PERIODS:
        raise ValueError(f"weeks must be one of {PERIODS}, not {weeks}")
    current = monday_of(as_of or today_utc())
    return current - dt.timedelta(days=7 * weeks), current


def dashboard_slice(enriched: DataFrame, as_of: dt.date | None = None, weeks: int = 8,
                    source: str | None = None,
                    sentiments: Iterable[str] | None = None) -> DataFrame:
    """Rows of the ``weeks`` whole weeks before the current week."""
    start, end = _window(as_of, weeks)
    day = F.col("feedback_date")
    # The month bounds are implied by the date bounds; they let a month-
    # partitioned copy of the master dataset skip whole partitions.
    months = (F.col("month_start") >= F.lit(start.replace(day=1))) & \
        (F.col("month_start") <= F.lit(end.replace(day=1)))
    rows = enriched.filter((day >= F.lit(start)) & (day < F.lit(end)) & months)
    if source is not None:
        rows = rows.filter(F.col("source") == source)
    chosen = tuple(SENTIMENTS if sentiments is None else sentiments)
    rows = rows.filter(F.col("sentiment").isin(*chosen))
    return rows.select(*SLICE_COLUMNS)


def slice_sql(as_of: dt.date, weeks: int = 8, source: str | None = None,
              sentiments: Iterable[str] | None = None, columns: str = ", ".join(SLICE_COLUMNS)) -> str:
    start, end = _window(as_of, weeks)
    chosen = ", ".join(f"'{s}'" for s in (SENTIMENTS if sentiments is None else sentiments))
    where = f"feedback_date >= DATE '{start}' AND feedback_date < DATE '{end}' AND sentiment IN ({chosen})"
    if source is not None:
        where += f" AND source = '{source}'"
    return f"WITH {sq.ENRICHED_CTE} SELECT {columns} FROM enriched WHERE {where}"


def _rate(count, rows):
    """100 x count / rows at one decimal place; NULL with no rows."""
    return pct(count, rows, 1, "decimal(4,1)")


def dashboard_kpis(enriched: DataFrame, as_of: dt.date | None = None, weeks: int = 8,
                   source: str | None = None) -> DataFrame:
    """One row of headline figures for the slice period."""
    start, end = _window(as_of, weeks)
    prior = start - dt.timedelta(days=7 * weeks)
    last, second_last = end - dt.timedelta(days=7), end - dt.timedelta(days=14)
    day = F.col("feedback_date")
    rows = enriched.filter((day >= F.lit(prior)) & (day < F.lit(end)))
    if source is not None:
        rows = rows.filter(F.col("source") == source)
    in_s = day >= F.lit(start)
    in_p = day < F.lit(start)
    in_l = day >= F.lit(last)
    in_l2 = (day >= F.lit(second_last)) & (day < F.lit(last))
    pos = F.col("sentiment") == "positive"
    neg = F.col("sentiment") == "negative"
    conf = F.when(in_s, F.col("topic_confidence"))
    count_cols = ["n_s", "pos_s", "n_p", "pos_p", "n_l", "neg_l", "n_l2", "neg_l2",
                  "neg_s", "conf_units", "conf_n"]
    # One pass over the rows: every figure is a sum over a small (topic, model)
    # table.
    grain = rows.groupBy("topic_label", "ai_model_used").agg(
        count_where(in_s).alias("n_s"), count_where(in_s & pos).alias("pos_s"),
        count_where(in_p).alias("n_p"), count_where(in_p & pos).alias("pos_p"),
        count_where(in_l).alias("n_l"), count_where(in_l & neg).alias("neg_l"),
        count_where(in_l2).alias("n_l2"), count_where(in_l2 & neg).alias("neg_l2"),
        count_where(in_s & neg).alias("neg_s"),
        F.sum(unscaled(conf, 3)).alias("conf_units"), F.count(conf).alias("conf_n"))
    # Totals, per-topic and per-model sums in one pass over the small table:
    # grouping_id 3 is the grand total, 1 a topic, 2 a model.
    cubed = grain.cube("topic_label", "ai_model_used").agg(
        *[F.sum(c).alias(c) for c in count_cols], F.grouping_id().alias("gid"))
    gid = F.col("gid")
    picks = cubed.agg(
        # An empty period has no total row.
        *[F.coalesce(F.max(F.when(gid == 3, F.col(c))), F.lit(0)).cast("long").alias(c) for c in count_cols],
        F.min(F.when((gid == 1) & (F.col("neg_s") > 0),
                     F.struct((-F.col("neg_s")).alias("k"), F.col("topic_label").alias("v"))))
        .alias("pain"),
        F.min(F.when((gid == 2) & F.col("ai_model_used").isNotNull() & (F.col("n_s") > 0),
                     F.struct((-F.col("n_s")).alias("k"), F.col("ai_model_used").alias("v"))))
        .alias("model"))
    merged = picks.select(*count_cols, F.col("pain.v").alias("top_pain_point"),
                          (-F.col("pain.k")).cast("long").alias("top_pain_count"),
                          F.col("model.v").alias("top_model"))
    pos_rate = _rate(F.col("pos_s"), F.col("n_s"))
    neg_latest = _rate(F.col("neg_l"), F.col("n_l"))
    return merged.select(
        F.col("n_s").alias("total_feedback"),
        pos_rate.alias("positive_rate"),
        (pos_rate - _rate(F.col("pos_p"), F.col("n_p"))).cast("decimal(4,1)")
        .alias("positive_rate_change"),
        neg_latest.alias("negative_rate_latest"),
        (neg_latest - _rate(F.col("neg_l2"), F.col("n_l2"))).cast("decimal(4,1)")
        .alias("negative_rate_change"),
        "top_pain_point", "top_pain_count",
        round_ratio(F.col("conf_units") * 100, F.col("conf_n") * 1000, 1, "decimal(4,1)")
        .alias("avg_confidence_pct"),
        "top_model",
    )


def dashboard_kpis_sql(as_of: dt.date, weeks: int = 8, source: str | None = None) -> str:
    start, end = _window(as_of, weeks)
    channel = "" if source is None else f" AND source = '{source}'"
    prior = start - dt.timedelta(days=7 * weeks)
    last, second_last = end - dt.timedelta(days=7), end - dt.timedelta(days=14)
    s = f"feedback_date >= DATE '{start}'"
    p = f"feedback_date < DATE '{start}'"
    lw = f"feedback_date >= DATE '{last}'"
    l2 = f"feedback_date >= DATE '{second_last}' AND feedback_date < DATE '{last}'"
    return f"""
WITH {sq.ENRICHED_CTE},
rows AS (SELECT * FROM enriched WHERE feedback_date >= DATE '{prior}' AND feedback_date < DATE '{end}'{channel}),
c AS (SELECT {sq.count_where(s)} AS n_s, {sq.count_where(s + " AND sentiment = 'positive'")} AS pos_s,
             {sq.count_where(p)} AS n_p, {sq.count_where(p + " AND sentiment = 'positive'")} AS pos_p,
             {sq.count_where(lw)} AS n_l, {sq.count_where(lw + " AND sentiment = 'negative'")} AS neg_l,
             {sq.count_where(l2)} AS n_l2, {sq.count_where(l2 + " AND sentiment = 'negative'")} AS neg_l2,
             {sq.mean(f"CASE WHEN {s} THEN topic_confidence END", 3, 1, "DECIMAL(4,1)", 100)} AS conf_pct
      FROM rows),
pain AS (SELECT topic_label, count(*) AS n FROM rows WHERE {s} AND sentiment = 'negative'
         GROUP BY topic_label ORDER BY n DESC, topic_label LIMIT 1),
model AS (SELECT ai_model_used, count(*) AS n FROM rows WHERE {s} AND ai_model_used IS NOT NULL
          GROUP BY ai_model_used ORDER BY n DESC, ai_model_used LIMIT 1)
SELECT n_s AS total_feedback,
       {sq.pct("pos_s", "n_s", 1, "DECIMAL(4,1)")} AS positive_rate,
       CAST({sq.pct("pos_s", "n_s", 1, "DECIMAL(4,1)")} - {sq.pct("pos_p", "n_p", 1, "DECIMAL(4,1)")} AS DECIMAL(4,1)) AS positive_rate_change,
       {sq.pct("neg_l", "n_l", 1, "DECIMAL(4,1)")} AS negative_rate_latest,
       CAST({sq.pct("neg_l", "n_l", 1, "DECIMAL(4,1)")} - {sq.pct("neg_l2", "n_l2", 1, "DECIMAL(4,1)")} AS DECIMAL(4,1)) AS negative_rate_change,
       (SELECT topic_label FROM pain) AS top_pain_point,
       (SELECT CAST(n AS BIGINT) FROM pain) AS top_pain_count,
       conf_pct AS avg_confidence_pct,
       (SELECT ai_model_used FROM model) AS top_model
FROM c
"""


def sentiment_trend_series(enriched: DataFrame, as_of: dt.date | None = None, weeks: int = 8,
                           source: str | None = None,
                           sentiments: Iterable[str] | None = None) -> DataFrame:
    """Weekly sentiment shares; hidden series leave the others unchanged."""
    rows = dashboard_slice(enriched, as_of, weeks, source, None)
    weekly = rows.groupBy("week_start").agg(
        F.count(F.lit(1)).alias("n"),
        *[count_where(F.col("sentiment") == s).alias(s) for s in SENTIMENTS])
    chosen = sorted(set(SENTIMENTS if sentiments is None else sentiments))
    series = F.explode(F.array(*[
        F.struct(F.lit(s).alias("sentiment"), pct(F.col(s), F.col("n")).alias("share"))
        for s in chosen]))
    return weekly.select("week_start", series.alias("e")) \
        .select("week_start", "e.sentiment", "e.share").orderBy("week_start", "sentiment")


def sentiment_trend_series_sql(as_of: dt.date, weeks: int = 8) -> str:
    return f"""
WITH s AS ({slice_sql(as_of, weeks)}),
weekly AS (SELECT week_start, count(*) AS n,
                  sum(CASE WHEN sentiment = 'positive' THEN 1 ELSE 0 END) AS pos,
                  sum(CASE WHEN sentiment = 'neutral' THEN 1 ELSE 0 END) AS neu,
                  sum(CASE WHEN sentiment = 'negative' THEN 1 ELSE 0 END) AS neg
           FROM s GROUP BY week_start)
SELECT week_start, sentiment, share FROM (
    SELECT week_start, 'negative' AS sentiment, {sq.pct("neg", "n")} AS share FROM weekly
    UNION ALL SELECT week_start, 'neutral', {sq.pct("neu", "n")} FROM weekly
    UNION ALL SELECT week_start, 'positive', {sq.pct("pos", "n")} FROM weekly)
ORDER BY week_start, sentiment
"""


def _dominant():
    """Sentiment with the most rows; ties to negative, then neutral, then positive."""
    neg, neu, pos = F.col("negative"), F.col("neutral"), F.col("positive")
    return F.when((neg >= neu) & (neg >= pos), "negative").when(neu >= pos, "neutral") \
        .otherwise("positive")


def _per_topic(rows: DataFrame) -> DataFrame:
    return rows.groupBy("topic_label").agg(
        F.count(F.lit(1)).alias("feedback_count"),
        *[count_where(F.col("sentiment") == s).alias(s) for s in SENTIMENTS],
        F.sum(unscaled(F.col("topic_confidence"), 3)).alias("conf_units"),
        F.count("topic_confidence").alias("conf_n"))


def top_topics(rows: DataFrame, k: int = 7) -> DataFrame:
    """The k topics with most slice rows, each with its dominant sentiment."""
    return _per_topic(rows).orderBy(F.col("feedback_count").desc(), "topic_label").limit(k) \
        .select("topic_label", "feedback_count", _dominant().alias("dominant_sentiment"))


def topic_detail(rows: DataFrame) -> DataFrame:
    """Per topic: count, mean confidence as a whole percent, dominant sentiment."""
    return _per_topic(rows).select(
        "topic_label", "feedback_count",
        round_ratio(F.col("conf_units"), F.col("conf_n") * 10, 0, "int").alias("avg_confidence_pct"),
        _dominant().alias("dominant_sentiment"),
    ).orderBy(F.col("feedback_count").desc(), "topic_label")


def _per_topic_sql(as_of: dt.date, weeks: int = 8) -> str:
    return f"""
WITH s AS ({slice_sql(as_of, weeks)}),
t AS (SELECT topic_label, CAST(count(*) AS BIGINT) AS feedback_count,
             sum(CASE WHEN sentiment = 'negative' THEN 1 ELSE 0 END) AS neg,
             sum(CASE WHEN sentiment = 'neutral' THEN 1 ELSE 0 END) AS neu,
             sum(CASE WHEN sentiment = 'positive' THEN 1 ELSE 0 END) AS pos,
             {sq.mean("topic_confidence", 3, 0, "INTEGER", 100)} AS avg_confidence_pct
      FROM s GROUP BY topic_label)"""


_DOMINANT_SQL = ("CASE WHEN neg >= neu AND neg >= pos THEN 'negative' "
                 "WHEN neu >= pos THEN 'neutral' ELSE 'positive' END")


def top_topics_sql(as_of: dt.date, weeks: int = 8) -> str:
    return _per_topic_sql(as_of, weeks) + f"""
SELECT topic_label, feedback_count, {_DOMINANT_SQL} AS dominant_sentiment
FROM t ORDER BY feedback_count DESC, topic_label LIMIT 7
"""


def topic_detail_sql(as_of: dt.date, weeks: int = 8) -> str:
    return _per_topic_sql(as_of, weeks) + f"""
SELECT topic_label, feedback_count, avg_confidence_pct, {_DOMINANT_SQL} AS dominant_sentiment
FROM t ORDER BY feedback_count DESC, topic_label
"""


# Dashboard channel names for the four named channels, in panel order.
CHANNELS = (("amazon_review", "Amazon Reviews"), ("twitter", "Twitter/X"),
            ("support_ticket", "Support Tickets"), ("yelp", "Yelp"))
OTHER_CHANNEL = "Other"


def source_share(rows: DataFrame) -> DataFrame:
    """Share of slice volume per named channel, the rest as Other."""
    channel = F.lit(OTHER_CHANNEL)
    order = F.lit(len(CHANNELS))
    for i, (src, name) in reversed(list(enumerate(CHANNELS))):
        channel = F.when(F.col("source") == src, F.lit(name)).otherwise(channel)
        order = F.when(F.col("source") == src, F.lit(i)).otherwise(order)
    counts = rows.groupBy(channel.alias("channel"), order.alias("rank")) \
        .agg(F.count(F.lit(1)).alias("feedback_count"))
    # Window over at most five aggregated rows.
    total = F.sum("feedback_count").over(Window.partitionBy())
    return counts.select("channel", "feedback_count", pct(F.col("feedback_count"), total)
                         .alias("share_pct"), "rank").orderBy("rank").drop("rank")


def source_share_sql(as_of: dt.date, weeks: int = 8) -> str:
    cases = " ".join(f"WHEN source = '{s}' THEN '{n}'" for s, n in CHANNELS)
    ranks = " ".join(f"WHEN source = '{s}' THEN {i}" for i, (s, _) in enumerate(CHANNELS))
    return f"""
WITH s AS ({slice_sql(as_of, weeks)}),
c AS (SELECT CASE {cases} ELSE 'Other' END AS channel, CASE {ranks} ELSE 4 END AS rank,
             count(*) AS n FROM s GROUP BY 1, 2)
SELECT channel, CAST(n AS BIGINT) AS feedback_count, {sq.pct("n", "sum(n) OVER ()")} AS share_pct
FROM c ORDER BY rank
"""


def alert_feed(spikes: DataFrame, k: int = 5) -> DataFrame:
    """The first k topic spike rows as dashboard alert cards."""
    order = Window.orderBy(F.col("pct_change").desc_nulls_last(), F.col("topic_label"))
    ranked = spikes.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    whole = F.round(F.col("pct_change"), 0).cast("long")
    delta = F.when(F.col("pct_change").isNull(), F.lit(None)).when(
        whole >= 0, F.concat(F.lit("+"), whole.cast("string"), F.lit("%"))
    ).otherwise(F.concat(whole.cast("string"), F.lit("%")))
    label = F.concat(F.date_format("week_start", "dd MMM"), F.lit("–"),
                     F.date_format(F.date_add("week_start", 6), "dd MMM"))
    return ranked.select(
        F.col("rank").cast("int").alias("rank"), "topic_label", label.alias("week_label"),
        "current_count", "previous_count", delta.alias("delta"), "severity",
    ).orderBy("rank")


def alert_feed_sql(spikes_sql: str) -> str:
    return f"""
WITH s AS ({spikes_sql}),
r AS (SELECT *, row_number() OVER (ORDER BY pct_change DESC NULLS LAST, topic_label) AS rank FROM s)
SELECT CAST(rank AS INTEGER) AS rank, topic_label,
       strftime(week_start, '%d %b') || '–' || strftime(week_start + INTERVAL 6 DAY, '%d %b') AS week_label,
       current_count, previous_count,
       CASE WHEN pct_change IS NULL THEN NULL
            WHEN round(pct_change, 0) >= 0 THEN '+' || CAST(CAST(round(pct_change, 0) AS BIGINT) AS VARCHAR) || '%'
            ELSE CAST(CAST(round(pct_change, 0) AS BIGINT) AS VARCHAR) || '%' END AS delta,
       severity
FROM r WHERE rank <= 5 ORDER BY rank
"""


# Word-cloud size tiers by rank: ranks 1-3, 4-7, 8-11 and 12-20.
SIZE_TIERS = ((3, "xl"), (7, "lg"), (11, "md"), (20, "sm"))


def keyword_cloud(rows: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent keywords of the slice's negative rows, tiered."""
    words = rows.filter(F.col("sentiment") == "negative") \
        .select(F.explode("extracted_keywords").alias("keyword")) \
        .filter(F.col("keyword").isNotNull())
    top = words.groupBy("keyword").agg(F.count(F.lit(1)).alias("frequency")) \
        .orderBy(F.col("frequency").desc(), "keyword").limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("frequency").desc(), "keyword")).cast("int"))
    size = F.lit(None).cast("string")
    for bound, name in reversed(SIZE_TIERS):
        size = F.when(F.col("rank") <= bound, name).otherwise(size)
    return ranked.select("rank", "keyword", "frequency", size.alias("size")).orderBy("rank")


def keyword_cloud_sql(as_of: dt.date, weeks: int = 8) -> str:
    return f"""
WITH s AS ({slice_sql(as_of, weeks, sentiments=("negative",))}),
k AS (SELECT kw AS keyword, CAST(count(*) AS BIGINT) AS frequency
      FROM (SELECT unnest(extracted_keywords) AS kw FROM s) u WHERE kw IS NOT NULL GROUP BY kw
      ORDER BY frequency DESC, keyword LIMIT 20),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY frequency DESC, keyword) AS INTEGER) AS rank FROM k)
SELECT rank, keyword, frequency,
       CASE WHEN rank <= 3 THEN 'xl' WHEN rank <= 7 THEN 'lg' WHEN rank <= 11 THEN 'md' ELSE 'sm' END AS size
FROM r ORDER BY rank
"""
