"""The six report views, published for SQL clients under their view names."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators import enriched as en
from chorus.operators import reports, windows

VIEW_NAMES = ("vw_feedback_enriched", "vw_weekly_sentiment_trend", "vw_topic_distribution",
              "vw_topic_spikes", "vw_keyword_frequency", "vw_source_summary")


def register_views(spark: SparkSession, raw: DataFrame, labels: DataFrame,
                   as_of: dt.date | None = None) -> tuple[str, ...]:
    """Create (or replace) the session's temporary views; they stay lazy, so
    each SQL query over them is planned, pruned and pushed down on its own."""
    enr = en.feedback_enriched(raw, labels)
    views = {
        "vw_feedback_enriched": enr,
        "vw_weekly_sentiment_trend": reports.weekly_sentiment_trend(enr),
        "vw_topic_distribution": reports.topic_distribution(enr),
        "vw_topic_spikes": windows.topic_spikes(enr, as_of),
        "vw_keyword_frequency": reports.keyword_frequency(labels),
        "vw_source_summary": reports.source_summary(enr),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return VIEW_NAMES


COUNTS = ("total_feedback", "feedback_count", "current_count", "frequency")


def view_rows(spark: SparkSession) -> DataFrame:
    """The registered views in one table: a row per view row with its keys, count and
    mean score, and for the master dataset one row with its number of rows."""
    keys = {"week_start": "date", "source": "string", "topic_label": "string", "sentiment": "string", "keyword": "string"}
    result = spark.table(VIEW_NAMES[0]).agg(F.count(F.lit(1)).alias("feedback_count"))
    frames = {VIEW_NAMES[0]: result} | {name: spark.table(name) for name in VIEW_NAMES[1:]}
    rows = []
    for name, df in frames.items():
        own = lambda column, kind: (F.col(column) if column in df.columns else F.lit(None)).cast(kind).alias(column)
        count = next(c for c in COUNTS if c in df.columns)
        rows.append(df.select(F.lit(name).alias("view_name"), *[own(c, kind) for c, kind in keys.items()],
                              F.col(count).cast("long").alias("feedback_count"), own("avg_sentiment_score", "decimal(4,3)")))
    return reduce(DataFrame.unionAll, rows)


SQL_VIEWS_SQL = """
SELECT r.source, CAST(count(*) AS BIGINT) AS total_feedback
FROM raw_feedback r JOIN processed_feedback p ON r.feedback_id = p.feedback_id
WHERE r.feedback_date IS NOT NULL GROUP BY r.source ORDER BY r.source
"""
