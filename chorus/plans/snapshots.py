"""Snapshot tables kept in the store: weekly summary, spike alerts, deletes.

All of them work on aggregates (weeks x channels x topics) or on small
tables of alerts, except the cascade delete, which rewrites the item and
label tables as a new store generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.dates import EPOCH, as_utc, week_start
from chorus.functions.numeric import count_where, pct, round_ratio, unscaled
from chorus.operators.enriched import feedback_enriched
from chorus.operators.windows import topic_spikes
from chorus.schemas import SOURCES, TOPIC_SPIKE_ALERTS, WEEKLY_SUMMARY
from chorus.sources.store import FeedbackStore

# ---- weekly summary ------------------------------------------------------


def weekly_summary_rows(enriched: DataFrame, now: dt.datetime,
                        weeks: list[dt.date] | None = None) -> DataFrame:
    """Per (week, source) and per week over all sources (source NULL):
    counts, shares, mean score and the most frequent topic."""
    dated = enriched.filter(F.col("feedback_date").isNotNull())
    if weeks:
        dated = dated.filter(F.col("week_start").isin(*weeks))
    # Finest grain first; both summary levels are sums of it.
    fine = dated.groupBy("week_start", "source", "topic_label").agg(
        F.count(F.lit(1)).alias("n"),
        count_where(F.col("sentiment") == "positive").alias("pos"),
        count_where(F.col("sentiment") == "neutral").alias("neu"),
        count_where(F.col("sentiment") == "negative").alias("neg"),
        F.sum(unscaled(F.col("sentiment_score"), 3)).alias("units"),
        F.count("sentiment_score").alias("scored"))

    measures = ("n", "pos", "neu", "neg", "units", "scored")
    # Both summary levels in one chain over the small fine table: grouping
    # set (week, source, topic) has grouping_id 0 and (week, topic) 2, whose
    # NULL source is the all-sources row.
    sets = fine.cube("week_start", "source", "topic_label").agg(
        *[F.sum(c).alias(c) for c in measures], F.grouping_id().alias("gid")) \
        .filter(F.col("gid").isin(0, 2))
    both = sets.groupBy("week_start", "source", "gid").agg(
        F.sum("n").cast("long").alias("total_feedback"),
        F.sum("pos").cast("long").alias("positive_count"),
        F.sum("neu").cast("long").alias("neutral_count"),
        F.sum("neg").cast("long").alias("negative_count"),
        F.sum("units").alias("units"), F.sum("scored").alias("scored"),
        # most rows first, then the smallest label in code-point order
        F.min(F.struct((-F.col("n")).alias("k"), F.col("topic_label").alias("t"))).alias("top"))
    rank = F.lit(len(SOURCES) + 1)
    for i, s in reversed(list(enumerate(SOURCES, start=1))):
        rank = F.when(F.col("source") == s, i).otherwise(rank)
    rank = F.when(F.col("source").isNull(), 0).otherwise(rank)
    days = F.datediff(F.col("week_start"), F.lit(EPOCH)).cast("long")
    return both.select(
        (days * 8 + rank).alias("summary_id"), "week_start", "source", "total_feedback",
        "positive_count", "neutral_count", "negative_count",
        pct(F.col("positive_count"), F.col("total_feedback")).alias("positive_pct"),
        pct(F.col("negative_count"), F.col("total_feedback")).alias("negative_pct"),
        round_ratio(F.col("units"), F.col("scored") * 1000, 3, "decimal(5,3)")
        .alias("avg_sentiment_score"),
        F.col("top.t").alias("top_topic"), (-F.col("top.k")).cast("long").alias("top_topic_count"),
        F.lit(as_utc(now)).alias("computed_at"))


def refresh_weekly_summary(store: FeedbackStore, now: dt.datetime,
                           weeks: list[dt.date] | None = None) -> DataFrame:
    """Recompute the given weeks (default: all) and replace them in the table."""
    rows = weekly_summary_rows(feedback_enriched(*store.feedback()), now, weeks)
    store.write_weekly_summary(rows)
    return store.weekly_summary()


def touched_weeks(raw: DataFrame, labels: DataFrame, since: dt.datetime) -> list[dt.date]:
    """Weeks that have a labelled item whose item or label row came after ``since``."""
    later = F.lit(as_utc(since))
    items = raw.filter(F.col("feedback_date").isNotNull()).select("feedback_id", "feedback_date", "ingested_at")
    marks = labels.select("feedback_id", "processed_at")
    new = items.join(marks.filter(F.col("processed_at") > later), "feedback_id").select("feedback_date").union(
        items.filter(F.col("ingested_at") > later).join(marks, "feedback_id").select("feedback_date"))
    # One row per week at most.
    return [r.week for r in new.select(week_start("feedback_date").alias("week")).distinct().collect()]


COMPARED = ("total_feedback", "negative_pct", "avg_sentiment_score", "top_topic")


def refresh_changed_weeks(store: FeedbackStore, last_run: dt.datetime, now: dt.datetime) -> DataFrame:
    """Bring the stored summary up to date after loads and labels since ``last_run``.

    Only weeks that gained a labelled item are computed, and only those with another
    value than before are written. Returns old and new figures of each changed row;
    a row for all channels has no source.
    """
    raw, labels = store.feedback()
    weeks = touched_weeks(raw, labels, last_run)
    rows = weekly_summary_rows(feedback_enriched(raw, labels), now, weeks)
    fresh = (rows if weeks else rows.limit(0)).checkpoint()
    key, ignored = ["week_start", "source"], ("summary_id", "computed_at")
    values = [c for c in fresh.columns if c not in key and c not in ignored]
    old = store.weekly_summary().select(*key, F.struct(*values).alias("old"))
    same = (F.col("n.week_start") == F.col("o.week_start")) & F.col("n.source").eqNullSafe(F.col("o.source"))
    compared = fresh.select(*key, F.struct(*[F.col(c).cast(WEEKLY_SUMMARY[c].dataType).alias(c) for c in values])
                            .alias("new")).alias("n").join(old.alias("o"), same, "left")
    changed = compared.filter(~F.col("new").eqNullSafe(F.col("old"))).select(
        "n.week_start", "n.source", *[F.col(f"{side}.{c}").alias(f"{side}_{c}") for c in COMPARED for side in ("old", "new")]) \
        .checkpoint()
    if changed.take(1):
        store.write_weekly_summary(fresh.join(changed.select("week_start").distinct(), "week_start", "left_semi"))
    return changed


# ---- spike alerts ---------------------------------------------------------

MAX_CHANGE = 10_000


def spike_alerts(store: FeedbackStore, as_of: dt.date, now: dt.datetime
                 ) -> tuple[DataFrame, DataFrame]:
    """Store this week's topic rises as alerts, once per (week, topic).

    Returns the whole alerts table after the run and the rejected rows
    (no previous week, or a change too large for the table).
    """
    spikes = topic_spikes(feedback_enriched(*store.feedback()), as_of)
    change = F.col("pct_change")
    fits = change.isNotNull() & (change < MAX_CHANGE)
    rejects = spikes.filter(~fits | change.isNull())
    existing = store.alerts()
    fresh = spikes.filter(fits & (change > 0)).join(
        existing.select("week_start", "topic_label"), ["week_start", "topic_label"], "left_anti")
    start = existing.agg(F.coalesce(F.max("alert_id"), F.lit(0))).first()[0]
    # One row per topic at most: a window over this week's rises only.
    numbered = fresh.withColumn("alert_id", F.lit(start) + F.row_number().over(
        Window.orderBy("topic_label")))
    new_rows = numbered.select(
        "alert_id", F.lit(as_utc(now)).alias("detected_at"), "week_start", "topic_label",
        "current_count", "previous_count", change.cast("decimal(6,2)").alias("pct_change"),
        "severity", F.lit(False).alias("is_acknowledged"))
    table = store.write_snapshot("topic_spike_alerts", existing.unionByName(new_rows),
                                 TOPIC_SPIKE_ALERTS)
    return table, rejects


def acknowledge_alerts(store: FeedbackStore, pairs: DataFrame) -> DataFrame:
    """Set is_acknowledged on alerts matching listed (week_start, topic_label)."""
    chosen = pairs.select("week_start", "topic_label").distinct().withColumn("_hit", F.lit(True))
    current = store.alerts()
    updated = current.join(chosen, ["week_start", "topic_label"], "left").withColumn(
        "is_acknowledged", F.col("is_acknowledged") | F.coalesce(F.col("_hit"), F.lit(False)))
    return store.write_snapshot("topic_spike_alerts", updated.drop("_hit"), TOPIC_SPIKE_ALERTS)


# ---- cascade delete -------------------------------------------------------


def cascade_delete(store: FeedbackStore, ids: DataFrame) -> DataFrame:
    """Remove items with the given feedback_id values and every label row
    that refers to them; returns (table_name, row_id) of removed rows.

    Both tables are rewritten as a new store generation, switched to only
    after both are complete.
    """
    doomed = ids.select(F.col("feedback_id").cast("long")).distinct()
    gen = store.generation()
    raw = store.read_with_batch("raw_feedback", gen)
    labels = store.read_with_batch("processed_feedback", gen)
    removed_raw = raw.join(doomed, "feedback_id", "left_semi").select(
        F.lit("raw_feedback").alias("table_name"), F.col("feedback_id").alias("row_id"))
    removed_labels = labels.join(doomed, "feedback_id", "left_semi").select(
        F.lit("processed_feedback").alias("table_name"), F.col("processed_id").alias("row_id"))
    spark = store.spark
    folder = f"{store.root}/deletions/gen={store.generation() + 1}"
    removed_raw.unionByName(removed_labels).write.mode("overwrite").parquet(folder)
    store.replace_feedback(raw.join(doomed, "feedback_id", "left_anti"),
                           labels.join(doomed, "feedback_id", "left_anti"))
    return spark.read.parquet(folder)
