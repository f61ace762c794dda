"""Bringing a feedback store's past up to date: repairs and relabelling.

Both replace stored rows. The new tables are written beside the old ones, and readers
switch to them at once. The item table, which holds the texts, is rewritten only if an
item goes or changes its flag.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.dates import utc_now
from chorus.operators.quality import processed_rules, violations
from chorus.plans import enrich
from chorus.plans.ingest import log_run
from chorus.sources.store import BATCH, FeedbackStore, new_run

# ---- repairs ---------------------------------------------------------------


def faults(raw: DataFrame, labels: DataFrame) -> DataFrame:
    """Stored rows that break the store's rules: table_name, row_id, reason.

    Items that repeat an earlier one's source and source_id go first ('repeated_item').
    Label rows then go if their item is not there ('item_missing'), if they break a
    rule of their table ('invalid') or if their item has a later valid one
    ('superseded'). What is left decides each item's processed flag ('flag').
    """
    keys = ["source", "source_id"]
    named = raw.filter(F.col("source_id").isNotNull()).select("feedback_id", *keys)
    firsts = named.groupBy(*keys).agg(F.min("feedback_id").alias("first"))
    repeated = named.join(firsts, keys).filter(F.col("feedback_id") > F.col("first")).select("feedback_id")
    items = raw.select("feedback_id", "is_processed").join(repeated, "feedback_id", "left_anti")

    judged = labels.select("processed_id", "feedback_id", "processed_at",
                           (F.size(violations(processed_rules())) > 0).alias("invalid")) \
        .join(items.select("feedback_id", F.lit(True).alias("stored")), "feedback_id", "left")
    newest = judged.filter(F.col("stored") & ~F.col("invalid")).groupBy("feedback_id").agg(
        F.max(F.struct("processed_at", "processed_id"))["processed_id"].alias("newest"))
    reason = F.when(F.col("stored").isNull(), "item_missing").when(F.col("invalid"), "invalid") \
        .when(F.col("processed_id") != F.col("newest"), "superseded")
    spare = judged.join(newest, "feedback_id", "left").select(
        F.lit("processed_feedback").alias("table_name"), F.col("processed_id").alias("row_id"),
        reason.alias("reason")).filter(F.col("reason").isNotNull())

    stale = items.join(newest, "feedback_id", "left") \
        .filter(F.col("is_processed") != F.col("newest").isNotNull())
    about_items = [rows.select(F.lit("raw_feedback").alias("table_name"), F.col("feedback_id").alias("row_id"),
                               F.lit(why).alias("reason"))
                   for rows, why in ((repeated, "repeated_item"), (stale, "flag"))]
    return about_items[0].union(about_items[1]).union(spare)


def repair_store(store: FeedbackStore, run: str | None = None) -> DataFrame:
    """Remove or change every stored row that breaks the store's rules.

    Returns these rows with the reason for each; they stay in the store's table of
    repairs. Each item is then stored once, has one valid label row at most and a
    true processed flag, and a second repair finds nothing. ``run`` restarts an
    earlier repair by its id.
    """
    run = run or new_run("repair")
    mark = store.generation()
    raw, labels = (store.read_with_batch(t, mark) for t in ("raw_feedback", "processed_feedback"))
    found = faults(raw, labels).checkpoint()
    tables = {r.table_name for r in found.select("table_name").distinct().collect()}
    if tables:
        listed = store.append("repairs", found, run)
        about = {t: listed.filter(F.col("table_name") == t) for t in tables}
        if "raw_feedback" in tables:
            reasons = about["raw_feedback"].select(F.col("row_id").alias("feedback_id"), "reason")
            raw = raw.join(reasons, "feedback_id", "left") \
                .filter(F.col("reason").isNull() | (F.col("reason") == "flag")) \
                .withColumn("is_processed", F.col("is_processed") != F.col("reason").isNotNull())
        if "processed_feedback" in tables:
            gone = about["processed_feedback"].select(F.col("row_id").alias("processed_id"))
            labels = labels.join(gone, "processed_id", "left_anti")
        store.replace_feedback(raw if "raw_feedback" in tables else None,
                               labels if "processed_feedback" in tables else None)
    return store.read("repairs", only_batch=run)


# ---- relabelling -----------------------------------------------------------

CHANGES = ("feedback_id long, old_sentiment string, old_topic string, new_sentiment string, "
           "new_topic string, rows_replaced long")


def outdated_items(store: FeedbackStore, model_name: str, version: str) -> DataFrame:
    """Stored items with label rows, but none by this model in this version."""
    labels = store.labels()
    current = labels.filter((F.col("ai_model_used") == model_name) & (F.col("processing_version") == version))
    due = labels.select("feedback_id").join(current.select("feedback_id"), "feedback_id", "left_anti")
    return store.raw(with_flags=False).select("feedback_id", "raw_text", "rating") \
        .join(due, "feedback_id", "left_semi")


def label_changes(earlier: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per newly labelled item, its newest earlier label beside the new one."""
    newest = F.struct("processed_at", "processed_id", "sentiment", "topic_label")
    before = earlier.groupBy("feedback_id").agg(F.max(newest).alias("old"), F.count("*").alias("rows_replaced"))
    return labelled.join(before, "feedback_id").select(
        "feedback_id", F.col("old.sentiment").alias("old_sentiment"), F.col("old.topic_label").alias("old_topic"),
        F.col("sentiment").alias("new_sentiment"), F.col("topic_label").alias("new_topic"), "rows_replaced")


def relabel_store(store: FeedbackStore, model: enrich.BatchModel, model_name: str, version: str,
                  now: dt.datetime | None = None, run: str | None = None, portions: int = 8,
                  trigger: str = "manual") -> DataFrame:
    """Replace the label rows of all labelled items by those of another model or version.

    Returns the items that were relabelled with their old and new labels. Items on
    which the model fails, or which it labels against the table's rules, keep their
    rows. The model works through the items in ``portions``, each stored as it is
    done. After a stop, the same ``run`` goes on with the first unfinished one.
    """
    started = utc_now()
    run = run or new_run("relabel")
    now = now or started
    spark, folder = store.spark, f"{store.root}/relabelling/{run}"

    def items() -> DataFrame:
        return spark.read.schema("feedback_id long, raw_text string, rating decimal(2,1), portion int") \
            .parquet(f"{folder}/items")

    def labelled() -> DataFrame:
        return spark.read.parquet(f"{folder}/labels/*")

    def choose_items() -> None:
        portion = F.pmod(F.xxhash64("feedback_id"), F.lit(portions)).cast("int")
        outdated_items(store, model_name, version).withColumn("portion", portion) \
            .write.mode("overwrite").partitionBy("portion").parquet(f"{folder}/items")

    def label(portion: int) -> None:
        part = items().filter(F.col("portion") == portion)
        rows = enrich.model_labels(enrich.spread(part), model)
        enrich.valid_only(enrich.judged_labels(rows, model_name, now, version)) \
            .write.mode("overwrite").parquet(f"{folder}/labels/{portion}")

    def compare() -> None:
        label_changes(store.labels(), labelled()).write.mode("overwrite").parquet(f"{folder}/changes")

    def switch() -> None:
        new = labelled()
        stay = store.read_with_batch("processed_feedback").join(new.select("feedback_id"), "feedback_id", "left_anti")
        numbered = enrich.new_label_rows(store, new, run).withColumn(BATCH, F.lit(run))
        store.replace_feedback(labels=stay.unionByName(numbered.select(*stay.columns)))

    try:
        store.once(run, "choose items", choose_items)
        for portion in range(portions):
            store.once(run, f"label portion {portion}", lambda: label(portion))
        store.once(run, "compare", compare)
        store.once(run, "switch", switch)
        changes = spark.read.schema(CHANGES).parquet(f"{folder}/changes")
        done = changes.count()
        log_run(store, started, utc_now(), run, rows_processed=done, rows_failed=items().count() - done,
                trigger=trigger)
    except Exception as error:
        log_run(store, started, utc_now(), run, status="failed", error=str(error), trigger=trigger)
        raise
    return changes
