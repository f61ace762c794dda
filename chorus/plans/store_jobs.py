"""Runnable store jobs over a data folder: each takes ``(spark, folder)``.

Without an explicit ``store_root`` each job works on a fresh feedback store
under the cluster's checkpoint directory, seeded with the folder's item and
label tables, and returns the rows it wrote, read back from the store.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.dates import as_utc, today_utc, utc_now
from chorus.operators import classify, sketches
from chorus.operators.enriched import feedback_enriched
from chorus.operators.ordering import number_rows
from chorus.plans import enrich, ingest, snapshots, upkeep, views
from chorus.schemas import EXPORT_PROFILES
from chorus.session import work_folder
from chorus.sources import exports
from chorus.sources.store import FeedbackStore
from chorus.sources.tables import raw_and_labels, read_table


def seeded_store(spark: SparkSession, folder: str, store_root: str | None = None) -> FeedbackStore:
    """The store at ``store_root``, or a new one with the folder's raw_feedback and
    processed_feedback."""
    if store_root and (store := FeedbackStore(spark, store_root)).exists():
        return store
    raw, labels = raw_and_labels(spark, folder)
    return FeedbackStore.create(spark, store_root or work_folder(spark, "store"), raw, labels)


def ingest_exports_job(spark: SparkSession, folder: str, store_root: str | None = None,
                       now: dt.datetime | None = None, on_error: str = "quarantine") -> DataFrame:
    store = seeded_store(spark, folder, store_root)
    result = ingest.ingest_exports(store, exports.all_canonical(spark, folder), now, on_error)
    return result.appended


def load_files_job(spark: SparkSession, files: str, store: FeedbackStore) -> DataFrame:
    """Load a folder of channel CSV files; per export, what happened to its records."""
    found = ingest.multi_file_ingest(spark, files)
    if found.rows is None:
        raise ValueError(f"no file in {files} belongs to a known channel")
    return ingest.reconciliation(ingest.ingest_exports(store, found.rows, missing=found.missing).fates, tuple(EXPORT_PROFILES))


def ingest_preview_job(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.ingest_preview(exports.all_canonical(spark, folder))


APPEND_EXPORTS = ("amazon_reviews", "yelp_reviews", "manual_feedback")


def append_new_feedback_job(spark: SparkSession, folder: str, store_root: str | None = None,
                            now: dt.datetime | None = None) -> DataFrame:
    store = seeded_store(spark, folder, store_root)
    frames = [exports.canonical_export(spark, folder, t) for t in APPEND_EXPORTS]
    batch = frames[0]
    for f in frames[1:]:
        batch = batch.unionByName(f)
    appended, _ = ingest.append_new_feedback(store, exports.cleaned(batch), now or utc_now())
    return appended


def surrogate_keys_job(spark: SparkSession, folder: str) -> DataFrame:
    raw = read_table(spark, folder, "raw_feedback")
    start = ingest.stored_max_id(raw)
    batch = exports.read_export(spark, folder, "manual_feedback")
    numbered = number_rows(batch, out="position")
    return numbered.select("position", (F.lit(start) + F.col("position")).alias("feedback_id"))


def stamp_ingest_job(spark: SparkSession, folder: str, now: dt.datetime | None = None) -> DataFrame:
    batch = exports.cleaned(exports.canonical_export(spark, folder, "manual_feedback"))
    return ingest.stamp_ingest(exports.canonical_only(batch), now or utc_now())


def weekly_summary_job(spark: SparkSession, folder: str, store_root: str | None = None,
                       now: dt.datetime | None = None) -> DataFrame:
    store = seeded_store(spark, folder, store_root)
    return snapshots.refresh_weekly_summary(store, now or utc_now())


def refresh_weekly_summary_job(spark: SparkSession, folder: str, last_run: dt.datetime,
                               store_root: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """What changes in the published summary by all that came after ``last_run``. A
    store without a summary first gets the one of that time."""
    store = seeded_store(spark, folder, store_root)
    if not store.weekly_summary().take(1):
        raw, labels = store.feedback()
        then = F.lit(as_utc(last_run))
        known = feedback_enriched(raw.filter(F.col("ingested_at") <= then), labels.filter(F.col("processed_at") <= then))
        store.write_weekly_summary(snapshots.weekly_summary_rows(known, last_run))
    return snapshots.refresh_changed_weeks(store, last_run, now or utc_now())


def spike_alerts_job(spark: SparkSession, folder: str, store_root: str | None = None,
                     as_of: dt.date | None = None, now: dt.datetime | None = None) -> DataFrame:
    store = seeded_store(spark, folder, store_root)
    table, _ = snapshots.spike_alerts(store, as_of or today_utc(), now or utc_now())
    return table


# Labelling.

def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_feedback")


def label_sentiment_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.label_sentiment(_raw(spark, folder))


def label_topic_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.label_topic(_raw(spark, folder))


def extract_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.extract_keywords(_raw(spark, folder))


def summarize_feedback_job(spark: SparkSession, folder: str) -> DataFrame:
    return enrich.summarize_feedback(_raw(spark, folder))


def enrich_pending_job(spark: SparkSession, folder: str, store_root: str | None = None,
                       now: dt.datetime | None = None) -> DataFrame:
    store = seeded_store(spark, folder, store_root)
    appended, _, _ = enrich.enrich_pending(store, now)
    return appended


def enrich_with_model_job(spark: SparkSession, folder: str, store_root: str | None = None,
                          now: dt.datetime | None = None) -> DataFrame:
    store = seeded_store(spark, folder, store_root)
    appended, _, _ = enrich.enrich_with_model(store, enrich.rating_model, "star-rating-baseline",
                                              now)
    return appended


def run_log_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """A load of every export followed by a labelling run; the run log after."""
    store = seeded_store(spark, folder, store_root)
    ingest.ingest_exports(store, exports.all_canonical(spark, folder))
    enrich.enrich_pending(store)
    return store.run_log().orderBy("run_id")


def store_report_views_job(spark: SparkSession, folder: str, model: enrich.BatchModel = enrich.rating_model,
                           model_name: str = "star-rating-baseline", as_of: dt.date | None = None,
                           store_root: str | None = None) -> DataFrame:
    """Load every export, label what is pending with ``model``, publish the report
    views over the store and return their rows."""
    store = seeded_store(spark, folder, store_root)
    ingest.ingest_exports(store, exports.all_canonical(spark, folder))
    enrich.enrich_with_model(store, model, model_name)
    views.register_views(spark, store.raw(), store.labels(), as_of)
    return views.view_rows(spark)


# Upkeep of what is stored.

def repair_store_job(spark: SparkSession, folder: str, store_root: str | None = None) -> DataFrame:
    """Repair the store; the rows that were removed or changed."""
    return upkeep.repair_store(seeded_store(spark, folder, store_root))


def relabel_store_job(spark: SparkSession, folder: str, model: enrich.BatchModel = enrich.rating_model,
                      model_name: str = "star-rating-baseline", version: str = "v2.0",
                      store_root: str | None = None, now: dt.datetime | None = None) -> DataFrame:
    """Give all labelled items new labels by ``model``; old and new label of each."""
    return upkeep.relabel_store(seeded_store(spark, folder, store_root), model, model_name, version, now)


# Learned classifiers and keyword sketches.

def sentiment_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Sentiment learned from all annotated feedback, for every stored item."""
    return classify.train_sentiment_classifier(read_table(spark, folder, "annotated_feedback"),
                                               _raw(spark, folder))


def topic_classifier_job(spark: SparkSession, folder: str) -> DataFrame:
    """A taxonomy topic learned from all annotated feedback, for every item."""
    return classify.train_topic_classifier(read_table(spark, folder, "annotated_feedback"),
                                           _raw(spark, folder))


def approx_keyword_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_keyword_frequency(read_table(spark, folder, "processed_feedback"))
