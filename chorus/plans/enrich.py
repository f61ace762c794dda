"""Labelling jobs: give pending feedback items their label rows.

Pending items are stored items with no label row (an anti join, whatever
their flag says).  A labelling run is one batch partition of the label
table: restarting it rewrites its own partition and recomputes the same
pending set (its own earlier rows excluded), so no item is labelled twice.
Rows failing the label rules are not written; those items stay pending
and are counted as failed in the run log.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator
from decimal import Decimal

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions import labels as lb
from chorus.functions.dates import as_utc, utc_now
from chorus.operators.ordering import number_rows
from chorus.operators.quality import processed_rules, violations
from chorus.plans.ingest import log_run
from chorus.schemas import PROCESSING_VERSION
from chorus.sources.store import FeedbackStore, new_run

LABEL_COLUMNS = ("sentiment", "sentiment_score", "topic_label", "topic_confidence",
                 "extracted_keywords", "summary_sentence")


ROWS_PER_TASK = 20_000


def spread(raw: DataFrame) -> DataFrame:
    """The columns that labelling reads, dealt out evenly: labelling a text costs far
    more than moving it, and files may be few and large. The number of parts follows
    from the rows; left open, small parts would be put together again."""
    parts = max(raw.sparkSession.sparkContext.defaultParallelism, -(-raw.count() // ROWS_PER_TASK))
    return raw.select("feedback_id", "raw_text", "rating").repartition(parts, "feedback_id")


def label_sentiment(raw: DataFrame) -> DataFrame:
    return lb.label_frame(spread(raw)).select("feedback_id", "sentiment",
                                                      "sentiment_score")


def label_topic(raw: DataFrame) -> DataFrame:
    return lb.label_frame(spread(raw)).select("feedback_id", "topic_label",
                                                      "topic_confidence")


def extract_keywords(raw: DataFrame) -> DataFrame:
    return lb.with_keywords(lb.with_tokens(spread(raw))).select(
        "feedback_id", "extracted_keywords")


def summarize_feedback(raw: DataFrame) -> DataFrame:
    return lb.with_summary(lb.with_keywords(lb.with_tokens(spread(raw)))) \
        .select("feedback_id", "summary_sentence")


def label_items(raw: DataFrame) -> DataFrame:
    """All labels for each item."""
    return lb.label_frame(spread(raw)).select("feedback_id", *LABEL_COLUMNS)


def pending_items(store: FeedbackStore, run: str | None = None) -> DataFrame:
    """Stored items with no label row (ignoring this run's own rows)."""
    labelled = store.labels(exclude_batch=run).select("feedback_id")
    return store.raw(with_flags=False).select("feedback_id", "raw_text", "rating") \
        .join(labelled, "feedback_id", "left_anti")


def _next_processed_id(store: FeedbackStore, run: str) -> int:
    value = store.labels(exclude_batch=run).agg(F.max("processed_id")).first()[0]
    return int(value) if value is not None else 0


def _run(store: FeedbackStore, pending: DataFrame, label: Callable[[DataFrame], DataFrame],
         model_name: str, now: dt.datetime | None, run: str, trigger: str) -> tuple[DataFrame, int, int]:
    """Label pending items as one run; an error is logged and raised."""
    started = utc_now()
    try:
        items = pending.checkpoint()
        return _finish(store, label(items), model_name, now or started, run, started, trigger, items)
    except Exception as error:
        log_run(store, started, utc_now(), run, status="failed", error=str(error), trigger=trigger)
        raise


def judged_labels(labelled: DataFrame, model_name: str, now: dt.datetime,
                  version: str = PROCESSING_VERSION) -> DataFrame:
    """Label rows, without an id yet, with the table's rules that they break."""
    rows = labelled.select(
        "feedback_id", *LABEL_COLUMNS, F.lit(model_name).alias("ai_model_used"),
        F.lit(as_utc(now)).alias("processed_at"), F.lit(version).alias("processing_version"),
        F.lit(0).cast("long").alias("processed_id"))
    return rows.withColumn("violations", violations(processed_rules()))


def valid_only(judged: DataFrame) -> DataFrame:
    return judged.filter(F.size("violations") == 0).drop("violations", "processed_id")


def new_label_rows(store: FeedbackStore, valid: DataFrame, run: str) -> DataFrame:
    """Give label rows ids after the stored ones, in the order of their items."""
    start = _next_processed_id(store, run)
    numbered = number_rows(valid.withColumn("_file", F.lit("")), file_col="_file",
                           row_col="feedback_id", out="_pos")
    return numbered.withColumn("processed_id", F.lit(start) + F.col("_pos"))


def _finish(store: FeedbackStore, labelled: DataFrame, model_name: str, now: dt.datetime,
            run: str, started: dt.datetime, trigger: str,
            attempted: DataFrame) -> tuple[DataFrame, int, int]:
    """Validate, number and append label rows; log the run."""
    numbered = new_label_rows(store, valid_only(judged_labels(labelled, model_name, now).checkpoint()), run)
    appended = store.append("processed_feedback", numbered, run)
    done = appended.count()
    failed = attempted.count() - done
    log_run(store, started, utc_now(), run, rows_processed=done, rows_failed=failed,
            status="success", trigger=trigger)
    return appended, done, failed


def enrich_pending(store: FeedbackStore, now: dt.datetime | None = None,
                   model_name: str = lb.MODEL_NAME, trigger: str = "manual",
                   run: str | None = None) -> tuple[DataFrame, int, int]:
    """Label every pending item with the rule-based labeller.

    Returns the appended label rows, their number and the failed count.
    ``run`` restarts an earlier run by its id.
    """
    run = run or new_run("label")
    return _run(store, pending_items(store, run), label_items, model_name, now, run, trigger)


def label_new_items(store: FeedbackStore, items: DataFrame, run: str,
                    now: dt.datetime | None = None, model_name: str = lb.MODEL_NAME,
                    trigger: str = "stream") -> tuple[DataFrame, int, int]:
    """Label those of ``items`` (new stored rows) that have no label row yet,
    as run ``run``; used by the streaming labeller for each micro-batch."""
    labelled = store.labels(exclude_batch=run).select("feedback_id")
    stored = store.raw(with_flags=False).select("feedback_id")
    pending = items.select("feedback_id", "raw_text", "rating").dropDuplicates(["feedback_id"]) \
        .join(stored, "feedback_id", "left_semi").join(labelled, "feedback_id", "left_anti")
    return _run(store, pending, label_items, model_name, now, run, trigger)


BatchModel = Callable[[pd.DataFrame], pd.DataFrame]

# Scores are wide enough for any number, so that the label rules judge them.
MODEL_OUTPUT = ("feedback_id long, sentiment string, sentiment_score double, "
                "topic_label string, topic_confidence double, "
                "extracted_keywords array<string>, summary_sentence string")


def model_labels(items: DataFrame, model: BatchModel) -> DataFrame:
    """Apply a batch model to (feedback_id, raw_text, rating) in Arrow batches.

    A batch on which the model raises, or whose output has unusable types, is
    halved and tried again, down to single items.  An item that fails alone gives
    no row: it counts as failed and stays pending.
    """
    cols = ["feedback_id", "sentiment", "sentiment_score", "topic_label", "topic_confidence",
            "extracted_keywords", "summary_sentence"]

    def typed(out: pd.DataFrame | None, asked: pd.DataFrame) -> pd.DataFrame:
        out = (pd.DataFrame() if out is None else out).reindex(columns=cols)
        out = out[out["feedback_id"].isin(set(asked["feedback_id"]))].drop_duplicates("feedback_id")
        out = out.astype({"feedback_id": "int64", "sentiment_score": "float64", "topic_confidence": "float64"})
        for name in ("sentiment", "topic_label", "summary_sentence"):
            pa.array(out[name], type=pa.string(), from_pandas=True)
        pa.array(out["extracted_keywords"], type=pa.list_(pa.string()), from_pandas=True)
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            waiting = [batch[["feedback_id", "raw_text", "rating"]]]
            while waiting:
                part = waiting.pop()
                try:
                    yield typed(model(part.copy()), part)
                except Exception:
                    half = len(part) // 2
                    waiting += [part.iloc[half:], part.iloc[:half]] if half else []

    return items.select("feedback_id", "raw_text", "rating").mapInPandas(run, MODEL_OUTPUT)


def enrich_with_model(store: FeedbackStore, model: BatchModel, model_name: str,
                      now: dt.datetime | None = None, trigger: str = "manual",
                      run: str | None = None) -> tuple[DataFrame, int, int]:
    """Label pending items with a caller-supplied batch model."""
    run = run or new_run("model")
    return _run(store, pending_items(store, run), lambda items: model_labels(items, model),
                model_name, now, run, trigger)


def rating_model(batch: pd.DataFrame) -> pd.DataFrame:
    """A baseline batch model: sentiment from the star rating alone.

    Items without a rating are skipped (they stay pending for another model).
    """
    rated = batch[batch["rating"].notna()].copy()
    stars = rated["rating"].astype(float)
    rated["sentiment"] = ["negative" if r <= 2 else "positive" if r >= 4 else "neutral"
                          for r in stars]
    rated["sentiment_score"] = [Decimal(f"{(r - 3.0) / 2.0:.3f}") for r in stars]
    rated["topic_label"] = ["General Positive" if r >= 4 else "General Negative" if r <= 2
                            else "Other" for r in stars]
    rated["topic_confidence"] = None
    rated["extracted_keywords"] = [[] for _ in range(len(rated))]
    rated["summary_sentence"] = None
    return rated

