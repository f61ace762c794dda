"""Learned classifiers: held-out quality and stable predictions; keyword sketch."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from chorus.operators import classify, sketches
from chorus.schemas import SENTIMENTS, TOPICS


@pytest.mark.parametrize("label,out,bar,domain", [
    ("sentiment", "sentiment", 0.80, SENTIMENTS), ("category", "topic_label", 0.60, TOPICS)])
def test_held_out_quality(spark, sf_dir, label, out, bar, domain):
    annotated = spark.read.parquet(os.path.join(sf_dir, "annotated_feedback.parquet"))
    held = annotated.filter(F.col("feedback_id") % 5 == 0)
    model = classify.train_text_classifier(annotated.filter(F.col("feedback_id") % 5 != 0), label)
    pred = classify.predict(model, held.withColumnRenamed("feedback_text", "raw_text"), out)
    rows = pred.join(held.select("feedback_id", F.col(label).alias("truth")), "feedback_id") \
        .filter(F.col("truth").isNotNull()).collect()
    assert len(rows) >= 20
    assert sum(r[out] == r.truth for r in rows) / len(rows) >= bar
    raw = spark.read.parquet(os.path.join(sf_dir, "raw_feedback.parquet"))
    items = classify.predict(model, raw, out).collect()
    assert len(items) == raw.count()
    assert all(r[out] in domain and 0 <= r.confidence <= 1 for r in items)
    again = {r.feedback_id: r for r in classify.predict(model, raw.repartition(4), out).collect()}
    assert all(again[r.feedback_id][out] == r[out] for r in items)


def test_approx_keywords_meet_error_bounds(spark, sf_dir):
    labels = spark.read.parquet(os.path.join(sf_dir, "processed_feedback.parquet"))
    got = {r.keyword: r.frequency for r in sketches.approx_keyword_frequency(labels).collect()}
    exact = Counter()
    for arr in pd.read_parquet(os.path.join(sf_dir, "processed_feedback.parquet"),
                               columns=["extracted_keywords"]).extracted_keywords:
        if arr is None:
            continue
        exact.update(k for k in arr if k is not None and len(k) >= 3)
    n = sum(exact.values())
    for k, c in exact.items():
        if c >= 0.001 * n:
            assert k in got
    for k, f in got.items():
        assert exact[k] >= 0.0005 * n and abs(f - exact[k]) <= 0.02 * exact[k]


def test_sketch_does_not_depend_on_partitions(spark, sf_dir):
    labels = spark.read.parquet(os.path.join(sf_dir, "processed_feedback.parquet"))
    small = {r.keyword: r.frequency for r in
             sketches.approx_keyword_frequency(labels.repartition(6)).collect()}
    big = {r.keyword: r.frequency for r in sketches.approx_keyword_frequency(labels).collect()}
    assert small == big
