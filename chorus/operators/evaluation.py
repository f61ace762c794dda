"""Judging labelling models by people's labels of the same items."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def true_labels(annotations: DataFrame) -> DataFrame:
    """The label that most annotators give an item, per task: feedback_id, task, truth.

    An annotator's newest row for an item is their vote. Items without votes, or with
    a tie for most votes, have no true label.
    """
    newest = F.max(F.struct("annotated_at", "annotation_id", "sentiment", "category")).alias("vote")
    votes = annotations.groupBy("feedback_id", "annotator").agg(newest).select("feedback_id", F.explode(F.array(
        F.struct(F.lit("sentiment").alias("task"), F.col("vote.sentiment").alias("label")),
        F.struct(F.lit("topic").alias("task"), F.col("vote.category").alias("label")))).alias("v"))
    counts = votes.filter(F.col("v.label").isNotNull()).groupBy("feedback_id", "v.task", "v.label") \
        .agg(F.count("*").alias("votes"))
    # The first and the last of the labels with most votes; they differ in a tie.
    return counts.groupBy("feedback_id", "task").agg(
        F.max(F.struct("votes", "label"))["label"].alias("truth"),
        F.min(F.struct(-F.col("votes"), "label"))["label"].alias("other")) \
        .filter(F.col("truth") == F.col("other")).drop("other")


def evaluate_models(labels: DataFrame, annotations: DataFrame) -> DataFrame:
    """Precision, recall and F1 of each model per task and label.

    All label rows of an item with a true label are judged, repeated ones included.
    Labels are compared exactly. Ratios that would divide by zero are NULL.
    """
    given = labels.select("feedback_id", "ai_model_used", F.explode(F.array(
        F.struct(F.lit("sentiment").alias("task"), F.col("sentiment").alias("label")),
        F.struct(F.lit("topic").alias("task"), F.col("topic_label").alias("label")))).alias("g")) \
        .select("feedback_id", "ai_model_used", "g.*")
    judged = given.join(true_labels(annotations), ["feedback_id", "task"]) \
        .groupBy("ai_model_used", "task", "truth", "label").agg(F.count("*").alias("n"))
    hit = F.when(F.col("truth") == F.col("label"), F.col("n")).otherwise(0)
    sides = F.array(
        F.struct(F.col("truth").alias("label"), F.col("n").alias("support"), F.lit(0).cast("long").alias("predicted"),
                 hit.alias("correct")),
        F.struct(F.col("label"), F.lit(0).cast("long").alias("support"), F.col("n").alias("predicted"),
                 F.lit(0).cast("long").alias("correct")))
    sums = judged.select("ai_model_used", "task", F.explode(sides).alias("s")).select("ai_model_used", "task", "s.*") \
        .groupBy("ai_model_used", "task", "label").agg(*[F.sum(c).alias(c) for c in ("support", "predicted", "correct")])
    return sums.select("*", F.try_divide("correct", "predicted").alias("precision"),
                       F.try_divide("correct", "support").alias("recall"),
                       F.try_divide(2 * F.col("correct"), F.col("support") + F.col("predicted")).alias("f1"))


def rising_means(hits: list[int], counts: list[int]) -> list[float | None]:
    """The never falling sequence that is closest to some groups' shares of hits (least
    squares, weighted by count). An empty group takes the value before it; those in
    front take the first value. Without any member, all are None."""
    blocks: list[list[int]] = []  # hits, members and groups of neighbours with one value
    for hit, count in zip(hits, counts):
        if not count and blocks:
            blocks[-1][2] += 1
            continue
        blocks.append([hit, count, 1])
        while len(blocks) > 1 and blocks[-2][0] * blocks[-1][1] >= blocks[-1][0] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    return [hit / count if count else None for hit, count, groups in blocks for _ in range(groups)]


def calibrated_confidence(labels: DataFrame, annotations: DataFrame) -> DataFrame:
    """For each label row, the share of topics that people confirm at its confidence.

    Each model is calibrated on its rows whose item has a true topic: by isotonic
    regression, so a higher confidence never means less. Rows without a confidence,
    and those of models that people have not judged, get NULL.
    """
    truth = true_labels(annotations).filter("task = 'topic'").select("feedback_id", "truth")
    steps = labels.filter(F.col("topic_confidence").isNotNull()).join(truth, "feedback_id", "left") \
        .groupBy("ai_model_used", "topic_confidence").agg(
            F.count("truth").alias("judged"), F.count_if(F.col("truth") == F.col("topic_label")).alias("confirmed"))

    def calibrate(steps: pd.DataFrame) -> pd.DataFrame:
        steps = steps.sort_values("topic_confidence")
        values = rising_means(steps["confirmed"].tolist(), steps["judged"].tolist())
        return steps[["ai_model_used", "topic_confidence"]].assign(calibrated_confidence=pd.array(values, dtype="Float64"))

    # A model has one row per confidence, which has three decimal places.
    curves = steps.groupBy("ai_model_used").applyInPandas(
        calibrate, "ai_model_used string, topic_confidence decimal(4,3), calibrated_confidence double").alias("c")
    same = F.col("l.ai_model_used").eqNullSafe(F.col("c.ai_model_used")) \
        & (F.col("l.topic_confidence") == F.col("c.topic_confidence"))
    return labels.alias("l").join(curves, same, "left").select(
        "processed_id", "l.ai_model_used", "l.topic_confidence", "calibrated_confidence")
