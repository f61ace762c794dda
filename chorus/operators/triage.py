"""Work lists for people: support tickets by queue, and labels to check first."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.text import has_text, na_to_null, strip_blank
from chorus.operators.classify import train_text_classifier, train_topic_classifier
from chorus.operators.ordering import FILE_COL, ROW_COL, number_rows
from chorus.schemas import TOPICS

PRIORITIES = ("Critical", "High", "Medium", "Low")
SOFTNESS = 10.0  # word counts make the classifier too sure of long texts; its odds are softened by this power


def route_tickets(tickets: DataFrame, raw: DataFrame, labels: DataFrame, annotated: DataFrame) -> DataFrame:
    """Every open support ticket with its queue, priority and place in the queue.

    Rows of one ticket_id are one ticket, open if any of them is; its priority is the most
    urgent of its open rows. The queue is the topic of the ticket's newest label row. Tickets
    without one get the topic that ``annotated`` teaches for their description (the longest of
    their rows), and those without a text go to 'Other'.
    """
    plain = lambda c: F.lower(strip_blank(F.col(c)))
    urgency = F.array_position(F.array(*[F.lit(p.lower()) for p in PRIORITIES]), plain("ticket_priority"))
    is_open = plain("ticket_status") == "open"
    text = na_to_null(F.col("ticket_description"))
    opened = tickets.groupBy("ticket_id").agg(
        F.max(is_open).alias("open"), F.min(F.when(is_open & (urgency > 0), urgency)).alias("urgency"),
        F.max(F.when(has_text(text), F.struct(F.length(text).alias("length"), text.alias("text"))))["text"].alias("text")) \
        .filter("open").drop("open").checkpoint()

    stored = raw.filter("source = 'support_ticket'").select("feedback_id", F.col("source_id").alias("ticket_id")) \
        .join(opened.select("ticket_id"), "ticket_id", "left_semi")
    labelled = labels.filter(F.col("topic_label").isin(*TOPICS)).join(stored, "feedback_id").groupBy("ticket_id").agg(
        F.max(F.struct("processed_at", "processed_id", "topic_label"))["topic_label"].alias("queue"))
    waiting = opened.filter("text IS NOT NULL").join(labelled, "ticket_id", "left_anti") \
        .select(F.col("ticket_id").alias("feedback_id"), F.col("text").alias("raw_text"))
    predicted = train_topic_classifier(annotated.filter(F.col("category").isin(*TOPICS)), waiting) \
        .select(F.col("feedback_id").alias("ticket_id"), F.col("topic_label").alias("queue"))

    queued = opened.select("ticket_id", "urgency").join(labelled.unionByName(predicted), "ticket_id", "left") \
        .na.fill("Other", ["queue"])
    order = ["queue", F.col("urgency").asc_nulls_last(), F.length("ticket_id"), "ticket_id"]
    # Sorted over all tasks and then numbered in blocks, so that a long queue is no single task's work.
    ordered = queued.repartitionByRange(*order).sortWithinPartitions(*order) \
        .select("*", F.lit("").alias(FILE_COL), F.monotonically_increasing_id().alias(ROW_COL)).checkpoint()
    priority = F.get(F.array(*[F.lit(p) for p in PRIORITIES]), (F.col("urgency") - 1).cast("int"))
    return number_rows(ordered, ["queue"]).select("ticket_id", priority.alias("priority"), "queue", "position")


def suspect_labels(raw: DataFrame, labels: DataFrame, annotated: DataFrame) -> DataFrame:
    """How likely each label row's topic is wrong, with the likeliest topic for its text.

    Two classifiers learn from the annotated feedback and from one half of the label rows
    each, and judge the other half, so no label vouches for itself. Equal texts are in the
    same half. A topic outside the taxonomy has a suspicion of 1.
    """
    texts = raw.select("feedback_id", "raw_text", F.pmod(F.xxhash64("raw_text"), F.lit(2)).alias("half"))
    known = F.col("topic_label").isin(*TOPICS)
    given = labels.filter(known).select("feedback_id", "topic_label").join(texts, "feedback_id")
    people = annotated.filter(F.col("category").isin(*TOPICS)).select("feedback_text", "category")

    judged = []
    for half in (0, 1):
        others = given.filter(F.col("half") != half).select("raw_text", "topic_label")
        model = train_text_classifier(people.union(others), "category")
        topics = F.array(*[F.lit(t) for t in model.stages[-2].labels])
        items = texts.filter(F.col("half") == half).select("feedback_id", F.col("raw_text").alias("_text"))
        judged.append(model.transform(items).select(
            "feedback_id", topics.alias("topics"), vector_to_array("rawPrediction").alias("odds")))
    found = labels.select("processed_id", "feedback_id", "topic_label").join(judged[0].union(judged[1]), "feedback_id")
    best = F.array_max("odds")
    softened = F.transform("odds", lambda x: F.exp((x - F.array_max("odds")) / SOFTNESS))
    own = F.get(softened, (F.array_position("topics", F.col("topic_label")) - 1).cast("int"))
    total = F.aggregate(softened, F.lit(0.0), lambda s, x: s + x)
    return found.select(
        "processed_id", F.when(known, 1 - F.coalesce(own, F.lit(0.0)) / total).otherwise(1.0).alias("suspicion"),
        F.get("topics", (F.array_position("odds", best) - 1).cast("int")).alias("suggested_topic"))
