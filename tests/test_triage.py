"""Ticket queues on made-up tickets and whole tables; suspected labels against people's labels."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

from chorus.operators import evaluation, triage
from chorus.schemas import TOPICS
from chorus.sources.tables import raw_and_labels, read_table
from folders import data_root

URGENCY = {"Critical": 0, "High": 1, "Medium": 2, "Low": 3, None: 4}


def test_made_up_tickets(spark, tiny_dir):
    # All tickets and labels here are made up for the test.
    tickets = spark.createDataFrame([
        ("7", " open ", "low", "my card was charged twice"), ("7", "Open", "HIGH", None), ("7", "Closed", "Critical", None),
        ("12", "Open", "urgent", "my card was charged twice"), ("8", "Open", None, " \t"), ("9", "Open", "Low", None),
        ("10", "Open", "Low", None), ("3", "Closed", "High", "closed")],
        "ticket_id string, ticket_status string, ticket_priority string, ticket_description string")
    raw = spark.createDataFrame([(1, "support_ticket", "7"), (2, "twitter", "12"), (3, "support_ticket", "12")],
                                "feedback_id long, source string, source_id string")
    at = dt.datetime(2025, 1, 1)
    labels = spark.createDataFrame([
        (1, 1, "Feature Request", at), (2, 1, "Customer Support", at), (3, 1, "misc", at + dt.timedelta(1)),
        (4, 2, "Feature Request", at), (5, 3, "billing", at)],
        "processed_id long, feedback_id long, topic_label string, processed_at timestamp")
    people = read_table(spark, tiny_dir, "annotated_feedback")
    got = {r.ticket_id: tuple(r)[1:] for r in triage.route_tickets(tickets, raw, labels, people).collect()}
    assert got.pop("12")[0] is None
    assert got == {"7": ("High", "Customer Support", 1), "9": ("Low", "Other", 1), "10": ("Low", "Other", 2), "8": (None, "Other", 3)}


def test_queues_are_in_order_without_gaps(spark):
    folder = os.path.join(data_root(), "odd")
    tickets = read_table(spark, folder, "support_tickets")
    rows = triage.route_tickets(tickets, *raw_and_labels(spark, folder), read_table(spark, folder, "annotated_feedback")).collect()
    is_open = {r.ticket_id for r in tickets.collect() if (r.ticket_status or "").strip().lower() == "open"}
    assert sorted(r.ticket_id for r in rows) == sorted(is_open)
    queues = defaultdict(list)
    for r in rows:
        queues[r.queue].append(r)
    assert set(queues) <= set(TOPICS)
    for queue in queues.values():
        queue.sort(key=lambda r: (URGENCY[r.priority], len(r.ticket_id), r.ticket_id))
        assert [r.position for r in queue] == list(range(1, len(queue) + 1))


def test_suspected_labels_are_often_wrong(spark, sf_dir):
    raw, labels = raw_and_labels(spark, sf_dir)
    found = triage.suspect_labels(raw, labels, read_table(spark, sf_dir, "annotated_feedback")).checkpoint()
    assert found.count() == labels.join(raw, "feedback_id", "left_semi").count()
    assert found.filter(~found.suggested_topic.isin(*TOPICS) | ~found.suspicion.between(0, 1)).isEmpty()
    truth = evaluation.true_labels(read_table(spark, sf_dir, "item_annotations")).filter("task = 'topic'")
    judged = found.join(labels, "processed_id").join(truth, "feedback_id").collect()
    judged.sort(key=lambda r: (-r.suspicion, r.processed_id))
    wrong = [r.topic_label != r.truth for r in judged]
    top = wrong[:len(wrong) // 10]
    assert sum(top) / len(top) >= 3 * sum(wrong) / len(wrong)
    assert sum(r.suggested_topic == r.truth for r in judged) >= 0.6 * len(judged)
