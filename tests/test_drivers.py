"""Rating drivers against a direct solution, and causes of rises against a plain search."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from chorus.operators import drivers
from chorus.operators.enriched import feedback_enriched
from chorus.sources.tables import raw_and_labels
from folders import data_root

DAY = dt.date(2025, 6, 18)


def test_drivers_equal_the_direct_solution(spark):
    raw, labels = raw_and_labels(spark, os.path.join(data_root(), "odd"))
    newest = {}
    for r in labels.collect():
        newest[r.feedback_id] = max(newest.get(r.feedback_id, ()), (r.processed_at, r.processed_id, r.topic_label))
    rows = [r for r in raw.collect() if r.rating is not None]
    traits = [[(kind, value) for kind, value in (
        ("product", r.product_name), ("author", r.author), ("topic", newest.get(r.feedback_id, (None,))[-1]))
        if value is not None] for r in rows]
    names = sorted({t for own in traits for t in own})
    at = {name: i for i, name in enumerate(names)}
    has = np.zeros((len(rows), len(names)))
    for i, own in enumerate(traits):
        has[i, [at[t] for t in own]] = 1
    stars = np.array([float(r.rating) for r in rows])
    effects = np.linalg.solve(has.T @ has + 5 * np.eye(len(names)), has.T @ (stars - stars.mean()))
    got = {(r.trait, r.value): r for r in drivers.rating_drivers(raw, labels).collect()}
    assert set(got) == set(names)
    for name, i in at.items():
        assert got[name].rating_count == has[:, i].sum()
        assert got[name].avg_rating == pytest.approx(stars[has[:, i] > 0].mean())
        assert got[name].adjusted_rating == pytest.approx(stars.mean() + effects[i], abs=0.0006)


def test_equal_and_missing_ratings(spark, tiny_dir):
    raw, labels = raw_and_labels(spark, tiny_dir)
    same = drivers.rating_drivers(raw.withColumn("rating", F.lit("3.5").cast("decimal(2,1)")), labels).collect()
    assert same and {r.adjusted_rating for r in same} == {3.5}
    assert drivers.rating_drivers(raw.filter("rating IS NULL"), labels).count() == 0
    with pytest.raises(ValueError):
        drivers.rating_drivers(raw, labels, penalty=0)


def plain_causes(rows, k):
    monday = DAY - dt.timedelta(days=DAY.weekday())
    weeks = defaultdict(lambda: defaultdict(list))
    for r in rows:
        if r.week_start is not None and r.week_start <= monday:
            weeks[r.topic_label][r.week_start].append(r)
    found = {}
    for topic, own in weeks.items():
        earlier = [w for w in own if w < monday]
        if monday not in own or not earlier or len(own[monday]) <= len(own[max(earlier)]):
            continue
        n, m = len(own[monday]), len(own[max(earlier)])
        counts = defaultdict(lambda: [0, 0])
        for side, week in enumerate((monday, max(earlier))):
            for r in own[week]:
                options = [{None, r.source}, {None, r.product_name}, {None, r.sentiment}, {None, *(r.extracted_keywords or [])}]
                for segment in product(*options):
                    counts[segment][side] += any(v is not None for v in segment)
        scores = {s: 2 * (a * math.log(a * (n + m) / (n * (a + b))) + (b * math.log(b * (n + m) / (m * (a + b))) if b else 0))
                  for s, (a, b) in counts.items() if a * m > b * n}
        broader = lambda s: (t for t in product(*[{None, v} for v in s]) if t != s and t in scores)
        left = [s for s in scores if all(scores[t] < scores[s] - 1e-12 for t in broader(s))]
        key = lambda s: (-round(scores[s], 9), -counts[s][0], sum(v is not None for v in s), [v or "" for v in s])
        found[topic] = [(*s, *counts[s], pytest.approx(scores[s])) for s in sorted(left, key=key)[:k]]
    return found


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_causes_equal_a_plain_search(spark, name):
    rows = feedback_enriched(*raw_and_labels(spark, os.path.join(data_root(), name))).checkpoint()
    if name == "odd":  # the small table has few rises of its own, so its last weeks are counted as one
        monday = F.lit(dt.date(2025, 6, 16))
        recent = F.col("week_start").between(F.lit(dt.date(2025, 4, 7)), monday)
        rows = rows.withColumn("week_start", F.when(recent, monday).otherwise(F.col("week_start")))
    got = defaultdict(list)
    for r in drivers.explain_topic_spikes(rows, DAY, 10).orderBy("topic_label", "rank").collect():
        got[r.topic_label].append(tuple(r)[2:])
        assert r.rank == len(got[r.topic_label])
    assert got and got == plain_causes(rows.collect(), 10)
