"""Calibrated confidence and products' turning points against plain searches."""

from __future__ import annotations

import datetime as dt
import math
import os
import random
from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from chorus.operators import evaluation, phases
from chorus.operators.enriched import feedback_enriched
from chorus.sources.tables import raw_and_labels, read_table
from folders import data_root


def plain_rising(pairs):
    """Isotonic means of (confidence, 0 or 1) pairs by their min-max formula."""
    keys = sorted({c for c, _ in pairs})
    hits = [[h for c, h in pairs if c == key] for key in keys]
    mean = lambda a, b: Fraction(sum(sum(h) for h in hits[a:b]), sum(len(h) for h in hits[a:b]))
    count = len(keys)
    return {key: max(min(mean(a, b) for b in range(i + 1, count + 1)) for a in range(i + 1)) for i, key in enumerate(keys)}


def test_rising_means():
    assert evaluation.rising_means([1, 0, 1], [1, 1, 1]) == [0.5, 0.5, 1.0]
    assert evaluation.rising_means([0, 1, 0, 0], [0, 1, 0, 0]) == [1.0] * 4
    assert evaluation.rising_means([0, 0], [0, 0]) == [None, None]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_calibration_equals_a_plain_search(spark, name):
    folder = os.path.join(data_root(), name)
    labels, people = (read_table(spark, folder, t) for t in ("processed_feedback", "item_annotations"))
    truth = {r.feedback_id: r.truth for r in evaluation.true_labels(people).filter("task = 'topic'").collect()}
    pairs, rows = defaultdict(list), labels.collect()
    for r in rows:
        if r.feedback_id in truth and r.topic_confidence is not None:
            pairs[r.ai_model_used].append((r.topic_confidence, int(truth[r.feedback_id] == r.topic_label)))
    curves = {model: plain_rising(found) for model, found in pairs.items()}

    def value(r):
        curve = curves.get(r.ai_model_used)
        if r.topic_confidence is None or not curve:
            return None
        return float(curve[max((c for c in curve if c <= r.topic_confidence), default=min(curve))])

    got = {r.processed_id: r.calibrated_confidence for r in evaluation.calibrated_confidence(labels, people).collect()}
    assert len(got) == len(rows) and curves
    assert got == {r.processed_id: pytest.approx(value(r)) if value(r) is not None else None for r in rows}


def plain_cuts(weeks):
    """The best of all cuts of a few weeks of scores."""
    every = [x for week in weeks for x in week]
    error = lambda xs: sum((x - Fraction(sum(xs), len(xs))) ** 2 for x in xs)
    step = 3 * float(error(every)) / len(every) * math.log(len(every))
    options = []
    for size in range(len(weeks)):
        for inner in combinations(range(1, len(weeks)), size):
            bounds = [0, *inner, len(weeks)]
            cost = float(sum(error([x for w in weeks[a:b] for x in w]) for a, b in zip(bounds, bounds[1:])))
            options.append((round(cost + step * size, 6), size, bounds))
    return min(options)[2]


def test_cuts_equal_the_best_of_all():
    draw = random.Random(5)
    several = 0
    for _ in range(150):
        levels = [draw.choice([-800, 0, 500]) for _ in range(3)]
        weeks = [[levels[w // 3] + draw.choice([0, 0, 100, -300]) for _ in range(draw.randrange(1, 5))]
                 for w in range(draw.randrange(1, 9))]
        sums = [np.array([sum(x ** p for x in week) for week in weeks]) for p in (0, 1, 2)]
        found = phases.cuts(*sums)
        assert found == plain_cuts(weeks)
        several += len(found) > 2
    assert several > 20
    assert phases.cuts(np.array([3, 3, 3]), np.array([30, 30, 30]), np.array([300, 300, 300])) == [0, 3]


def test_phases_cover_each_products_reviews(spark, sf_dir):
    rows = feedback_enriched(*raw_and_labels(spark, sf_dir))
    scores = defaultdict(lambda: defaultdict(list))
    for r in rows.select("product_name", "week_start", "sentiment_score").collect():
        if None not in tuple(r):
            scores[r.product_name][r.week_start].append(int(r.sentiment_score * 1000))
    got = defaultdict(list)
    for r in phases.product_phases(rows).orderBy("product_name", "phase").collect():
        got[r.product_name].append(r)
    assert set(got) == {p for p, weeks in scores.items() if sum(map(len, weeks.values())) >= 5}
    for product, found in got.items():
        assert [r.phase for r in found] == list(range(1, len(found) + 1))
        assert sum(r.review_count for r in found) == sum(map(len, scores[product].values()))
        assert all(a.last_week < b.first_week for a, b in zip(found, found[1:]))
        for r in found:
            inside = [x for week, xs in scores[product].items() if r.first_week <= week <= r.last_week for x in xs]
            assert float(r.avg_sentiment_score) == pytest.approx(sum(inside) / len(inside) / 1000, abs=0.000501)
    assert any(len(found) > 1 for found in got.values())
    assert isinstance(next(iter(got.values()))[0].first_week, dt.date)
