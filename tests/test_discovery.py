"""Emerging phrases, model evaluation and themes."""

from __future__ import annotations

import datetime as dt
import math
import os
import unicodedata
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chorus.operators import evaluation, phrases, themes
from chorus.sources.tables import read_table
from folders import data_root

DAY = dt.date(2025, 6, 18)


def plain_words(text):
    spaced = "".join(c if unicodedata.category(c)[0] in "LMN" else " " for c in text.lower())
    return spaced.split(" ")


def plain_phrases(rows, as_of):
    monday = as_of - dt.timedelta(days=as_of.weekday())
    counts, totals = [Counter(), Counter()], [0, 0]
    for text, loaded in rows:
        weeks = (monday - (loaded.date() - dt.timedelta(days=loaded.weekday()))).days // 7
        if 0 <= weeks <= 8:
            words = [w for w in plain_words(text) if w]
            counts[weeks > 0].update({f"{a} {b}" for a, b in zip(words, words[1:])})
            totals[weeks > 0] += 1
    n, m = totals
    out = {}
    for phrase, a in counts[0].items():
        b = counts[1][phrase]
        if n and m and a * m > b * n:
            e, f = n * (a + b) / (n + m), m * (a + b) / (n + m)
            out[phrase] = (a, b, 2 * (a * math.log(a / e) + (b * math.log(b / f) if b else 0)))
    return out


@pytest.mark.parametrize("few", [phrases.FEW_PHRASES, 0])
@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_emerging_phrases_equal_plain_python(spark, monkeypatch, name, few):
    monkeypatch.setattr(phrases, "FEW_PHRASES", few)
    raw = read_table(spark, os.path.join(data_root(), name), "raw_feedback")
    extra = raw.limit(1).withColumn("raw_text", F.lit("One")).withColumn("ingested_at", F.lit(dt.datetime(2025, 6, 16)))
    raw = raw.unionByName(extra)
    rows = phrases.emerging_phrases(raw, DAY).collect()
    want = plain_phrases([(r.raw_text, r.ingested_at) for r in raw.collect()], DAY)
    assert {r.phrase: (r.current_count, r.baseline_count) for r in rows} == {p: v[:2] for p, v in want.items()}
    assert want and all(r.score == pytest.approx(want[r.phrase][2], abs=1e-9) for r in rows)
    assert [r.phrase for r in rows] == [r.phrase for r in sorted(rows, key=lambda r: (-r.score, r.phrase))]
    assert phrases.emerging_phrases(raw, dt.date(2030, 1, 1)).count() == 0


def plain_evaluation(labels, annotations):
    newest = {}
    for r in sorted(annotations, key=lambda r: (r.annotated_at, r.annotation_id)):
        newest[r.feedback_id, r.annotator] = r
    votes = defaultdict(Counter)
    for (item, _), r in newest.items():
        for task, label in (("sentiment", r.sentiment), ("topic", r.category)):
            if label is not None:
                votes[item, task][label] += 1
    truth = {}
    for key, counts in votes.items():
        top = [label for label, n in counts.items() if n == max(counts.values())]
        if len(top) == 1:
            truth[key] = top[0]
    sums = defaultdict(lambda: [0, 0, 0])
    for r in labels:
        for task, label in (("sentiment", r.sentiment), ("topic", r.topic_label)):
            if (r.feedback_id, task) in truth:
                true = truth[r.feedback_id, task]
                sums[r.ai_model_used, task, true][0] += 1
                sums[r.ai_model_used, task, label][1] += 1
                sums[r.ai_model_used, task, true][2] += true == label
    return {key: (s, p, c, c / p if p else None, c / s if s else None, 2 * c / (s + p)) for key, (s, p, c) in sums.items()}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_evaluation_equals_plain_python(spark, name):
    folder = os.path.join(data_root(), name)
    labels, annotations = (read_table(spark, folder, t) for t in ("processed_feedback", "item_annotations"))
    got = {(r.ai_model_used, r.task, r.label): tuple(r)[3:] for r in evaluation.evaluate_models(labels, annotations).collect()}
    want = plain_evaluation(labels.collect(), annotations.collect())
    assert want and got == want


def test_themes_agree_with_people(spark, sf_dir):
    raw, people = (read_table(spark, sf_dir, t) for t in ("raw_feedback", "item_annotations"))
    rows = themes.discover_themes(raw).collect()
    again = themes.discover_themes(raw.repartition(5)).collect()
    assert {r.feedback_id: r.theme for r in rows} == {r.feedback_id: r.theme for r in again}
    text = {r.feedback_id: r.raw_text for r in raw.collect()}
    assert sorted(text) == sorted(r.feedback_id for r in rows)
    by_text, by_theme, terms = defaultdict(set), defaultdict(list), defaultdict(set)
    for r in rows:
        by_text[text[r.feedback_id]].add(r.theme)
        by_theme[r.theme].append(text[r.feedback_id].lower())
        terms[r.theme].add(tuple(r.theme_terms))
    assert all(len(found) == 1 for found in by_text.values()) and set(by_theme) <= set(range(1, 21))
    for theme, (listed, *others) in terms.items():
        assert not others and len(listed) <= 10 and all(any(t in x for x in by_theme[theme]) for t in listed)
    theme = {r.feedback_id: r.theme for r in rows}
    judged = defaultdict(Counter)
    for r in people.filter("category IS NOT NULL").collect():
        if r.feedback_id in theme:
            judged[theme[r.feedback_id]][r.category] += 1
    agreeing = sum(max(c.values()) for c in judged.values())
    assert sum(map(len, judged.values())) > 20 and agreeing >= 0.6 * sum(c.total() for c in judged.values())


@pytest.mark.parametrize("texts", [[], [None, "", "12"], ["same words here"] * 7 + ["漢字"]])
def test_themes_of_tiny_tables(spark, texts):
    raw = spark.createDataFrame(list(enumerate(texts)), "feedback_id long, raw_text string")
    assert sorted(r.feedback_id for r in themes.discover_themes(raw).collect()) == list(range(len(texts)))
