"""Learned scores: held-out accuracy, exact normalisation, and the secret filter."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from corpus_samples import SCHEMA, folded, odd_rows, prose
from pyspark.sql import functions as F

from chorus.llm import language_model, quality, secrets


def test_quality_on_texts_not_learned_from(spark):
    rows = [(i, prose(i, 80) if i % 3 else " | ".join(prose(i, 80).split()), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows + [(900, None, None), (901, "", 1)], "doc_id long, text string, label int")
    weights = quality.train(table.where("doc_id % 2 = 0"))
    scored = table.where("doc_id % 2 = 1").withColumn("score", quality.quality_score(F.col("text"), weights)).collect()
    assert all((r.score >= 0.5) == (r.label == 1) for r in scored if r.text)
    assert all(0 <= r.score <= 1 for r in scored)
    assert not quality.train(table.limit(0)).any()


def test_probabilities_equal_plain_python_and_sum_to_one(spark):
    rows = odd_rows()[:9] + [(i, prose(i, 50), "en", "a") for i in range(50, 90)]
    found = language_model.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 == 0, block_bytes=2000)
    texts = {r[0]: [*folded(r[1]).split(), ""] for r in rows}
    learned = [t for d, t in texts.items() if d % 5]
    words = Counter(w for t in learned for w in t)
    pairs = Counter(p for t in learned for p in zip(["", *t], t))
    total = sum(words.values())
    factors = [language_model.discounts([sum(c == r for c in x.values()) for r in range(1, 7)]) for x in (words, pairs)]
    lower = {w: c * factors[0][min(c, 6)] / (total + 0.5) for w, c in words.items()}
    unknown = 1 - sum(lower.values())
    given, seen = defaultdict(dict), defaultdict(float)
    for (v, w), c in pairs.items():
        given[v][w] = c * factors[1][min(c, 6)] / (words[v] + 0.5)
        seen[v] += lower[w]
    weight = {v: (1 - sum(g.values())) / (1 - seen[v]) for v, g in given.items()}
    chance = lambda v, w: given[v].get(w, weight.get(v, 1.0) * lower.get(w, unknown)) if v in given else lower.get(w, unknown)
    assert sum(chance("", w) for w in [*words, "never seen"]) == pytest.approx(1)
    for r in found.collect():
        text = texts[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(text), sum(w in words for w in text), total)
        assert r.score == pytest.approx(sum(math.log10(chance(v, w)) for v, w in zip(["", *text], text)))


def test_secrets_are_told_from_numbers(spark):
    # Made-up keys and card-like numbers.
    draw = np.random.default_rng(3)
    key = lambda: "".join(draw.choice(list("0123456789abcdef"), 40))
    number = lambda: "".join(draw.choice(list("0123456789"), 16))
    rows = [(i, f'{prose(i, 9)} token = "{key()}" {prose(i, 5)} paid {number()} today', "src") for i in range(60)]
    docs = spark.createDataFrame([*rows, (99, None, None), (98, "", "x")], "doc_id long, text string, path string")
    found = secrets.findings(docs, secrets.common_words(docs)).withColumn("label", (F.length("candidate") == 40).cast("int"))
    model = secrets.train_filter(found.where("doc_id < 40"))
    rated = secrets.secrets(found.where("doc_id >= 40"), model).collect()
    assert len(rated) == 40 and all(r.is_secret == (r.end - r.start == 40) for r in rated)
    assert secrets.train_filter(found.limit(0)) is None


def test_short_and_wordlike_secrets_are_candidates(spark):
    # Made-up credentials.
    texts = ['password = "hunter2"', "the api_key: abc.def!ghi, then", "secret='correct horse'", "x " + "Q" * 20 + " y",
             "a token", "-" * 40, "my token =", "= elsewhere"]
    docs = spark.createDataFrame([(i, t, "p") for i, t in enumerate(texts)], "doc_id long, text string, path string").coalesce(1)
    found = {(r.doc_id, r.candidate) for r in secrets.findings(docs, frozenset()).collect()}
    assert found == {(0, "hunter2"), (1, "abc.def!ghi"), (2, "correct horse"), (3, "Q" * 20)}
