"""Periodic runs against a search of every period at every place."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest
from corpus_samples import SCHEMA, odd_rows, prose

from chorus.llm import periodic_runs


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(24, 3 * q):
                    found.setdefault((start, i - start), q)
                start = i - q + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_row(doc_id, text):
    words = (text or "").encode().split()
    found = plain_runs(words)
    top = min(found, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
    spare = {i for start, length, q in found for i in range(start + q, start + length)}
    digest = lambda data: hashlib.sha256(data).hexdigest()
    return (doc_id, len(found), *top, found and 1000 * top[1] // top[2] or None,
            digest("".join(f"{a},{b},{c}\n" for a, b, c in found).encode()),
            digest(b" ".join(w for i, w in enumerate(words) if i not in spare)))


def repetitive_texts():
    draw = random.Random(11)
    for _ in range(250):
        words = []
        while len(words) < draw.choice([30, 100, 300]):
            stem = [draw.choice("abcdefgh"[:draw.choice([1, 2, 3, 8])]) for _ in range(draw.choice([1, 2, 3, 5, 9, 20]))]
            words += (stem * draw.choice([1, 3, 5, 30]))[:draw.randrange(1, 200)]
        yield " ".join(words)
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 14:
        fibonacci.append(fibonacci[-1] + " " + fibonacci[-2])
    yield fibonacci[-1]
    yield " ".join("ab"[i.bit_count() % 2] for i in range(600))
    yield "a " * 3000
    inner = "x y " * 15 + "z "
    yield (inner * 4 + "w ") * 5


def test_runs_equal_a_search_of_every_period(spark):
    rows = [r for r in odd_rows() if len(r[1] or "") < 10_000]
    rows += [(100 + i, t, None, None) for i, t in enumerate(repetitive_texts())]
    docs = spark.createDataFrame([(*r, 1) for r in rows], SCHEMA + ", runs int")
    got = {r.doc_id: tuple(r) for r in periodic_runs.run_digests(docs).collect()}
    for doc_id, text, *_ in rows:
        assert got[doc_id] == plain_row(doc_id, text), text
    assert sum(r[1] > 1 for r in got.values()) > 50


def test_long_texts(spark):
    line = prose(1, 25)
    texts = [prose(2, 40_000), f"{line}\n" * 3000, "word " * 200_000]
    got = periodic_runs.periodic_runs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    rows = sorted(got.collect())
    assert [[tuple(x) for x in r.runs] for r in rows] == [[], [(0, 75_000, 25)], [(0, 200_000, 1)]]
    assert [r.collapsed for r in rows] == [texts[0], line, "word"]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(None, "a b", None, None)] * 2])
def test_tiny_tables(spark, rows):
    got = periodic_runs.run_digests(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.n_runs for r in got] == [0] * len(rows)
