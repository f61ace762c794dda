"""Vector codes against a plain k-means on whole numbers."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest

from chorus.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string"


def plain_codes(rows):
    """(vec_id, code, error, label_error) of each usable row, and the codebooks' digest."""
    usable = [r for r in rows if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])]
    usable.sort(key=lambda r: r[0])
    points = np.array([[math.floor(1024 * float(np.float32(x))) for x in r[1]] for r in usable], dtype=object)
    codes, errors, listed = [""] * len(usable), [0] * len(usable), []
    for part in np.split(points, 4, axis=1):
        book = [list(p) for p in part[:256]]

        def assigned():
            far = [[sum((a - b) ** 2 for a, b in zip(p, e)) for e in book] for p in part]
            return [min(range(len(book)), key=f.__getitem__) for f in far], [min(f) for f in far]

        for _ in range(4):
            served = defaultdict(list)
            for p, entry in zip(part, assigned()[0]):
                served[entry].append(p)
            for entry, own in served.items():
                book[entry] = [sum(column) // len(own) for column in zip(*own)]
        for i, (entry, far) in enumerate(zip(*assigned())):
            codes[i] += f"{entry:02x}"
            errors[i] += far
        listed += [x for entry in book for x in entry]
    labels = defaultdict(int)
    for r, e in zip(usable, errors):
        labels[r[2]] += e
    digest = hashlib.sha256(",".join(map(str, listed)).encode()).hexdigest()
    return sorted((r[0], c, e, labels[r[2]]) for r, c, e in zip(usable, codes, errors)), digest


def result(spark, vectors):
    codes, books = vector_codes.vector_codes(vectors)
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    rows = vector_codes.with_label_errors(codes).select("vec_id", "code", "error", "label_error").collect()
    return sorted(map(tuple, rows)), digest


def test_codes_equal_plain_python(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "BLOCK", 32)
    draw = random.Random(4)
    centres = [[draw.gauss(0, 1) for _ in range(8)] for _ in range(6)]
    rows = []
    for i in range(700):
        near = draw.choice(centres)
        rows.append((i * 3, [round(x + draw.gauss(0, 0.05), 2) for x in near], draw.choice([None, 1, 2]), "x"))
    rows += [(5000 + i, rows[0][1], 3, None) for i in range(40)]
    rows += [(1, None, 1, "x"), (2, [0.5] * 7 + [None], 1, "x"), (4, [float("nan")] * 8, 1, "x"),
             (5, [float("-inf")] + [0.0] * 7, 1, "x"), (7, [9000.0, -9000.0] * 4, 1, "x")]
    draw.shuffle(rows)
    assert result(spark, spark.createDataFrame(rows, SCHEMA)) == plain_codes(rows)


def test_registered_columns_on_odd_rows(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    got = vector_codes.embedding_codes(spark, folder)
    rows = [tuple(r) for r in vector_codes.read_table(spark, folder, "embeddings").collect()]
    want, digest = plain_codes(rows)
    assert sorted(map(tuple, got.collect())) == [(*w, digest) for w in want]


def test_curve_visits_neighbours():
    for dims, bits in ((2, 4), (3, 3)):
        places = np.stack(np.meshgrid(*[np.arange(1 << bits)] * dims), axis=-1).reshape(-1, dims)
        keys = vector_codes.hilbert(places, bits)
        assert sorted(keys) == list(range(len(places)))
        assert (np.abs(np.diff(places[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@pytest.mark.parametrize("rows", [[], [(1, None, 1, None)], [(1, [], None, None)], [(1, [1.0] * 5, None, None)] * 2,
                                  [(None, [1e30, 0.0, 0.0, 2.0], 1, None), (2, [1.0] * 6, 1, None)]])
def test_tiny_tables(spark, rows):
    codes, _ = vector_codes.vector_codes(spark.createDataFrame(rows, SCHEMA))
    assert vector_codes.with_label_errors(codes).count() == len([r for r in rows if r[1] is not None])
