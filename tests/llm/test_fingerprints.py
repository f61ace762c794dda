"""SimHash fingerprints and their groups against plain Python."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash
from corpus_samples import SCHEMA, folded, odd_rows, prose

from chorus.llm import fingerprints


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", folded(text))
    runs = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints):
    """Smallest reachable index for each of some fingerprints."""
    group = list(range(len(prints)))
    for i, a in enumerate(prints):
        for j in range(i):
            if (a ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


def test_any_two_errors_leave_a_common_codeword():
    patterns = fingerprints.near_codewords()
    assert sorted(set((patterns >= 0).sum(axis=1))) == [1, 6]
    draw = np.random.default_rng(1)
    words = draw.integers(0, 1 << 23, 3000)
    flips = (1 << draw.integers(0, 23, 3000)) | (1 << draw.integers(0, 23, 3000))
    near, other = fingerprints.codewords(words, patterns), fingerprints.codewords(words ^ flips, patterns)
    assert all(set(a[a >= 0]) & set(b[b >= 0]) for a, b in zip(near, other))


def test_documents_equal_plain_python(spark):
    text = prose(5, 900)
    near = [text.replace(text.split()[i], "other", 1) for i in range(0, 900, 45)]
    rows = odd_rows() + [(100 + i, t, "en", "s") for i, t in enumerate([text, *near, text.upper()])]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", print string")
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in fingerprints.fingerprint_groups(docs).collect()}
    prints = [plain_fingerprint(r[1]) for r in rows]
    assert got == {r[0]: (f"{p:016x}", rows[g][0]) for r, p, g in zip(rows, prints, plain_groups(prints))}
    assert len({component for _, component in got.values()}) < len(rows) - 20


def test_long_texts_are_hashed_in_pieces(monkeypatch):
    text = prose(7, 400)
    whole = fingerprints.simhash(text.encode())
    monkeypatch.setattr(fingerprints.textblocks, "STEP", 9)
    assert fingerprints.simhash(text.encode()) == whole == int.from_bytes(
        plain_fingerprint(text).to_bytes(8, "big"), "big", signed=True)
    assert fingerprints.simhash(b"one  two ") == fingerprints.simhash(b"One two")


@pytest.mark.parametrize("room", [64, 2])
def test_links_of_crowded_fingerprints(spark, monkeypatch, room):
    monkeypatch.setattr(fingerprints, "ROOM", room)
    draw = random.Random(3)
    centre = draw.getrandbits(64)
    prints = {draw.getrandbits(64) for _ in range(50)}
    for _ in range(400):
        flips = draw.sample(range(64), draw.randrange(5))
        prints.add(centre ^ sum(1 << b for b in flips))
    prints = sorted(p - (p >> 63 << 64) for p in prints)
    rows = fingerprints.links(spark.createDataFrame([(p,) for p in prints], "print long")).collect()
    group = {p: p for p in prints}
    for a, b in rows:
        assert ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
        low, high = sorted((group[a], group[b]))
        group = {p: low if g == high else g for p, g in group.items()}
    want = plain_groups([p & (1 << 64) - 1 for p in prints])
    assert [group[p] for p in prints] == [prints[g] for g in want]


@pytest.mark.parametrize("rows", [[], [(1, None, None, None)], [(1, "a b", None, None)] * 2])
def test_tiny_tables(spark, rows):
    got = fingerprints.fingerprint_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [r.component_id for r in got] == [1] * len(rows)
