"""Near duplicates, repeated text and benchmark passages against brute force."""

from __future__ import annotations

import re

import pytest
from corpus_samples import SCHEMA, folded, odd_rows, prose

from chorus.llm import decontamination, near_duplicates, repeats


def word_sets(rows):
    sets = {}
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", folded(row[1]))
        n = min(5, len(words))
        sets[row[0]] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()
    return sets


def groups(sets):
    group = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {d: new if g == old else g for d, g in group.items()}
    return group


def test_groups_equal_brute_force(spark):
    # Copies of one text, each changed elsewhere, resemble the original more than each other.
    original = prose(5, 200).split()
    changed = [" ".join([*original[:i], "new", *original[i + 1:i + 9], "other", *original[i + 10:]]) for i in range(0, 180, 6)]
    rows = odd_rows() + [(1000 - i, t, "en", "s1") for i, t in enumerate([*changed, " ".join(original)])]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    sets = word_sets(rows)
    expected = groups(sets)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found} == \
        {(d, len(sets[d]), expected[d], expected[d] == d) for d in sets}


def test_a_linked_pair_is_found_in_a_crowd(spark):
    # All share a long passage; only two in their midst have little text of their own.
    shared = prose(80, 250)
    rows = [(i, f"{shared} {prose(1000 + i, 25 if i in (1700, 2100) else 100)}", "en", "a") for i in range(3000)]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: 1700 if i == 2100 else i for i in range(3000)}


def cut_out(rows, length=50):
    first = {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: -r[0]):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first[data[i:i + length]] = doc_id
    kept = {}
    for doc_id, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i:i + length]] < doc_id:
                gone[i:i + length] = b"\1" * length
        kept[doc_id] = bytes(b for b, g in zip(data, gone) if not g)
    return kept


def test_repeated_text_is_removed_to_the_byte(spark):
    rows = odd_rows()
    found = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == cut_out(rows)
    assert all(sum(s.end - s.start for s in r.removed) + len(r.kept) == r.n_bytes for r in found)


@pytest.mark.parametrize("length", [55, 80, 300])
def test_text_that_a_later_document_has_many_times(spark, length):
    line = prose(70, 60)[:length - 1] + "\n"
    rows = [(1, prose(71, 30) + line + prose(72, 30), "en", "a"), (2, prose(73, 30) + line * 20 + prose(74, 30), "en", "a"),
            (3, line * 9 + prose(75, 9) + line * 3, "en", "a")]
    found = repeats.without_repeats(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == cut_out(rows)


def test_a_text_longer_than_a_section_is_cut_whole(spark):
    long = prose(8, 9000)
    rows = [(1, long[5000:60_000], "en", "a"), (2, long, "en", "a")]
    batch = spark.createDataFrame(rows, SCHEMA).toArrow().combine_chunks().to_batches()[0]
    parts = [(at, shift, bytes(data)) for data, _, at, shift in repeats.sections(batch, 10_000)]
    for i, text in enumerate(r[1].encode() for r in rows):
        own = [(shift, data) for at, shift, data in parts if at == i]
        assert all(text[s:s + len(d)] == d for s, d in own)
        assert all(any(s <= p and p + 50 <= s + len(d) for s, d in own) for p in range(0, len(text) - 49, 97))
    found = {r.doc_id: bytes(r.kept) for r in repeats.without_repeats(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == cut_out(rows)


def test_benchmark_passages(spark):
    rows, item = odd_rows(), prose(1, 120).split()
    items = [(1, " ".join(item[10:40])), (2, "one"), (3, None), (4, "  "), (None, prose(12, 20)), (2, "one")]
    index = decontamination.benchmark_index(spark.createDataFrame(items, "item_id long, text string"))
    hits = {r.doc_id: r.hits for r in spark.createDataFrame(rows, SCHEMA).select(
        "doc_id", decontamination.benchmark_hits(decontamination.F.col("text"), index).alias("hits")).collect()}
    assert (hits[0].n_words, hits[0].n_hit, hits[0]["items"]) == (120, 30, ["1"])
    assert [(m.item_word, m.word, m.words) for m in hits[0].matches] == [(0, 10, 30)]
    assert (hits[6].n_hit, hits[6]["items"]) == (1, ["2"]) and hits[3].n_words == hits[4].n_hit == 0
    assert (hits[12 + 2].n_hit, hits[14]["items"]) == (20, [])  # the item has no id
    assert hits[20].n_hit == 0


def plain_contamination(text, items, window=13):
    """Words, hit words and items of a text, by trying every window at every place."""
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded(t))
    words, hit, found = cut(text), set(), set()
    for item_id, item in items:
        own = cut(item)
        size = min(len(own), window)
        for passage in {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else ():
            for at in range(len(words) - size + 1):
                if tuple(words[at:at + size]) == passage:
                    hit.update(range(at, at + size))
                    found.add(str(item_id))
    return len(words), len(hit), sorted(found)


@pytest.mark.parametrize("most_bytes", [None, 400])
def test_contamination_equals_a_search_of_every_place(spark, most_bytes):
    rows = [r for r in odd_rows() if len(r[1] or "") < 10_000]
    copied, other = prose(1, 120).split(), prose(20, 60).split()
    items = [(1, " ".join(copied[10:40])), (2, " ".join(copied[30:70])), (3, "ONE"), (4, None), (5, ""),
             (6, " ".join(other[:20]) + "; " + " ".join(copied[:14])), (7, "漢字 word"), (8, prose(99, 60)), (9, " ".join(other[5:12]))]
    docs = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", hits string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.with_hits(docs, benchmark, most_bytes).select("row.doc_id", "hits.*").collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == {r[0]: plain_contamination(r[1], items) for r in rows}
    clean = decontamination.without_benchmark(docs, benchmark)
    dirty = {r.doc_id for r in found if r.n_hit and 20 * r.n_hit >= r.n_words}
    assert clean.columns == docs.columns and dirty
    assert {r.doc_id for r in clean.collect()} == {r[0] for r in rows} - dirty


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicates, repeats.without_repeats,
    lambda docs: decontamination.without_benchmark(docs, docs.withColumn("item_id", decontamination.F.lit(1)))])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0
