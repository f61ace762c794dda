"""Removal of text that an earlier document already has, down to single bytes.

A byte goes if it lies in a string of 50 bytes that also starts in a document with
a smaller doc_id. Such strings are found by prefix doubling: positions are ranked
by a short prefix, then by pairs of ranks that cover more of the text, and those
that turn out unique or settled leave before the next, longer rank. Spark sorts the
ranks. Ranks are fingerprints of what they cover, so equal text has equal ranks in
every task and no numbering has to be handed back.

Two things keep the sorts small. Neighbouring positions whose strings share their
least prefix rank form one stretch, which is ranked as a whole; equal strings have
equal least ranks, so no match is lost. And single strings are ranked only in
stretches that resemble others without being equal: at the borders of copies.

Text that a document has several times is ranked once for all its places in it. The
cut then finds the other places again by comparing the document with itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import textblocks
from chorus.llm.frames import kept
from chorus.sources.tables import read_table

LENGTH = 50
PREFIX = 24
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = pow(int(BASE), -1, 1 << 64)


def prefix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of the ``length`` bytes from each position on, by doubling shorter ones."""
    ranks, covered, factor = textblocks.BYTE_VALUES[data], 1, int(BASE)
    parts = []  # ranks of 1, 2, 4, ... bytes, as the binary digits of length ask for them
    left = length
    while left:
        if left & 1:
            parts.append((covered, ranks, factor))
        left >>= 1
        if left:
            ranks = ranks[:-covered] * np.uint64(factor) + ranks[covered:]
            covered, factor = 2 * covered, factor * factor % (1 << 64)
    count, at = len(data) - length + 1, 0
    total = np.zeros(count, dtype=np.uint64)
    for covered, ranks, factor in reversed(parts):
        total = total * np.uint64(factor) + ranks[at:at + count]
        at += covered
    return total


def least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered += step
    return values


def stretches(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Positions whose strings share their least prefix rank, as one each.

    Returns that rank, the rank of all text that the strings cover, the text's
    number, and the first position and number of positions.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(data) < LENGTH:
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    ranks = least(prefix_ranks(data, PREFIX) * np.uint64(0xD6E8FEB86659FD93), LENGTH - PREFIX + 1)
    inside = np.ones(len(ranks) + LENGTH, dtype=bool)  # strings that end within their text
    for end in bounds[1:]:
        inside[max(0, end - LENGTH + 1):end] = False
    inside = inside[:len(ranks)]
    opens = inside.copy()
    opens[1:] &= (ranks[1:] != ranks[:-1]) | ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= (ranks[1:] != ranks[:-1]) | ~inside[1:]
    first, last = np.flatnonzero(opens), np.flatnonzero(closes)
    up, down = textblocks.powers(int(BASE), len(data)), textblocks.powers(INVERSE, len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(textblocks.mixed(textblocks.BYTE_VALUES)[data] * up, out=sums[1:])
    whole = textblocks.mixed((sums[last + LENGTH] - sums[first]) * down[first] + (last - first).astype(np.uint64))
    text = np.searchsorted(bounds, first, side="right") - 1
    return ranks[first], whole, text, first - bounds[text], last - first + 1


RANKED = "rank long, whole long, doc_id long, first long, count long"
BLOCK = 16 * textblocks.STEP


def sections(batch: pa.RecordBatch, size: int = 4 * textblocks.STEP) -> Iterator[tuple]:
    """The texts of a batch in sections of limited size: bytes, bounds, the first
    text's number and the place in it. Sections of a longer text overlap, so that
    each string of LENGTH bytes lies in one of them."""
    data, bounds = textblocks.text_bytes(batch.column("text"))
    at = 0
    while at < batch.num_rows:
        end = max(at + 1, int(np.searchsorted(bounds, bounds[at] + size, side="right")) - 1)
        for start in range(int(bounds[at]), max(int(bounds[end]) - LENGTH + 1, int(bounds[at]) + 1), size):
            stop = min(int(bounds[end]), start + size + LENGTH - 1) if end == at + 1 else int(bounds[end])
            yield data[start:stop], np.clip(bounds[at:end + 1] - start, 0, stop - start), at, start - int(bounds[at])
            if stop == bounds[end]:
                break
        at = end


def asked(rank, whole, doc_ids, first, count) -> pa.RecordBatch:
    """Rows to be ranked, one for each text that a document has, however often. Text
    that an earlier document of the same block has is settled here: its count is negative, and it goes without ranks to any task, so
    that common passages neither meet in one nor take much room."""
    order = np.lexsort((doc_ids, whole, rank))
    rank, whole, doc_ids, first, count = (x[order] for x in (rank, whole, doc_ids, first, count))
    opens = np.ones(len(rank), dtype=bool)
    opens[1:] = (rank[1:] != rank[:-1]) | (whole[1:] != whole[:-1])
    earliest = doc_ids[np.maximum.accumulate(np.where(opens, np.arange(len(rank)), 0))] if len(rank) else doc_ids
    once = opens | np.append(True, doc_ids[1:] != doc_ids[:-1])[:len(rank)]
    rank, whole, doc_ids, first, count, earliest = (x[once] for x in (rank, whole, doc_ids, first, count, earliest))
    settled = doc_ids > earliest
    anywhere = doc_ids.astype(np.uint64) % np.uint64(1 << 16)
    return pa.RecordBatch.from_pydict({
        "rank": np.where(settled, anywhere, rank).view(np.int64),
        "whole": np.where(settled, np.uint64(0), whole).view(np.int64),
        "doc_id": doc_ids, "first": first, "count": np.where(settled, -count, count)})


def ranked_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in textblocks.blocks(batches, BLOCK):
        ids, found = batch.column("doc_id").to_numpy(), []
        for data, bounds, at, shift in sections(batch):
            rank, whole, text, first, count = stretches(data, bounds)
            found.append((rank, whole, ids[at + text], first + np.where(text == 0, shift, 0), count))
        yield asked(*(np.concatenate(x) for x in zip(*found)))


def ranked_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Single strings of the stretches that are still open (first, count)."""
    for batch in textblocks.blocks(batches, BLOCK):
        ids, found = batch.column("doc_id").to_numpy(), []
        data, bounds = textblocks.text_bytes(batch.column("text"))
        for i, stretches_left in enumerate(batch.column("open").to_pylist()):
            places = np.unique(np.concatenate([np.arange(s["first"], s["first"] + s["count"]) for s in stretches_left]))
            text = data[bounds[i]:bounds[i + 1]]
            for at in range(0, len(text), BLOCK):
                own = places[(places >= at) & (places < at + BLOCK)] - at
                part = text[at:at + BLOCK + LENGTH - 1]
                own = own[own <= len(part) - LENGTH]
                if len(own):
                    rank = textblocks.mixed(prefix_ranks(part, LENGTH)[own])
                    whole = textblocks.mixed(prefix_ranks(part ^ np.uint8(0xA5), LENGTH)[own])
                    found.append((rank, whole, np.full(len(own), ids[i]), own + at, np.ones(len(own), dtype=np.int64)))
        if found:
            yield asked(*(np.concatenate(x) for x in zip(*found)))


def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through rows in the order of their ranks and let the unique ones go.

    A row whose text an earlier document has is settled. The first row of each text
    stays open if other texts share its prefix rank; it stands for all places that its
    document has the text in. Of the rows before, only the
    first one of the rank and the first one of the text are remembered.
    """
    names = ["rank", "whole", "doc_id", "first", "count"]
    carried = [np.zeros(0, dtype=np.int64)] * len(names)
    for batch in batches:
        known = len(carried[0])
        columns = [np.concatenate([c, batch.column(n).to_numpy()]) for c, n in zip(carried, names)]
        rank, whole, doc_ids, first, count = columns
        if not len(rank):
            continue
        at = np.arange(len(rank))
        new_rank = np.append(True, rank[1:] != rank[:-1])
        new_text = new_rank | np.append(True, whole[1:] != whole[:-1])
        rank_first = np.maximum.accumulate(np.where(new_rank, at, 0))
        text_first = np.maximum.accumulate(np.where(new_text, at, 0))
        settled = (count < 0) | (doc_ids > doc_ids[text_first])
        later = new_text & ~new_rank & (at >= known)
        # The first text of a rank is open as soon as a second one turns up.
        before = rank_first[later]
        second = np.flatnonzero(later)[text_first[np.flatnonzero(later) - 1] == before]
        is_open = later & ~settled
        is_open[rank_first[second]] = True
        is_open &= count > 0
        out = np.flatnonzero((settled & (at >= known)) | is_open)
        yield pa.RecordBatch.from_pydict({"doc_id": doc_ids[out], "first": first[out], "count": np.abs(count[out]),
                                          "settled": settled[out]})
        keep = np.unique([rank_first[-1], text_first[-1]])
        carried = [c[keep] for c in columns]


def judge(rows: DataFrame) -> DataFrame:
    """Per document, the positions whose text is settled, and those still open."""
    stretch = F.struct(F.col("first").cast("int").alias("first"), F.col("count").cast("int").alias("count"))
    return rows.repartition("rank").sortWithinPartitions("rank", "whole", "doc_id") \
        .mapInArrow(judged, "doc_id long, first long, count long, settled boolean") \
        .groupBy("doc_id").agg(F.collect_list(F.when(F.col("settled"), stretch)).alias("settled"),
                               F.collect_list(F.when(~F.col("settled"), stretch)).alias("open"))


def everywhere(text: np.ndarray, settled: np.ndarray) -> np.ndarray:
    """Mark all places of a text whose string equals one at a ``settled`` place."""
    parts = [slice(at, at + BLOCK) for at in range(0, len(text) - LENGTH + 1, BLOCK)]
    ranks = lambda part: textblocks.mixed(prefix_ranks(text[part.start:part.stop + LENGTH - 1], LENGTH))
    known = np.unique(np.concatenate([ranks(p)[settled[p]] for p in parts]))
    low = np.uint64((1 << 16) - 1)
    likely = np.zeros(1 << 16, dtype=bool)  # most other strings are told apart by a few bits
    likely[known & low] = True
    found = settled.copy()
    for part in parts:
        own = ranks(part)
        maybe = np.flatnonzero(likely[own & low] & ~settled[part])
        found[part.start + maybe] = np.isin(own[maybe], known)
    return found


def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the settled strings out of each text, at all places that it has them in."""
    for batch in textblocks.blocks(batches):
        data, bounds = textblocks.text_bytes(batch.column("text"))
        spans, left = [], []
        for i, settled in enumerate(batch.column("settled").to_pylist()):
            text = data[bounds[i]:bounds[i + 1]]
            gone = np.zeros(len(text), dtype=bool)
            if settled and len(text) >= LENGTH:
                places = len(text) - LENGTH + 1
                edges = np.zeros(places + 1, dtype=np.int32)
                first, count = (np.array([s[k] for s in settled]) for k in ("first", "count"))
                np.add.at(edges, np.minimum(first, places), 1)
                np.add.at(edges, np.minimum(first + count, places), -1)
                strings = np.flatnonzero(everywhere(text, np.cumsum(edges[:-1]) > 0))
                edges = np.zeros(len(text) + 1, dtype=np.int32)
                edges[strings] += 1
                edges[strings + LENGTH] -= 1
                gone = np.cumsum(edges[:-1]) > 0
            turns = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8)))
            spans.append([{"start": int(a), "end": int(b)} for a, b in zip(turns[::2], turns[1::2])])
            left.append(text[~gone].tobytes())
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_bytes": np.diff(bounds), "removed": pa.array(spans, type=kind),
            "kept": pa.array(left, type=pa.binary())})


def without_repeats(docs: DataFrame) -> DataFrame:
    """Remove from each document (doc_id, text) what earlier ones already have.

    Returns doc_id, n_bytes, removed (start and end of each removed run of bytes) and
    kept (the remaining bytes; a cut may fall inside a character). Texts are compared
    as they came in, not as they are left. NULL reads as an empty text; texts under 50
    bytes stay whole. Rows that share a doc_id are cut alike.
    """
    texts = docs.select("doc_id", "text")
    stretches_found = kept(judge(texts.mapInArrow(ranked_stretches, RANKED)))
    still_open = stretches_found.where(F.size("open") > 0).select("doc_id", "open")
    strings = kept(judge(texts.join(still_open, "doc_id").mapInArrow(ranked_strings, RANKED)).select("doc_id", "settled"))
    settled = stretches_found.select("doc_id", "settled").union(strings).where(F.size("settled") > 0) \
        .groupBy("doc_id").agg(F.flatten(F.collect_list("settled")).alias("settled"))
    return texts.join(settled, "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier ones have, and a digest of the rest."""
    found = without_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
