"""Stretches of text that repeat themselves: runs of words with a period.

In a run, words that are one period apart are equal, and it holds three periods at
least. Runs are found on a grammar of each text. Its most frequent pairs of neighbouring
symbols become symbols of their own, again and again (Re-Pair), and what is left is
joined in halves. A run that lies in a symbol's text but in neither of its two halves
crosses the boundary between them. So each symbol is searched once, around this
boundary only, and what it has holds wherever the symbol occurs. Of the runs found at
all places of a text, those that are part of a longer one are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm import textblocks

LEAST = 24  # words in a run at least
TIMES = 3  # periods in a run at least
GRAM = 2  # 2 ** GRAM words tell where a period may begin: see candidates
REPEATED = 4  # any run has 2 ** REPEATED words in a row that occur again one period on
_BASE = np.uint64(0x9E3779B97F4A7C15)

RUNS = "array<struct<start: long, length: long, period: long>>"


class Nodes(NamedTuple):
    """Places of grammar symbols: text from ``start`` to ``stop``, halves meeting at ``middle``."""

    symbol: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    stop: np.ndarray


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return textblocks.mixed(left * _BASE + right)


def levels(hashes: np.ndarray, longest: int) -> list[np.ndarray]:
    """Hashes of 1, 2, 4, ... words from each place on, up to ``longest`` words."""
    found = [hashes]
    while 1 << len(found) <= longest:
        half = 1 << len(found) - 1
        whole = np.zeros_like(hashes)
        whole[:-half] = joined(found[-1][:-half], found[-1][half:])
        found.append(whole)
    return found


def repeating(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Texts in which some 16 words occur twice; no other text has a run."""
    runs = levels(hashes, 1 << REPEATED)[REPEATED]
    inside = textblocks.inner(first, 1 << REPEATED)
    text = np.searchsorted(first, inside, side="right") - 1
    own = runs[inside] ^ textblocks.mixed(text.astype(np.uint64) + np.uint64(1))
    order = np.argsort(own)
    return np.unique(text[order[1:][own[order[1:]] == own[order[:-1]]]])


def chosen_pairs(pairs: np.ndarray, inside: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Places of the pairs to replace: more frequent in their text than the pairs that
    overlap them. If no pair occurs twice any more, every second pair of each text."""
    places = np.flatnonzero(inside)
    own = pairs[places] ^ textblocks.mixed(text[places].astype(np.uint64) + np.uint64(1))
    _, kind, times = np.unique(own, return_inverse=True, return_counts=True)
    rank = np.zeros(len(pairs) + 2, dtype=np.int64)
    if times.max() > 1:
        by_times = np.empty(len(times), dtype=np.int64)
        by_times[np.argsort(times, kind="stable")] = np.arange(1, len(times) + 1)
        rank[places + 1] = np.where(times > 1, by_times, 0)[kind]
    else:
        rank[places + 1] = text[places] + 1
    before, own, after = rank[:-2], rank[1:-1], rank[2:]
    if times.max() > 1:
        best = (own > 0) & (own >= before) & (own >= after)
    else:
        best = own > 0
    at = np.arange(len(own))
    since = at - np.maximum.accumulate(np.where(own != before, at, 0))
    return np.flatnonzero(best & (since % 2 == 0))


def grammar(hashes: np.ndarray, first: np.ndarray) -> Nodes:
    """Every place of every grammar symbol that is long enough for a run."""
    symbols, starts = hashes.copy(), np.arange(len(hashes))
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    found = [Nodes(symbols[:0], starts[:0], starts[:0], starts[:0])]
    while (inside := text[1:] == text[:-1]).any():
        pairs = joined(symbols[:-1], symbols[1:])
        at = chosen_pairs(pairs, inside, text)
        stops = np.append(starts[1:], len(hashes))
        node = Nodes(pairs[at], starts[at], starts[at + 1], stops[at + 1])
        long = node.stop - node.start >= LEAST
        found.append(Nodes(*(x[long] for x in node)))
        symbols[at] = pairs[at]
        left = np.ones(len(symbols), dtype=bool)
        left[at + 1] = False
        symbols, starts, text = symbols[left], starts[left], text[left]
    return Nodes(*(np.concatenate(x) for x in zip(*found)))


def spread(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers from each ``low`` up to its ``high``, and whose they are."""
    counts = np.maximum(high - low, 0)
    owner = np.repeat(np.arange(len(low)), counts)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts - low, counts)


def candidates(grams: np.ndarray, nodes: Nodes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs across the middle of nodes may be: node, a place, and a later one that
    is one period on.

    A run has 24 words and three periods at least. So either the four words after the
    middle occur again one period later, or the four before it one period earlier.
    """
    width, count = 1 << GRAM, len(grams)
    order = np.argsort(grams, kind="stable")
    rank = np.empty(count, dtype=np.int64)
    rank[order] = np.arange(count)
    kind = np.cumsum(np.append(0, grams[order[1:]] != grams[order[:-1]]))
    listed = kind * count + order  # ascending: equal grams together, by place
    furthest = (nodes.stop - nodes.start) // TIMES

    at = np.minimum(nodes.middle, count - 1)
    limit = np.minimum(nodes.stop - width, at + furthest)
    ends = np.searchsorted(listed, kind[rank[at]] * count + np.maximum(limit, 0), side="right")
    owner, later = spread(rank[at] + 1, np.where(limit > at, ends, 0))
    found = [(owner, at[owner], order[later])]

    at = np.maximum(nodes.middle - width, 0)
    limit = np.maximum(nodes.start, at - furthest)
    begins = np.searchsorted(listed, kind[rank[at]] * count + limit, side="left")
    owner, earlier = spread(begins, np.where(nodes.middle - width > limit, rank[at], 0))
    found.append((owner, order[earlier], at[owner]))
    return tuple(np.concatenate(x) for x in zip(*found))


def agreeing(tables: list[np.ndarray], x: np.ndarray, y: np.ndarray, room: np.ndarray, way: int) -> np.ndarray:
    """How many words are equal from x and y on (way 1) or before them (way -1), up to ``room``."""
    total = np.zeros(len(x), dtype=np.int64)
    for level in range(len(tables) - 1, -1, -1):
        step = 1 << level
        fits = total + step <= room
        shift = total if way > 0 else -total - step
        total += step * (fits & (tables[level][np.where(fits, x + shift, 0)] == tables[level][np.where(fits, y + shift, 0)]))
    return total


def runs(hashes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and smallest period of all runs in some texts, by start and period."""
    nodes = grammar(hashes, first)
    none = np.zeros(0, dtype=np.int64)
    if not len(nodes.symbol):
        return none, none, none
    _, one, rule = np.unique(nodes.symbol, return_index=True, return_inverse=True)
    rules = Nodes(*(x[one] for x in nodes))
    tables = levels(hashes, max(int((rules.stop - rules.start).max()), 1 << GRAM))
    owner, x, y = candidates(tables[GRAM], rules)
    start = x - agreeing(tables, x, y, x - rules.start[owner], -1)
    stop = y + agreeing(tables, x, y, rules.stop[owner] - y, 1)
    period = y - x
    whole = np.flatnonzero(stop - start >= np.maximum(LEAST, TIMES * period))
    whole = whole[np.lexsort((period[whole], stop[whole], start[whole], owner[whole]))]
    owner, start, stop, period = (v[whole] for v in (owner, start, stop, period))
    new = np.ones(len(owner), dtype=bool)  # of one stretch's periods, the smallest
    new[1:] = (owner[1:] != owner[:-1]) | (start[1:] != start[:-1]) | (stop[1:] != stop[:-1])
    owner, start, stop, period = (v[new] for v in (owner, start, stop, period))

    opens = np.searchsorted(owner, np.arange(len(one) + 1))
    place, run = spread(opens[rule], opens[rule + 1])
    shift = nodes.start[place] - rules.start[rule[place]]
    start, stop, period = start[run] + shift, stop[run] + shift, period[run]
    order = np.lexsort((-stop, start, period))
    start, stop, period = start[order], stop[order], period[order]
    reach = np.maximum.accumulate(period * (len(hashes) + 1) + stop)
    longest = np.ones(len(reach), dtype=bool)
    longest[1:] = reach[1:] > reach[:-1]
    start, stop, period = start[longest], stop[longest], period[longest]
    order = np.lexsort((period, start))
    return start[order], stop[order], period[order]


def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of each document, and its text without their repetitions."""
    for batch in textblocks.blocks(batches):
        data, bounds = textblocks.text_bytes(batch.column("text"))
        words = textblocks.words(data, bounds, fold=False)
        found: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        texts = repeating(words.hashes, words.first)
        own, at = spread(words.first[texts], words.first[texts + 1])
        first = np.searchsorted(own, np.arange(len(texts) + 1))
        start, stop, period = runs(words.hashes[at], first)
        spare = np.zeros(len(at) + 1, dtype=np.int64)
        np.add.at(spare, start + period, 1)
        np.add.at(spare, stop, -1)
        keep = np.cumsum(spare)[:-1] == 0
        for n, a, b, q in zip(np.searchsorted(first, start, side="right") - 1, start, stop, period):
            found[texts[n]].append({"start": a - first[n], "length": b - a, "period": q})
        place = dict(zip(texts.tolist(), zip(first[:-1].tolist(), first[1:].tolist())))
        collapsed = []
        for n, runs_here in enumerate(found):
            parts = data[bounds[n]:bounds[n + 1]].tobytes().split()
            if runs_here:
                parts = [parts[i] for i in np.flatnonzero(keep[slice(*place[n])])]
            collapsed.append(b" ".join(parts))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(np.diff(words.first)),
             pa.array(found, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))),
             pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "runs", "collapsed"])


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Find the runs in documents (doc_id, text).

    Returns doc_id, n_words, runs (start, length and period in words, by start and
    period) and collapsed, the words joined by one space without those that repeat the
    period before them. Words are parted by ASCII white space and compared exactly. A
    NULL or empty text has no words, no runs and an empty collapsed text. Each row
    stands for itself, whether or not its doc_id is NULL or occurs again.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        searched, f"doc_id long, n_words long, runs {RUNS}, collapsed string")


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the one with most periods, and digests of all
    runs and of the collapsed text."""
    def better(best, run):
        more = best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
        return F.when(more, run).otherwise(best)

    top = F.aggregate("runs", F.lit(None).cast("struct<start: long, length: long, period: long>"), better)
    line = lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])
    listed = F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "")
    return periodic_runs(docs).select("doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"),
                                      F.sha2(listed, 256).alias("runs_sha256"),
                                      F.sha2("collapsed", 256).alias("collapsed_sha256")) \
        .select("doc_id", "n_runs", "top.start", "top.length", "top.period",
                F.floor(F.col("top.length") * 1000 / F.col("top.period")).alias("exponent_milli"),
                "runs_sha256", "collapsed_sha256")
