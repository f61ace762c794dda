"""Benchmark passages in training documents, found with suffix arrays.

Each task cuts its documents into shards of a few megabytes and sorts all word
positions of a shard by the words that follow them. A binary search then finds
every place where a benchmark passage occurs; passages whose first words the shard
does not have are left out before. Matches that continue each other are joined to the
longest verbatim ones. Only the benchmark travels to the tasks. A large one is searched
for in parts, whose results are put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import textblocks
from chorus.llm.frames import ROW, kept, packed, unpacked
from chorus.sources.tables import read_table

WINDOW = 13
HITS = ("struct<n_words:long,n_hit:long,items:array<string>,"
        "matches:array<struct<item_id:string,item_word:long,word:long,words:long>>>")
OPENING = 3  # first words of a passage by which a shard can rule it out
PART_BYTES = 256 << 20  # benchmark text that a worker holds at a time
SEARCHED = 1 << 14  # benchmark suffixes that are searched for side by side


@dataclass
class Benchmark:
    """Word hashes of all items behind one another, and the passages to look for:
    the first word, length and item of each."""

    hashes: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    first: np.ndarray
    item_ids: list


def benchmark_parts(items: DataFrame, window: int = WINDOW, most_bytes: int | None = None) -> Iterator[Benchmark]:
    """Prepare benchmark items (item_id, text) for the search, in parts of about
    ``most_bytes`` of text, since every worker holds a whole part."""
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, -(-size // (most_bytes or PART_BYTES)))
    for part in range(parts):
        yield benchmark_index(items if parts == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part),
                              window)


def benchmark_index(items: DataFrame, window: int = WINDOW) -> Benchmark:
    """Prepare benchmark items (item_id, text) that a worker can hold at once.

    A passage is ``window`` words in a row, or a whole shorter item.
    """
    table = items.select(F.col("item_id").cast("string"), F.col("text").cast("string")).toArrow().combine_chunks()
    texts = table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string())
    words = textblocks.words(*textblocks.text_bytes(texts), textblocks.ALPHANUMERIC)
    counts = np.diff(words.first)
    windows = np.where(counts > 0, np.maximum(counts - window + 1, 1), 0)
    owners = np.repeat(np.arange(len(counts)), windows)
    starts = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows - words.first[:-1], windows)
    return Benchmark(words.hashes, starts, np.minimum(counts, window)[owners], owners, words.first,
                     table.column("item_id").to_pylist())


def suffix_array(symbols: np.ndarray, length: int) -> np.ndarray:
    """Positions sorted by the ``length`` symbols from there on, by prefix doubling:
    ranks of longer prefixes come from pairs of ranks of shorter ones."""
    ranks, covered = np.unique(symbols, return_inverse=True)[1].astype(np.int64), 1
    order = np.argsort(ranks, kind="stable") if length == 1 else None
    while covered < length:
        step = min(covered, length - covered)
        pairs = ranks * (len(ranks) + 1)
        pairs[:-step] += ranks[step:] + 1
        order = np.argsort(pairs, kind="stable")
        ordered = pairs[order]
        ranks[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        covered += step
    return order


def bound(symbols: np.ndarray, order: np.ndarray, wanted: np.ndarray, lengths: np.ndarray, after: bool) -> np.ndarray:
    """For each wanted row of symbols, the first place in ``order`` whose suffix is
    not less than it (``after``: greater), judged by its first ``lengths`` symbols."""
    columns = np.arange(wanted.shape[1])
    low, high = np.zeros(len(wanted), dtype=np.int64), np.full(len(wanted), len(order))
    while (low < high).any():
        middle = (low + high) // 2
        found = symbols[np.minimum(order[np.minimum(middle, len(order) - 1)][:, None] + columns, len(symbols) - 1)]
        differs = (found != wanted) & (columns < lengths[:, None])
        column = differs.argmax(axis=1)
        row = np.arange(len(wanted))
        less = np.where(differs[row, column], found[row, column] < wanted[row, column], after)
        less &= low < high
        low, high = np.where(less, middle + 1, low), np.where(less | (low >= high), high, middle)
    return low


def shard_hits(words: textblocks.Words, benchmark: Benchmark, window: int) -> tuple[np.ndarray, np.ndarray]:
    """All occurrences of benchmark passages: word position and passage number."""
    texts = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    # An end mark behind each text keeps suffixes apart; 0 stands for it.
    symbols = np.zeros(len(words.hashes) + len(words.first) + window, dtype=np.uint64)
    symbols[np.arange(len(texts)) + texts] = np.maximum(words.hashes, 1)
    order, where, which = suffix_array(symbols, window), [], []
    padded = np.concatenate([np.maximum(benchmark.hashes, 1), np.zeros(window, dtype=np.uint64)])
    opening = min(OPENING, window)
    possible = np.flatnonzero((benchmark.lengths < opening) | np.isin(
        textblocks.chained(padded, opening)[benchmark.starts], textblocks.chained(symbols, opening)))
    for at in range(0, len(possible), SEARCHED):
        passages = possible[at:at + SEARCHED]
        lengths = benchmark.lengths[passages]
        wanted = padded[benchmark.starts[passages, None] + np.arange(window)]
        low = bound(symbols, order, wanted, lengths, after=False)
        counts = bound(symbols, order, wanted, lengths, after=True) - low
        places = order[np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)]
        where.append(places), which.append(np.repeat(passages, counts))
    if not where:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    where = np.concatenate(where)
    ends = words.first[1:] + np.arange(len(words.first) - 1)  # places of the end marks
    return where - np.searchsorted(ends, where), np.concatenate(which)


def text_hits(texts: pa.Array, benchmark: Benchmark, window: int) -> pa.Array:
    words = textblocks.words(*textblocks.text_bytes(texts), textblocks.ALPHANUMERIC)
    where, which = shard_hits(words, benchmark, window)
    covered = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    np.add.at(covered, where, 1)
    np.add.at(covered, where + benchmark.lengths[which], -1)
    hit = np.concatenate([[0], np.cumsum(np.cumsum(covered)[:-1] > 0)])
    # Passages that follow each other in both texts are one match.
    place = benchmark.starts[which]
    order = np.lexsort((where, place - where, benchmark.owners[which]))
    where, place, which = where[order], place[order], which[order]
    text = np.searchsorted(words.first, where, side="right") - 1
    opens = np.ones(len(where), dtype=bool)
    opens[1:] = (np.diff(where) != 1) | (np.diff(place) != 1) | (np.diff(text) != 0) \
        | (np.diff(benchmark.owners[which]) != 0)
    first, last = np.flatnonzero(opens), np.flatnonzero(np.append(opens[1:], True)[:len(opens)])
    matches: list[list[dict]] = [[] for _ in range(len(texts))]
    for a, b in zip(first, last):
        item = benchmark.owners[which[a]]
        matches[text[a]].append({
            "item_id": benchmark.item_ids[item], "item_word": int(place[a] - benchmark.first[item]),
            "word": int(where[a] - words.first[text[a]]),
            "words": int(where[b] - where[a] + benchmark.lengths[which[b]])})
    items = [sorted({m["item_id"] for m in found if m["item_id"] is not None}) for found in matches]
    kind = pa.list_(pa.struct([("item_id", pa.string()), ("item_word", pa.int64()),
                               ("word", pa.int64()), ("words", pa.int64())]))
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(words.first)), pa.array(hit[words.first[1:]] - hit[words.first[:-1]]),
         pa.array(items, type=pa.list_(pa.string())), pa.array(matches, type=kind)],
        names=["n_words", "n_hit", "items", "matches"])


def benchmark_hits(text: Column, benchmark: Benchmark, window: int = WINDOW) -> Column:
    """Where a text repeats benchmark passages.

    A struct of n_words, n_hit (words inside any occurrence of a passage), items
    (sorted ids of the items found; items without an id count as hits only) and
    matches (the longest verbatim ones: item, word in the item, word in the text,
    number of words). A NULL or empty text has no words and no hits.
    """
    shared = SparkSession.active().sparkContext.broadcast(benchmark)

    @F.arrow_udf(HITS)
    def hits(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            batch = pa.RecordBatch.from_arrays([column], names=["text"])
            found = [text_hits(b.column(0), shared.value, window) for b in textblocks.blocks(iter([batch]))]
            yield pa.concat_arrays(found) if found else text_hits(column, shared.value, window)

    return hits(text)


def contaminated(hits: Column, share: int = 20) -> Column:
    """Whether at least one word in ``share`` comes from benchmark passages."""
    return (hits["n_hit"] > 0) & (hits["n_hit"] * share >= hits["n_words"])


def merged_hits(hits: Column, more: Column) -> Column:
    """One result of two searches of a text for different parts of the benchmark."""
    matches = F.concat(hits["matches"], more["matches"])
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(m["word"].alias("start"), (m["word"] + m["words"]).alias("end"))))
    zero = F.lit(0).cast("long")
    covered = F.aggregate(
        spans, F.struct(zero.alias("end"), zero.alias("words")),
        lambda s, m: F.struct(F.greatest(s["end"], m["end"]).alias("end"),
                              (s["words"] + F.greatest(m["end"] - F.greatest(s["end"], m["start"]), zero)).alias("words")),
        lambda s: s["words"])
    return F.struct(hits["n_words"].alias("n_words"), covered.alias("n_hit"),
                    F.array_sort(F.array_union(hits["items"], more["items"])).alias("items"), matches.alias("matches"))


def with_hits(docs: DataFrame, items: DataFrame, most_bytes: int | None = None) -> DataFrame:
    """Search documents (text) for all benchmark items: their columns as ``row``, and
    ``hits`` as benchmark_hits gives them. Between two parts of a large benchmark, the
    documents are written to the checkpoint folder."""
    found = None
    for index in benchmark_parts(items, most_bytes=most_bytes):
        if found is None:
            found = docs.select(packed(docs), benchmark_hits(F.col("text"), index).alias("hits"))
        else:
            both = kept(found).select(ROW, "hits", benchmark_hits(F.col(ROW)["text"], index).alias("more"))
            found = both.select(ROW, merged_hits(F.col("hits"), F.col("more")).alias("hits"))
    return found


def without_benchmark(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with their own columns."""
    return unpacked(with_hits(docs, items).where(~contaminated(F.col("hits"))), docs)


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How far each document consists of benchmark passages."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    longest = F.coalesce(F.array_max(F.transform("hits.matches", lambda m: m["words"])), F.lit(0))
    return with_hits(docs, read_table(spark, folder, "benchmark")).select(
        F.col(ROW)["doc_id"].alias("doc_id"), "hits.n_words", "hits.n_hit", F.size("hits.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hits.items", ","), 256).alias("items_sha256"),
        contaminated(F.col("hits")).alias("contaminated"), longest.alias("longest_match"))
