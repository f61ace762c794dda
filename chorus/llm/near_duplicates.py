"""Near-duplicate documents, found with an LSH forest over MinHash signatures.

A document's set holds its distinct runs of five words. The forest consists of
several orders of all signatures: each is sorted by eight hash values, beginning
with another one. Documents that come close in an order and share its first
values are candidates. How many values neighbours share follows from the region:
in a crowd of similar documents the nearest ones share many, elsewhere few.
Candidates are confirmed on their full sets, and linked ones form groups.

In a crowd, two linked documents may have others between them in every order. So all
documents with candidates are searched once more, for links between the groups found
so far. This search is exact: with the runs of every set in one order, rare ones
first, two similar sets have one in common near their beginnings.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import textblocks
from chorus.llm.components import components
from chorus.llm.frames import kept
from chorus.sources.tables import read_table

SHINGLE = 5
ORDERS = 20
SHARED = 3  # hash values that neighbours share at least
DEPTH = 8  # hash values by which an order is sorted
REACH = 2  # neighbours ahead that a document is compared with
PERCENT = 75  # of their union that linked sets share at least
COUNTERS = 1 << 22  # runs are counted by so many hash values, to tell common ones
MULTIPLIERS = textblocks.mixed(np.arange(1, ORDERS * SHARED + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(words: textblocks.Words) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and where each text's begin. A text of fewer
    words, but not none, has one run of them all."""
    counts = np.diff(words.first)
    runs = np.where(counts > 0, np.maximum(counts - SHINGLE + 1, 1), 0)
    first = np.concatenate([[0], np.cumsum(runs)])
    found = np.zeros(first[-1], dtype=np.uint64)
    long = np.repeat(counts >= SHINGLE, runs)
    found[long] = textblocks.chained(words.hashes, SHINGLE)[textblocks.inner(words.first, SHINGLE)]
    for n in range(1, SHINGLE):
        short = np.flatnonzero(counts == n)
        found[first[short]] = textblocks.chained(words.hashes, n)[words.first[short]] if len(short) else 0
    return found, first


def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size, fingerprint and signature of each document's set."""
    for batch in textblocks.blocks(batches, 4 * textblocks.STEP):
        found, first = shingles(textblocks.words(*textblocks.text_bytes(batch.column("text"))))
        full = np.flatnonzero(np.diff(first))
        sizes, keys = np.zeros(batch.num_rows, dtype=np.int64), np.zeros((batch.num_rows, 2), dtype=np.uint64)
        for i in full:
            own = np.unique(found[first[i]:first[i + 1]])
            sizes[i] = len(own)
            keys[i] = own.sum(), textblocks.mixed(own).sum()
        signatures = np.zeros((batch.num_rows, len(MULTIPLIERS) + DEPTH), dtype=">u4")
        for k, factor in enumerate(MULTIPLIERS if len(full) else []):
            signatures[full, k] = np.minimum.reduceat(found * factor, first[full]) >> np.uint64(32)
        signatures[:, len(MULTIPLIERS):] = signatures[:, :DEPTH]  # the last orders go on with the first values
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_shingles": sizes, "key": keys[:, 0].view(np.int64),
            "other_key": keys[:, 1].view(np.int64), "signature": [s.tobytes() for s in signatures]})


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of a sorted stretch of orders (tree, key, doc_id).

    Documents with one key are paired with the first of them, and such firsts with
    the ones before them, as long as all between share enough values. Neighbours on
    two sides of a stretch's border are left to the other orders.
    """
    carried = None
    for batch in batches:
        ids, trees = batch.column("doc_id").to_numpy(), batch.column("tree").to_numpy()
        keys = np.frombuffer(b"".join(batch.column("key").to_pylist()), dtype=np.uint32).reshape(-1, DEPTH)
        if carried is not None:
            ids, trees, keys = (np.concatenate(x) for x in zip(carried, (ids, trees, keys)))
        if not len(ids):
            continue
        shared = np.zeros(len(ids), dtype=np.int64)
        equal = (keys[1:] == keys[:-1]) & (trees[1:] == trees[:-1])[:, None]
        shared[1:] = np.logical_and.accumulate(equal, axis=1).sum(axis=1)
        opens = np.flatnonzero(shared < DEPTH)
        firsts = np.repeat(ids[opens], np.diff(np.append(opens, len(ids))))
        pairs = [np.stack([firsts, ids], axis=1)[shared == DEPTH]]
        heads, least = ids[opens], shared[opens]
        for back in range(1, REACH + 1):
            if back > 1:
                least = np.minimum(least, np.concatenate([[0], least[:-1]]))
            near = np.flatnonzero(least[back:] >= SHARED) + back
            pairs.append(np.stack([heads[near - back], heads[near]], axis=1))
        carried = tuple(x[opens[-REACH:]] for x in (ids, trees, keys))
        found = np.sort(np.concatenate(pairs), axis=1)
        yield pa.RecordBatch.from_pydict({"a": found[:, 0], "b": found[:, 1]})


def candidate_pairs(signatures: DataFrame) -> DataFrame:
    """Pairs (a, b) of documents that are neighbours in some order, with ``orders``,
    the number of times that they are."""
    trees = F.array(*[F.struct(F.lit(t).alias("tree"), F.substring("signature", 4 * SHARED * t + 1, 4 * DEPTH).alias("key"))
                      for t in range(ORDERS)])
    return signatures.select("doc_id", F.explode(trees).alias("order")).select("doc_id", "order.*") \
        .repartitionByRange("tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id") \
        .mapInArrow(neighbours, "a long, b long").where("a < b") \
        .groupBy("a", "b").agg(F.count("*").alias("orders"))


def word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in textblocks.blocks(batches):
        found, first = shingles(textblocks.words(*textblocks.text_bytes(batch.column("text"))))
        sets = [np.unique(found[a:b]).view(np.int64) for a, b in zip(first[:-1], first[1:])]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "shingles": sets})


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int = PERCENT) -> DataFrame:
    """The pairs whose full sets share at least ``percent`` of their union."""
    left, right = (sets.select(F.col("doc_id").alias(c), F.col("shingles").alias(f"{c}_set")) for c in "ab")
    common = F.size(F.array_intersect("a_set", "b_set"))
    return pairs.select("a", "b").join(left, "a").join(right, "b") \
        .where(common * 100 >= (F.size("a_set") + F.size("b_set") - common) * percent).select("a", "b")


def hub_pairs(signatures: DataFrame, links: DataFrame) -> DataFrame:
    """Pair documents with the most linked one of each region that they lie in.

    Copies that were each changed in other places resemble their original more than
    each other. The original has few neighbours in an order, but the most links.
    """
    degrees = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(
        F.count("*").alias("links"))
    regions = F.array(*[F.struct(F.lit(t).alias("tree"), F.substring("signature", 4 * SHARED * t + 1, 4 * SHARED).alias("start"))
                        for t in range(ORDERS)])
    placed = signatures.select("doc_id", F.explode(regions).alias("region"))
    hubs = placed.join(degrees, "doc_id").groupBy("region").agg(F.max(F.struct("links", "doc_id"))["doc_id"].alias("hub"))
    return placed.join(hubs, "region").where("doc_id != hub") \
        .select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b")).distinct()


def commonness(sets: DataFrame) -> np.ndarray:
    """About how many sets have a run, as a power of two, by the run's last bits."""
    counts = sets.select(F.explode("shingles").alias("shingle")) \
        .groupBy(F.col("shingle").bitwiseAND(COUNTERS - 1).cast("int").alias("counter")).count().toArrow()
    levels = np.zeros(COUNTERS, dtype=np.uint8)
    levels[counts["counter"].to_numpy()] = np.log2(counts["count"].to_numpy()).astype(np.uint8) + 1
    return levels


def beginnings(sets: DataFrame, levels: np.ndarray) -> DataFrame:
    """The first runs of each set (doc_id, component, shingles), rare ones first, as far
    as a similar set must have one of them; ``left`` counts the runs from there on."""
    def first_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, bounds = batch.column("shingles").flatten().to_numpy(), np.zeros(batch.num_rows + 1, dtype=np.int64)
            np.cumsum(batch.column("shingles").value_lengths().to_numpy(), out=bounds[1:])
            sizes = np.diff(bounds)
            row = np.repeat(np.arange(batch.num_rows), sizes)
            order = np.lexsort((runs, levels[runs & (COUNTERS - 1)], row))
            left = bounds[row + 1] - np.arange(len(runs))
            held = np.flatnonzero(left * 100 >= sizes[row] * PERCENT)
            at = pa.array(row[held])
            yield pa.RecordBatch.from_pydict({
                "shingle": runs[order[held]], "doc_id": batch.column("doc_id").take(at),
                "component": batch.column("component").take(at), "size": sizes[row[held]].astype(np.int32),
                "left": left[held].astype(np.int32)})

    return sets.select("doc_id", "component", "shingles").mapInArrow(
        first_runs, "shingle long, doc_id long, component long, size int, left int")


def pairs_between_groups(sets: DataFrame) -> DataFrame:
    """All pairs of sets (doc_id, component, shingles) from different components that
    may be similar, by their sizes and the place of the first run that they share."""
    runs = beginnings(sets, commonness(sets))
    meeting = runs.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")) \
        .where("low < high").select("shingle")
    shared = kept(runs.join(meeting, "shingle", "left_semi"))
    # The smaller set of a pair has the run still nearer to its beginning.
    small = shared.where(F.col("left") * (100 + PERCENT) >= F.col("size") * 2 * PERCENT).alias("x")
    fits = F.least("x.left", "y.left") * (100 + PERCENT) >= (F.col("x.size") + F.col("y.size")) * PERCENT
    ordered = F.struct("x.size", "x.doc_id") < F.struct("y.size", "y.doc_id")
    return small.join(shared.alias("y"), F.col("x.shingle") == F.col("y.shingle")) \
        .where((F.col("x.component") != F.col("y.component")) & ordered & fits) \
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b")).distinct()


def joined_groups(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """The groups (node, component) after all links between them have been found."""
    alone = sets.select(F.col("doc_id").alias("node")).distinct().join(groups, "node", "left") \
        .select("node", F.coalesce("component", "node").alias("component"))
    placed = kept(alone)
    links = confirmed(pairs_between_groups(sets.join(placed.withColumnRenamed("node", "doc_id"), "doc_id")), sets)
    ends = [placed.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group")) for c in "ab"]
    between = links.join(ends[0], "a").join(ends[1], "b").select(F.col("a_group").alias("a"), F.col("b_group").alias("b"))
    merged = components(kept(between)).select(F.col("node").alias("component"), F.col("component").alias("onward"))
    return placed.join(merged, "component", "left").select("node", F.coalesce("onward", "component").alias("component"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) whose sets have a similarity of 0.75 or more.

    Returns doc_id, n_shingles (the set's size), component_id (the smallest doc_id
    that links reach) and kept (whether it is the document's own). Equal sets are
    handled once. Texts without words, NULL included, have an empty set and are
    linked with nothing. Rows that share a doc_id count as one document.
    """
    texts = docs.select("doc_id", "text")
    signatures = kept(texts.mapInArrow(
        signed, "doc_id long, n_shingles long, key long, other_key long, signature binary"))
    same = ["n_shingles", "key", "other_key"]
    classes = signatures.where("n_shingles > 0").groupBy(*same).agg(
        F.min("doc_id").alias("member"), F.first("signature").alias("signature"))
    firsts = kept(classes)
    candidates = kept(candidate_pairs(firsts.select(F.col("member").alias("doc_id"), "signature")))
    crowd = candidates.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    sets = kept(texts.join(crowd, "doc_id", "left_semi").mapInArrow(word_sets, "doc_id long, shingles array<long>"))
    links = kept(confirmed(candidates, sets))
    near = firsts.select(F.col("member").alias("doc_id"), "signature").join(crowd, "doc_id", "left_semi")
    more = confirmed(hub_pairs(near, links).join(candidates, ["a", "b"], "left_anti"), sets)
    groups = joined_groups(components(links.union(more)), sets)
    found = signatures.drop("signature").join(firsts.drop("signature"), same, "left") \
        .join(groups.withColumnRenamed("node", "member"), "member", "left")
    group = F.coalesce("component", "member", "doc_id")
    return found.select("doc_id", "n_shingles", group.alias("component_id"), (F.col("doc_id") == group).alias("kept"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, with its own columns."""
    removed = near_duplicates(docs).where("NOT kept").select("doc_id")
    return docs.join(removed, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))
