"""Themes of feedback, learned from its words alone.

Items are clustered by the words they share, rare words counting more (spherical
k-means on TF-IDF vectors). The clusters start from typical items of a fixed sample.
They are then refined over all items; each round is one pass that sends back a sum per
theme and word. Weights are whole numbers, so sums don't depend on their order, and
the same items always give the same themes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD = r"\p{L}[\p{L}\p{M}]+"
VOCABULARY = 4096
LEAST_ITEMS = 5  # items that have a word, at least
MOST_ITEMS = 0.2  # and at most, as a share of all
SAMPLE = 4000  # different items from which the first themes are chosen
ROUNDS = 12
TERMS = 10
UNIT = 1 << 20


def vocabulary(words: DataFrame) -> tuple[list[str], np.ndarray]:
    """The most frequent telling words, and the weight of each."""
    items = words.count()
    counts = words.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("items")) \
        .filter((F.col("items") >= LEAST_ITEMS) & (F.col("items") <= MOST_ITEMS * items)) \
        .orderBy(F.col("items").desc(), "word").limit(VOCABULARY).collect()
    return [r.word for r in counts], np.log(items / np.array([r["items"] for r in counts], dtype=float))


def indexed(words: DataFrame, known: list[str]) -> DataFrame:
    """Each item's words as ascending numbers of the vocabulary: feedback_id, terms."""
    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = pa.array(known, pa.string())
        for batch in batches:
            column = batch.column("words")
            at = pc.fill_null(pc.index_in(column.flatten().cast(pa.string()), listed), -1).to_numpy()
            item = np.repeat(np.arange(len(column)), column.value_lengths().to_numpy())
            order = np.lexsort((at, item))
            order = order[at[order] >= 0]
            bounds = np.searchsorted(item[order], np.arange(len(column) + 1)).astype(np.int32)
            terms = pa.ListArray.from_arrays(pa.array(bounds), pa.array(at[order].astype(np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("feedback_id"), terms], ["feedback_id", "terms"])

    return words.mapInArrow(numbered, "feedback_id long, terms array<int>")


def first_centres(sample: list[list[int]], weights: np.ndarray, k: int) -> np.ndarray:
    """Up to k items of the sample such that every item resembles one of them."""
    vectors = np.zeros((len(sample), len(weights)), dtype=np.float32)
    for vector, terms in zip(vectors, sample):
        vector[terms] = weights[terms] / np.linalg.norm(weights[terms])
    alike = vectors @ vectors.T
    best, chosen = np.zeros(len(sample), dtype=np.float32), []
    for _ in range(min(k, len(sample))):
        chosen.append(int(np.maximum(alike - best, 0).sum(axis=1).argmax()))
        best = np.maximum(best, alike[chosen[-1]])
    return vectors[chosen].astype(float)


def nearest(column: pa.Array, votes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Theme of each item, and all its terms with the item that each belongs to."""
    terms, sizes = column.flatten().to_numpy(), column.value_lengths().to_numpy()
    themes, full = np.zeros(len(sizes), dtype=np.int32), np.flatnonzero(sizes)
    if len(full):
        opens = (np.cumsum(sizes) - sizes)[full]
        themes[full] = np.add.reduceat(votes[terms], opens, axis=0).argmax(axis=1)
    return themes, terms, np.repeat(np.arange(len(sizes)), sizes)


def theme_sums(items: DataFrame, centres: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """How much each word counts in the items that are nearest to each centre."""
    votes = np.round(centres * weights * UNIT).astype(np.int64).T

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(centres.shape, dtype=np.int64)
        for batch in batches:
            themes, terms, item = nearest(batch.column("terms"), votes)
            length = np.sqrt(np.bincount(item, weights[terms] ** 2, minlength=len(themes)))
            np.add.at(sums, (themes[item], terms), np.round(weights[terms] / length[item] * UNIT).astype(np.int64))
        theme, term = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict({"theme": theme, "term": term, "total": sums[theme, term]})

    # One row per theme and word of the vocabulary, however many items there are.
    totals = items.mapInArrow(summed, "theme long, term long, total long") \
        .groupBy("theme", "term").agg(F.sum("total").alias("total")).toArrow()
    sums = np.zeros(centres.shape)
    sums[totals["theme"].to_numpy(), totals["term"].to_numpy()] = totals["total"].to_numpy()
    return sums


def discover_themes(raw: DataFrame, k: int = 20) -> DataFrame:
    """Give every item (feedback_id, raw_text) one of up to k themes.

    Returns feedback_id, theme (from 1) and theme_terms, the words that stand out in
    the theme's items. Items with equal texts share a theme. Items without any word of
    the vocabulary are in theme 1.
    """
    text = F.array_distinct(F.regexp_extract_all(F.lower("raw_text"), F.lit(WORD), F.lit(0)))
    words = raw.select("feedback_id", F.coalesce(text, F.array().cast("array<string>")).alias("words"))
    known, weights = vocabulary(words)
    items = indexed(words, known).checkpoint()
    chosen = items.filter(F.size("terms") > 0).select("terms").distinct() \
        .orderBy(F.xxhash64("terms"), "terms").limit(SAMPLE).collect()
    centres = first_centres([r.terms for r in chosen], weights, k)
    if not len(centres):
        return items.select("feedback_id", F.lit(1).alias("theme"), F.array().cast("array<string>").alias("theme_terms"))
    for _ in range(ROUNDS):
        sums = theme_sums(items, centres, weights)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        moved = np.where(length > 0, sums / np.maximum(length, 1), centres)
        if np.array_equal(moved, centres):
            break
        centres = moved
    votes = np.round(centres * weights * UNIT).astype(np.int64).T

    def themed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            themes = nearest(batch.column("terms"), votes)[0] + 1
            yield pa.RecordBatch.from_arrays([batch.column("feedback_id"), pa.array(themes, pa.int32())], ["feedback_id", "theme"])

    typical = []
    for theme, sums in enumerate(theme_sums(items, centres, weights), start=1):
        first = np.argsort(-sums, kind="stable")[:TERMS]
        typical.append((theme, [known[i] for i in first if sums[i] > 0]))
    terms = raw.sparkSession.createDataFrame(typical, "theme int, theme_terms array<string>")
    return items.mapInArrow(themed, "feedback_id long, theme int").join(F.broadcast(terms), "theme") \
        .select("feedback_id", "theme", "theme_terms")
