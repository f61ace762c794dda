"""Text quality from hashed word n-grams and logistic regression.

The features of a text are its words, pairs of words, pairs of word forms (how a
word mixes capitals, small letters, digits and signs) and repetitions, each
hashed to one of a fixed number of weights. A text's score is a sparse dot
product of their shares and the weights. The weights come from
follow-the-regularised-leader updates, which keep rare features at zero. Parts
of the labelled sample are learned side by side and their weights averaged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import textblocks
from chorus.sources.tables import read_table

WEIGHTS = 1 << 18
SCALE = 24.0  # of the features' shares, against the constant feature's 1

# Letters and digits by kind; signs stand for themselves.
FORMS = np.arange(256, dtype=np.uint8)
FORMS[0x61:0x7B] = FORMS[0x80:] = ord("a")
FORMS[0x41:0x5B] = ord("A")
FORMS[0x30:0x3A] = ord("0")


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Weight numbers of all features, and where each text's begin."""
    data, bounds = textblocks.text_bytes(texts)
    words = textblocks.words(data, bounds)
    # Forms with each run of one kind written once: "The&&&" is "Aa&".
    forms = FORMS[data]
    keep = np.ones(len(forms), dtype=bool)
    keep[1:] = forms[1:] != forms[:-1]
    keep[bounds[:-1][bounds[:-1] < len(keep)]] = True
    kept = np.concatenate([[0], np.cumsum(keep)])
    shapes = textblocks.words(forms[keep], kept[bounds], fold=False).hashes
    before = np.roll(words.hashes, 1)
    before[words.first[:-1][words.first[:-1] < len(before)]] = 0
    last_shape = np.where(before == 0, np.uint64(0), np.roll(shapes, 1))
    again = np.where(before == words.hashes, np.uint64(7), np.uint64(11)) * np.uint64(1 << 32)
    found = np.stack([words.hashes, textblocks.mixed(before * np.uint64(3) + words.hashes),
                      textblocks.mixed(last_shape * np.uint64(5) + shapes), textblocks.mixed(again)], axis=1)
    return (found.reshape(-1) % np.uint64(WEIGHTS - 1)).astype(np.int64) + 1, words.first * found.shape[1]


def sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def learned(texts: list[np.ndarray], labels: np.ndarray, passes: int = 8, alpha: float = 0.5, beta: float = 1.0,
            l1: float = 0.002, l2: float = 0.01) -> np.ndarray:
    """Weights after follow-the-regularised-leader updates over the texts' features.

    Each weight has a step of its own, which shrinks with the gradients that it
    has met, and stays 0 until they outweigh ``l1``. Weight 0 is the constant's.
    """
    z, n = np.zeros(WEIGHTS), np.zeros(WEIGHTS)

    def weights(at) -> np.ndarray:
        pull = z[at]
        return np.where(np.abs(pull) <= l1, 0, (np.sign(pull) * l1 - pull) / ((beta + np.sqrt(n[at])) / alpha + l2))

    rows = []
    for numbers in texts:
        at, counts = np.unique(numbers, return_counts=True)
        rows.append((np.append(at, 0), np.append(counts * (SCALE / max(len(numbers), 1)), 1.0)))
    for _ in range(passes):
        for (at, values), label in zip(rows, labels):
            w = weights(at)
            slope = (sigmoid(w @ values) - label) * values
            squares = n[at]
            n[at] = squares + slope ** 2
            z[at] += slope - (np.sqrt(n[at]) - np.sqrt(squares)) / alpha * w
    return weights(np.arange(WEIGHTS)).astype(np.float32)


def train(labelled: DataFrame, sample: int = 20_000, parts: int = 4) -> np.ndarray:
    """Weights learned from ``labelled`` rows (doc_id, text, label 0 or 1).

    About ``sample`` rows are used, the same ones in each run, in ``parts`` of equal
    size. Rows without a label are left out. Without any row all weights are 0.
    """
    known = labelled.where("label IS NOT NULL").select(
        F.xxhash64("doc_id").alias("draw"), "text", F.col("label").cast("double").alias("label"))
    rows = known.count()
    share = min(1.0, sample / max(rows, 1))
    drawn = known.where(F.pmod("draw", F.lit(1_000_000)) < int(share * 1_000_000))

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, labels = [], []
        for batch in textblocks.blocks(batches):
            numbers, first = features(batch.column("text"))
            texts += [numbers[a:b].astype(np.int32) for a, b in zip(first[:-1], first[1:])]
            labels.append(batch.column("label").to_numpy())
        if texts:
            w = learned(texts, np.concatenate(labels))
            yield pa.RecordBatch.from_pydict({"weights": [w.tobytes()], "rows": [len(texts)]})

    models = drawn.withColumn("part", F.pmod(F.shiftright("draw", 24), F.lit(parts))) \
        .repartition(parts, "part").sortWithinPartitions("draw") \
        .mapInArrow(learn, "weights binary, rows long").collect()
    if not models:
        return np.zeros(WEIGHTS, dtype=np.float32)
    return np.average([np.frombuffer(m["weights"], dtype=np.float32) for m in models], axis=0,
                      weights=[m["rows"] for m in models]).astype(np.float32)


def quality_score(text: Column, weights: np.ndarray) -> Column:
    """Probability that a text is good; NULL and empty texts get the constant's."""
    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            scores = [np.zeros(0)]
            for part in textblocks.blocks(iter([pa.RecordBatch.from_arrays([column], names=["text"])])):
                numbers, first = features(part.column(0))
                sums = np.concatenate([[0.0], np.cumsum(weights[numbers], dtype=np.float64)])
                scores.append(sigmoid(weights[0] + SCALE * (sums[first[1:]] - sums[first[:-1]])
                                      / np.maximum(np.diff(first), 1)))
            yield pa.array(np.concatenate(scores))

    return score(text)


def held_out() -> Column:
    """A fixed fifth of the documents, kept from learning."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_on_labels(docs: DataFrame, labels: DataFrame) -> np.ndarray:
    """Learn quality from the labelled documents that are not held out."""
    known = labels.where("quality IS NOT NULL").select("doc_id", F.col("quality").alias("label"))
    return train(docs.where(~held_out()).select("doc_id", "text").join(known, "doc_id"))


def good_documents(docs: DataFrame, labels: DataFrame, least: float = 0.3) -> DataFrame:
    """The documents that score ``least`` or more, with their own columns."""
    scored = docs.select(F.struct("*").alias("row"),
                         quality_score(F.col("text"), train_on_labels(docs, labels)).alias("score"))
    return scored.where(F.col("score") >= least).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; 1 is predicted from a score of 0.3 on."""
    docs = read_table(spark, folder, "documents")
    weights = train_on_labels(docs, read_table(spark, folder, "labels"))
    return docs.select("doc_id", held_out().alias("held_out"), quality_score(F.col("text"), weights).alias("score")) \
        .withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
