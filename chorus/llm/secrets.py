"""Secrets in texts: candidates by form, and a random forest that sorts out the false ones.

Any long run of key characters is a candidate, and so is whatever is assigned to a name
for credentials, however short. Most are numbers, names or identifiers. A forest learns from labelled findings which ones are secrets, by
their length, the changes between kinds of characters, the share that dictionary
words cover, the path of the text and the words beside them.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.llm import textblocks

KEY_BYTES = np.zeros(256, dtype=bool)
KEY_BYTES[0x30:0x3A] = KEY_BYTES[0x41:0x5B] = KEY_BYTES[0x61:0x7B] = True
KEY_BYTES[[ord(c) for c in "+/_=-"]] = True
LEAST_LENGTH = 16
# A value that is assigned to a name for credentials.
ASSIGNED = re.compile(rb"(?:passw(?:or)?d|passphrase|secret|token|credential|api[_-]?key|access[_-]?key|private[_-]?key)"
                      rb"[\w-]{0,32}[\"']?[ \t]*[=:][ \t]*(?:\"([^\"\r\n]{1,400})|'([^'\r\n]{1,400})|([^\s\"',;]{1,400}))",
                      re.IGNORECASE)
BESIDE = 32  # bytes on either side in which neighbouring words are looked for
WORD_GROUPS = 16  # neighbouring words are hashed to so many features
FINDING = ("doc_id long, start long, end long, path string, candidate string, "
           "before string, after string, features array<double>")
# Parts of a path that often hold made-up keys.
EXAMPLE_PATH = re.compile(r"test|example|sample|fixture|mock|doc", re.IGNORECASE)


def character_features(candidate: str, dictionary: frozenset[str]) -> list[float]:
    """Length, shares of digits and capitals, distinct characters, changes between
    kinds of characters, and the share covered by dictionary words."""
    size = len(candidate)
    kinds = ["0" if c.isdigit() else "A" if c.isupper() else "a" if c.islower() else "-" for c in candidate]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    low, covered, at = candidate.lower(), 0, 0
    while at < size:
        word = next((n for n in range(min(12, size - at), 3, -1) if low[at:at + n] in dictionary), 0)
        covered, at = covered + word, at + max(word, 1)
    return [float(min(size, 1000)), kinds.count("0") / size, kinds.count("A") / size,
            len(set(candidate)) / min(size, 64), changes / size, covered / size]


def neighbour_features(before: str, after: str, path: str | None) -> list[float]:
    """Signs next to the candidate, the two words before and the one after it by hash,
    and what the path says."""
    groups = [0.0] * WORD_GROUPS
    words = re.findall(r"[^\W\d_]+", before.lower())[-2:] + re.findall(r"[^\W\d_]+", after.lower())[:1]
    for word in words:
        groups[sum(word.encode()) * 31 % WORD_GROUPS] = 1.0
    return [float(before.rstrip("\"' ").endswith(("=", ":"))), float(before.endswith(('"', "'"))),
            float("@" in after[:1]), float(bool(EXAMPLE_PATH.search(path or ""))), float((path or "").count("/")), *groups]


def common_words(docs: DataFrame, size: int = 5000) -> frozenset[str]:
    """The ``size`` words of four to twelve letters that most texts use."""
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"\b[a-z]{4,12}\b"), F.lit(0)))
    top = docs.select(F.explode(words).alias("word")).groupBy("word").count() \
        .orderBy(F.desc("count"), "word").limit(size)
    return frozenset(r["word"] for r in top.collect())


def candidate_spans(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Text, start and end of each candidate. Of a value that is assigned to a name, the
    whole value is taken, not the runs in it."""
    runs = textblocks.words(data, bounds, KEY_BYTES, fold=False)
    telling = np.concatenate([[0], np.cumsum(textblocks.ALPHANUMERIC[data])])
    held = np.flatnonzero((runs.ends - runs.starts >= LEAST_LENGTH) & (telling[runs.ends] > telling[runs.starts]))
    starts, ends = runs.starts[held], runs.ends[held]
    texts = np.searchsorted(runs.first, held, side="right") - 1
    for i in range(len(bounds) - 1):
        own = slice(*np.searchsorted(texts, [i, i + 1]))
        values = [m.span(m.lastindex) for m in ASSIGNED.finditer(data[bounds[i]:bounds[i + 1]].tobytes())]
        values = [(a + int(bounds[i]), b + int(bounds[i])) for a, b in values]
        begins = [a for a, _ in values]
        for a, b in zip(starts[own].tolist(), ends[own].tolist()):
            near = bisect_left(begins, b) - 1  # the last value that begins before the run ends
            if near < 0 or values[near][1] <= a:
                yield i, a, b
        for a, b in values:
            yield i, a, b


def findings(docs: DataFrame, dictionary: frozenset[str]) -> DataFrame:
    """All candidates of documents (doc_id, text, path), with their byte positions.

    NULL and empty texts have none. A NULL path reads as an empty one.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in textblocks.blocks(batches):
            data, bounds = textblocks.text_bytes(batch.column("text"))
            ids, paths, found = batch.column("doc_id").to_pylist(), batch.column("path").to_pylist(), []
            for i, start, end in candidate_spans(data, bounds):
                part = lambda a, b: data[max(a, bounds[i]):min(b, bounds[i + 1])].tobytes().decode(errors="ignore")
                candidate, before, after = part(start, end), part(start - BESIDE, start), part(end, end + BESIDE)
                found.append({
                    "doc_id": ids[i], "start": start - int(bounds[i]), "end": end - int(bounds[i]), "path": paths[i],
                    "candidate": candidate, "before": before, "after": after,
                    "features": character_features(candidate, dictionary) + neighbour_features(before, after, paths[i])})
            if found:
                yield pa.RecordBatch.from_pylist(found, schema=pa.schema(
                    [("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64()), ("path", pa.string()),
                     ("candidate", pa.string()), ("before", pa.string()), ("after", pa.string()),
                     ("features", pa.list_(pa.float64()))]))

    return docs.select("doc_id", "text", "path").mapInArrow(scan, FINDING)


def train_filter(labelled: DataFrame, trees: int = 20, depth: int = 6) -> RandomForestClassificationModel | None:
    """Learn from findings with a label (1: a secret, 0: a false one). Rows without a
    label are left out; with none at all there is no filter."""
    known = labelled.where("label IS NOT NULL").select(
        array_to_vector("features").alias("features"), F.col("label").cast("double").alias("label"))
    if not known.take(1):
        return None
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7).fit(known)


def secrets(found: DataFrame, model: RandomForestClassificationModel | None, least: float = 0.5) -> DataFrame:
    """Rate findings: doc_id, start, end, shown (the first characters), score and
    is_secret. Without a filter every candidate counts as a secret."""
    shown = F.concat(F.substring("candidate", 1, 4), F.lit("...")).alias("shown")
    columns = ["doc_id", "start", "end", "shown", "score"]
    if model is None:
        rated = found.select("doc_id", "start", "end", shown, F.lit(1.0).alias("score"))
    else:
        rated = model.transform(found.withColumn("features", array_to_vector("features"))) \
            .withColumn("chances", vector_to_array("probability")) \
            .select("doc_id", "start", "end", shown, F.element_at("chances", -1).alias("score"))
    return rated.select(*columns, (F.col("score") >= least).alias("is_secret"))
