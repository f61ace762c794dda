"""Scoring texts with a Katz backoff model of word pairs.

Counts are discounted by Good-Turing; what a context keeps back goes to the words
that never followed it, by their own probability, with a weight that makes each
context's probabilities sum to exactly 1.

Documents are handled in blocks. A block needs each of its distinct words and pairs
once, so it sends them as sorted arrays to the partitions of a count table, which sum
them up over all blocks and answer in the same order. A common word costs one entry
per block, so no partition is hot, and no table of all words is held anywhere.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import textblocks
from chorus.llm.frames import kept
from chorus.sources.tables import read_table

BLOCK_BYTES = 8 << 20
END = np.uint64(0x5851F42D4C957F2D)  # stands behind each text, and so before the next one
DISCOUNTED = 5  # counts up to this one are discounted
RESERVED = 0.5  # of an event, kept back in each context for words not seen there
ASKED = "kind string, part long, block long, keys binary, values binary"
ANSWERED = "kind string, part long, block long, answers binary, counts array<long>"
SCORED = ("doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, "
          "partial double, contexts array<int>")


def stored(values: np.ndarray) -> bytes:
    return len(values).to_bytes(8, "little") + pa.compress(values.tobytes(), codec="zstd", asbytes=True)


def loaded(data: bytes, kind=np.int64) -> np.ndarray:
    size = int.from_bytes(data[:8], "little") * 8
    return np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), dtype=kind)


@dataclass
class Tokens:
    """The tokens of a block: its distinct words and pairs, sorted, and for each token
    the number of its word, of the word before it and of their pair."""

    words: np.ndarray
    pairs: np.ndarray
    word: np.ndarray
    context: np.ndarray
    pair: np.ndarray
    first: np.ndarray


def tokenized(texts: pa.ChunkedArray) -> Tokens:
    column = texts.combine_chunks()
    column = pa.concat_arrays(column.chunks) if isinstance(column, pa.ChunkedArray) else column
    found = textblocks.words(*textblocks.text_bytes(column))
    texts_before = np.repeat(np.arange(len(column)), np.diff(found.first))
    tokens = np.full(len(found.hashes) + len(column), END)
    tokens[np.arange(len(found.hashes)) + texts_before] = found.hashes
    words, word = np.unique(tokens, return_inverse=True)
    context = np.roll(word, 1)
    pairs, pair = np.unique(textblocks.mixed(words[context] * np.uint64(3) + tokens), return_inverse=True)
    return Tokens(words, pairs, word, context, pair, found.first + np.arange(len(column) + 1))


def requests(kind: str, block: int, keys: np.ndarray, values: np.ndarray, parts: int) -> list[dict]:
    """Sorted keys and their values, cut by the partition that has them."""
    edges = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts))
    edges = [0, *edges.tolist(), len(keys)]
    return [{"kind": kind, "part": p, "block": block, "keys": keys[a:b].tobytes(), "values": stored(values[a:b])}
            for p, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]


def rows(found: list[dict], schema: str) -> pa.Table:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}
    fields = [field.split() for field in schema.split(", ")]
    return pa.Table.from_pylist(found, schema=pa.schema([(name, kinds[kind]) for name, kind in fields]))


def summed_counts(table: pa.Table) -> pa.Table:
    """One partition of a count table: the sum of each key over all blocks.

    Answers are twice the sum, and one more for the block that owns the key, so that
    a later sum over all keys takes each once. ``counts`` says how many keys have the
    sum 1, 2, ..., how many have any, and the total.
    """
    asked = table.to_pylist()
    keys = [np.frombuffer(a["keys"], dtype=np.uint64) for a in asked]
    distinct, owner, key = np.unique(np.concatenate(keys), return_index=True, return_inverse=True)
    sums = np.bincount(key, weights=np.concatenate([loaded(a["values"]) for a in asked])).astype(np.int64)
    answers = sums[key] * 2
    answers[owner] += 1
    few = [int((sums == r).sum()) for r in range(1, DISCOUNTED + 2)]
    counts, at, found = [*few, int((sums > 0).sum()), int(sums.sum())], 0, []
    for a, own in zip(asked, keys):
        found.append({"kind": a["kind"], "part": a["part"], "block": a["block"],
                      "answers": stored(answers[at:at + len(own)]), "counts": None if at else counts})
        at += len(own)
    return rows(found, ANSWERED)


def backoff_weights(table: pa.Table) -> pa.Table:
    """Weight of each context: the share it keeps back, by the share of the words
    that never followed it. Values are both sums over the words that did."""
    asked = table.to_pylist()
    keys = [np.frombuffer(a["keys"], dtype=np.uint64) for a in asked]
    _, key = np.unique(np.concatenate(keys), return_inverse=True)
    values = np.concatenate([loaded(a["values"], np.float64).reshape(-1, 2) for a in asked])
    given, lower = (np.bincount(key, weights=values[:, k])[key] for k in (0, 1))
    weights, at, found = (1 - given) / np.maximum(1 - lower, 1e-12), 0, []
    for a, own in zip(asked, keys):
        found.append({"kind": "weight", "part": a["part"], "block": a["block"],
                      "answers": stored(weights[at:at + len(own)]), "counts": None})
        at += len(own)
    return rows(found, ANSWERED)


def discounts(few: list[int]) -> np.ndarray:
    """Factor for each count from 0 to DISCOUNTED + 1 (which stands for all above).

    ``few`` says how often the counts 1, 2, ... occur. Where they are too few for
    Good-Turing estimates between 0 and 1, half an event is taken off each count.
    """
    r = np.arange(1, DISCOUNTED + 1)
    n = np.array(few, dtype=float)
    with np.errstate(divide="ignore", invalid="ignore"):
        above = (DISCOUNTED + 1) * n[DISCOUNTED] / n[0]
        factors = ((r + 1) * n[1:] / (r * n[:-1]) - above) / (1 - above)
    if not (np.isfinite(factors).all() and (factors > 0).all() and (factors < 1).all()):
        factors = 1 - 0.5 / r
    return np.concatenate([[0.0], factors, [1.0]])


@dataclass
class Model:
    """What is common to all contexts: token and word totals, and discounts."""

    tokens: int
    distinct: int
    word_factors: np.ndarray
    pair_factors: np.ndarray
    unknown: float

    @classmethod
    def of(cls, counts: dict[str, list[int]]) -> Model:
        words = counts.get("word") or [0] * (DISCOUNTED + 3)
        factors = discounts(words[:-2])
        lost = sum(r * n * (1 - factors[r]) for r, n in enumerate(words[:DISCOUNTED], 1))
        return cls(words[-1], words[-2], factors, discounts((counts.get("pair") or words)[:-2]),
                   (lost + RESERVED) / (words[-1] + RESERVED))

    def word_probability(self, counts: np.ndarray) -> np.ndarray:
        """Of words by their count; all unknown words share one probability."""
        known = counts * self.word_factors[np.minimum(counts, DISCOUNTED + 1)] / (self.tokens + RESERVED)
        return np.where(counts > 0, known, self.unknown)

    def pair_probability(self, counts: np.ndarray, contexts: np.ndarray) -> np.ndarray:
        return counts * self.pair_factors[np.minimum(counts, DISCOUNTED + 1)] / (contexts + RESERVED)

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the probability with a tenth of an event added to each word."""
        return np.log10((counts + 0.1) / (self.tokens + 0.1 * (self.distinct + 1)))


def answers_of(table: pa.Table, kind: str, values=np.int64) -> np.ndarray:
    found = sorted((a["part"], a["answers"]) for a in table.to_pylist() if a["kind"] == kind)
    return np.concatenate([loaded(data, values) for _, data in found]) if found else np.zeros(0, dtype=values)


def score_texts(docs: DataFrame, held_out: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Score documents (doc_id, text) with a model of those that are not held out.

    Words are runs of anything but ASCII white space, with A to Z in lower case; each
    text ends with an end token, which is all that NULL and empty texts have. Returns
    doc_id, held_out, n_tokens, n_known (tokens that occur in training), train_tokens,
    base_score (words alone, a tenth added to each count) and score, both log10 of the
    text's probability. All words not seen in training count as one word.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    parts = 4 * blocks
    texts = docs.select("doc_id", "text", held_out.alias("held_out"),
                        F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).alias("block"))

    def ask_counts(table: pa.Table) -> pa.Table:
        found, block = tokenized(table.column("text")), table.column("block")[0].as_py()
        learned = np.repeat(~table.column("held_out").to_numpy(), np.diff(found.first)).astype(np.float64)
        return rows([r for kind, keys, which in (("word", found.words, found.word), ("pair", found.pairs, found.pair))
                     for r in requests(kind, block, keys, np.bincount(which, learned).astype(np.int64), parts)], ASKED)

    counted = kept(texts.groupBy("block").applyInArrow(ask_counts, ASKED)
                   .groupBy("kind", "part").applyInArrow(summed_counts, ANSWERED))
    totals = counted.where("counts IS NOT NULL").groupBy("kind").agg(
        *[F.sum(F.col("counts")[i]).alias(str(i)) for i in range(DISCOUNTED + 3)]).collect()
    model = Model.of({t[0]: list(t[1:]) for t in totals})

    def score_seen(table: pa.Table, answers: pa.Table) -> pa.Table:
        """Score all tokens but for the backoff weights of those whose pair is new, and
        sum up, for each context, the words that followed it."""
        found, block = tokenized(table.column("text")), table.column("block")[0].as_py()
        words, pairs = answers_of(answers, "word") // 2, answers_of(answers, "pair")
        owned, pairs = pairs % 2 == 1, pairs // 2
        lower = model.word_probability(words)
        example = np.zeros(len(pairs), dtype=np.int64)
        example[found.pair] = np.arange(len(found.pair))
        word, context = found.word[example], found.context[example]
        given = model.pair_probability(pairs, words[context])
        use = owned & (pairs > 0)
        sums = np.stack([np.bincount(context[use], x[use], minlength=len(words)) for x in (given, lower[word])], axis=1)
        edge = requests("weight", block, found.words, np.arange(len(words)), parts)
        at = 0
        for r in edge:
            count = len(r["keys"]) // 8
            part = np.ascontiguousarray(sums[at:at + count]).reshape(-1)
            r["values"], at = stored(part), at + count
        new = pairs[found.pair] == 0
        seen = np.log10(np.where(pairs > 0, given, lower[word]))[found.pair]
        total = lambda x: np.add.reduceat(x, found.first[:-1])
        docs_scored = {
            "doc_id": table.column("doc_id"), "held_out": table.column("held_out"),
            "n_tokens": np.diff(found.first), "n_known": total((words[found.word] > 0).astype(np.int64)),
            "base_score": total(model.base(words)[found.word]), "partial": total(seen),
            "contexts": [found.context[a:b][new[a:b]].astype(np.int32) for a, b in zip(found.first[:-1], found.first[1:])]}
        scored = pa.StructArray.from_arrays(
            [x if isinstance(x, pa.Array) else x.combine_chunks() if isinstance(x, pa.ChunkedArray)
             else pa.array(x, type=pa.list_(pa.int32())) if isinstance(x, list) else pa.array(x)
             for x in docs_scored.values()], names=list(docs_scored))
        asked = rows(edge, ASKED)
        none = pa.nulls(len(scored))
        return pa.concat_tables([
            asked.append_column("scored", pa.nulls(len(asked), scored.type)),
            pa.table({"kind": none.cast(pa.string()), "part": none.cast(pa.int64()), "block": pa.array([block] * len(scored)),
                      "keys": none.cast(pa.binary()), "values": none.cast(pa.binary()), "scored": scored})])

    seen = kept(texts.groupBy("block").cogroup(counted.drop("counts").groupBy("block"))
                .applyInArrow(score_seen, f"{ASKED}, scored struct<{SCORED.replace(' ', ':').replace(',:', ',')}>"))
    weights = seen.where("kind = 'weight'").drop("scored").groupBy("part").applyInArrow(backoff_weights, ANSWERED)

    def add_weights(table: pa.Table, answers: pa.Table) -> pa.Table:
        logs = np.log10(answers_of(answers, "weight", np.float64))
        scored = pa.Table.from_struct_array(table.column("scored"))
        added = [float(logs[np.array(c, dtype=np.int64)].sum()) for c in scored.column("contexts").to_pylist()]
        score = np.array(added) + scored.column("partial").to_numpy()
        return scored.drop_columns(["partial", "contexts"]).append_column("score", pa.array(score))

    return seen.where("scored IS NOT NULL").select("block", "scored").groupBy("block") \
        .cogroup(weights.drop("counts").groupBy("block")) \
        .applyInArrow(add_weights, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double") \
        .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document; a fixed tenth of them is held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(read_table(spark, folder, "documents"), held_out)
