"""Token counts of byte-level BPE vocabularies, without encoding the texts.

A text is cut into pre-tokens, and each pre-token's bytes are merged by the
vocabulary's rules. Many pre-tokens are merged together: they lie behind one
another in one array, and each pass applies every sequence's lowest-ranked pair
at once. Sequences without a mergeable pair leave the array with their length.
A very long sequence would take as many passes over itself as it has ranks. It is
merged alone, with its pairs listed by rank, so that a pass visits only those it joins.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.sources.tables import read_table

# The pre-token pattern of byte-level BPE vocabularies. White space is named by
# its Unicode property, since Python's \s also takes in four control characters.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
NO_RANK = np.int64(1) << 40
LONG = 2048  # bytes from which a sequence is merged alone
# Pre-tokens whose counts a worker remembers, and the longest of them.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 64


def byte_characters() -> dict[int, str]:
    """The printable character by which byte-level vocabularies write each byte:
    itself where it is printable, else the next one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return {b: chr(b if b in own else next(other)) for b in range(256)}


class MergeRules:
    """A vocabulary's merges: which pairs of symbols join, in which order."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        ids = stored["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        keys = np.array([self._key(ids[a], ids[b]) for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys)
        self.keys, self.ranks = keys[order], order.astype(np.int64)
        self.joined = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        self.bytes = np.array([ids[c] for _, c in sorted(byte_characters().items())], dtype=np.int64)
        special = [t["content"] for t in stored.get("added_tokens", [])]
        self.special = regex.compile("|".join(
            regex.escape(s) for s in sorted(special, key=len, reverse=True))) if special else None

    @staticmethod
    def _key(left, right):
        return left << 20 | right

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = self._key(left, right)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.ranks[at], NO_RANK)

    def long_length(self, sequence: bytes) -> int:
        """Number of symbols that one long byte string ends with."""
        symbols = self.bytes[np.frombuffer(sequence, dtype=np.uint8)]
        count = len(symbols)
        after, before = np.arange(1, count + 1), np.arange(-1, count - 1)
        ranks = np.full(count + 1, NO_RANK)  # of each symbol and the next; the last place stays free
        listed: dict[int, list[np.ndarray]] = {}
        waiting: list[int] = []

        def rate(at: np.ndarray) -> None:
            """List places under the rank that their pair has now."""
            inner = at[after[at] < count]
            ranks[at] = NO_RANK
            ranks[inner] = self.rank(symbols[inner], symbols[after[inner]])
            inner = inner[ranks[inner] < NO_RANK]
            inner = inner[np.argsort(ranks[inner], kind="stable")]
            opens = np.flatnonzero(np.diff(ranks[inner], prepend=-1))
            for rank, places in zip(ranks[inner][opens].tolist(), np.split(inner, opens[1:])):
                if rank not in listed:
                    listed[rank] = []
                    heapq.heappush(waiting, rank)
                listed[rank].append(places)

        rate(np.arange(count))
        left = count
        while waiting:
            rank = heapq.heappop(waiting)
            at = np.unique(np.concatenate(listed.pop(rank)))
            at = at[ranks[at] == rank]
            if not len(at):
                continue
            # Of overlapping pairs every second counts, as in merged_lengths.
            opens = np.ones(len(at), dtype=bool)
            opens[1:] = after[at[:-1]] != at[1:]
            run = np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            gone = after[at]
            symbols[at], ranks[gone] = self.joined[rank], NO_RANK
            after[at] = after[gone]
            inner = at[after[at] < count]
            before[after[inner]] = inner
            left -= len(at)
            rate(np.unique(np.concatenate([at, before[at[before[at] >= 0]]])))
        return left

    def merged_lengths(self, sequences: list[bytes]) -> np.ndarray:
        """Number of symbols that each non-empty byte string ends with."""
        long = [len(s) >= LONG for s in sequences]
        if any(long):
            result = np.zeros(len(sequences), dtype=np.int64)
            result[long] = [self.long_length(s) for s, alone in zip(sequences, long) if alone]
            if not all(long):
                result[~np.array(long)] = self.merged_lengths([s for s, alone in zip(sequences, long) if not alone])
            return result
        lengths = np.array([len(s) for s in sequences], dtype=np.int64)
        result, rows = lengths.copy(), np.arange(len(sequences))
        symbols = self.bytes[np.frombuffer(b"".join(sequences), dtype=np.uint8)]
        while len(rows):
            starts = np.cumsum(lengths) - lengths
            ranks = np.full(len(symbols), NO_RANK)
            ranks[:-1] = self.rank(symbols[:-1], symbols[1:])
            ranks[starts[1:] - 1] = NO_RANK  # a pair must not reach into the next sequence
            lowest = np.minimum.reduceat(ranks, starts)
            live = lowest < NO_RANK
            result[rows[~live]] = lengths[~live]
            hit = (ranks == np.repeat(lowest, lengths)) & (ranks < NO_RANK)
            # Of overlapping pairs (three or more equal symbols) every second counts.
            at = np.flatnonzero(hit)
            opens = np.ones(len(at), dtype=bool)
            opens[1:] = np.diff(at) > 1
            run = np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
            symbols[at] = self.joined[ranks[at]]
            keep = np.repeat(live, lengths)
            keep[at + 1] = False
            lengths = np.add.reduceat(keep.astype(np.int64), starts)[live]
            symbols, rows = symbols[keep], rows[live]
        return result


def text_counts(rules: MergeRules, texts: list[str], known: dict[str, int]) -> list[int]:
    """Tokens of each text; ``known`` remembers pre-tokens between calls."""
    counts, cut = [0] * len(texts), []
    for i, text in enumerate(texts):
        parts = [text]
        if rules.special:
            parts = rules.special.split(text)
            counts[i] = len(parts) - 1
        cut.append([t for part in parts for t in PRE_TOKEN.findall(part)])
    if new := list({t for tokens in cut for t in tokens if t not in known}):
        known.update(zip(new, rules.merged_lengths([t.encode() for t in new]).tolist()))
    for i, tokens in enumerate(cut):
        counts[i] += sum(map(known.__getitem__, tokens))
    if len(known) > REMEMBERED:
        known.clear()
    else:
        for t in new:
            if len(t) > REMEMBERED_LENGTH:
                del known[t]
    return counts


def token_count(text: Column, vocabulary: str) -> Column:
    """Number of tokens of each text under a byte-level BPE vocabulary.

    ``vocabulary`` is a tokenizer file (.json), read once where the query is
    planned. Special tokens written out in a text count as one token each; none
    is added. NULL and empty texts have 0 tokens.
    """
    rules = MergeRules(vocabulary)

    @F.arrow_udf("long")
    def count(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known: dict[str, int] = {}
        for column in columns:
            found: list[int] = []
            for at in range(0, len(column), 256):
                texts = [t or "" for t in column.slice(at, 256).to_pylist()]
                found += text_counts(rules, texts, known)
            yield pa.array(found, type=pa.int64())

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, vocabulary: str | None = None,
                          limit: int = 1024) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of ``limit`` tokens.

    The vocabulary defaults to ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR.
    """
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = read_table(spark, folder, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), vocabulary).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
