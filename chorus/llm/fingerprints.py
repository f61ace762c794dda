"""Near-duplicate documents by SimHash fingerprints, found with Golay codes.

A document's fingerprint has 64 bits, each the majority of that bit over the hashes
of all its runs of three words. Documents whose fingerprints differ in two bits at
most are linked, and linked ones form groups.

A fingerprint is cut into three segments. Two wrong bits leave one segment untouched,
so that one serves as it is. The next segment is decoded with the binary Golay code:
every word of 23 bits lies within three bits of one codeword. Where it lies three bits
away, the codewords at four bits count as well. Two words that differ in two bits at
most then have a codeword in common. An untouched segment and a codeword of the next
one make a key, and fingerprints that share a key are compared.

Keys that very many fingerprints share are settled without comparing all of them.
Each such fingerprint is listed under itself and under the 64 others that are one bit
away. Two fingerprints are within two bits of each other exactly if they are listed
under the same one, and no more than 65 are listed under any.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import textblocks
from chorus.llm.components import components
from chorus.llm.frames import kept
from chorus.sources.tables import read_table

SHINGLE = 3
SEED = 42
BITS = 64
DISTANCE = 2  # bits in which linked fingerprints differ at most
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # first bit and length of each
ROOM = 64  # fingerprints with one key that are compared with each other
SPACE = re.compile(rb"[\x20\x09-\x0D]")

# The Golay code: words of 23 bits that this polynomial divides, told apart by their upper 12.
GENERATOR, LENGTH, CHECKS = 0b110001110101, 23, 11


def remainders() -> np.ndarray:
    """What the generator leaves of each single bit."""
    found, value = np.zeros(LENGTH, dtype=np.int64), 1
    for bit in range(LENGTH):
        found[bit] = value
        value <<= 1
        if value >> CHECKS:
            value ^= GENERATOR
    return found


def near_codewords() -> np.ndarray:
    """By remainder, the patterns of up to four wrong bits that lead to a codeword: one
    pattern of up to two bits, or one of three and five of four. Free places are -1."""
    left = remainders()
    patterns = np.full((1 << CHECKS, 6), -1, dtype=np.int64)
    used = np.zeros(1 << CHECKS, dtype=np.int64)
    for weight in range(5):
        for bits in combinations(range(LENGTH), weight):
            rest = int(np.bitwise_xor.reduce(left[list(bits)])) if bits else 0
            patterns[rest, used[rest]] = sum(1 << b for b in bits)
            used[rest] += 1
    return patterns


def codewords(segment: np.ndarray, patterns: np.ndarray) -> np.ndarray:
    """Numbers of the codewords near each segment, in six columns; -1 where there is none."""
    rest = np.zeros(len(segment), dtype=np.int64)
    for bit, left in enumerate(remainders()):
        rest ^= ((segment >> bit) & 1) * left
    errors = patterns[rest]
    return np.where(errors < 0, -1, (segment[:, None] ^ errors) >> CHECKS)


def simhash(text: bytes) -> int:
    """The fingerprint of a text, as a signed number; 0 if it has no words."""
    ones, total, carried, at = np.zeros(BITS, dtype=np.int64), 0, [], 0
    while at < len(text):
        space = SPACE.search(text, at + textblocks.STEP)
        end = space.start() if space else len(text)
        words = carried + text[at:end].lower().split()
        at = end
        if len(words) < SHINGLE and (at < len(text) or total or not words):
            carried = words
            continue
        line = b" ".join(words)
        starts = np.cumsum([0, *(len(w) + 1 for w in words)]).tolist()
        run = min(SHINGLE, len(words))
        digests = b"".join([xxhash.xxh64_digest(line[a:b - 1], SEED) for a, b in zip(starts, starts[run:])])
        bits = np.unpackbits(np.frombuffer(digests, dtype=np.uint8).reshape(-1, BITS // 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
        total += len(bits)
        carried = words[1 - SHINGLE:]
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame) -> DataFrame:
    """The fingerprint of every document (doc_id, text), as the number ``print``."""
    def printed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = textblocks.text_bytes(batch.column("text"))
            prints = [simhash(data[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints, pa.int64())], ["doc_id", "print"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(printed, "doc_id long, print long")


def keyed(prints: DataFrame) -> DataFrame:
    """All keys of each fingerprint: at least one in common for any two that are linked."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = near_codewords()
        for batch in batches:
            values = batch.column("print").to_numpy()
            parts = [(values >> first) & ((1 << length) - 1) for first, length in SEGMENTS]
            for n, exact in enumerate(parts):
                near = codewords(parts[(n + 1) % len(parts)], patterns)
                row, _ = there = np.nonzero(near >= 0)
                key = (((n << SEGMENTS[0][1]) | exact[row]) << (LENGTH - CHECKS)) | near[there]
                yield pa.RecordBatch.from_pydict({"key": key, "print": values[row]})

    return prints.mapInArrow(keys, "key long, print long")


def links(prints: DataFrame) -> DataFrame:
    """Links (a, b) between different fingerprints that connect all those within two
    bits of each other, if not always directly."""
    keys = kept(keyed(prints))
    sizes = keys.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    shared = kept(keys.join(sizes, "key"))
    calm = shared.where(F.col("members") <= ROOM)
    compared = calm.alias("x").join(calm.alias("y"), "key") \
        .where((F.col("x.print") < F.col("y.print"))
               & (F.bit_count(F.col("x.print").bitwiseXOR(F.col("y.print"))) <= DISTANCE)) \
        .select(F.col("x.print").alias("a"), F.col("y.print").alias("b"))
    flips = F.array(F.lit(0).cast("long"), *[F.lit(1 << b if b < BITS - 1 else -1 << b) for b in range(BITS)])
    listed = shared.where(F.col("members") > ROOM).select("print").distinct() \
        .select("print", F.explode(flips).alias("flip")) \
        .groupBy(F.col("print").bitwiseXOR(F.col("flip")).alias("between")) \
        .agg(F.min("print").alias("a"), F.collect_list("print").alias("all"))
    return compared.union(listed.select("a", F.explode("all").alias("b")).where("a < b")).distinct()


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints differ in two bits at most.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id (the smallest
    doc_id that links reach). A text of fewer than three words has one run of them all.
    Texts without words, NULL included, have the fingerprint zero and are linked like
    any other. Repeated rows are returned as often as they occur. A document without a
    doc_id takes part in groups but does not name one.
    """
    printed = kept(fingerprints(docs))
    classes = kept(printed.groupBy("print").agg(F.min("doc_id").alias("member")))
    reached = components(kept(links(classes.select("print"))))
    placed = classes.join(reached.withColumnRenamed("node", "print"), "print", "left") \
        .select("print", "member", F.coalesce("component", "print").alias("component"))
    names = placed.groupBy("component").agg(F.min("member").alias("component_id"))
    groups = placed.join(names, "component").select("print", "component_id")
    return printed.join(groups, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), BITS // 4, "0")).alias("fingerprint"), "component_id")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document."""
    return fingerprint_groups(read_table(spark, folder, "documents"))
