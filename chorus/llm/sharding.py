"""Even shards from a consistent-hash ring with bounded loads.

Documents and virtual nodes of the shards lie on one ring. A document belongs
to the next node clockwise whose shard has room. Shards hold as many rows as
their even share, so row counts differ by one at most, and a change of the
shard count moves few documents that had found room near their own place.

The ring is cut into a fixed number of bins. Only their row counts (65,536 at
most, whatever the corpus holds) are placed one by one; a bin that meets a full
shard is split at a rank, and each document finds its place by its rank in the bin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chorus.llm.frames import packed, unpacked
from chorus.sources.tables import read_table

BINS = 1 << 16
LARGE_BIN = 1_000_000  # rows that one task numbers in any case


def _scattered(*numbers: int) -> int:
    """A fixed pseudorandom 64-bit number for some integers."""
    value = 0x9E3779B97F4A7C15
    for n in numbers:
        value = (value ^ (n + 0x632BE59BD9B4E019)) * 0xBF58476D1CE4E5B9 % (1 << 64)
        value = (value ^ (value >> 29)) * 0x94D049BB133111EB % (1 << 64)
        value ^= value >> 32
    return value


def place_bins(counts: dict[int, int], shards: int, virtual_nodes: int = 128) -> list[tuple]:
    """Deal out bins to shards: (bin, first rank, end rank, shard, first slot).

    ``counts`` has the rows of each ring bin. Bins come in a fixed scattered
    order, so that the ones that find a full shard lie all over the ring.
    """
    nodes = sorted((_scattered(s, v) % BINS, _scattered(s, v), s)
                   for s in range(shards) for v in range(virtual_nodes))
    following, at = [0] * BINS, len(nodes)
    for b in range(BINS - 1, -1, -1):
        while at and nodes[at - 1][0] >= b:
            at -= 1
        following[b] = at % len(nodes)
    total, filled = sum(counts.values()), [0] * shards
    room = [total // shards + (s < total % shards) for s in range(shards)]
    onward = list(range(len(nodes)))  # next node with room, as far as known

    def open_node(n: int) -> int:
        passed = []
        while onward[n] != n or filled[nodes[n][2]] == room[nodes[n][2]]:
            passed.append(n)
            n = onward[n] if onward[n] != n else (n + 1) % len(nodes)
        for p in passed:
            onward[p] = n
        return n

    placed = []
    for b in sorted(counts, key=_scattered):
        rank = 0
        while rank < counts[b]:
            shard = nodes[open_node(following[b])][2]
            end = min(counts[b], rank + room[shard] - filled[shard])
            placed.append((b, rank, end, shard, filled[shard]))
            filled[shard] += end - rank
            rank = end
    return placed


def sharded(docs: DataFrame, shards: int, key: str = "doc_id", virtual_nodes: int = 128) -> DataFrame:
    """Add ``shard`` (0 up to ``shards``) and ``slot``, the row's place in it.

    Slots run from 0 without gaps. Rows with one key, NULL included, stand in
    the order of their other columns; rows that are equal throughout are
    interchangeable. Columns named shard or slot are replaced. An empty table
    gives an empty result.
    """
    spark = docs.sparkSession
    # Rows that share a key are told apart by their content.
    others = [F.col(f"`{c}`") for c, kind in docs.dtypes if c != key and "map<" not in kind]
    ring = docs.select(packed(docs), F.xxhash64(F.col(f"`{key}`"), *others).alias("tie"),
                       F.xxhash64(F.col(f"`{key}`")).alias("place"))
    ring = ring.withColumn("bin", F.shiftrightunsigned("place", 48).cast("int"))
    counts = {r["bin"]: r["count"] for r in ring.groupBy("bin").count().collect()}
    plan = spark.createDataFrame(
        place_bins(counts, shards, virtual_nodes),
        "bin int, rank_from long, rank_to long, shard int, slot_from long")
    # A key that many rows share fills its bin: such a bin is numbered in parts.
    usual = sum(counts.values()) / BINS
    crowded = [b for b, n in counts.items() if n > max(LARGE_BIN, 4 * usual)]
    large = F.col("bin").isin(crowded)
    ring = ring.withColumn("part", F.when(large, F.struct("place", F.shiftright("tie", 56).alias("tie"))))
    parts = ring.where(large).groupBy("bin", "part").count()
    earlier = Window.partitionBy("bin").orderBy("part").rowsBetween(Window.unboundedPreceding, 0)
    offsets = parts.select("bin", "part", (F.sum("count").over(earlier) - F.col("count")).alias("offset"))
    ranked = ring.withColumn("rank", F.row_number().over(
        Window.partitionBy("bin", "part").orderBy("place", "tie")).cast("long") - 1)
    if crowded:
        ranked = ranked.join(offsets, ["bin", "part"], "left") \
            .withColumn("rank", F.col("rank") + F.coalesce("offset", F.lit(0)))
    inside = (F.col("rank") >= F.col("rank_from")) & (F.col("rank") < F.col("rank_to"))
    return unpacked(ranked.join(F.broadcast(plan), "bin").where(inside), docs, {
        "shard": F.col("shard"), "slot": F.col("slot_from") + F.col("rank") - F.col("rank_from")})


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """Deal all documents out to training shards that hold equally many rows."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"))
    return sharded(docs, shards).withColumn("grown_shard", F.lit(None).cast("int"))
