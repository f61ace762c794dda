"""Mixing sources to target weights, in fixed-length blocks of words.

The documents of a source, in a fixed scattered order, form one stream of words
that is cut into blocks. The mix is a row of output slots, each of which holds
one block. A source fills as many slots as its target asks for: it goes through
a pseudorandom permutation of its blocks, a new one for each pass. A second
permutation deals the slots out to output shards, so that a shard's source
counts are a multinomial draw under the condition that the totals meet the
targets. Permutations are computed from the index alone; nothing is sorted or
kept in memory for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chorus.llm.frames import ROW, packed, unpacked
from chorus.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 256
SHARD_SLOTS = 4096
WEIGHTS = (3.0, 1.0, 2.0)
# Parts of a source that are summed up side by side to number its words.
PARTS = 4096
SOURCE = ["no_source", "source_name"]  # a source as join keys that are never NULL


def word_count(text: Column) -> Column:
    """Words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def shuffled(index: Column, count: Column, *seeds: Column, rounds: int = 12) -> Column:
    """Place of ``index`` in a pseudorandom permutation of 0 up to ``count``.

    Each round pairs up all places (p with k - p, for a drawn k) and swaps a pair
    or leaves it, by a hash of the higher place; that is a permutation for any count.
    """
    def swap(place: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *seeds), count) + count - place, count)
        swaps = F.xxhash64(F.greatest(place, partner), turn, *seeds).bitwiseAND(1) == 1
        return F.when(swaps, partner).otherwise(place)

    return F.aggregate(F.array(*[F.lit(r) for r in range(rounds)]), index.cast("long"), swap)


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Words that the mix takes of each source (one row each: SOURCE, source_size).

    Weights repeat along the sources by code point, NULL last. Targets sum to
    ``share`` times all words; none exceeds ``most`` times its source. What a full
    source leaves goes to the others by weight. So each target is its weight times
    one common level, or its limit; sources reach their limits in the order of
    limit by weight, and the level follows from sums along that order.
    """
    by_name = Window.orderBy(*SOURCE)
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1)) \
        .withColumn("limit", F.col("source_size") * F.lit(most)) \
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    order = Window.orderBy("full_at", *SOURCE)
    rest = order.rowsBetween(0, Window.unboundedFollowing)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    levels = weighed.withColumn("level", left / F.sum("weight").over(rest))
    level = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(everything)
    return levels.withColumn("target", F.least("limit", level * F.col("weight"))) \
        .select(*SOURCE, "source_size", "target")


def located(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Give documents (doc_id, source, size) their place in their source's stream.

    Returns them with SOURCE and ``start``, and the sources' sizes. A source is
    summed in parts, so that a large one is not numbered by a single task.
    """
    keyed = docs.withColumn(SOURCE[0], F.col("source").isNull()) \
        .withColumn(SOURCE[1], F.coalesce("source", F.lit(""))) \
        .withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS)).cast("int"))
    parts = keyed.groupBy(*SOURCE, "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy(*SOURCE).orderBy("part")
    offsets = parts.withColumn("part_start", F.sum("part_size").over(earlier) - F.col("part_size"))
    inside = Window.partitionBy(*SOURCE, "part").orderBy("doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = keyed.withColumn("end", F.sum("size").over(inside)) \
        .join(offsets.drop("part_size"), [*SOURCE, "part"]) \
        .withColumn("start", F.col("part_start") + F.col("end") - F.col("size")) \
        .drop("part", "part_start", "end")
    return placed, parts.groupBy(*SOURCE).agg(F.sum("part_size").alias("source_size"))


def mixture(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_slots: int = SHARD_SLOTS,
            seed: int = 0) -> DataFrame:
    """The output slots: shard, slot, SOURCE, pass, block, and the words that are taken of it.

    A pass goes through all blocks of the source. Its last, shorter block comes at
    the end of a pass, and the last slot takes only as many words as the target
    still needs, so a source gives its target to the word.
    """
    size, words = F.col("source_size"), F.round("target").cast("long")
    passes = targets.where(size > 0).select("*", F.explode(F.sequence(
        F.lit(0), F.floor(words / size).cast("int"))).alias("pass")) \
        .withColumn("pass_words", F.least(size, words - F.col("pass") * size)).where("pass_words > 0")
    passes = passes.withColumn("slots", F.ceil(F.col("pass_words") / block_words)) \
        .withColumn("first_slot", F.sum("slots").over(Window.orderBy(*SOURCE, "pass")) - F.col("slots")) \
        .withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
    # In two steps, so that one source's slots are made by many tasks. Runs are small
    # rows that grow a lot; without a number, they would be put together in one task.
    parts = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    runs = passes.select("*", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / shard_slots))).alias("run")) \
        .repartition(parts, *SOURCE, "pass", "run")
    slots = runs.select("*", F.explode(F.sequence(
        F.col("run") * shard_slots, F.least(F.col("slots"), (F.col("run") + 1) * shard_slots) - 1)).alias("turn"))
    whole = F.floor(size / block_words)
    block = F.when(F.col("turn") < whole, shuffled(
        F.col("turn"), whole, F.lit(seed), F.col(SOURCE[1]), F.col("pass"))).otherwise(F.col("turn"))
    place = shuffled(F.col("first_slot") + F.col("turn"), F.col("all_slots"), F.lit(seed + 1))
    return slots.select(
        F.floor(place / shard_slots).alias("shard"), (place % shard_slots).alias("slot"), *SOURCE, "pass",
        block.alias("block"), F.least(F.lit(block_words), F.col("pass_words") - F.col("turn") * block_words).alias("words"))


def taken_parts(placed: DataFrame, slots: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Join documents to the slots that hold words of them: ``pass``, ``part_from``
    (in words of the document) and ``part_words``."""
    start, end = F.col("start"), F.col("start") + F.col("size")
    pieces = placed.where("size > 0").select("*", F.explode(F.sequence(
        F.floor(start / block_words), F.floor((end - 1) / block_words))).alias("block"))
    first = F.col("block") * block_words
    until = F.least(end, first + F.col("words"))
    # Slots are made after their last shuffle, whose small size would have them broadcast.
    return pieces.join(slots.hint("merge"), [*SOURCE, "block"]) \
        .withColumn("part_from", F.greatest(start, first) - start) \
        .withColumn("part_words", until - start - F.col("part_from")).where("part_words > 0")


def mixed_documents(docs: DataFrame, **mix) -> DataFrame:
    """The documents as the mix takes them, with their own columns.

    A document has one row for each pass that takes words of it, whose text is
    just these words with the white space before them. Rows that share a doc_id
    share their parts. Documents without words are left out.
    """
    placed, sizes = located(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    parts = taken_parts(placed, mixture(source_targets(sizes, **mix))) \
        .groupBy(F.col("doc_id").alias("taken_id"), "pass") \
        .agg(F.sort_array(F.collect_list(F.struct("part_from", "part_words"))).alias("parts"))
    kept = F.flatten(F.transform("parts", lambda p: words_of(p["part_from"], p["part_words"])))
    whole = docs.select(F.col("doc_id").alias("taken_id"), spaced_words().alias("all_words"), packed(docs.drop("text")))
    taken = whole.join(parts, "taken_id").select(ROW, F.array_join(kept, "").alias("taken_text"))
    return unpacked(taken, docs, {"text": F.col("taken_text")}).select(
        *[F.col(f"`{c}`") for c in docs.columns])


def spaced_words() -> Column:
    """The words of a text, each with the white space before it."""
    return F.regexp_extract_all(F.col("text"), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))


def words_of(first: Column, count: Column) -> Column:
    return F.slice(F.col("all_words"), first.cast("int") + 1, count.cast("int"))


def mixed_blocks(docs: DataFrame, **mix) -> DataFrame:
    """The blocks of the mix in their output slots: shard, slot, source, words and text.

    A block's text joins the words that it takes of one or several documents by one
    space each. Every slot up to the last holds one block. Documents are told apart by
    their doc_id.
    """
    placed, sizes = located(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")))
    place = F.struct("shard", "slot", (F.col("start") + F.col("part_from")).alias("at"), "part_from", "part_words")
    parts = taken_parts(placed, mixture(source_targets(sizes, **mix))) \
        .groupBy(F.col("doc_id").alias("taken_id")).agg(F.collect_list(place).alias("parts"))
    words = F.regexp_extract_all(F.col("text"), F.lit(WORD), F.lit(0))
    whole = docs.select(F.col("doc_id").alias("taken_id"), "source", words.alias("all_words"))
    pieces = whole.join(parts, "taken_id").select("source", F.explode(F.transform("parts", lambda p: F.struct(
        p["shard"].alias("shard"), p["slot"].alias("slot"), p["at"].alias("at"), p["part_words"].alias("words"),
        F.array_join(words_of(p["part_from"], p["part_words"]), " ").alias("text")))).alias("p")).select("source", "p.*")
    # A block has so many words at most.
    return pieces.groupBy("shard", "slot").agg(
        F.first("source").alias("source"), F.sum("words").alias("words"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "text"))), lambda p: p["text"]), " ").alias("text"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document the mix takes, repeats counted, in how many
    blocks, and the first output shard and slot that has some."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "source", word_count(F.col("text")).alias("size"))
    placed, sizes = located(docs)
    targets = source_targets(sizes)
    parts = taken_parts(placed, mixture(targets)) \
        .groupBy(*SOURCE, "start").agg(F.sum("part_words").alias("part_words"), F.count("*").alias("blocks"),
                                       F.min(F.struct("shard", "slot")).alias("first"))
    # Documents without words share their start with the next one.
    found = placed.join(targets, SOURCE).join(parts, [*SOURCE, "start"], "left")
    own = lambda value, none: F.when(F.col("size") > 0, F.coalesce(value, none)).otherwise(none)
    zero, nowhere = F.lit(0).cast("long"), F.lit(None).cast("long")
    return found.select("doc_id", "size", "source_size", "target", own(F.col("part_words"), zero).alias("taken"),
                        own(F.col("blocks"), zero).alias("blocks"), own(F.col("first.shard"), nowhere).alias("first_shard"),
                        own(F.col("first.slot"), nowhere).alias("first_slot"))
