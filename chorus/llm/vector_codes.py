"""Compressing embeddings to four bytes each, by product quantisation on whole numbers.

A vector is cut into four parts, and each part is stored as the number of the nearest
entry in a codebook of 256. Codebooks start from the first vectors and move to the
means of the parts that they serve, for a few rounds. All arithmetic is on integers,
so results don't depend on the order of rows or on the machine.

Parts lie in flat blocks. They are sorted along a Hilbert curve first, so that a block
holds parts which lie close together. Each block knows its bounding box and its sum.
In each round, the distances from the box to the codebook's entries tell which of them
can be nearest to anything inside. Only these are compared with the parts; where one
is left, the block's sum stands for all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.frames import kept
from chorus.sources.tables import read_table

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024
BLOCK = 256  # parts in a block
LIMIT = 1 << 25  # scaled components lie within this, so that squared distances fit 64 bits
EXACT = 1 << 22  # up to here, floating point numbers hold distances exactly
KNOWN_LABELS = 1 << 16  # so many labels' sums are sent to every executor


def hilbert(places: np.ndarray, bits: int) -> np.ndarray:
    """Position along a Hilbert curve of points with ``bits`` bits in each dimension."""
    x = places.astype(np.uint64).T.copy()
    dims = len(x)
    for level in range(bits - 1, 0, -1):
        bit, below = np.uint64(1 << level), np.uint64((1 << level) - 1)
        for axis in x:
            upper = (axis & bit) != 0
            swapped = np.where(upper, 0, (x[0] ^ axis) & below)
            x[0] ^= np.where(upper, below, swapped)
            axis ^= swapped
    x[1:] = np.bitwise_xor.accumulate(x, axis=0)[1:]
    turned = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turned ^= np.where(x[-1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    x ^= turned
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for axis in range(dims):
            key = (key << np.uint64(1)) | ((x[axis] >> np.uint64(level)) & np.uint64(1))
    return key


def scaled(vectors: DataFrame) -> DataFrame:
    """Complete vectors as whole numbers: row, vec_id, label, components."""
    usable = F.col("embedding").isNotNull() & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.least(
        F.floor(F.greatest(F.least(x.cast("double"), F.lit(1e12)), F.lit(-1e12)) * SCALE), F.lit(LIMIT)), F.lit(-LIMIT))
        .cast("int"))
    return vectors.where(usable).select(F.monotonically_increasing_id().alias("row"), "vec_id", "label",
                                        whole.alias("components"))


def first_codebooks(rows: DataFrame, width: int) -> np.ndarray:
    """The parts of the vectors with the smallest vec_id: part, entry, component."""
    first = rows.orderBy(F.col("vec_id").asc_nulls_last(), "components").limit(ENTRIES).select("components").collect()
    books = np.zeros((len(first), PARTS * width), dtype=np.int64)
    for entry, (components,) in zip(books, first):
        entry[:len(components)] = components
    return books.reshape(len(first), PARTS, width).transpose(1, 0, 2)


def blocks(rows: DataFrame, books: np.ndarray) -> DataFrame:
    """All parts in blocks along the curve: part, rows, points, low, high, total."""
    width = books.shape[2]
    axes = min(width, 64)
    bits = max(1, min(8, 64 // axes)) if axes else 1
    low, high = books.min(axis=1)[:, None, :axes], books.max(axis=1)[:, None, :axes]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("components")
            sizes = column.value_lengths().to_numpy()
            whole = np.zeros((len(sizes), PARTS * width), dtype=np.int32)
            whole[np.arange(PARTS * width) < sizes[:, None]] = column.flatten().to_numpy()
            points = whole.reshape(-1, PARTS, width).transpose(1, 0, 2)
            steps = (np.clip(points[:, :, :axes], low, high) - low) * ((1 << bits) - 1) // np.maximum(high - low, 1)
            for part in range(PARTS):
                yield pa.RecordBatch.from_pydict({
                    "part": np.full(len(sizes), part, dtype=np.int32),
                    "place": (hilbert(steps[part], bits) >> np.uint64(1)).view(np.int64),
                    "row": batch.column("row"), "point": [p.tobytes() for p in points[part]]})

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = batch.column("part").to_numpy()
            ids = batch.column("row").to_numpy()
            points = np.frombuffer(b"".join(batch.column("point").to_pylist()), dtype=np.int32).reshape(-1, width)
            for part in np.unique(parts):
                a, b = np.searchsorted(parts, [part, part + 1])
                for at in range(a, b, BLOCK):
                    inside = points[at:min(at + BLOCK, b)]
                    yield pa.RecordBatch.from_pydict({
                        "part": pa.array([part], pa.int32()), "rows": [ids[at:min(at + BLOCK, b)].tobytes()],
                        "points": [inside.tobytes()], "low": [inside.min(axis=0).tobytes()],
                        "high": [inside.max(axis=0).tobytes()], "total": [inside.sum(axis=0, dtype=np.int64).tobytes()]})

    return rows.select("row", "components").mapInArrow(cut, "part int, place long, row long, point binary") \
        .repartitionByRange("part", "place", "row").sortWithinPartitions("part", "place", "row") \
        .mapInArrow(packed, "part int, rows binary, points binary, low binary, high binary, total binary")


def shortlist(low: np.ndarray, high: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Entries that can be the nearest one to some point of a box, in order."""
    least = (np.maximum(np.maximum(low - book, book - high), 0) ** 2).sum(axis=1)
    most = (np.maximum(np.abs(book - low), np.abs(book - high)) ** 2).sum(axis=1)
    return np.flatnonzero(least <= most.min())


def nearest(points: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first of the nearest entries to each point, and its squared distance."""
    small = max(np.abs(points).max(initial=0), np.abs(book).max(initial=0)) <= EXACT
    kind = np.float64 if small and points.shape[1] <= 64 else np.int64
    points, book = points.astype(kind), book.astype(kind)
    far = (book ** 2).sum(axis=1) - 2 * (points @ book.T)
    best = far.argmin(axis=1)
    return best, (far[np.arange(len(points)), best] + (points ** 2).sum(axis=1)).astype(np.int64)


def unpacked(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple]:
    for batch in batches:
        for block in batch.to_pylist():
            low, high = (np.frombuffer(block[c], dtype=np.int32).astype(np.int64) for c in ("low", "high"))
            points = np.frombuffer(block["points"], dtype=np.int32).reshape(len(block["rows"]) // 8, width)
            yield block, low, high, points


def moved(parts: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry is the mean of the parts it serves."""
    _, entries, width = books.shape

    def served(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((PARTS * entries, width + 1), dtype=np.int64)  # the count comes last
        for block, low, high, points in unpacked(batches, width):
            part = block["part"]
            near = shortlist(low, high, books[part])
            if len(near) == 1:
                at = part * entries + near[0]
                sums[at, :-1] += np.frombuffer(block["total"], dtype=np.int64)
                sums[at, -1] += len(points)
                continue
            best, _ = nearest(points, books[part][near])
            order = np.argsort(best, kind="stable")
            found, opens = np.unique(best[order], return_index=True)
            at = part * entries + near[found]
            sums[at, :-1] += np.add.reduceat(points[order], opens, axis=0, dtype=np.int64)
            sums[at, -1] += np.diff(np.append(opens, len(points)))
        used = np.flatnonzero(sums[:, -1])
        yield pa.RecordBatch.from_pydict({"entry": used.astype(np.int32), "sums": list(sums[used])},
                                         schema=pa.schema([("entry", pa.int32()), ("sums", pa.list_(pa.int64()))]))

    # One row per entry, however many vectors there are.
    totals = parts.mapInArrow(served, "entry int, sums array<long>").groupBy("entry").agg(
        F.array(*[F.sum(F.col("sums")[i]) for i in range(width + 1)]).alias("sums")).collect()
    after = books.reshape(-1, width).copy()
    for entry, sums in totals:
        after[entry] = np.array(sums[:-1]) // sums[-1]
    return after.reshape(books.shape)


def coded(parts: DataFrame, books: np.ndarray) -> DataFrame:
    """Entry of each vector, one byte per part, and its squared distance: row, code, error."""
    width = books.shape[2]

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, low, high, points in unpacked(batches, width):
            part = block["part"]
            near = shortlist(low, high, books[part])
            best, error = nearest(points, books[part][near])
            yield pa.RecordBatch.from_pydict({
                "row": np.frombuffer(block["rows"], dtype=np.int64),
                "code": near[best].astype(np.int64) << 8 * (PARTS - 1 - part), "error": error})

    return parts.mapInArrow(assigned, "row long, code long, error long") \
        .groupBy("row").agg(F.sum("code").alias("code"), F.sum("error").alias("error"))


def vector_codes(vectors: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Compress vectors (vec_id, embedding, label); returns their codes and the codebooks.

    Codes have vec_id, label, code (two hexadecimal digits per part) and error (the
    squared distance to the entries, in units of 1/1024). The codebooks are numbers by
    part, entry and component. Vectors that are NULL or hold a NULL or non-finite
    component are left out. Shorter vectors than the longest are filled up with zeros.
    Components beyond 32,768 count as that. Repeated rows are coded one by one. With
    fewer vectors than entries, there are as many entries as vectors.
    """
    rows = kept(scaled(vectors))
    longest = rows.agg(F.max(F.size("components"))).first()[0] or 0
    books = first_codebooks(rows, -(-longest // PARTS))
    if not longest:
        return rows.select("vec_id", "label", F.lit("00" * PARTS).alias("code"), F.lit(0).cast("long").alias("error")), books
    parts = kept(blocks(rows, books))
    for _ in range(ROUNDS):
        books = moved(parts, books)
    codes = rows.select("row", "vec_id", "label").join(coded(parts, books), "row").select(
        "vec_id", "label", F.lower(F.lpad(F.hex("code"), 2 * PARTS, "0")).alias("code"), "error")
    return codes, books


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add label_error, the sum of errors over all vectors of a label, NULL being one.
    A sum that 64 bits can't hold is NULL."""
    codes = kept(codes)
    sums = kept(codes.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error")))
    few = sums.limit(KNOWN_LABELS + 1).count() <= KNOWN_LABELS
    return codes.join(F.broadcast(sums) if few else sums, F.col("label").eqNullSafe(F.col("of"))).drop("of")


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, with a digest of the codebooks behind them."""
    codes, books = vector_codes(read_table(spark, folder, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    return with_label_errors(codes).select("vec_id", "code", "error", "label_error",
                                           F.lit(digest).alias("codebooks_sha256"))
