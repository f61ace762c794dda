"""Records of CSV files that many tasks read in parts.

A line break ends a record unless it stands inside quotes, and whether it does depends
on all that comes before it in the file. So each part is first read under both
assumptions, that it begins outside and inside quotes. Chaining the results, one small
row per part, tells how each part really begins. After that, every part is read on its
own. A record that runs over the end of a part belongs to the part in which it begins,
and gets the missing lines from the chain.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PART_SETTINGS = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.files.minPartitionNum": "1"}
# Lines at the start of a part may end a record that began before it. At first only short
# ones are kept, since most are none. A record's lines in one part may take LONGEST_BYTES.
SHORT_BYTES = 1 << 16
LONGEST_BYTES = 16 << 20

FIELD = r'(?:[^",][^,]*|"(?:[^"]|"")*"(?:[^",][^,]*)?|)'
MORE = f"(?:,{FIELD})*$"
# Lines after which no quote is open, if none was before and if one was.
CLOSED_FROM_OUTSIDE = f"^{FIELD}{MORE}"
CLOSED_FROM_INSIDE = rf'^(?:[^"]|"")*"(?:[^",][^,]*)?{MORE}'

MARKS = "file string, arrival long, start long, open_after array<boolean>, ended array<long>, head binary, closes boolean"


@dataclass
class Part:
    """How a part of a file begins, and the lines after it that belong to its last record."""
    file: int
    inside: bool
    first: int  # index of the first record that begins in the part
    rest: bytes = b""


@dataclass
class Lines:
    """Consecutive lines of one part."""
    text: pa.Array
    blank: np.ndarray
    outside: np.ndarray  # whether a quote is open after the line if none was before it
    inside: np.ndarray  # and if one was

    def open_after(self, before: bool) -> np.ndarray:
        """Whether a quote is open after each line."""
        # After some lines the state is the same in both cases; in between it flips or stays.
        known = np.maximum.accumulate(np.where(self.outside == self.inside, np.arange(len(self.blank)), -1))
        flips = np.cumsum(self.outside & ~self.inside)
        state = np.where(known >= 0, self.outside[known], before)
        return state ^ ((flips - np.where(known >= 0, flips[known], 0)) % 2 == 1)

    def joined(self, start: int, end: int) -> list[bytes]:
        return self.text.slice(start, end - start).to_pylist()


def _parts(batches: Iterable[pa.RecordBatch], crlf: bool) -> Iterator[tuple[pa.RecordBatch, Lines]]:
    """The lines of each batch, cut where another part begins."""
    for batch in batches:
        if not batch.num_rows:
            continue
        files = batch["file"].dictionary_encode().indices.to_numpy()
        starts = batch["start"].to_numpy()
        cuts = np.flatnonzero((np.diff(files) != 0) | (np.diff(starts) != 0)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            piece = batch.slice(a, b - a)
            text = piece["value"]
            blank = pc.equal(text, b"")
            if crlf:
                blank = pc.or_(blank, pc.equal(text, b"\r"))
            closed = [pc.match_substring_regex(text, p).to_numpy(zero_copy_only=False)
                      for p in (CLOSED_FROM_OUTSIDE, CLOSED_FROM_INSIDE)]
            yield piece, Lines(text, blank.to_numpy(zero_copy_only=False), ~closed[0], ~closed[1])


def _marker(sep: bytes, crlf: bool, heads: set[tuple[str, int]] | None = None
            ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each part and both assumptions: the state after it and the records ended in it.
    ``heads`` are the parts whose first lines are needed, if that is known."""
    longest = SHORT_BYTES if heads is None else LONGEST_BYTES

    def marks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mark: dict = {}
        for piece, lines in _parts(batches, crlf):
            place = {c: piece[c][0].as_py() for c in ("file", "arrival", "start")}
            if any(mark.get(c) != v for c, v in place.items()):
                yield from _one(mark)
                # A file begins outside quotes, so its first part needs no head.
                needed = place["start"] > 0 if heads is None else (place["file"], place["start"]) in heads
                mark = place | {"open_after": [False, True], "ended": [0, 0], "head": b"" if needed else None, "closes": False}
            for k in (0, 1):
                before = mark["open_after"][k]
                after = lines.open_after(before)
                began = np.concatenate([[before], after[:-1]])
                mark["ended"][k] += int(np.sum(~after & (began | ~lines.blank)))
                mark["open_after"][k] = bool(after[-1])
                if k and not mark["closes"]:
                    mark["closes"] = not after.all()
                    if mark["head"] is not None:
                        end = int(np.argmin(after)) + 1 if mark["closes"] else len(after)
                        size = len(mark["head"]) + pc.sum(pc.binary_length(lines.text.slice(0, end))).as_py()
                        mark["head"] = mark["head"] + b"".join(sep + x for x in lines.joined(0, end)) if size < longest else None
        yield from _one(mark)
    return marks


def _one(mark: dict) -> Iterator[pa.RecordBatch]:
    if mark:
        yield pa.RecordBatch.from_pylist([mark], pa.schema([
            ("file", pa.string()), ("arrival", pa.int64()), ("start", pa.int64()), ("open_after", pa.list_(pa.bool_())),
            ("ended", pa.list_(pa.int64())), ("head", pa.binary()), ("closes", pa.bool_())]))


def chained(marks: Iterable) -> tuple[dict[tuple[str, int], Part], list[tuple[int, str, int]], set[str]]:
    """How each part begins, by file and start; the files with their numbers and times;
    and those with a quote that is never closed."""
    parts: dict[tuple[str, int], Part] = {}
    files: list[tuple[int, str, int]] = []
    unclosed: set[str] = set()
    inside, ended = False, 0
    for m in sorted(marks, key=lambda m: (m.file, m.start)):
        if not files or files[-1][1] != m.file:
            if inside:
                unclosed.add(files[-1][1])
            files.append((len(files), m.file, m.arrival))
            inside, ended, last = False, 0, None
        part = parts[m.file, m.start] = Part(files[-1][0], inside, ended + inside)
        if inside:
            if m.head is None:
                unclosed.add(m.file)
            else:
                last.rest += bytes(m.head)
        if not inside or m.closes:
            last = part
        inside, ended = m.open_after[inside], ended + m.ended[inside]
    if inside:
        unclosed.add(files[-1][1])
    return parts, files, unclosed


def _reader(parts: dict[tuple[str, int], Part], unclosed: set[str], sep: bytes, crlf: bool
            ) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The records that begin in each part, with their file's number and their index in it."""
    def records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, part, inside, begun, index = None, None, False, None, 0

        def last() -> Iterator[pa.RecordBatch]:
            if inside and begun is not None:
                yield _batch([sep.join(begun) + part.rest], part.file, [index])

        for piece, lines in _parts(batches, crlf):
            here = piece["file"][0].as_py(), piece["start"][0].as_py()
            if here != place:
                yield from last()
                if here[0] in unclosed:
                    raise ValueError(f"{here[0]}: a quote is not closed")
                if here not in parts:
                    raise ValueError(f"{here[0]} has changed while it was read")
                # Without ``begun``, an open record began in an earlier part, which has it.
                place, part, begun = here, parts[here], None
                inside, index = part.inside, part.first
            after = lines.open_after(inside)
            before = np.concatenate([[inside], after[:-1]])
            whole = ~before & ~after & ~lines.blank
            opens, closes = np.flatnonzero(~before & after), np.flatnonzero(before & ~after)
            texts, ends = [], closes
            if inside and len(closes):
                if begun is None:
                    ends = closes[1:]
                else:
                    texts.append(sep.join(begun + lines.joined(0, closes[0] + 1)))
                closes = closes[1:]
            texts += [sep.join(lines.joined(a, b + 1)) for a, b in zip(opens, closes)]
            counted = whole.copy()
            counted[ends] = True
            number = index + np.cumsum(counted) - 1
            yield _batch(lines.text.filter(pa.array(whole)), part.file, number[whole])
            if texts:
                yield _batch(texts, part.file, number[ends])
            index += int(counted.sum())
            if after[-1]:
                if len(opens) and (len(opens) > len(closes)):
                    begun = lines.joined(opens[-1], len(after))
                elif begun is not None:
                    begun += lines.joined(0, len(after))
            inside = bool(after[-1])
        yield from last()
    return records


def _batch(texts: pa.Array | list[bytes], file: int, index: np.ndarray | list[int]) -> pa.RecordBatch:
    text = texts if isinstance(texts, pa.Array) else pa.array(texts, pa.binary())
    return pa.RecordBatch.from_arrays(
        [text, pa.array(np.full(len(text), file, np.int64)), pa.array(index, pa.int64())], ["record", "file", "index"])


def _steady(spark: SparkSession) -> SparkSession:
    """A session that cuts the same files into the same parts each time, however many
    cores the cluster has by then."""
    session = spark.newSession()
    for key, value in (spark.conf.getAll | PART_SETTINGS).items():
        if key.startswith("spark.sql.") and spark.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def read_records(spark: SparkSession, files: list[str], line_end: str) -> DataFrame:
    """Each record's text without its line end: file, arrival (the file's time in
    microseconds), index (0 for the header) and record. Blank lines are none."""
    sep, crlf = (b"\r" if line_end == "\r" else b"\n"), line_end == "\r\n"
    lines = _steady(spark).read.text(files, lineSep=sep.decode()).select(
        F.col("value").cast("binary").alias("value"), F.col("_metadata.file_path").alias("file"),
        F.unix_micros("_metadata.file_modification_time").alias("arrival"),
        F.col("_metadata.file_block_start").alias("start"))
    # One row per part of a file, whatever the number of its records.
    parts, found, unclosed = chained(lines.mapInArrow(_marker(sep, crlf), MARKS).collect())
    if unclosed:
        # Perhaps only a long record: look again, with more of its lines.
        heads = {place for place, part in parts.items() if part.inside}
        parts, found, unclosed = chained(lines.mapInArrow(_marker(sep, crlf, heads), MARKS).collect())
    names = spark.createDataFrame(found, "_number long, file string, arrival long")
    records = lines.drop("arrival").mapInArrow(_reader(parts, unclosed, sep, crlf), "record binary, file long, index long")
    text = F.col("record").cast("string")
    if crlf:
        text = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    return F.broadcast(names).join(records.withColumnRenamed("file", "_number"), "_number") \
        .select("file", "arrival", "index", text.alias("record"))
