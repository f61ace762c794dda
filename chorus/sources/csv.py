"""Reading channel CSV exports.

Files are read with a header, double-quote quoting with doubled quotes
inside, and line breaks allowed inside quoted fields (``multiLine``), with
every column as text.  Spark binds a CSV schema by position, so files are
grouped by their header line and each group is scanned with its own
schema; the groups are then combined by column name.

A file is read in parts by many tasks, so its size is no limit. ``_row``, a record's
index in its file, does not depend on how the file was cut.
"""

from __future__ import annotations

import csv as pycsv
from dataclasses import dataclass, field
from multiprocessing.pool import ThreadPool
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.functions.text import na_to_null
from chorus.operators.ordering import FILE_COL, ROW_COL
from chorus.sources.records import read_records

HEADERS_AT_ONCE = 16
# For single records, whose line breaks all stand inside quotes.
READ_OPTIONS = {
    "multiLine": "true",
    "lineSep": "\n",
    "quote": '"',
    "escape": '"',
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
FIRST_LINE = r"[^\r\n]+(\r\n?|\n)?"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


@dataclass
class FileListing:
    files: list[str] = field(default_factory=list)
    missing: list[str] = field(default_factory=list)


def list_csv_files(spark: SparkSession, path: str) -> FileListing:
    """One file, or every ``*.csv`` file directly inside a folder.

    A missing path is reported, not raised; an empty folder is an error.
    """
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return FileListing(missing=[path])
    status = fs.getFileStatus(hpath)
    if status.isFile():
        return FileListing(files=[status.getPath().toString()])
    found = sorted(s.getPath().toString() for s in fs.listStatus(hpath)
                   if s.isFile() and s.getPath().getName().endswith(".csv"))
    if not found:
        raise FileNotFoundError(f"no .csv files in {path}")
    return FileListing(files=found)


def read_header(spark: SparkSession, path: str) -> tuple[tuple[str, ...], str]:
    """Column names from a file's first line, and how that line ends."""
    fs, hpath = _fs(spark, path)
    reader = spark.sparkContext._jvm.java.util.Scanner(fs.open(hpath), "UTF-8")
    try:
        line = reader.findWithinHorizon(FIRST_LINE, 0) or ""
    finally:
        reader.close()
    text = line.rstrip("\r\n")
    return tuple(next(pycsv.reader([text.lstrip("\ufeff")]))), line[len(text):]


def group_by_header(spark: SparkSession, files: list[str]) -> dict[tuple[tuple[str, ...], str], list[str]]:
    groups: dict[tuple[tuple[str, ...], str], list[str]] = {}
    with ThreadPool(HEADERS_AT_ONCE) as pool:
        for f, header in zip(files, pool.map(lambda path: read_header(spark, path), files)):
            groups.setdefault(header, []).append(f)
    return groups


def _scan(spark: SparkSession, header: tuple[str, ...], line_end: str, files: list[str], by_arrival: bool) -> DataFrame:
    if not header:
        return spark.createDataFrame([], f"{FILE_COL} string, {ROW_COL} long")
    schema = ", ".join(f"`{c.replace('`', '``')}` string" for c in header)
    records = read_records(spark, files, line_end).filter(F.col("index") > 0)
    arrival = F.lpad(F.col("arrival").cast("string"), 20, "0")
    place = F.concat(arrival, F.lit(" "), "file") if by_arrival else F.col("file")
    # Filters on cells stay above ``inline``; otherwise they would parse the record again for each cell.
    cells = records.select(place.alias(FILE_COL), (F.col("index") - 1).alias(ROW_COL),
                           F.inline(F.array(F.from_csv("record", schema, READ_OPTIONS))))
    return cells.select(*[na_to_null(F.col(f"`{c}`")).alias(c) for c in header], FILE_COL, ROW_COL)


def csv_scan(spark: SparkSession, files: list[str], by_arrival: bool = False) -> DataFrame:
    """All records of the files as text columns bound by header name.

    Empty fields and NA tokens are NULL; other text is kept exactly.  Rows
    carry their file (``_file``) and 0-based record index in it (``_row``).
    A file whose header lacks a column gets NULL in it. With ``by_arrival``, ``_file``
    begins with the file's time, so that files sort in the order in which they came.
    """
    frames = [_scan(spark, *header, group, by_arrival) for header, group in group_by_header(spark, files).items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def file_name(col: str = FILE_COL):
    """The file's name without its folder."""
    return F.element_at(F.split(F.col(col), "/"), -1)


def cap_rows(rows: DataFrame, n: int | None = 50_000) -> DataFrame:
    """Keep the first ``n`` records of each file (all when ``n`` is None)."""
    return rows if n is None else rows.filter(F.col(ROW_COL) < n)


def stem(path: str) -> str:
    return PurePosixPath(path).name
