"""File order: gapless positions, first occurrences and consecutive ids.

Positions in table order are computed without a global window.  Rows are
cut into blocks of at most ``block_size`` consecutive records of one file;
a small table of per-block counts is prefix-summed (one row per block, so
about rows / block_size rows), joined back, and each row adds its rank
inside its own block.  No task ever holds more than one block, so a file
holding a third of all rows is spread over many tasks, and the result does
not depend on how the input was split across workers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_SIZE = 1 << 20

FILE_COL = "_file"
ROW_COL = "_row"


def with_file_order(df: DataFrame) -> DataFrame:
    """Tag rows of a Parquet scan with their file and row index in it."""
    return df.select("*", F.col("_metadata.file_path").alias(FILE_COL),
                     F.col("_metadata.row_index").alias(ROW_COL))


def number_rows(df: DataFrame, group_cols: Sequence[str] = (), file_col: str = FILE_COL,
                row_col: str = ROW_COL, out: str = "position",
                block_size: int = BLOCK_SIZE) -> DataFrame:
    """Add ``out``: 1-based, gapless position within each group, in
    (file, row) order.  ``row_col`` may have gaps (rows filtered out)."""
    groups = list(group_cols)
    blocked = df.withColumn("_block", F.floor(F.col(row_col) / block_size).cast("long"))
    keys = groups + [file_col, "_block"]
    counts = blocked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    order = Window.partitionBy(*groups).orderBy(file_col, "_block") if groups \
        else Window.orderBy(file_col, "_block")
    offsets = counts.select(*keys, (F.sum("_n").over(order) - F.col("_n")).alias("_offset"))
    inner = Window.partitionBy(*keys).orderBy(row_col)
    return blocked.join(offsets, keys, "inner") \
        .withColumn(out, (F.col("_offset") + F.row_number().over(inner)).cast("long")) \
        .drop("_block", "_offset")


def first_per_key(df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]) -> DataFrame:
    """Keep, per key, only the row that comes first in ``order_cols`` order.

    Rows whose key has a NULL part are all kept: a NULL never matches.  The
    first occurrence is found with an aggregate (partially combined before
    the shuffle) rather than a per-key window, so a hot key costs one row
    per task, not a third of the data in one task.
    """
    keys = list(key_cols)
    complete = F.lit(True)
    for k in keys:
        complete = complete & F.col(k).isNotNull()
    order = F.struct(*[F.col(c) for c in order_cols])
    firsts = df.filter(complete).groupBy(*keys).agg(F.min(order).alias("_first"))
    keyed = df.filter(complete).withColumn("_first", order) \
        .join(firsts, keys + ["_first"], "left_semi").drop("_first")
    return keyed.unionByName(df.filter(~complete))
