"""Channel export tables: reading them in table order and mapping them.

An export may come as a Parquet table (all-text columns) or as CSV files;
both end up as canonical rows tagged with ``export`` and their place in the
export (file and row index), which later steps use for "first occurrence
wins" and for consecutive ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.operators.ordering import FILE_COL, ROW_COL, number_rows, with_file_order
from chorus.operators.quality import drop_blank_text, truncate_text
from chorus.schemas import CANONICAL_COLUMNS, EXPORT_PROFILES
from chorus.sources.profiles import normalize
from chorus.sources.tables import read_table


def read_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """An export table with its table-order columns."""
    return with_file_order(read_table(spark, folder, table))


def canonical_export(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Canonical rows of one export, before any cleaning, in table order."""
    mapped = normalize(read_export(spark, folder, table), EXPORT_PROFILES[table],
                       keep=(FILE_COL, ROW_COL))
    return mapped.select(F.lit(table).alias("export"), *mapped.columns)


def all_canonical(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical rows of every export table in the folder."""
    frames = [canonical_export(spark, folder, t) for t in EXPORT_PROFILES]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def cleaned(rows: DataFrame) -> DataFrame:
    """Blank texts dropped, the rest cut to 10,000 characters."""
    return truncate_text(drop_blank_text(rows))


def positioned(rows: DataFrame) -> DataFrame:
    """Add ``row``: 1-based position within its export, in table order."""
    return number_rows(rows, group_cols=["export"], out="row")


def canonical_only(rows: DataFrame) -> DataFrame:
    return rows.select(*CANONICAL_COLUMNS)
