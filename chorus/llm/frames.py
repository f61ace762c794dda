"""Carrying a table's own columns beside an operator's working columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.session import checkpoint_root

ROW = "row"
GIVE_BACK = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def packed(df: DataFrame) -> Column:
    """All columns as one struct, so that no name can clash with a working column."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias(ROW)


def unpacked(df: DataFrame, like: DataFrame, added: dict[str, Column] | None = None) -> DataFrame:
    """The columns of ``like`` again, and ``added`` ones, which replace those of their name."""
    added = added or {}
    own = [F.col(ROW).getField(c).alias(c) for c in like.columns if c not in added]
    return df.select(*own, *[c.alias(name) for name, c in added.items()])


def kept(df: DataFrame) -> DataFrame:
    """Write a table to the cluster's shared checkpoint folder and go on from there.

    Later steps then neither repeat the work nor depend on any executor. The shuffle
    files behind the table are given back at once.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    before = spark.conf.get(GIVE_BACK, "false")
    spark.conf.set(GIVE_BACK, "true")
    try:
        return df.select("*").checkpoint()  # a new query, as the setting counts when one is made
    finally:
        spark.conf.set(GIVE_BACK, before)
