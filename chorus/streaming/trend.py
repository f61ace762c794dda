"""Keeping the weekly sentiment trend current while labels stream in.

Label rows are read as a stream. Each micro-batch is joined to the items that are
stored by then, and its sums per week and channel are added to those so far. Labels
whose item is not there yet wait for it. Sums and waiting labels are written as a new
version for each micro-batch, made from the version before. A batch that is repeated
after a stop writes its version again, so no label counts twice, and readers always
see one complete version. A label for an item dated many weeks back changes that week.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chorus.functions.dates import week_start
from chorus.functions.numeric import count_where, pct, round_ratio, unscaled
from chorus.schemas import PROCESSED_FEEDBACK
from chorus.sources.store import if_there

MEASURES = ("total_feedback", "positive_count", "neutral_count", "negative_count", "units", "scored")
SUMS = "week_start date, source string, " + ", ".join(f"{c} long" for c in MEASURES)
WAITING = "feedback_id long, sentiment string, sentiment_score decimal(4,3)"


def weekly_sums(labelled: DataFrame) -> DataFrame:
    """Sums per week and channel of dated label rows."""
    is_a = lambda sentiment: count_where(F.col("sentiment") == sentiment)
    return labelled.filter(F.col("feedback_date").isNotNull()) \
        .groupBy(week_start("feedback_date").alias("week_start"), "source").agg(
            F.count("*").alias("total_feedback"), is_a("positive").alias("positive_count"),
            is_a("neutral").alias("neutral_count"), is_a("negative").alias("negative_count"),
            F.coalesce(F.sum(unscaled(F.col("sentiment_score"), 3)), F.lit(0)).alias("units"),
            F.count("sentiment_score").alias("scored"))


def added(*sums: DataFrame) -> DataFrame:
    every = sums[0]
    for more in sums[1:]:
        every = every.unionByName(more)
    return every.groupBy("week_start", "source").agg(*[F.sum(c).cast("long").alias(c) for c in MEASURES])


def trend_from_sums(sums: DataFrame) -> DataFrame:
    total = F.col("total_feedback")
    return sums.select(
        "week_start", "source", "total_feedback", "positive_count", "neutral_count", "negative_count",
        pct(F.col("positive_count"), total).alias("positive_pct"),
        pct(F.col("negative_count"), total).alias("negative_pct"),
        round_ratio(F.col("units"), F.col("scored") * 1000, 3, "decimal(4,3)")
        .alias("avg_sentiment_score"))


def _version(spark: SparkSession, table: str, before: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Sums and waiting labels of the newest complete version, or of the newest one
    ``before`` a micro-batch; empty if there is none."""
    marks = if_there(lambda: spark.read.schema("epoch long").json(f"{table}/epochs"))
    if marks is not None and before is not None:
        marks = marks.filter(F.col("epoch") < before)
    epoch = None if marks is None else marks.agg(F.max("epoch")).first()[0]
    if epoch is None:
        return spark.createDataFrame([], SUMS), spark.createDataFrame([], WAITING)
    return (spark.read.schema(SUMS).parquet(f"{table}/sums/{epoch}"),
            spark.read.schema(WAITING).parquet(f"{table}/waiting/{epoch}"))


def _with_items(labels: DataFrame, items: DataFrame) -> DataFrame:
    """Label rows with source and date of their item, both NULL if it isn't stored.

    Labels mostly belong to items of recent loads, whose ids lie close together, so
    the scan can leave out most of the item table.
    """
    low, high = labels.agg(F.min("feedback_id"), F.max("feedback_id")).first()
    near = items.filter(F.col("feedback_id").between(low, high)) if low is not None else items.limit(0)
    return labels.join(near.select("feedback_id", "source", "feedback_date"), "feedback_id", "left")


def merge_labels(spark: SparkSession, table: str, epoch: int, labels: DataFrame, items: DataFrame) -> None:
    """Write the version of micro-batch ``epoch``: the one before and its label rows."""
    sums, waiting = _version(spark, table, before=epoch)
    due = _with_items(labels.select(*waiting.columns).unionByName(waiting).checkpoint(), items).checkpoint()
    known = F.col("source").isNotNull()
    due.filter(~known).select(*waiting.columns).write.mode("overwrite").parquet(f"{table}/waiting/{epoch}")
    added(sums, weekly_sums(due.filter(known))).coalesce(1).write.mode("overwrite").parquet(f"{table}/sums/{epoch}")
    spark.createDataFrame([(epoch,)], "epoch long").write.mode("append").json(f"{table}/epochs")


def stream_weekly_trend(spark: SparkSession, labels_path: str, items: Callable[[], DataFrame], checkpoint: str,
                        table_path: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the trend over the label files in a folder. ``items`` gives the item table
    as it is at that moment; it is asked for each micro-batch."""
    reader = spark.readStream.schema(PROCESSED_FEEDBACK)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))

    def merge(batch: DataFrame, epoch: int) -> None:
        merge_labels(spark, table_path, epoch, batch, items())

    writer = reader.parquet(labels_path).writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def read_trend(spark: SparkSession, table_path: str, items: DataFrame | None = None) -> DataFrame:
    """The trend after the last micro-batch. With ``items``, waiting labels count whose
    item has been stored since."""
    sums, waiting = _version(spark, table_path)
    if items is not None:
        sums = added(sums, weekly_sums(_with_items(waiting, items)))
    return trend_from_sums(sums).orderBy(F.col("week_start").desc(), "source")
