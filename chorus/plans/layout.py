"""A materialized master dataset laid out for date-bounded reads.

Reports over the live tables join items and labels every time.  Writing the
joined rows once, partitioned by month and sorted by week and channel inside
each month, lets dashboard panels and dated reports skip whole months
(partition pruning) and most row groups (min/max statistics on
``feedback_date``).  Rows are range-partitioned on the date before the
write, so one busy month is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PARTITION = "month_start"


def write_enriched(enriched: DataFrame, path: str, partitions: int | None = None) -> None:
    order = [F.col("feedback_date").asc_nulls_last(), F.col("feedback_id")]
    # Without a number, partitions follow the measured size of the data.
    enriched.repartitionByRange(*([partitions] if partitions else []), *order) \
        .sortWithinPartitions("week_start", "source", "feedback_id") \
        .write.mode("overwrite").partitionBy(PARTITION).parquet(path)


def read_enriched(spark: SparkSession, path: str) -> DataFrame:
    """The materialized rows with the master dataset's column order."""
    from chorus.operators.enriched import LABEL_COLUMNS, RAW_COLUMNS
    df = spark.read.parquet(path)
    return df.select(*RAW_COLUMNS, *LABEL_COLUMNS, "week_start", PARTITION, "feedback_year",
                     "feedback_month", "day_of_week", "sentiment_numeric", "is_high_confidence")
