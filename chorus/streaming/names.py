"""Names for the runs of a stream, which keep apart streams on one store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from chorus.sources.store import if_there


def stream_id(spark: SparkSession, checkpoint: str) -> str:
    """The id that a stream keeps beside its checkpoint, made at its first start."""
    path = f"{checkpoint.rstrip('/')}/stream-id"
    known = if_there(lambda: spark.read.text(path))
    found = known.first() if known is not None else None
    if found is None:
        spark.createDataFrame([(uuid.uuid4().hex[:12],)], "value string").coalesce(1).write.mode("overwrite").text(path)
        return stream_id(spark, checkpoint)
    return found.value
