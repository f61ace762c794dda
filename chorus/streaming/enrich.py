"""Labelling stored items continuously as they arrive.

The item table is read as a stream of new Parquet files (the store's batch
partitions, in every generation).  Each micro-batch labels those of its items that are
still stored and have no label row, as run ``stream-label-<stream>-<epoch>``: replaying
an epoch after a restart rewrites the same partition and recomputes the same pending
set, so no item is labelled twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chorus.functions.labels import MODEL_NAME
from chorus.plans import enrich
from chorus.schemas import RAW_FEEDBACK
from chorus.sources.store import FeedbackStore
from chorus.streaming.names import stream_id


def label_run(stream: str, epoch: int) -> str:
    return f"stream-label-{stream}-{epoch:010d}"


def stream_enrich_pending(spark: SparkSession, store: FeedbackStore, checkpoint: str,
                          max_files_per_trigger: int | None = None,
                          model_name: str = MODEL_NAME,
                          available_now: bool = True) -> StreamingQuery:
    reader = spark.readStream.schema(RAW_FEEDBACK)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A delete or repair may move the items to the folder of a new generation.
    items = reader.parquet(f"{store.root}/gen=*/raw_feedback/*")
    stream = stream_id(spark, checkpoint)

    def label_batch(batch: DataFrame, epoch: int) -> None:
        enrich.label_new_items(store, batch, label_run(stream, epoch),
                               model_name=model_name)

    writer = items.writeStream.foreachBatch(label_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
