"""Loading export files continuously as they land in a folder.

The stream's source lists the landing folder (Spark's file source, reading
file names and times only, never the content) and remembers in its
checkpoint which files it has handed out, so each file is read once across
restarts.  Each micro-batch is loaded by the batch load job as its own run
(``wave-<stream>-<epoch>``): a replayed epoch rewrites the same store partition, and
items already stored by earlier waves are skipped by the usual anti join,
so the first occurrence of a (source, source_id) wins across waves. Within a wave,
files are taken in the order of their times. Streams have ids of their own, so several
can load into one store, one after the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from chorus.plans import ingest
from chorus.sources.store import FeedbackStore
from chorus.streaming.names import stream_id


# The binary-file source's fixed layout; only path and time are selected,
# so file contents are never read by the listing stream.
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def wave_run(stream: str, epoch: int) -> str:
    return f"wave-{stream}-{epoch:010d}"


def stream_ingest_exports(spark: SparkSession, landing: str, store: FeedbackStore,
                          checkpoint: str, max_files_per_trigger: int = 1000,
                          on_error: str = "quarantine", dataset: str | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Start the landing-folder load; with ``available_now`` it processes
    the files present and stops."""
    files = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA) \
        .option("pathGlobFilter", "*.csv")
    # Each micro-batch hands its file names to the driver; the trigger size
    # bounds that list.
    files = files.option("maxFilesPerTrigger", str(max_files_per_trigger))
    listing = files.load(landing).select("path", "modificationTime")

    stream = stream_id(spark, checkpoint)

    def load_wave(batch: DataFrame, epoch: int) -> None:
        # File names only: bounded by the files of one trigger.
        paths = [r.path for r in batch.select("path").collect()]
        if not paths:
            return
        found = ingest.multi_file_ingest(spark, paths, dataset, by_arrival=True)
        if found.rows is None:
            return
        ingest.ingest_exports(store, found.rows, on_error=on_error, trigger="stream",
                              missing=found.missing, run=wave_run(stream, epoch))

    writer = listing.writeStream.foreachBatch(load_wave).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()
