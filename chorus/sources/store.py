"""The feedback store: the five tables as Parquet folders under one root.

Layout::

    <root>/generations/                  marker rows; the largest n is current
    <root>/gen=<n>/raw_feedback/batch=<b>/
    <root>/gen=<n>/processed_feedback/batch=<b>/
    <root>/steps/                        finished steps of runs that take several
    <root>/repairs/batch=<b>/
    <root>/run_log/batch=<b>/
    <root>/quarantine/batch=<b>/
    <root>/topic_spike_alerts/version=<v>/   the largest v is current
    <root>/weekly_summary/week_start=<d>/

Append-only tables are partitioned by the id of the load or labelling run
that wrote them and are written with dynamic partition overwrite: a run
that is restarted rewrites exactly its own partition, so no row is ever
stored twice.  Deleting, repairing or relabelling feedback writes a new generation
of the tables that change and then its marker, which names the folder of each
table, so readers switch from one complete pair to the next.  Snapshot tables (alerts) are versioned the same way.
The store assumes one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from chorus.functions.dates import as_utc, utc_now
from chorus.schemas import (PROCESSED_FEEDBACK, RAW_FEEDBACK, RUN_LOG, TOPIC_SPIKE_ALERTS,
                            WEEKLY_SUMMARY)

BATCH = "batch"
QUARANTINE = T.StructType([
    T.StructField("export", T.StringType(), True),
    T.StructField("row", T.LongType(), True),
    *[f for f in RAW_FEEDBACK.fields if f.name not in ("feedback_id", "ingested_at",
                                                       "is_processed", "rating")],
    T.StructField("rating", T.DecimalType(10, 1), True),
    T.StructField("violations", T.ArrayType(T.StringType()), True),
    T.StructField("quarantined_at", T.TimestampType(), True),
])

# Stored rows that a repair removed or changed, and why.
REPAIRS = T.StructType([
    T.StructField("table_name", T.StringType(), True),
    T.StructField("row_id", T.LongType(), True),
    T.StructField("reason", T.StringType(), True),
])

_BATCHED = {
    "raw_feedback": RAW_FEEDBACK,
    "processed_feedback": PROCESSED_FEEDBACK,
    "run_log": RUN_LOG,
    "quarantine": QUARANTINE,
    "repairs": REPAIRS,
}
_GENERATIONAL = ("raw_feedback", "processed_feedback")
# A marker names the generation whose folder has each table; without a name it is its own.
_MARK = "gen long, raw_feedback long, processed_feedback long"


def _with(schema: T.StructType, name: str, dtype: T.DataType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(name, dtype, True)])


# Values a table fills in when a writer leaves a column out ("now" is the
# write time).
DEFAULTS = {
    "raw_feedback": {"ingested_at": "now", "is_processed": False},
    "processed_feedback": {"processed_at": "now", "processing_version": "v1.0"},
    "weekly_summary": {"total_feedback": 0, "positive_count": 0, "neutral_count": 0,
                       "negative_count": 0, "computed_at": "now"},
    "topic_spike_alerts": {"detected_at": "now", "severity": "warning",
                           "is_acknowledged": False},
    "run_log": {"run_started_at": "now", "rows_ingested": 0, "rows_processed": 0,
                "rows_failed": 0, "status": "running", "triggered_by": "manual"},
}


def conform(rows: DataFrame, schema: T.StructType, table: str,
            now: dt.datetime | None = None) -> DataFrame:
    """Rows in the table's column order and types; omitted columns get the
    table's default (NULL where it has none)."""
    now = as_utc(now or utc_now())
    defaults = DEFAULTS.get(table, {})
    cols = []
    for f in schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            value = defaults.get(f.name)
            value = now if value == "now" else value
            cols.append(F.lit(value).cast(f.dataType).alias(f.name))
    return rows.select(*cols)


def new_run(kind: str) -> str:
    """A new run's id, which names its partitions. Restarting a run takes its old id."""
    return f"{kind}-{utc_now().strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:12]}"


def if_there(read: Callable[[], DataFrame]) -> DataFrame | None:
    """What ``read`` gives, or None if its path does not exist; other errors are raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


class FeedbackStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ---- creation -------------------------------------------------------
    @classmethod
    def create(cls, spark: SparkSession, root: str, raw: DataFrame | None = None,
               labels: DataFrame | None = None) -> "FeedbackStore":
        """A new store, optionally seeded with existing item and label rows.

        Refuses a folder that already has a store."""
        store = cls(spark, root)
        if store.exists():
            raise FileExistsError(f"{store.root} already has a feedback store")
        gen = 0
        for table, rows in (("raw_feedback", raw), ("processed_feedback", labels)):
            schema = _BATCHED[table]
            rows = rows if rows is not None else spark.createDataFrame([], schema)
            store._write_batch(f"{store._gen_path(gen)}/{table}",
                               rows.select(*[F.col(f.name).cast(f.dataType) for f in schema]),
                               "seed")
        for table in ("run_log", "quarantine", "repairs"):
            empty_rows = spark.createDataFrame([], _BATCHED[table])
            store._write_batch(f"{store.root}/{table}", empty_rows, "seed")
        store._mark_generation(gen, dict.fromkeys(_GENERATIONAL, gen))
        return store

    def exists(self) -> bool:
        """Whether the folder has a complete store."""
        marks = if_there(self._generations)
        return marks is not None and bool(marks.take(1))

    # ---- paths ----------------------------------------------------------
    def _generations(self) -> DataFrame:
        return self.spark.read.schema(_MARK).json(f"{self.root}/generations")

    def _gen_path(self, gen: int) -> str:
        return f"{self.root}/gen={gen}"

    def _mark(self, gen: int | None = None) -> Row:
        """The marker of a generation, by default of the current one."""
        marks = self._generations()
        mark = (marks if gen is None else marks.filter(F.col("gen") == gen)) \
            .orderBy(F.col("gen").desc_nulls_last()).first()
        if mark is None:
            raise RuntimeError(f"no complete generation in {self.root}")
        return mark

    def generation(self) -> int:
        return self._mark().gen

    def _mark_generation(self, gen: int, folders: dict[str, int]) -> None:
        self.spark.createDataFrame([(gen, *(folders[t] for t in _GENERATIONAL))], _MARK) \
            .write.mode("append").json(f"{self.root}/generations")

    # ---- runs of several steps -------------------------------------------
    def once(self, run: str, step: str, work: Callable[[], object]) -> None:
        """Do a step of a run, unless an earlier attempt of that run finished it."""
        path = f"{self.root}/steps"
        done = if_there(lambda: self.spark.read.schema("run string, step string").json(path))
        if done is None or not done.filter((F.col("run") == run) & (F.col("step") == step)).take(1):
            work()
            self.spark.createDataFrame([(run, step)], "run string, step string") \
                .write.mode("append").json(path)

    def table_path(self, table: str) -> str:
        """Folder of a table (current generation for items and labels)."""
        return self._table_path(table)

    def _table_path(self, table: str, gen: int | None = None) -> str:
        if table in _GENERATIONAL:
            mark = self._mark(gen)
            return f"{self._gen_path(mark.gen if mark[table] is None else mark[table])}/{table}"
        return f"{self.root}/{table}"

    # ---- batched tables -------------------------------------------------
    def _write_batch(self, path: str, rows: DataFrame, batch: str) -> None:
        rows.withColumn(BATCH, F.lit(batch)).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path)

    def read(self, table: str, exclude_batch: str | None = None,
             only_batch: str | None = None, gen: int | None = None) -> DataFrame:
        """A batched table; optionally without, or only, one run's partition."""
        schema = _BATCHED[table]
        df = self.spark.read.schema(_with(schema, BATCH, T.StringType())) \
            .parquet(self._table_path(table, gen))
        if exclude_batch is not None:
            df = df.filter(F.col(BATCH) != exclude_batch)
        if only_batch is not None:
            df = df.filter(F.col(BATCH) == only_batch)
        return df.drop(BATCH)

    def append(self, table: str, rows: DataFrame, batch: str) -> DataFrame:
        """Write ``rows`` as run ``batch`` of ``table`` (replacing an earlier
        attempt of the same run) and return them as stored."""
        typed = conform(rows, _BATCHED[table], table)
        self._write_batch(self._table_path(table), typed, batch)
        return self.read(table, only_batch=batch)

    def raw(self, with_flags: bool = True, exclude_batch: str | None = None) -> DataFrame:
        """Stored items.  The processed flag is derived from the presence of a
        label row, so it can never be stale; readers that do not need it save
        the join without ``with_flags``."""
        gen = self.generation()
        rows = self.read("raw_feedback", exclude_batch=exclude_batch, gen=gen)
        if not with_flags:
            return rows
        labelled = self.read("processed_feedback", gen=gen).select("feedback_id").distinct() \
            .withColumn("_labelled", F.lit(True))
        return rows.join(labelled, "feedback_id", "left").withColumn(
            "is_processed", F.coalesce(F.col("_labelled"), F.lit(False))) \
            .select(*RAW_FEEDBACK.fieldNames())

    def labels(self, exclude_batch: str | None = None) -> DataFrame:
        return self.read("processed_feedback", exclude_batch=exclude_batch)

    def feedback(self) -> tuple[DataFrame, DataFrame]:
        """Items and labels of one generation, so that a delete between two reads
        cannot mix states. Items carry their flag as it was written."""
        gen = self.generation()
        return self.read("raw_feedback", gen=gen), self.read("processed_feedback", gen=gen)

    def run_log(self) -> DataFrame:
        return self.read("run_log")

    def quarantine(self) -> DataFrame:
        return self.read("quarantine")

    # ---- generations ----------------------------------------------------
    def replace_feedback(self, raw: DataFrame | None = None,
                         labels: DataFrame | None = None) -> int:
        """Write a new generation of the given tables (rows with their batch) and switch
        to it; a table that is left out stays as and where it is."""
        mark = self._mark()
        gen = mark.gen + 1
        folders = {t: mark.gen if mark[t] is None else mark[t] for t in _GENERATIONAL}
        for table, rows in (("raw_feedback", raw), ("processed_feedback", labels)):
            if rows is None:
                continue
            schema = _BATCHED[table]
            cols = [F.col(f.name).cast(f.dataType) for f in schema] + [F.col(BATCH)]
            # All of the folder goes, so that nothing of an attempt that stopped stays.
            rows.select(*cols).write.mode("overwrite").option("partitionOverwriteMode", "static") \
                .partitionBy(BATCH).parquet(f"{self._gen_path(gen)}/{table}")
            folders[table] = gen
        self._mark_generation(gen, folders)
        return gen

    def read_with_batch(self, table: str, gen: int | None = None) -> DataFrame:
        schema = _BATCHED[table]
        return self.spark.read.schema(_with(schema, BATCH, T.StringType())) \
            .parquet(self._table_path(table, gen))

    # ---- versioned snapshot tables -------------------------------------
    def _version(self, table: str) -> int | None:
        versions = if_there(lambda: self.spark.read.schema("version long").json(
            f"{self.root}/{table}_versions"))
        return None if versions is None else versions.agg(F.max("version")).first()[0]

    def snapshot(self, table: str, schema: T.StructType) -> DataFrame:
        """Current version of a snapshot table (empty before the first write)."""
        version = self._version(table)
        if version is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}/version={version}")

    def write_snapshot(self, table: str, rows: DataFrame, schema: T.StructType) -> DataFrame:
        """Write a complete new version of a snapshot table and switch to it."""
        current = self._version(table)
        version = 0 if current is None else int(current) + 1
        path = f"{self.root}/{table}/version={version}"
        rows.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.mode("overwrite") \
            .parquet(path)
        self.spark.createDataFrame([(version,)], "version long").write.mode("append") \
            .json(f"{self.root}/{table}_versions")
        return self.spark.read.schema(schema).parquet(path)

    def alerts(self) -> DataFrame:
        return self.snapshot("topic_spike_alerts", TOPIC_SPIKE_ALERTS)

    # ---- week-partitioned summary --------------------------------------
    def weekly_summary(self) -> DataFrame:
        path = f"{self.root}/weekly_summary"
        fields = [f for f in WEEKLY_SUMMARY.fields if f.name != "week_start"]
        schema = T.StructType(fields + [T.StructField("week_start", T.DateType(), True)])
        df = if_there(lambda: self.spark.read.schema(schema).parquet(path))
        if df is None:
            df = self.spark.createDataFrame([], schema)
        return df.select(*WEEKLY_SUMMARY.fieldNames())

    def write_weekly_summary(self, rows: DataFrame) -> None:
        """Replace the weeks present in ``rows``; other weeks stay."""
        rows.select(*[F.col(f.name).cast(f.dataType) for f in WEEKLY_SUMMARY]).write \
            .mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("week_start").parquet(f"{self.root}/weekly_summary")
