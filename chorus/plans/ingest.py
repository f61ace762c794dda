"""Loading channel exports into the feedback store.

A load first decides what happens to each record: blank, invalid, stored
already, a repetition of an earlier record, or inserted under a new id. This
takes the records' keys and places only. The texts are then read once more and
joined to the decisions, so that they are moved a single time. Invalid records
go to the quarantine, or keep their whole export out. New items are appended as
the run's own partition, and the run is logged. The only values the driver sees
are counts and the stored maximum id.

Each load has an id of its own. Running it again under that id replaces its own
partition, so a restart after a failure finishes the load without storing any
row twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chorus.functions.dates import as_utc, utc_now
from chorus.functions.text import has_text
from chorus.operators.ordering import FILE_COL, ROW_COL, number_rows
from chorus.operators.quality import raw_rules, truncate_text, violations
from chorus.schemas import EXPORT_PROFILES
from chorus.sources import csv as csvsrc
from chorus.sources.exports import cleaned, positioned
from chorus.sources.profiles import PROFILES, normalize, route_dataset
from chorus.sources.store import FeedbackStore, new_run

PROFILE_EXPORT = {profile: table for table, profile in EXPORT_PROFILES.items()}


# ---- files -------------------------------------------------------------

@dataclass
class FileBatch:
    """Canonical rows read from export files, and what was left out."""
    rows: DataFrame | None
    missing: list[str] = field(default_factory=list)
    skipped: list[str] = field(default_factory=list)


def multi_file_ingest(spark: SparkSession, paths: str | list[str], dataset: str | None = None,
                      max_rows: int | None = None, by_arrival: bool = False) -> FileBatch:
    """Canonical rows of one file, a folder of ``*.csv`` files, or a list of
    such paths; each file routed to its channel profile by name. Files are taken in
    the order of their names, or ``by_arrival``."""
    listing = csvsrc.FileListing()
    for p in [paths] if isinstance(paths, str) else paths:
        found = csvsrc.list_csv_files(spark, p)
        listing.files += found.files
        listing.missing += found.missing
    by_profile: dict[str, list[str]] = {}
    skipped = []
    for f in listing.files:
        profile = route_dataset(csvsrc.stem(f), dataset)
        if profile is None:
            skipped.append(f)
        else:
            by_profile.setdefault(profile, []).append(f)
    frames = []
    for profile, files in by_profile.items():
        records = csvsrc.cap_rows(csvsrc.csv_scan(spark, files, by_arrival), max_rows)
        mapped = normalize(records, PROFILES[profile], keep=(FILE_COL, ROW_COL))
        frames.append(mapped.select(
            F.lit(PROFILE_EXPORT[profile]).alias("export"),
            csvsrc.file_name().alias("file_name"), *mapped.columns))
    rows = None
    for f in frames:
        rows = f if rows is None else rows.unionByName(f)
    return FileBatch(rows, listing.missing, skipped)


# ---- loading -----------------------------------------------------------

def stamp_ingest(rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Mark a batch unprocessed with one ingest time for every row."""
    return rows.withColumns({"is_processed": F.lit(False), "ingested_at": F.lit(as_utc(now))})


def stored_max_id(raw: DataFrame) -> int:
    value = raw.agg(F.max("feedback_id")).first()[0]
    return int(value) if value is not None else 0


def with_violations(rows: DataFrame) -> DataFrame:
    return rows.withColumn("violations", violations(raw_rules()))


PLACE = [FILE_COL, ROW_COL]
FATES = ("blank", "invalid", "stored", "repeated", "inserted")


def with_fates(rows: DataFrame, stored: DataFrame, on_error: str = "quarantine") -> DataFrame:
    """What a load does with each canonical row, without its text.

    Returns export, place, source, source_id and fate: 'blank', 'invalid' (it breaks a
    store rule), 'stored' (the store has its source and source_id), 'repeated' (an
    earlier valid row has them) or 'inserted'. Rows without a source_id match nothing.
    With ``on_error='fail'``, valid rows of an export with an invalid one are 'rejected'.
    """
    broken = F.size(violations(raw_rules())) > 0
    judged = truncate_text(rows).select(
        "export", *PLACE, "source", "source_id",
        F.when(~has_text(F.col("raw_text")), "blank").when(broken, "invalid").alias("fate")).checkpoint()
    if on_error == "fail":
        bad = judged.filter(F.col("fate") == "invalid").select("export", F.lit("rejected").alias("_bad")).distinct()
        judged = judged.join(F.broadcast(bad), "export", "left") \
            .withColumn("fate", F.coalesce("fate", "_bad")).drop("_bad")
    keys = ["source", "source_id"]
    matching = F.col("fate").isNull() & F.col("source_id").isNotNull()
    named = judged.filter(matching)
    firsts = named.groupBy(*keys).agg(F.min(F.struct(*PLACE)).alias("_first"))
    known = stored.filter(F.col("source_id").isNotNull()).select(*keys).distinct().withColumn("_stored", F.lit(True))
    fate = F.when(F.col("_stored"), "stored").when(F.struct(*PLACE) > F.col("_first"), "repeated").otherwise("inserted")
    # Rows without an id match nothing; in the joins they would all meet in one task.
    return named.join(firsts, keys).join(known, keys, "left").withColumn("fate", fate).select(*judged.columns) \
        .unionByName(judged.filter(~matching).withColumn("fate", F.coalesce("fate", F.lit("inserted"))))


def append_inserted(store: FeedbackStore, rows: DataFrame, fates: DataFrame, start: int,
                    now: dt.datetime, run: str) -> DataFrame:
    """Store the rows that ``fates`` has as inserted, with consecutive ids after
    ``start`` in the order of exports, files and records."""
    chosen = fates.filter(F.col("fate") == "inserted").select(F.concat_ws("/", "export", FILE_COL).alias("_order"), *PLACE)
    numbered = number_rows(chosen, file_col="_order", out="_position").select(
        *PLACE, (F.lit(start) + F.col("_position")).alias("feedback_id"))
    return store.append("raw_feedback", stamp_ingest(truncate_text(rows).join(numbered, PLACE), now), run)


def quarantine_invalid(store: FeedbackStore, rows: DataFrame, fates: DataFrame, now: dt.datetime,
                       run: str) -> DataFrame:
    """Put rule-breaking rows into the quarantine, with their rules and their position
    among their export's rows with text."""
    invalid = invalid_rows(rows)
    if "invalid" in {r.fate for r in fates.select("fate").distinct().collect()}:
        places = number_rows(fates.filter(F.col("fate") != "blank").select("export", *PLACE, "fate"), ["export"], out="row")
        places = places.filter(F.col("fate") == "invalid").select(*PLACE, "row")
        return store.append("quarantine", invalid.join(places, PLACE).withColumn("quarantined_at", F.lit(as_utc(now))), run)
    return store.read("quarantine", only_batch=run)


def invalid_rows(rows: DataFrame) -> DataFrame:
    return with_violations(cleaned(rows)).filter(F.size("violations") > 0)


@dataclass
class LoadResult:
    appended: DataFrame
    count: int
    status: str
    error: str | None
    run: DataFrame
    quarantined: DataFrame
    fates: DataFrame  # what happened to each record

    @property
    def blank(self) -> DataFrame:
        """Per export, the rows dropped because their text is blank."""
        return self.fates.groupBy("export").agg(F.count_if(F.col("fate") == "blank").alias("dropped"))


def reconciliation(fates: DataFrame, exports: Sequence[str]) -> DataFrame:
    """Per export, its records and how many of them had each fate; exports without any
    record are included."""
    counts = fates.groupBy("export").agg(
        F.count("*").alias("records"), *[F.count_if(F.col("fate") == fate).alias(fate) for fate in FATES])
    names = fates.sparkSession.createDataFrame([(e,) for e in exports], "export string")
    return names.join(counts, "export", "left").na.fill(0)


def append_new_feedback(store: FeedbackStore, rows: DataFrame, now: dt.datetime,
                        run: str | None = None) -> tuple[DataFrame, int]:
    """Append canonical rows (in file order) that are not stored yet.

    Rows breaking a store rule go to the quarantine. Returns the appended rows as
    stored and their number.
    """
    run = run or new_run("load")
    stored = store.raw(with_flags=False, exclude_batch=run)
    fates = with_fates(rows, stored).checkpoint()
    quarantine_invalid(store, rows, fates, now, run)
    appended = append_inserted(store, rows, fates, stored_max_id(stored), now, run)
    return appended, appended.count()


def log_run(store: FeedbackStore, started: dt.datetime, completed: dt.datetime, run: str,
            rows_ingested: int = 0, rows_processed: int = 0, rows_failed: int = 0,
            status: str = "success", error: str | None = None,
            trigger: str = "manual") -> DataFrame:
    """Append the run's audit row (replacing an earlier attempt of the run)."""
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    started, completed = as_utc(started), as_utc(completed)
    run_id = (started - epoch) // dt.timedelta(microseconds=1)
    row = store.spark.createDataFrame(
        [(run_id, started, completed, rows_ingested, rows_processed, rows_failed, status,
          error, trigger)],
        "run_id long, run_started_at timestamp, run_completed_at timestamp, rows_ingested long, "
        "rows_processed long, rows_failed long, status string, error_message string, "
        "triggered_by string")
    return store.append("run_log", row, run)


def prepare_rows(rows: DataFrame) -> DataFrame:
    """Cleaned canonical rows with their position per export and rule codes."""
    return with_violations(positioned(cleaned(rows)))


def ingest_exports(store: FeedbackStore, rows: DataFrame, now: dt.datetime | None = None,
                   on_error: str = "quarantine", trigger: str = "manual",
                   missing: list[str] | None = None, run: str | None = None,
                   dry_run: bool = False) -> LoadResult | DataFrame:
    """Load canonical export rows into the store and log the run.

    ``rows`` carries ``export``, ``_file``, ``_row`` and the canonical
    columns.  ``run`` restarts an earlier load by its id; ``now`` only stamps rows.
    With ``on_error='quarantine'`` rule-breaking rows go to the
    quarantine table; with ``'fail'`` an export holding any of them appends
    nothing and the run is logged as failed.
    """
    if on_error not in ("quarantine", "fail"):
        raise ValueError("on_error must be 'quarantine' or 'fail'")
    if dry_run:
        # Nothing is written, not even the run log.
        return ingest_preview(rows)
    started = utc_now()
    now = now or started
    run = run or new_run("load")
    try:
        stored = store.raw(with_flags=False, exclude_batch=run)
        fates = with_fates(rows, stored, on_error).checkpoint()
        rejected: list[str] = []
        if on_error == "fail":
            # Exports with a rule breaker append nothing; their bad rows are
            # returned for the report, not stored.
            rejected = sorted(r.export for r in fates.filter(F.col("fate") == "invalid").select("export").distinct()
                              .collect())
            quarantined = invalid_rows(rows)
        else:
            quarantined = quarantine_invalid(store, rows, fates, now, run)
        appended = append_inserted(store, rows, fates, stored_max_id(stored), now, run)
        count = appended.count()
        notes = []
        if rejected:
            notes.append("rejected exports with rule violations: " + ", ".join(rejected))
        if missing:
            notes.append("missing files: " + ", ".join(missing))
        status = "failed" if rejected else "success"
        error = "; ".join(notes) or None
    except Exception as exc:
        log_run(store, started, utc_now(), run, status="failed", error=str(exc),
                trigger=trigger)
        raise
    run_row = log_run(store, started, utc_now(), run, rows_ingested=count, status=status,
                      error=error, trigger=trigger)
    return LoadResult(appended, count, status, error, run_row, quarantined, fates)


def ingest_preview(rows: DataFrame, n: int = 3) -> DataFrame:
    """Dry run: per export, the rows a load would insert (before the check
    against stored items) and its first ``n`` cleaned rows. Nothing is written."""
    kept = cleaned(rows)
    counts = kept.groupBy("export").agg(F.count(F.lit(1)).alias("would_insert"))
    # Each task passes on its first n rows only.
    position = F.row_number().over(Window.partitionBy("export").orderBy(*PLACE))
    first = kept.withColumn("position", position).filter(F.col("position") <= n)
    return first.join(counts, "export").select(
        "export", "would_insert", "position", "source", "raw_text", "rating", "feedback_date") \
        .orderBy("export", "position")
