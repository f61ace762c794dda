"""Table rules: per-row violation lists, repeated keys and broken references.

Rules are evaluated as one array expression per row
(``array_compact(array(when(rule, code), ...)))``), so checking a table is a
single narrow projection, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.text import has_text, truncate
from chorus.schemas import RUN_STATUSES, SENTIMENTS, SEVERITIES, SOURCES, TOPICS


def violations(rules: Sequence[tuple[str, Column]]) -> Column:
    """Codes of the broken rules, in rule order; empty when none is broken."""
    return F.array_compact(F.array(*[F.when(cond, F.lit(code)) for code, cond in rules]))


def _too_long(col: str, n: int) -> Column:
    return F.length(F.col(col)) > n


def raw_rules() -> list[tuple[str, Column]]:
    src = F.col("source")
    rating = F.col("rating")
    return [
        ("source_null", src.isNull()),
        ("source_too_long", _too_long("source", 50)),
        ("source_domain", src.isNotNull() & ~src.isin(*SOURCES)),
        ("raw_text_null", F.col("raw_text").isNull()),
        ("rating_range", rating.isNotNull() & ((rating < 1) | (rating > 5))),
        ("source_id_too_long", _too_long("source_id", 100)),
        ("author_too_long", _too_long("author", 200)),
        ("product_too_long", _too_long("product_name", 300)),
    ]


def processed_rules() -> list[tuple[str, Column]]:
    sent = F.col("sentiment")
    score = F.col("sentiment_score")
    topic = F.col("topic_label")
    conf = F.col("topic_confidence")
    return [
        ("processed_id_null", F.col("processed_id").isNull()),
        ("feedback_id_null", F.col("feedback_id").isNull()),
        ("sentiment_null", sent.isNull()),
        ("sentiment_domain", sent.isNotNull() & ~sent.isin(*SENTIMENTS)),
        ("score_range", score.isNotNull() & ((score < -1) | (score > 1))),
        ("topic_null", topic.isNull()),
        ("topic_too_long", _too_long("topic_label", 100)),
        ("topic_taxonomy", topic.isNotNull() & ~topic.isin(*TOPICS)),
        ("confidence_range", conf.isNotNull() & ((conf < 0) | (conf > 1))),
        ("model_too_long", _too_long("ai_model_used", 100)),
        ("processed_at_null", F.col("processed_at").isNull()),
        ("version_too_long", _too_long("processing_version", 20)),
    ]


def validate_processed(labels: DataFrame) -> DataFrame:
    """One row per label row with the codes of the rules it breaks."""
    return labels.select("processed_id", violations(processed_rules()).alias("violations"))


def _sql_rules(rules: Sequence[tuple[str, str]]) -> str:
    parts = ", ".join(f"CASE WHEN {cond} THEN '{code}' END" for code, cond in rules)
    return f"list_filter([{parts}], lambda x: x IS NOT NULL)"


def _in_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


VALIDATE_PROCESSED_SQL = f"""
SELECT processed_id, {_sql_rules([
    ("processed_id_null", "processed_id IS NULL"),
    ("feedback_id_null", "feedback_id IS NULL"),
    ("sentiment_null", "sentiment IS NULL"),
    ("sentiment_domain", f"sentiment IS NOT NULL AND sentiment NOT IN ({_in_list(SENTIMENTS)})"),
    ("score_range", "sentiment_score IS NOT NULL AND (sentiment_score < -1 OR sentiment_score > 1)"),
    ("topic_null", "topic_label IS NULL"),
    ("topic_too_long", "length(topic_label) > 100"),
    ("topic_taxonomy", f"topic_label IS NOT NULL AND topic_label NOT IN ({_in_list(TOPICS)})"),
    ("confidence_range", "topic_confidence IS NOT NULL AND (topic_confidence < 0 OR topic_confidence > 1)"),
    ("model_too_long", "length(ai_model_used) > 100"),
    ("processed_at_null", "processed_at IS NULL"),
    ("version_too_long", "length(processing_version) > 20"),
])} AS violations
FROM processed_feedback
"""


def drop_blank_text(rows: DataFrame) -> DataFrame:
    """Rows whose text is present and not only white space; text untrimmed."""
    return rows.filter(has_text(F.col("raw_text")))


def blank_counts(rows: DataFrame, by: str = "export") -> DataFrame:
    """Number of rows ``drop_blank_text`` removes, per ``by`` value."""
    return rows.groupBy(by).agg(
        F.sum(F.when(has_text(F.col("raw_text")), 0).otherwise(1)).cast("long").alias("dropped"))


def truncate_text(rows: DataFrame, n: int = 10_000) -> DataFrame:
    """Cut ``raw_text`` to its first ``n`` characters."""
    return rows.withColumn("raw_text", truncate(F.col("raw_text"), n))


def validate_raw(rows: DataFrame) -> DataFrame:
    """Append the ``violations`` of the feedback store's rules to each row."""
    return rows.withColumn("violations", violations(raw_rules()))


def _width(col: str, int_digits: int) -> Column:
    c = F.col(col)
    return c.isNotNull() & (F.abs(c) >= 10 ** int_digits)


def validate_weekly_summary(df: DataFrame) -> DataFrame:
    rules = [
        ("week_null", F.col("week_start").isNull()),
        ("counts_null", F.col("total_feedback").isNull() | F.col("positive_count").isNull()
         | F.col("neutral_count").isNull() | F.col("negative_count").isNull()),
        ("pct_width", _width("positive_pct", 3) | _width("negative_pct", 3)),
        ("score_width", _width("avg_sentiment_score", 2)),
        ("topic_too_long", _too_long("top_topic", 100)),
        ("computed_at_null", F.col("computed_at").isNull()),
    ]
    return df.select(F.lit("weekly_summary").alias("table_name"),
                     F.col("summary_id").cast("long").alias("row_id"),
                     violations(rules).alias("violations"))


def validate_alerts(df: DataFrame) -> DataFrame:
    rules = [
        ("required_null", F.col("detected_at").isNull() | F.col("week_start").isNull()
         | F.col("topic_label").isNull() | F.col("current_count").isNull()
         | F.col("previous_count").isNull() | F.col("pct_change").isNull()),
        ("change_width", _width("pct_change", 4)),
        ("severity_domain", F.col("severity").isNull() | ~F.col("severity").isin(*SEVERITIES)),
        ("topic_too_long", _too_long("topic_label", 100)),
    ]
    return df.select(F.lit("topic_spike_alerts").alias("table_name"),
                     F.col("alert_id").cast("long").alias("row_id"),
                     violations(rules).alias("violations"))


def validate_run_log(df: DataFrame) -> DataFrame:
    rules = [
        ("started_null", F.col("run_started_at").isNull()),
        ("status_domain", F.col("status").isNull() | ~F.col("status").isin(*RUN_STATUSES)),
        ("trigger_too_long", _too_long("triggered_by", 50)),
    ]
    return df.select(F.lit("run_log").alias("table_name"),
                     F.col("run_id").cast("long").alias("row_id"),
                     violations(rules).alias("violations"))


def validate_ops_tables(summary: DataFrame, alerts: DataFrame, runs: DataFrame) -> DataFrame:
    """Rule checks for the weekly summary, spike alert and run log tables."""
    return validate_weekly_summary(summary).unionByName(validate_alerts(alerts)) \
        .unionByName(validate_run_log(runs))


def duplicate_keys(raw: DataFrame, labels: DataFrame,
                   summary: DataFrame | None = None) -> DataFrame:
    """Key values held by two or more rows, per check.

    Each table is scanned once: every row emits one (check, key_text) pair
    per check of its table, and all pairs are counted in one aggregation
    (combined per task before the shuffle).  Keys with a NULL part never
    repeat, except the weekly summary's source, where NULL means all sources.
    """
    def pairs(df: DataFrame, checks: list[tuple[str, list[str], list[str]]]) -> DataFrame:
        entries = []
        for check, cols, null_ok in checks:
            present = F.lit(True)
            for c in cols:
                if c not in null_ok:
                    present = present & F.col(c).isNotNull()
            text = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit(""))
                                      for c in cols])
            entries.append(F.when(present, F.struct(F.lit(check).alias("check"),
                                                    text.alias("key_text"))))
        exploded = df.select(F.explode(F.array_compact(F.array(*entries))).alias("k"))
        return exploded.select("k.check", "k.key_text")

    rows = pairs(raw, [("raw_feedback.feedback_id", ["feedback_id"], []),
                       ("raw_feedback.source_source_id", ["source", "source_id"], [])]) \
        .unionByName(pairs(labels, [("processed_feedback.processed_id", ["processed_id"], []),
                                    ("processed_feedback.feedback_id", ["feedback_id"], [])]))
    if summary is not None:
        rows = rows.unionByName(pairs(summary, [("weekly_summary.week_start_source",
                                                 ["week_start", "source"], ["source"])]))
    return rows.groupBy("check", "key_text").agg(F.count(F.lit(1)).alias("row_count")) \
        .filter(F.col("row_count") > 1).orderBy("check", "key_text")


DUPLICATE_KEYS_SQL = """
WITH k AS (
    SELECT 'raw_feedback.feedback_id' AS "check", CAST(feedback_id AS VARCHAR) AS key_text
    FROM raw_feedback WHERE feedback_id IS NOT NULL
    UNION ALL SELECT 'raw_feedback.source_source_id', source || '|' || source_id
    FROM raw_feedback WHERE source IS NOT NULL AND source_id IS NOT NULL
    UNION ALL SELECT 'processed_feedback.processed_id', CAST(processed_id AS VARCHAR)
    FROM processed_feedback WHERE processed_id IS NOT NULL
    UNION ALL SELECT 'processed_feedback.feedback_id', CAST(feedback_id AS VARCHAR)
    FROM processed_feedback WHERE feedback_id IS NOT NULL)
SELECT "check", key_text, CAST(count(*) AS BIGINT) AS row_count FROM k
GROUP BY "check", key_text HAVING count(*) > 1 ORDER BY "check", key_text
"""


def orphan_labels(labels: DataFrame, raw: DataFrame) -> DataFrame:
    """Label rows whose item is not in the store."""
    return labels.join(raw.select("feedback_id"), "feedback_id", "left_anti") \
        .select("processed_id", "feedback_id", "processed_at")


ORPHAN_LABELS_SQL = """
SELECT p.processed_id, p.feedback_id, p.processed_at FROM processed_feedback p
WHERE NOT EXISTS (SELECT 1 FROM raw_feedback r WHERE r.feedback_id = p.feedback_id)
"""


def pending_queue(raw: DataFrame, k: int | None = None) -> DataFrame:
    """Items still flagged unprocessed, oldest first; the first k if given."""
    rows = raw.filter(~F.col("is_processed")).select(
        "feedback_id", "source", "raw_text", "rating", "product_name", "ingested_at") \
        .orderBy("ingested_at", "feedback_id")
    return rows.limit(k) if k is not None else rows


PENDING_QUEUE_SQL = """
SELECT feedback_id, source, raw_text, rating, product_name, ingested_at FROM raw_feedback
WHERE NOT is_processed ORDER BY ingested_at, feedback_id
"""

