"""DuckDB expression fragments used to state expected results as plain SQL.

Each query module keeps a SQL constant describing its result over tables
registered as views under their own names; the test suite runs those
statements in DuckDB and compares them with the Spark jobs.  DuckDB divides
decimals in floating point, so shares and means are rounded here on
integers, half away from zero, exactly as the Spark jobs do.
"""

from __future__ import annotations


def _scale_literal(places: int) -> str:
    return "" if places == 0 else " * 0." + "0" * (places - 1) + "1"


def round_ratio(num: str, den: str, places: int, dtype: str) -> str:
    """``num / den`` rounded half away from zero; NULL when ``den`` is 0."""
    n = f"CAST(({num}) AS HUGEINT)"
    d = f"CAST(({den}) AS HUGEINT)"
    mag = f"((2 * abs({n}) * {10 ** places} + abs({d})) // (2 * abs({d})))"
    signed = f"(CASE WHEN ({n} < 0) <> ({d} < 0) THEN -{mag} ELSE {mag} END)"
    return (f"(CASE WHEN {d} = 0 OR {d} IS NULL OR {n} IS NULL THEN NULL "
            f"ELSE CAST(CAST({signed} AS DECIMAL(38,0)){_scale_literal(places)} AS {dtype}) END)")


def pct(count: str, total: str, places: int = 2, dtype: str = "DECIMAL(5,2)") -> str:
    return round_ratio(f"100 * ({count})", total, places, dtype)


def mean(col: str, scale: int, places: int, dtype: str, times: int = 1) -> str:
    """Aggregate: ``times`` x exact mean of non-NULL decimals, rounded."""
    units = f"sum(CAST(({col}) * {10 ** scale} AS BIGINT)) * {times}"
    return round_ratio(units, f"count({col}) * {10 ** scale}", places, dtype)


def count_where(cond: str) -> str:
    return f"CAST(sum(CASE WHEN {cond} THEN 1 ELSE 0 END) AS BIGINT)"


def week(col: str) -> str:
    return f"CAST(date_trunc('week', {col}) AS DATE)"


ENRICHED_CTE = """enriched AS (
    SELECT r.feedback_id, r.source, r.raw_text, r.rating, r.author, r.feedback_date,
           r.product_name, r.ingested_at, p.sentiment, p.sentiment_score, p.topic_label,
           p.topic_confidence, p.extracted_keywords, p.summary_sentence, p.processed_at,
           p.ai_model_used,
           CAST(date_trunc('week', r.feedback_date) AS DATE) AS week_start
    FROM raw_feedback r JOIN processed_feedback p ON r.feedback_id = p.feedback_id
)"""
