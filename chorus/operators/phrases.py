"""Phrases that feedback suddenly uses, beyond the fixed topics."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.functions.dates import week_start

BASELINE_WEEKS = 8
WORD = r"[\p{L}\p{M}\p{N}]+"
FEW_PHRASES = 1_000_000  # so many phrases of the current week are sent to every executor


def phrases(text: Column) -> Column:
    """The different pairs of neighbouring words of a text, in lower case."""
    words = F.array(F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0)))
    # As the only element of an array, the words are found once and used three times.
    pairs = F.transform(words, lambda w: F.array_distinct(F.zip_with(
        F.slice(w, F.lit(1), F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, F.lit(2), F.size(w)),
        lambda a, b: F.concat_ws(" ", a, b))))
    return F.element_at(pairs, 1)


def _counted(items: DataFrame, name: str, among: DataFrame | None = None) -> DataFrame:
    found = items.select(F.explode(phrases(F.col("raw_text"))).alias("phrase"))
    if among is not None:
        found = found.join(among, "phrase", "left_semi")
    return found.groupBy("phrase").agg(F.count("*").alias(name))


def emerging_phrases(raw: DataFrame, as_of: dt.date) -> DataFrame:
    """Two-word phrases in a larger share of this week's items than of the eight weeks
    before, with a log-likelihood score; the most striking come first.

    An item belongs to the week in which it was loaded. Earlier items are searched for
    this week's phrases only.
    """
    monday = as_of - dt.timedelta(days=as_of.weekday())
    week = week_start(F.to_date("ingested_at"))
    since, until = monday - dt.timedelta(weeks=BASELINE_WEEKS), monday + dt.timedelta(weeks=1)
    items = raw.filter((F.col("ingested_at") >= F.lit(since)) & (F.col("ingested_at") < F.lit(until))) \
        .select("raw_text", (week == F.lit(monday)).alias("current"))
    n, m = items.agg(F.count_if("current"), F.count_if(~F.col("current"))).first()

    now = _counted(items.filter("current"), "current_count").checkpoint()
    known = now.select("phrase")
    known = F.broadcast(known) if now.count() <= FEW_PHRASES else known
    before = _counted(items.filter(~F.col("current")), "baseline_count", known)
    both = now.join(before, "phrase", "left").na.fill(0, ["baseline_count"])
    a, b = F.col("current_count"), F.col("baseline_count")
    expected = (a + b) / F.lit(max(n + m, 1)).cast("double")
    score = 2 * (a * F.ln(a / (expected * n)) + F.when(b > 0, b * F.ln(b / (expected * m))).otherwise(0.0))
    return both.filter((a * m > b * n) & F.lit(n > 0 and m > 0)) \
        .select("phrase", "current_count", "baseline_count", score.alias("score")) \
        .orderBy(F.col("score").desc(), "phrase")
