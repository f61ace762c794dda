"""Phases of steady sentiment in a product's history."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chorus.functions.numeric import round_ratio, unscaled

PENALTY = 3.0
SAME = 1e-9  # costs that differ by less, as a share of the largest, are equal


def cuts(counts: np.ndarray, sums: np.ndarray, squares: np.ndarray) -> list[int]:
    """Where the phases of a series begin, and its end.

    The series is given as number, sum and sum of squares of each week's values. The
    best cut of its last weeks is found first, then that of ever more. Of equally good
    cuts, the one with fewer phases is taken, then the one whose first phase is shorter.
    """
    n, s, q = (np.concatenate([[0.0], np.cumsum(x, dtype=float)]) for x in (counts, sums, squares))
    weeks, spread = len(counts), q[-1] - s[-1] ** 2 / n[-1]
    step = PENALTY * spread / n[-1] * np.log(n[-1])
    best, phases, ends = np.zeros(weeks + 1), np.zeros(weeks + 1, dtype=int), np.zeros(weeks + 1, dtype=int)
    best[-1] = -step  # the first phase costs nothing
    for start in range(weeks - 1, -1, -1):
        end = np.arange(start + 1, weeks + 1)
        cost = q[end] - q[start] - (s[end] - s[start]) ** 2 / (n[end] - n[start]) + step + best[end]
        good = end[cost <= cost.min() + SAME * (1 + q[-1])]
        ends[start] = good[phases[good].argmin()]
        best[start], phases[start] = cost[ends[start] - start - 1], phases[ends[start]] + 1
    found = [0]
    while found[-1] < weeks:
        found.append(int(ends[found[-1]]))
    return found


def product_phases(enriched: DataFrame, min_reviews: int = 5) -> DataFrame:
    """Cut each product's weeks into phases in which the sentiment score stays near its
    mean, so that every cut is a turn for better or worse.

    Returns product_name, phase, first_week, last_week, review_count and
    avg_sentiment_score. Products with fewer than ``min_reviews`` dated and scored rows
    are left out.
    """
    units = unscaled(F.col("sentiment_score"), 3)
    weekly = enriched.filter("product_name IS NOT NULL AND feedback_date IS NOT NULL AND sentiment_score IS NOT NULL") \
        .groupBy("product_name", "week_start").agg(
            F.count("*").alias("n"), F.sum(units).alias("s"), F.sum(units * units).alias("q"))
    # One entry per week, however many reviews a product has.
    histories = weekly.groupBy("product_name").agg(
        F.sort_array(F.collect_list(F.struct("week_start", "n", "s", "q"))).alias("weeks"), F.sum("n").alias("reviews")) \
        .filter(F.col("reviews") >= min_reviews).select("product_name", "weeks")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, rows = batch.column("product_name"), []
            for name, weeks in zip(names.to_pylist(), batch.column("weeks").to_pylist()):
                n, s, q = (np.array([w[c] for w in weeks], dtype=np.int64) for c in "nsq")
                bounds = cuts(n, s, q)
                rows += [(name, i, weeks[a]["week_start"], weeks[b - 1]["week_start"], int(n[a:b].sum()), int(s[a:b].sum()))
                         for i, (a, b) in enumerate(zip(bounds, bounds[1:]), start=1)]
            kinds = [pa.string(), pa.int32(), pa.date32(), pa.date32(), pa.int64(), pa.int64()]
            columns = zip(*rows) if rows else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                             ["product_name", "phase", "first_week", "last_week", "review_count", "units"])

    found = histories.mapInArrow(cut, "product_name string, phase int, first_week date, last_week date, "
                                      "review_count long, units long")
    return found.select("product_name", "phase", "first_week", "last_week", "review_count",
                        round_ratio(F.col("units"), F.col("review_count") * 1000, 3, "decimal(4,3)").alias("avg_sentiment_score"))
