"""Exact rounding helper against Python decimals on a grid of signed ratios."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from chorus.functions.numeric import pct, round_ratio


def test_round_ratio_matches_decimal(spark):
    pairs = [(n, d) for n in range(-60, 61) for d in range(-13, 14)]
    df = spark.createDataFrame(pairs, "n long, d long")
    share = F.when(F.abs(F.col("n")) <= F.abs(F.col("d")), pct(F.col("n"), F.col("d")))
    got = df.select("n", "d", round_ratio(F.col("n"), F.col("d"), 2, "decimal(12,2)").alias("r"),
                    share.alias("p")).collect()
    for row in got:
        if row.d == 0:
            assert row.r is None and row.p is None
            continue
        exact = Decimal(row.n) / Decimal(row.d)
        assert row.r == exact.quantize(Decimal("0.01"), rounding=ROUND_HALF_UP), (row.n, row.d)
        if abs(exact) <= 1:
            want = (exact * 100).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
            assert row.p == want, (row.n, row.d)
