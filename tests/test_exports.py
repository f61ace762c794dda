"""Channel mapping, cleaning and rule checks on the export tables."""

from __future__ import annotations

import os

import pandas as pd
import pytest

import brute
from chorus.operators import quality
from chorus.plans import jobs
from chorus.sources.profiles import PROFILES, route_dataset
from compare import assert_same_rows, spark_rows

EXPORTS = {
    "amazon_reviews": (jobs.normalize_amazon_job, "amazon"),
    "airline_tweets": (jobs.normalize_twitter_job, "twitter"),
    "support_tickets": (jobs.normalize_support_job, "support"),
    "yelp_reviews": (jobs.normalize_yelp_job, "yelp"),
    "clothing_reviews": (jobs.normalize_clothing_job, "clothing"),
    "manual_feedback": (jobs.normalize_sample_job, "sample"),
}


def expected_canonical(folder: str, table: str) -> list[tuple]:
    p = PROFILES[EXPORTS[table][1]]
    df = pd.read_parquet(os.path.join(folder, f"{table}.parquet"))
    out = []
    for rec in df.to_dict("records"):
        def get(col):
            return brute.cell(rec.get(col)) if col else None
        raw_date = get(p.date_col)
        day = brute.epoch_date(raw_date) if p.date_kind == "epoch" else \
            brute.text_date(raw_date) if p.date_kind == "text" else None
        out.append((p.source, get(p.id_col), get(p.text_col),
                    brute.rating(get(p.rating_col)) if p.rating_col else None,
                    get(p.author_col), day, get(p.product_col)))
    return out


@pytest.mark.parametrize("table", list(EXPORTS))
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_normalize_matches_python(spark, table, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    got = spark_rows(EXPORTS[table][0](spark, folder))
    want = [tuple(v.normalize() if hasattr(v, "normalize") else v for v in r)
            for r in expected_canonical(folder, table)]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_cell_parsers_match_python(spark, sf_dir):
    for job, fn in ((jobs.coerce_rating_job, brute.rating),
                    (jobs.parse_epoch_date_job, brute.epoch_date),
                    (jobs.parse_text_date_job, brute.text_date)):
        for value, parsed in spark_rows(job(spark, sf_dir)):
            want = fn(value)
            want = want.normalize() if hasattr(want, "normalize") else want
            assert parsed == want, (job.__name__, value, parsed, want)


def test_parser_examples(spark):
    cases = ["4", "4.25", ".5", "1e0", " 3 ", "0.95", "0", "10", "five", "4.5 stars", "x",
             "", "nan", "inf", "-0.05", "1718668800", "-86400", "1.7e9", "99999999999",
             "not a date", "3/5/2024", "03/05/2024", "2024-03-31 00:00:00",
             "2025-02-13 04:05:23", "2024-13-45", "31/12/2024", "2/30/2024", "soon",
             "2024-02-29T10:00"]
    df = spark.createDataFrame([(c,) for c in cases], "value string")
    from pyspark.sql import functions as F
    from chorus.functions.dates import epoch_seconds_to_date, text_to_date
    from chorus.functions.text import rating_value
    rows = df.select("value", rating_value(F.col("value")), epoch_seconds_to_date(F.col("value")),
                     text_to_date(F.col("value"))).collect()
    for value, r, e, t in rows:
        assert (r, e, t) == (brute.rating(value), brute.epoch_date(value), brute.text_date(value)), value
    got = {r[0]: r for r in rows}
    assert str(got["4.25"][1]) == "4.3" and str(got["0.95"][1]) == "1.0"
    assert str(got["1.7e9"][2]) == "2023-11-14" and got["99999999999"][2] is None
    assert str(got["-86400"][2]) == "1969-12-31" and str(got["3/5/2024"][3]) == "2024-03-05"


def test_blank_rule_and_truncation(spark):
    # Made-up texts for the rule: white space only, a zero-width space, padding.
    texts = [" \t\n", "​", "  padded  ", None, " 　", "\x1c", "x" * 10_001,
             "\U0001F600" * 10_001]
    df = spark.createDataFrame([(t,) for t in texts], "raw_text string")
    kept = [r.raw_text for r in quality.truncate_text(quality.drop_blank_text(df)).collect()]
    assert kept == ["​", "  padded  ", "x" * 10_000, "\U0001F600" * 10_000]


def test_drop_blank_counts_add_up(spark, sf_dir):
    dropped = sum(r.dropped for r in jobs.blank_counts_job(spark, sf_dir).collect())
    kept = jobs.drop_blank_text_job(spark, sf_dir).count()
    total = sum(EXPORTS[t][0](spark, sf_dir).count() for t in EXPORTS)
    assert kept + dropped == total and dropped > 0


def test_validate_raw_positions_and_rules(spark, sf_dir):
    rows = jobs.validate_raw_job(spark, sf_dir).collect()
    for table in EXPORTS:
        kept = [r for r in expected_canonical(sf_dir, table) if brute.has_text(r[2])]
        mine = sorted((r.row, list(r.violations)) for r in rows if r.export == table)
        assert [m[0] for m in mine] == list(range(1, len(kept) + 1))
        for (pos, codes), rec in zip(mine, kept):
            rating = rec[3]
            want = []
            if rating is not None and (rating < 1 or rating > 5):
                want.append("rating_range")
            if rec[1] is not None and len(rec[1]) > 100:
                want.append("source_id_too_long")
            if rec[4] is not None and len(rec[4]) > 200:
                want.append("author_too_long")
            if rec[6] is not None and len(rec[6]) > 300:
                want.append("product_too_long")
            assert codes == want, (table, pos)


def test_routing():
    assert route_dataset("Amazon_Tickets.csv") == "amazon"
    assert route_dataset("airline.csv") == "twitter"
    assert route_dataset("yelp/x.csv") == "sample"
    assert route_dataset("my_tickets.csv") == "support"
    assert route_dataset("ecommerce_2024.csv") == "clothing"
    assert route_dataset("x.csv", override="yelp") == "yelp"
    assert route_dataset("x.csv", override="nope") is None


SQL_CASES = [
    (jobs.validate_processed_job, quality.VALIDATE_PROCESSED_SQL, False),
    (jobs.duplicate_keys_job, quality.DUPLICATE_KEYS_SQL, True),
    (jobs.orphan_labels_job, quality.ORPHAN_LABELS_SQL, False),
    (jobs.pending_queue_job, quality.PENDING_QUEUE_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_checks_match_sql(spark, sf_dir, duck, job, sql, ordered):
    assert_same_rows(job(spark, sf_dir), duck, sql, ordered)
