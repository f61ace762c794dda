"""Edge cases of the reports on small rows built here (all made up)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from chorus.operators import enriched, reports, topk, windows
from chorus.plans import dashboard

RAW = ("feedback_id long, source string, source_id string, raw_text string, "
       "rating decimal(2,1), author string, feedback_date date, product_name string, "
       "ingested_at timestamp, is_processed boolean")
LAB = ("processed_id long, feedback_id long, sentiment string, sentiment_score decimal(4,3), "
       "topic_label string, topic_confidence decimal(4,3), extracted_keywords array<string>, "
       "summary_sentence string, ai_model_used string, processed_at timestamp, "
       "processing_version string")
T0 = dt.datetime(2025, 1, 1)


def make(spark, items):
    """items: (id, source, date, product, rating, sentiment, score, topic, conf, keywords)."""
    raw = [(i, s, None, "text", None if r is None else Decimal(str(r)), None, d, p, T0, True)
           for i, s, d, p, r, *_ in items]
    lab = [(i, i, sen, None if sc is None else Decimal(str(sc)), t,
            None if c is None else Decimal(str(c)), kw, None, "m", T0, "v1.0")
           for i, _, _, _, _, sen, sc, t, c, kw in items]
    return spark.createDataFrame(raw, RAW), spark.createDataFrame(lab, LAB)


def row(i, date=dt.date(2025, 5, 5), sentiment="neutral", score=None, topic="Other",
        conf=None, source="yelp", product="p", rating=None, keywords=None):
    return (i, source, date, product, rating, sentiment, score, topic, conf, keywords)


def test_enriched_calendar_and_flags(spark):
    raw, lab = make(spark, [row(1, dt.date(2025, 5, 4), conf="0.799"), row(2, conf="0.800"),
                            row(3, None)])
    got = {r.feedback_id: r for r in enriched.feedback_enriched(raw, lab).collect()}
    assert got[1].week_start == dt.date(2025, 4, 28) and got[1].day_of_week == 0
    assert got[1].is_high_confidence == 0 and got[2].is_high_confidence == 1
    assert got[3].is_high_confidence is None and got[3].week_start is None


def test_share_and_mean_rounding(spark):
    items = [row(i, sentiment="positive" if i < 201 else "neutral") for i in range(20000)]
    items[0] = row(0, sentiment="positive", score="-0.012")
    items[1] = row(1, sentiment="positive", score="-0.013")
    raw, lab = make(spark, items)
    r = reports.weekly_sentiment_trend(enriched.feedback_enriched(raw, lab)).first()
    assert r.positive_pct == Decimal("1.01") and r.avg_sentiment_score == Decimal("-0.013")


def test_undated_rows_absent_from_trend_present_in_distribution(spark):
    raw, lab = make(spark, [row(1), row(2, None)])
    enr = enriched.feedback_enriched(raw, lab)
    assert reports.weekly_sentiment_trend(enr).count() == 1
    weeks = [r.week_start for r in reports.topic_distribution(enr).collect()]
    assert weeks[0] is None and len(weeks) == 2


def test_keyword_counting_rules(spark):
    raw, lab = make(spark, [row(1, sentiment="negative",
                                keywords=["ui", "bug", "slow", "slow", None])])
    freq = {r.keyword: r.frequency for r in reports.keyword_frequency(lab).collect()}
    assert freq == {"bug": 1, "slow": 2}
    top = topk.top_negative_keywords(enriched.feedback_enriched(raw, lab), dt.date(2025, 5, 20))
    assert [(r.keyword, r.frequency) for r in top.collect()] == [("slow", 2)]


def test_weekday_name_padding(spark):
    raw, lab = make(spark, [row(1, dt.date(2025, 5, 5))])
    r = reports.weekday_volume(enriched.feedback_enriched(raw, lab)).first()
    assert r.day_name == "Monday   " and r.day_num == 1


def test_backlog_of_empty_table(spark):
    empty = spark.createDataFrame([], RAW)
    assert tuple(reports.processing_backlog(empty).first()) == (0, None, None, None)


@pytest.mark.parametrize("rise,severity", [(19, "info"), (20, "warning"), (49, "warning"),
                                           (50, "critical")])
def test_spike_severity_thresholds(spark, rise, severity):
    w0, w1 = dt.date(2025, 6, 2), dt.date(2025, 6, 16)   # a silent week between them
    items = [row(i, w0, topic="Bug / Error") for i in range(10)]
    items += [row(100 + i, w1, topic="Bug / Error") for i in range(10 + rise)]
    raw, lab = make(spark, items)
    r = windows.topic_spikes(enriched.feedback_enriched(raw, lab), dt.date(2025, 6, 18)).first()
    assert (r.previous_count, r.current_count, r.severity) == (10, 10 + rise, severity)
    assert r.pct_change == Decimal(rise * 10)


def test_new_topic_has_null_change(spark):
    raw, lab = make(spark, [row(1, dt.date(2025, 6, 16), topic="Other")])
    r = windows.topic_spikes(enriched.feedback_enriched(raw, lab), dt.date(2025, 6, 18)).first()
    assert r.previous_count == 0 and r.pct_change is None and r.severity == "info"


def test_first_week_spike_and_null_week_first(spark):
    items = [row(i, dt.date(2025, 5, 5), sentiment="negative" if i < 2 else "neutral")
             for i in range(10)] + [row(50, None)]
    raw, lab = make(spark, items)
    rows = windows.negative_spikes(enriched.feedback_enriched(raw, lab)).collect()
    assert rows[0].week_start is None
    first = rows[1]
    assert first.neg_pct == Decimal("20.00") and first.delta_pct == 0
    assert first.status == "\U0001F6A8 SPIKE"
    assert rows[0].prev_neg_pct == Decimal("20.00")


def test_rolling_frame_counts_rows_not_weeks(spark):
    days = [dt.date(2025, 1, 6), dt.date(2025, 1, 13), dt.date(2025, 2, 3),
            dt.date(2025, 2, 10), dt.date(2025, 3, 3)]
    items = [row(i, d, score=str(Decimal(i + 1) / 10)) for i, d in enumerate(days)]
    raw, lab = make(spark, items)
    rows = windows.rolling_sentiment(enriched.feedback_enriched(raw, lab)).collect()
    assert [str(r.rolling_4wk_avg) for r in reversed(rows)] == \
        ["0.100", "0.150", "0.200", "0.250", "0.350"]


def test_worst_products_minimum_and_null_scores_last(spark):
    items = [row(i, product="four") for i in range(4)]
    items += [row(10 + i, product="five", score="-0.5") for i in range(5)]
    items += [row(20 + i, product="nulls") for i in range(5)]
    raw, lab = make(spark, items)
    names = [r.product_name for r in topk.worst_products(enriched.feedback_enriched(raw, lab))
             .collect()]
    assert names == ["five", "nulls"]


def test_slice_boundaries(spark):
    day = dt.date(2025, 6, 18)          # week of 2025-06-16
    items = [row(1, dt.date(2025, 4, 20)), row(2, dt.date(2025, 4, 21)),
             row(3, dt.date(2025, 6, 15)), row(4, dt.date(2025, 6, 16))]
    raw, lab = make(spark, items)
    got = {r.feedback_id for r in dashboard.dashboard_slice(
        enriched.feedback_enriched(raw, lab), day).collect()}
    assert got == {2, 3}
