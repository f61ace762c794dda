"""The rule-based labeller and the labelling jobs."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pandas as pd
import pytest
import regex

from chorus.functions import labels as lb
from chorus.plans import enrich, store_jobs
from chorus.schemas import SENTIMENTS, TOPICS

NOW = dt.datetime(2025, 6, 24, 3, 0, 0)


def python_keywords(text: str) -> list[str]:
    toks = regex.findall(lb.WORD_PATTERN, text.lower())
    stop = set(lb.STOP_WORDS)
    kept = Counter(t for t in toks if len(t) >= lb.MIN_KEYWORD_CHARS and t not in stop)
    return [w for w, _ in sorted(kept.items(), key=lambda kv: (-kv[1], kv[0]))][:lb.KEYWORD_COUNT]


def python_summary(text: str, keywords: list[str]) -> str | None:
    parts = [p for p in regex.split(lb.SENTENCE_SPLIT, text) if regex.search(r"[\p{L}\p{N}]", p)]
    if not parts:
        return None
    best = max(range(len(parts)), key=lambda i: (
        sum(1 for w in regex.findall(lb.WORD_PATTERN, parts[i].lower()) if w in keywords), -i))
    flat = regex.sub(r"[\s\x1c-\x1f\x85  ]+", " ", parts[best]).strip()
    return flat or None


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_label_laws(spark, folder_name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    raw = spark.read.parquet(os.path.join(folder, "raw_feedback.parquet"))
    rows = enrich.label_items(raw).collect()
    ids = [r.feedback_id for r in rows]
    assert len(ids) == len(set(ids)) == raw.count()
    for r in rows:
        assert r.sentiment in SENTIMENTS and r.topic_label in TOPICS
        assert r.sentiment_score is None or -1 <= r.sentiment_score <= 1
        assert r.topic_confidence is None or 0 <= r.topic_confidence <= 1
        assert all(k is not None and k.strip() for k in r.extracted_keywords)
        assert r.summary_sentence is None or not regex.search(r"[\r\n]", r.summary_sentence)
    again = {r.feedback_id: r for r in enrich.label_items(raw.repartition(3)).collect()}
    assert all(again[r.feedback_id] == r for r in rows)


def test_keywords_and_summary_match_python(spark, sf_dir):
    raw = spark.read.parquet(os.path.join(sf_dir, "raw_feedback.parquet"))
    got = {r.feedback_id: r for r in enrich.label_items(raw).collect()}
    texts = pd.read_parquet(os.path.join(sf_dir, "raw_feedback.parquet"),
                            columns=["feedback_id", "raw_text"])
    for fid, text in zip(texts.feedback_id, texts.raw_text):
        kw = python_keywords(text)
        assert got[fid].extracted_keywords == kw, fid
        assert got[fid].summary_sentence == python_summary(text, kw), fid


def test_label_examples(spark):
    # Made-up feedback texts for the labelling rules.
    rows = [(1, "This is not good at all.", None), (2, "Great app, I love it!", None),
            (3, "The parcel arrived late and the box was damaged.", None),
            (4, "nan", 5.0), (5, "​", None), (6, "Ok.", 1.0),
            (7, "I was charged twice on my invoice.", None)]
    df = spark.createDataFrame(rows, "feedback_id long, raw_text string, rating double") \
        .selectExpr("feedback_id", "raw_text", "cast(rating as decimal(2,1)) as rating")
    got = {r.feedback_id: r for r in enrich.label_items(df).collect()}
    assert got[1].sentiment == "negative" and got[2].sentiment == "positive"
    assert got[3].topic_label == "Shipping / Delivery"
    assert got[4].sentiment == "positive" and got[4].extracted_keywords == ["nan"]
    assert got[5].sentiment == "neutral" and got[5].sentiment_score is None
    assert got[5].extracted_keywords == [] and got[5].summary_sentence is None
    assert got[6].sentiment == "negative" and str(got[6].sentiment_score) == "-1.000"
    assert got[7].topic_label == "Billing Issue"


def test_enrich_pending_laws(spark, tiny_dir, scratch_dir):
    store = store_jobs.seeded_store(spark, tiny_dir, os.path.join(scratch_dir, "store"))
    before = store.labels().count()
    pending = enrich.pending_items(store).count()
    appended, done, failed = enrich.enrich_pending(store, NOW, run="first")
    rows = appended.collect()
    assert done == len(rows) == pending and failed == 0
    assert all(r.processing_version == "v1.0" and r.ai_model_used == lb.MODEL_NAME for r in rows)
    assert len({r.processed_id for r in store.labels().collect()}) == before + done
    assert enrich.pending_items(store).count() == 0
    flags = store.raw(with_flags=True).collect()
    labelled = {r.feedback_id for r in store.labels().select("feedback_id").collect()}
    assert all(r.is_processed == (r.feedback_id in labelled) for r in flags)
    # A restart of the same run rewrites its own rows; a new run adds nothing.
    _, again, _ = enrich.enrich_pending(store, NOW, run="first")
    assert again == done and store.labels().count() == before + done
    _, later, _ = enrich.enrich_pending(store, NOW + dt.timedelta(hours=1))
    assert later == 0
    log = store.run_log().orderBy("run_started_at").collect()
    assert [r.rows_processed for r in log] == [done, 0]


def test_enrich_with_model_skips_and_errors(spark, tiny_dir, scratch_dir):
    store = store_jobs.seeded_store(spark, tiny_dir, os.path.join(scratch_dir, "store"))
    pending = enrich.pending_items(store).collect()
    rated = sum(1 for r in pending if r.rating is not None)
    appended, done, failed = enrich.enrich_with_model(store, enrich.rating_model, "stars", NOW)
    assert done == rated and failed == len(pending) - rated
    assert {r.ai_model_used for r in appended.collect()} == {"stars"}

    def broken(batch):
        raise RuntimeError("model unavailable")

    _, done2, failed2 = enrich.enrich_with_model(store, broken, "broken", NOW + dt.timedelta(1))
    assert done2 == 0 and failed2 == len(pending) - rated


def test_word_lists_are_looked_up_by_hash(spark):
    # A made-up text; the lists of stop words, negators and weighted words are sets in the plan.
    df = spark.range(1).selectExpr("concat('not good at all ', id) AS raw_text")
    marked = lb.with_keywords(lb.with_polarity(lb.with_tokens(df)))
    assert marked._jdf.queryExecution().optimizedPlan().toString().count(" INSET ") >= 4
