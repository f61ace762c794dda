"""Deterministic text labelling as JVM-side column expressions.

The labeller runs entirely in Spark SQL expressions (regex tokenising and
higher-order array functions), so labelling a batch is one narrow
projection with no Python worker and no shuffle.  It is a rule-based
labeller, not a language model: sentiment from a weighted word list with
negation, topic from cue words, keywords by frequency, and a summary chosen
among the item's own sentences.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chorus.schemas import TOPICS

MODEL_NAME = "chorus-rules-v1"

# Word weights for sentiment (positive and negative terms).
POSITIVE_WORDS = {
    "good": 1.0, "great": 2.0, "excellent": 2.0, "love": 2.0, "loved": 2.0, "loves": 2.0,
    "amazing": 2.0, "awesome": 2.0, "happy": 1.5, "perfect": 2.0, "fantastic": 2.0,
    "wonderful": 2.0, "best": 2.0, "nice": 1.0, "helpful": 1.5, "friendly": 1.5,
    "patient": 1.0, "fast": 1.0, "quick": 1.0, "easy": 1.0, "smooth": 1.0, "reliable": 1.5,
    "recommend": 1.5, "worth": 1.0, "exceeded": 1.5, "impressed": 1.5, "pleased": 1.5,
    "satisfied": 1.5, "fine": 0.5, "glad": 1.0, "thanks": 1.0, "thank": 1.0, "early": 1.0,
    "solid": 1.0, "intuitive": 1.5, "beautiful": 1.5, "comfortable": 1.0, "superb": 2.0,
    "delighted": 2.0, "resolved": 1.0, "enjoy": 1.5, "enjoyed": 1.5, "flawless": 2.0,
}
NEGATIVE_WORDS = {
    "bad": -1.5, "terrible": -2.0, "awful": -2.0, "horrible": -2.0, "worst": -2.0,
    "hate": -2.0, "poor": -1.5, "disappointed": -1.5, "disappointment": -1.5,
    "disappointing": -1.5, "broken": -1.5, "broke": -1.0, "crash": -1.5, "crashes": -1.5,
    "crashed": -1.5, "slow": -1.0, "slower": -1.0, "bug": -1.0, "buggy": -1.5, "error": -1.0,
    "errors": -1.0, "fail": -1.5, "failed": -1.5, "fails": -1.5, "failure": -1.5,
    "freeze": -1.5, "freezes": -1.5, "frozen": -1.0, "lag": -1.0, "laggy": -1.5, "rude": -2.0,
    "useless": -2.0, "annoying": -1.5, "frustrating": -1.5, "frustrated": -1.5,
    "confusing": -1.0, "late": -1.0, "delayed": -1.0, "lost": -1.0, "missing": -1.0,
    "damaged": -1.5, "wrong": -1.0, "overcharged": -2.0, "rejected": -1.5, "waste": -2.0,
    "problem": -1.0, "problems": -1.0, "glitch": -1.0, "glitched": -1.0,
    "unacceptable": -2.0, "ugh": -1.0, "angry": -2.0, "worse": -1.5, "unhelpful": -1.5,
    "ignored": -1.5, "cancelled": -1.0, "refund": -0.5, "hold": -0.5, "never": -0.5,
}
# Words that flip the polarity of the one or two words after them.
NEGATORS = ("not", "no", "never", "don't", "doesn't", "didn't", "isn't", "wasn't", "aren't",
            "won't", "can't", "cannot", "couldn't", "shouldn't", "without", "hardly")
# Emoji and emoticons counted as one positive or negative term each.
POSITIVE_MARKS = ("\U0001F44D", "\U0001F600", "\U0001F60A", "\U0001F603", "❤", ":)", ":-)")
NEGATIVE_MARKS = ("\U0001F621", "\U0001F620", "\U0001F44E", "\U0001F61E", ":(", ":-(")

# Cue words per specific topic; the general topics and Other are fallbacks.
TOPIC_CUES = {
    "UI/UX Issue": ("ui", "ux", "interface", "layout", "navigation", "menu", "button", "buttons",
                    "design", "screen", "font", "cluttered", "taps", "tap", "clicks", "theme",
                    "unintuitive", "icons", "dashboard"),
    "Performance Issue": ("slow", "slower", "lag", "laggy", "loading", "performance", "speed",
                          "freeze", "freezes", "timeout", "timeouts", "sluggish", "battery",
                          "sync", "seconds", "minutes", "quick"),
    "Bug / Error": ("bug", "bugs", "error", "errors", "crash", "crashes", "crashed", "broken",
                    "glitch", "glitched", "exception", "reinstall", "fails", "failed"),
    "Billing Issue": ("billing", "bill", "charge", "charged", "charges", "invoice", "payment",
                      "refund", "subscription", "overcharged", "card", "fee", "fees", "plan",
                      "price"),
    "Feature Request": ("wish", "request", "suggestion", "option", "ability", "would", "could",
                        "add", "please", "missing", "pause"),
    "Feature Praise": ("feature", "features", "tracker", "widget", "tool", "shortcut",
                       "reminder", "scanner", "export", "part"),
    "Customer Support": ("support", "service", "agent", "representative", "team", "chat",
                         "phone", "help", "desk", "answer", "answers", "reply", "staff",
                         "ticket"),
    "Shipping / Delivery": ("shipping", "delivery", "delivered", "package", "parcel", "courier",
                            "arrived", "arrive", "box", "shipment", "tracking", "packed"),
}
# Score at which a text counts as positive or negative.
POLARITY_CUT = 0.05
# Normalising constant: score = s / sqrt(s^2 + ALPHA) lies in (-1, 1).
ALPHA = 15.0
FALLBACK_CONFIDENCE = Decimal("0.400")

# Words too common to be keywords (English function words).
STOP_WORDS = (
    "the", "and", "for", "are", "but", "not", "you", "all", "any", "can", "had", "her", "was",
    "one", "our", "out", "has", "have", "his", "how", "its", "may", "new", "now", "old", "see",
    "two", "way", "who", "did", "get", "got", "him", "let", "put", "say", "she", "too", "use",
    "this", "that", "with", "from", "they", "will", "would", "there", "their", "what", "about",
    "which", "when", "make", "like", "time", "just", "know", "take", "into", "year", "your",
    "some", "could", "them", "than", "then", "look", "only", "come", "over", "also", "back",
    "after", "work", "first", "well", "even", "want", "because", "these", "give", "most",
    "very", "were", "been", "being", "more", "much", "such", "here", "where", "while", "again",
    "once", "still", "every", "each", "other", "really", "since", "through", "same", "should",
    "does", "done", "didn't", "don't", "it's", "i'm", "i've", "can't", "won't", "isn't",
    "wasn't", "ever", "before", "under", "above", "between", "both", "few", "own", "off",
    "why", "yet", "so", "is", "it", "my", "me", "we", "an", "at", "be", "by", "do", "if", "in",
    "of", "on", "or", "to", "up", "as", "am", "no", "he", "us", "day", "days", "week", "weeks",
    "today", "update", "wow", "far", "noticed",
)
KEYWORD_COUNT = 5
MIN_KEYWORD_CHARS = 3

WORD_PATTERN = r"[\p{L}][\p{L}\p{M}']*"
SENTENCE_SPLIT = r"(?<=[.!?])\s+|[\r\n]+"


def _map_literal(weights: dict[str, float]) -> Column:
    items = []
    for word, weight in sorted(weights.items()):
        items += [F.lit(word), F.lit(weight)]
    return F.create_map(*items)


def _quote(s: str) -> str:
    return "".join("\\" + c if c in r"\.^$|?*+()[]{}" else c for c in s)


def words(text: Column) -> Column:
    """Lower-cased word tokens of a text (letters, marks and apostrophes)."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def _count_marks(text: Column, marks) -> Column:
    pattern = "|".join(_quote(m) for m in marks)
    return F.regexp_count(text, F.lit(pattern)).cast("double")


# Labelling runs as a chain of projections, each computing its columns once
# from the previous stage's (the planner keeps stages apart rather than
# copying an expensive expression into every place that uses it).

def with_tokens(df: DataFrame, text: str = "raw_text") -> DataFrame:
    return df.withColumns({
        "_toks": words(F.col(text)),
        "_marks": _count_marks(F.col(text), POSITIVE_MARKS) * 1.5
        - _count_marks(F.col(text), NEGATIVE_MARKS) * 1.5,
        "_nmarks": _count_marks(F.col(text), POSITIVE_MARKS + NEGATIVE_MARKS),
    })


def _shifted(arr: Column, k: int) -> Column:
    """``arr`` moved k places right, NULL-padded, same length."""
    pad = F.array(*[F.lit(None).cast("string")] * k)
    return F.slice(F.concat(pad, arr), 1, F.size(arr))


# No lambda below refers to a column from outside itself: neighbours are
# brought in by zipping with shifted copies, so each element costs O(1) no
# matter how the planner arranges the projections.

def with_polarity(df: DataFrame) -> DataFrame:
    """Add ``_polarity``: normalised lexicon score in (-1, 1), NULL when no
    term matches.  Needs ``with_tokens``."""
    lexicon = _map_literal({**POSITIVE_WORDS, **NEGATIVE_WORDS})
    toks = F.col("_toks")
    flags = df.withColumn("_negated", F.zip_with(
        _shifted(toks, 1), _shifted(toks, 2),
        lambda a, b: F.coalesce(a.isin(*NEGATORS), F.lit(False)) | F.coalesce(b.isin(*NEGATORS), F.lit(False))))
    # A lookup goes through the whole map, so only words that are in it are looked up.
    weighted = flags.withColumn("_weights", F.zip_with(
        "_toks", "_negated",
        lambda w, neg: F.when(w.isin(*POSITIVE_WORDS, *NEGATIVE_WORDS), F.try_element_at(lexicon, w)).otherwise(F.lit(0.0))
        * F.when(neg, F.lit(-1.0)).otherwise(F.lit(1.0))))
    summed = weighted.withColumns({
        "_total": F.aggregate("_weights", F.lit(0.0), lambda acc, x: acc + x) + F.col("_marks"),
        "_hits": F.size(F.filter("_weights", lambda x: x != 0)) + F.col("_nmarks"),
    })
    total = F.col("_total")
    return summed.withColumn("_polarity", F.when(
        F.col("_hits") > 0, total / F.sqrt(total * total + F.lit(ALPHA)))) \
        .drop("_weights", "_negated")


def sentiment_columns(rating: Column) -> tuple[Column, Column]:
    """(label, score decimal(4,3)) from ``_polarity``, then the rating."""
    polarity = F.col("_polarity")
    from_rating = (rating.cast("double") - 3.0) / 2.0
    raw_score = F.coalesce(polarity, F.when(rating.isNotNull(), from_rating))
    # least/greatest skip NULLs, so clamp only scores that exist.
    score = F.when(raw_score.isNotNull(),
                   F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw_score)))
    score = F.round(score.cast("decimal(10,6)"), 3).cast("decimal(4,3)")
    label = F.when(polarity >= POLARITY_CUT, "positive") \
        .when(polarity <= -POLARITY_CUT, "negative") \
        .when(polarity.isNull() & (rating <= 2), "negative") \
        .when(polarity.isNull() & (rating >= 4), "positive") \
        .otherwise("neutral")
    return label, score


def with_topic(df: DataFrame) -> DataFrame:
    """Add ``topic_label`` and ``topic_confidence`` from cue words, falling
    back on the text's polarity.  Needs ``with_polarity``."""
    distinct = df.withColumn("_dtoks", F.array_distinct("_toks"))
    hits = {t: F.size(F.array_intersect(F.col("_dtoks"), F.array(*[F.lit(c) for c in cues])))
            for t, cues in TOPIC_CUES.items()}
    counted = distinct.withColumns({f"_h{TOPICS.index(t)}": h for t, h in hits.items()})
    cols = [(t, F.col(f"_h{TOPICS.index(t)}")) for t in TOPIC_CUES]
    best = F.array_max(F.array(*[F.struct(h.alias("hits"), F.lit(-TOPICS.index(t)).alias("order"),
                                          F.lit(t).alias("topic")) for t, h in cols]))
    total = sum((h for _, h in cols), F.lit(0))
    picked = counted.withColumns({"_best": best, "_all": total})
    polarity = F.col("_polarity")
    fallback = F.when(polarity >= POLARITY_CUT, "General Positive") \
        .when(polarity <= -POLARITY_CUT, "General Negative").otherwise("Other")
    top_hits = F.col("_best.hits")
    share = F.round(top_hits.cast("decimal(10,0)") / F.col("_all").cast("decimal(10,0)"), 3)
    return picked.withColumns({
        "topic_label": F.when(top_hits > 0, F.col("_best.topic")).otherwise(fallback),
        "topic_confidence": F.when(top_hits > 0, share.cast("decimal(4,3)"))
        .otherwise(F.lit(FALLBACK_CONFIDENCE)).cast("decimal(4,3)"),
    }).drop("_dtoks", "_best", "_all", *[f"_h{TOPICS.index(t)}" for t in TOPIC_CUES])


def with_keywords(df: DataFrame) -> DataFrame:
    """Add ``extracted_keywords``: up to 5 most frequent non-stop words of
    3+ letters, ties alphabetical.  Sorting the words and measuring runs of
    equal words keeps it O(n log n) per text.  Needs ``with_tokens``."""
    kept = df.withColumn("_sorted", F.array_sort(F.filter(
        "_toks", lambda w: (F.length(w) >= MIN_KEYWORD_CHARS) & ~w.isin(*STOP_WORDS))))
    s = F.col("_sorted")
    n = F.size(s)
    marked = kept.withColumn("_starts", F.zip_with(
        s, _shifted(s, 1), lambda x, prev: prev.isNull() | (x != prev)))
    starts = marked.withColumns({
        "_idx": F.filter(F.zip_with("_starts", F.sequence(F.lit(1), F.greatest(n, F.lit(1))),
                                    lambda f, i: F.when(f, i)), lambda i: i.isNotNull()),
        "_heads": F.filter(F.zip_with("_sorted", "_starts", lambda x, f: F.when(f, x)),
                           lambda x: x.isNotNull()),
    })
    idx = F.col("_idx")
    m = F.size(idx)
    nxt = F.concat(F.slice(idx, 2, F.greatest(m - 1, F.lit(0))), F.array(n + 1))
    runs = starts.withColumn("_runs", F.zip_with(
        F.zip_with(idx, nxt, lambda a, b: a - b), "_heads",
        lambda c, w: F.struct(c.alias("neg_count"), w.alias("word"))))
    top = F.slice(F.array_sort("_runs"), 1, KEYWORD_COUNT)
    return runs.withColumn("extracted_keywords", F.when(
        n > 0, F.transform(top, lambda r: r.getField("word")))
        .otherwise(F.array().cast("array<string>"))) \
        .drop("_sorted", "_starts", "_idx", "_heads", "_runs")


def with_summary(df: DataFrame, text: str = "raw_text") -> DataFrame:
    """Add ``summary_sentence``: the sentence with most keyword occurrences
    (earliest on ties), on one line; NULL when no sentence has a letter or
    digit.  Needs ``extracted_keywords``."""
    split = df.withColumn("_sentences", F.filter(F.split(F.col(text), SENTENCE_SPLIT),
                                                 lambda x: x.rlike(r"[\p{L}\p{N}]")))
    m = F.size("_sentences")
    scored = split.withColumn("_scored", F.zip_with(
        "_sentences", F.array_repeat("extracted_keywords", m),
        lambda x, kw: F.size(F.filter(words(x), lambda w: F.array_contains(kw, w)))))
    ranked = scored.withColumn("_best", F.array_max(F.zip_with(
        F.zip_with("_scored", F.sequence(F.lit(1), F.greatest(m, F.lit(1))),
                   lambda h, i: F.struct(h.alias("hits"), (-i).alias("order"))),
        "_sentences", lambda hs, x: F.struct(hs.getField("hits").alias("hits"),
                                              hs.getField("order").alias("order"),
                                              x.alias("sentence")))))
    flat = F.trim(F.regexp_replace(F.col("_best.sentence"),
                                   r"[\s\x{1C}-\x{1F}\x{85}\x{2028}\x{2029}]+", " "))
    return ranked.withColumn("summary_sentence", F.when(m > 0, F.when(flat != "", flat))) \
        .drop("_sentences", "_scored", "_best")


def label_frame(df: DataFrame, text: str = "raw_text", rating: str = "rating") -> DataFrame:
    """All labels for each row, as staged projections."""
    staged = with_polarity(with_tokens(df, text))
    label, score = sentiment_columns(F.col(rating))
    staged = staged.withColumns({"sentiment": label, "sentiment_score": score})
    staged = with_keywords(with_topic(staged))
    return with_summary(staged, text).drop("_toks", "_marks", "_nmarks", "_total", "_hits",
                                           "_polarity")
