"""What drives ratings and rising topics: fair effects of traits, and the segments behind a rise."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chorus.functions.dates import monday_of
from chorus.functions.numeric import unscaled

TRAITS = ("product", "author", "topic")
CLOSE = 0.0005  # stars by which an effect may be off

SEGMENT = ("source", "product_name", "sentiment", "keyword")


def rating_drivers(raw: DataFrame, labels: DataFrame, penalty: float = 5.0) -> DataFrame:
    """How many stars each product, author and topic adds or costs, the others held constant.

    Every rated item is explained by the mean rating plus one effect per trait. The effects
    minimise the squared errors plus ``penalty`` times the squared effects, so traits with
    few ratings stay near the mean. An item's topic is that of its newest label row.

    The effects are found by conjugate gradients over a table of how often two traits
    meet. Only sums reach the driver.
    """
    if penalty <= 0:
        raise ValueError("penalty must be above 0; otherwise the effects are not unique")
    newest = labels.groupBy("feedback_id").agg(
        F.max(F.struct("processed_at", "processed_id", "topic_label"))["topic_label"].alias("topic"))
    cells = raw.filter("rating IS NOT NULL") \
        .select("feedback_id", F.col("product_name").alias("product"), "author", unscaled(F.col("rating"), 1).alias("tenths")) \
        .join(newest, "feedback_id", "left").groupBy(*TRAITS) \
        .agg(F.count("*").alias("n"), F.sum("tenths").alias("tenths")).checkpoint()
    count, tenths = cells.agg(F.sum("n"), F.sum("tenths")).first()
    mean = tenths / (10 * count) if count else 0.0

    traits = F.filter(F.array(*[F.struct(F.lit(t).alias("trait"), F.col(t).alias("value")) for t in TRAITS]),
                      lambda t: t["value"].isNotNull())
    each = cells.select(F.explode(traits).alias("key"), traits.alias("others"), "n", "tenths")
    meetings = each.select("key", F.explode("others").alias("other"), "n") \
        .groupBy("key", "other").agg(F.sum("n").alias("n")).checkpoint()

    weight = F.col("rating_count") + penalty
    fixed = ["key", "rating_count", "avg_rating"]
    state = each.groupBy("key").agg(F.sum("n").alias("rating_count"), (F.sum("tenths") / 10).alias("stars")).select(
        "key", "rating_count", (F.col("stars") / F.col("rating_count")).alias("avg_rating"), F.lit(0.0).alias("effect"),
        (F.col("stars") - F.col("rating_count") * mean).alias("rest")).withColumn("step", F.col("rest") / weight).checkpoint()
    sizes = F.sum(F.col("rest") ** 2), F.sum(F.col("rest") ** 2 / weight)
    left, scaled = state.agg(*sizes).first()
    # No effect is further off than the length of what is left, divided by the penalty.
    while left and left > (CLOSE * penalty) ** 2:
        changes = meetings.join(state.select(F.col("key").alias("other"), "step"), "other") \
            .groupBy("key").agg(F.sum(F.col("n") * F.col("step")).alias("change"))
        state = state.join(changes, "key").withColumn("change", F.col("change") + penalty * F.col("step")).checkpoint()
        length = scaled / state.agg(F.sum(F.col("step") * F.col("change"))).first()[0]
        state = state.select(*fixed, (F.col("effect") + length * F.col("step")).alias("effect"),
                             (F.col("rest") - length * F.col("change")).alias("rest"), "step")
        before = scaled
        left, scaled = state.agg(*sizes).first()
        state = state.withColumn("step", F.col("rest") / weight + scaled / before * F.col("step"))
    return state.select("key.trait", "key.value", "rating_count", "avg_rating", (F.col("effect") + mean).alias("adjusted_rating"))


def _chosen(values: list[Column], choice: int) -> Column:
    """The values whose bits are set in ``choice``, the others NULL."""
    return F.array(*[v if choice >> i & 1 else F.lit(None).cast("string") for i, v in enumerate(values)])


def _segments(rows: DataFrame) -> DataFrame:
    """Every segment of each row, once: an array of values, NULL where not fixed."""
    none = F.array(F.lit(None).cast("string"))
    keywords = F.array_distinct(F.array_compact(F.coalesce("extracted_keywords", none)))
    by_keyword = rows.withColumn("keyword", F.explode(F.concat(none, keywords)))
    others = [F.col(c) for c in SEGMENT[:3]]
    # A missing value can't be fixed, so such choices are left out.
    choices = [F.when(F.forall(F.array(*[c.isNotNull() for i, c in enumerate(others) if choice >> i & 1] or [F.lit(True)]),
                               lambda known: known), _chosen([*others, F.col("keyword")], choice | 8))
               for choice in range(8)]
    return by_keyword.select("topic_label", "current", F.explode(F.array_compact(F.array(*choices))).alias("segment")) \
        .filter(F.exists("segment", lambda v: v.isNotNull()))


def explain_topic_spikes(enriched: DataFrame, as_of: dt.date, k: int = 10) -> DataFrame:
    """The channels, products, sentiments and keywords behind each topic's rise.

    Compares the week of ``as_of`` with the topic's previous week that has rows. Segments
    with a larger share of this week's rows are scored by log-likelihood. One that a
    broader segment explains at least as well is left out; the ``k`` best remain.
    """
    monday = monday_of(as_of)
    rows = enriched.filter(F.col("feedback_date") < F.lit(monday + dt.timedelta(weeks=1))) \
        .select("topic_label", "week_start", *SEGMENT[:3], "extracted_keywords")
    now = F.col("week_start") == F.lit(monday)
    weekly = rows.groupBy("topic_label", "week_start").agg(F.count("*").alias("count"))
    risen = weekly.groupBy("topic_label").agg(
        F.max(F.when(now, F.col("count"))).alias("n"),
        F.max(F.when(~now, F.struct("week_start", "count"))).alias("before")) \
        .select("topic_label", "n", F.col("before.count").alias("m"), F.col("before.week_start").alias("before")) \
        .filter("n > m").checkpoint()
    compared = rows.join(risen.select("topic_label", "before"), "topic_label") \
        .filter(now | (F.col("week_start") == F.col("before"))).withColumn("current", now)
    a, b, n, m = (F.col(c) for c in ("current_count", "previous_count", "n", "m"))
    counts = _segments(compared).groupBy("topic_label", "segment").agg(
        F.count_if("current").alias("current_count"), F.count_if(~F.col("current")).alias("previous_count"))
    share = (a + b) / (n + m)
    score = 2 * (a * F.ln(a / (share * n)) + F.when(b > 0, b * F.ln(b / (share * m))).otherwise(0.0))
    scored = counts.filter("current_count > 0").join(risen, "topic_label").filter(a * m > b * n) \
        .select("topic_label", "segment", "current_count", "previous_count", score.alias("score")).checkpoint()

    values = [F.col("segment")[i] for i in range(len(SEGMENT))]
    broader = scored.select("topic_label", "segment", "score", F.explode(F.array_distinct(F.array(
        *[_chosen(values, choice) for choice in range(1, 15)]))).alias("wider")).filter("wider != segment")
    wider = scored.select("topic_label", F.col("segment").alias("wider"), F.col("score").alias("wider_score"))
    explained = broader.join(wider, ["topic_label", "wider"]).filter("wider_score >= score").select("topic_label", "segment")
    fixed = F.size(F.array_compact("segment"))
    best = Window.partitionBy("topic_label").orderBy(
        F.desc("score"), F.desc("current_count"), fixed, *SEGMENT)
    return scored.join(explained, ["topic_label", "segment"], "left_anti") \
        .select("*", *[v.alias(name) for v, name in zip(values, SEGMENT)]) \
        .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k) \
        .select("topic_label", "rank", *SEGMENT, "current_count", "previous_count", "score")
