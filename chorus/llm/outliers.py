"""Quality rules: documents whose statistics lie far from their language and source.

Each group of documents has a centre and a covariance, estimated by the minimum
covariance determinant: from the half of its documents that lies closest together,
found by going back and forth between the estimate and the half nearest to it. Up to
half of a group can be odd without moving the estimate. A document is rejected if
its Mahalanobis distance is beyond all chance. Everything runs as column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm.frames import kept
from chorus.sources.tables import read_table

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
WINDOW = 8
BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Transformed statistics, each with the difference that is never held against a
# document; groups in which a statistic hardly varies then stay tolerant.
TOLERATED = {"word_length": 0.08, "symbols": 0.05, "capitals": 0.05, "repeats": 0.08, "same_lines": 0.08}
# Median, and limit that one in a billion exceeds, of squared distances in five
# normal dimensions (chi-square with 5 degrees of freedom).
MEDIAN, LIMIT = 4.351, 50.69


def repeat_words(windows: Column) -> Column:
    """Words in windows that occur twice or more, from the windows' hashes in order."""
    marked = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def covered(sorted_windows: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(sorted_windows, i)["hash"] == F.get(sorted_windows, j)["hash"], F.lit(False))
        places = F.array_sort(F.transform(
            F.filter(F.transform(sorted_windows, lambda w, i: F.struct(w["at"].alias("at"), (same(i, i - 1) | same(i, i + 1)).alias("again"))),
                     lambda w: w["again"]), lambda w: w["at"]))
        return F.aggregate(
            places, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
            lambda s, at: F.struct((at + WINDOW).alias("end"), (s["words"] + at + WINDOW - F.greatest(s["end"], at)).alias("words")),
            lambda s: s["words"])

    # A one-element array binds the sorted windows to a name, so that they are sorted once.
    return F.transform(F.array(marked), covered)[0]


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the counts in BASE and ``n_capitals`` to documents (text); NULL has no words."""
    text = F.coalesce("text", F.lit(""))
    without = lambda signs: F.char_length(F.translate(text, signs, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    split = docs.withColumn("words", words).withColumn("lines", lines)
    count = F.size("words") - WINDOW + 1
    windows = F.when(count > 0, F.transform(F.sequence(F.lit(1), count), lambda i: F.xxhash64(F.slice("words", i, WINDOW)))) \
        .otherwise(F.array().cast("array<long>"))
    return split.withColumn("windows", windows).select(
        *[F.col(f"`{c}`") for c in docs.columns], F.size("words").cast("long").alias("n_words"),
        without(SPACE).cast("long").alias("word_chars"),
        (F.char_length(text) - without(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), repeat_words(F.col("windows")))
        .otherwise(0).cast("long").alias("n_repeat_words"),
        (F.char_length(text) - without("ABCDEFGHIJKLMNOPQRSTUVWXYZ")).cast("long").alias("n_capitals"))


def base_failed() -> Column:
    return (F.col("n_words") < 20) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 30)


def transformed() -> dict[str, Column]:
    """Logarithm of the word length, and square roots of shares, which spread less."""
    words = F.greatest("n_words", F.lit(1)).cast("double")
    return {"word_length": F.log((F.col("word_chars") + 1) / words), "symbols": F.sqrt(F.col("n_symbols") / words),
            "capitals": F.sqrt(F.col("n_capitals") / F.greatest("word_chars", F.lit(1))),
            "repeats": F.sqrt(F.col("n_repeat_words") / words), "same_lines": F.sqrt(F.col("n_dup_lines") / words)}


def squared_distance(factor: str = "factor") -> Column:
    """Squared Mahalanobis distance of a row from its group's centre, by forward
    substitution in the covariance's Cholesky factor."""
    solved: list[Column] = []
    for i, name in enumerate(TOLERATED):
        rest = F.col(name) - F.col("centre")[i]
        for j, s in enumerate(solved):
            rest = rest - F.col(factor)[i * len(TOLERATED) + j] * s
        solved.append(F.round(rest / F.col(factor)[i * len(TOLERATED) + i], 9))
    return sum((s * s for s in solved[1:]), solved[0] * solved[0])


def estimates(near: DataFrame) -> DataFrame:
    """Centre and Cholesky factor of the covariance of each group's rows."""
    names, size = list(TOLERATED), len(TOLERATED)
    sums = near.groupBy("group").agg(
        F.array(*[F.avg(n) for n in names]).alias("centre"),
        *[F.covar_pop(names[i], names[j]).alias(f"c{i}{j}") for i in range(size) for j in range(i + 1)])
    done = sums
    for i in range(size):
        for j in range(i + 1):
            rest = F.col(f"c{i}{j}")
            if i == j:
                rest = rest + F.lit(TOLERATED[names[i]] ** 2)
            for k in range(j):
                rest = rest - F.col(f"l{i}{k}") * F.col(f"l{j}{k}")
            done = done.withColumn(f"l{i}{j}", F.sqrt(rest) if i == j else rest / F.col(f"l{j}{j}"))
    factor = F.array(*[F.col(f"l{i}{j}") if j <= i else F.lit(0.0) for i in range(size) for j in range(size)])
    return done.select("group", "centre", factor.alias("factor"))


def distances(rows: DataFrame, steps: int = 3) -> DataFrame:
    """Add ``distance`` to rows (group, TOLERATED): squared, and scaled so that a
    group's median is that of normal data.

    The first half of a group is nearest to its medians; each step estimates from the
    half found before and takes the half nearest to that.
    """
    medians = rows.groupBy("group").agg(
        F.array(*[F.percentile_approx(n, 0.5) for n in TOLERATED]).alias("centre"))
    plain = F.array(*[F.lit(t if i == j else 0.0) for i, t in enumerate(TOLERATED.values()) for j in range(len(TOLERATED))])
    centres = medians.withColumn("factor", plain)
    for _ in range(steps):
        placed = rows.join(centres, "group").withColumn("distance", squared_distance())
        halves = placed.groupBy("group").agg(F.percentile_approx("distance", 0.5).alias("half"))
        centres = kept(estimates(placed.drop("centre", "factor").join(halves, "group").where("distance <= half")))
    placed = rows.join(centres, "group").withColumn("distance", squared_distance()).drop("centre", "factor")
    scale = placed.groupBy("group").agg(F.greatest(F.percentile_approx("distance", 0.5) / MEDIAN, F.lit(1.0)).alias("scale"))
    return placed.join(scale, "group").withColumn("distance", F.col("distance") / F.col("scale")).drop("scale")


def judged(docs: DataFrame) -> DataFrame:
    """Judge documents (doc_id, text, lang, source) by their statistics.

    Returns doc_id, the counts in BASE, base_failed, distance and kept. Texts of under
    20 words, NULL included, and ones that mostly repeat themselves fail at once and
    are left out of the estimates; their distance is NULL. A missing language or
    source is a group of its own.
    """
    group = F.xxhash64(F.col("lang").isNull(), "lang", F.col("source").isNull(), "source")
    counted = with_statistics(docs.select("doc_id", "text", group.alias("group"))).drop("text")
    rows = kept(counted.select("doc_id", "group", *BASE, base_failed().alias("base_failed"),
                               *[c.alias(name) for name, c in transformed().items()]))
    known = ["doc_id", *BASE, "base_failed"]
    passed = distances(rows.where("NOT base_failed")).select(*known, "distance", (F.col("distance") <= LIMIT).alias("kept"))
    return passed.union(rows.where("base_failed").select(*known, F.lit(None).cast("double"), F.lit(False)))


def document_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document, and whether the quality rules keep it."""
    return judged(read_table(spark, folder, "documents"))
