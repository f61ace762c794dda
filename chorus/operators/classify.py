"""Text classifiers learned from hand-annotated feedback (Spark ML).

Features are lower-cased word tokens plus word pairs, hashed into a fixed
number of dimensions (term counts); the model is multinomial naive Bayes.
Training is one distributed aggregation over the annotated rows (per-class
term sums), and prediction is a narrow transform of the items, so it scales
with the item table and never gathers it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import (HashingTF, IndexToString, NGram, RegexTokenizer, SQLTransformer,
                                StringIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = 1 << 18


def _pipeline(label_col: str, text_col: str) -> Pipeline:
    tokens = RegexTokenizer(inputCol=text_col, outputCol="_words", pattern=r"[\p{L}][\p{L}']*",
                            gaps=False, toLowercase=True, minTokenLength=1)
    pairs = NGram(n=2, inputCol="_words", outputCol="_pairs")
    joined = SQLTransformer(statement="SELECT *, concat(_words, _pairs) AS _terms FROM __THIS__")
    tf = HashingTF(inputCol="_terms", outputCol="_features", numFeatures=FEATURES)
    index = StringIndexer(inputCol=label_col, outputCol="_label", stringOrderType="alphabetAsc")
    model = NaiveBayes(featuresCol="_features", labelCol="_label", smoothing=1.0,
                       modelType="multinomial")
    return Pipeline(stages=[tokens, pairs, joined, tf, index, model])


def train_text_classifier(training: DataFrame, label_col: str,
                          text_col: str = "feedback_text") -> PipelineModel:
    """Fit the classifier on rows with a label."""
    rows = training.filter(F.col(label_col).isNotNull() & F.col(text_col).isNotNull()) \
        .select(F.col(text_col).alias("_text"), F.col(label_col).alias("_y"))
    return _pipeline("_y", "_text").fit(rows)


def predict(model: PipelineModel, items: DataFrame, out_col: str, text_col: str = "raw_text",
            key: str = "feedback_id") -> DataFrame:
    """(key, predicted label, probability of that label) for every item."""
    labels = model.stages[-2].labels
    rows = items.select(key, F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    scored = model.transform(rows)
    named = IndexToString(inputCol="prediction", outputCol=out_col, labels=labels).transform(scored)
    return named.select(key, out_col,
                        F.array_max(vector_to_array("probability")).alias("confidence"))


def train_sentiment_classifier(training: DataFrame, items: DataFrame) -> DataFrame:
    """Sentiment (positive, neutral, negative) learned from ``sentiment``."""
    model = train_text_classifier(training, "sentiment")
    return predict(model, items, "sentiment")


def train_topic_classifier(training: DataFrame, items: DataFrame) -> DataFrame:
    """A taxonomy topic learned from the annotated ``category``."""
    model = train_text_classifier(training, "category")
    return predict(model, items, "topic_label")
