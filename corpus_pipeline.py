"""From raw documents to training shards, in five stages.

Each stage takes (spark, docs, folder) and works on what the one before kept. The
folder has the tables that stages look things up in: labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chorus.llm import decontamination, mixing, near_duplicates, quality, sharding
from chorus.session import work_folder
from chorus.sources.tables import read_table

SHARDS = 24


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the quality classifier rejects."""
    return quality.good_documents(docs, read_table(spark, folder, "labels"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave one document of each group of near duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def keep_unseen_by_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that consist of benchmark passages to a notable part."""
    return decontamination.without_benchmark(docs, read_table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take of each source as many words as its weight asks for."""
    return mixing.mixed_documents(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give each document a shard and a place in it."""
    return sharding.sharded(docs, SHARDS)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("benchmark", keep_unseen_by_benchmark),
    ("mix", mix_sources),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages over the documents; each one's result is written before the next."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        written = work_folder(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
