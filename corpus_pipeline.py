"""From raw documents to the shards of a training set.

Each stage takes all that its predecessor kept. ``run`` writes a stage's rows to
the session's shared folder before the next one reads them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.columns import word_count
from lakeshore.llm.decontamination import without_benchmark
from lakeshore.llm.mixing import mixed_rows
from lakeshore.llm.quality_rules import passing_documents
from lakeshore.llm.sharding import assign_shards
from lakeshore.llm.simhash import one_per_group
from lakeshore.llm.staging import staged
from lakeshore.session import table_file


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    return passing_documents(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near-duplicates."""
    return one_per_group(docs, shingle_words=4, max_bits=4)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain a benchmark question."""
    return without_benchmark(docs, spark.read.parquet(table_file(sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes each source's documents as often as its weight asks, three times at most."""
    return mixed_rows(docs, word_count(F.col("text")), weights=(1, 2, 3), max_epochs=3)


def deal_to_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds each document's shard and its place there."""
    return assign_shards(docs, 16, ["doc_id", "text"])


STAGES = [
    ("quality rules", keep_good_text),
    ("near-duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", deal_to_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, applied to the documents table."""
    docs = spark.read.parquet(table_file(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
