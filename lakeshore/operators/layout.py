"""Physical layouts: hash distribution (buckets), round robin, partitions, skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def distribute_hash(df: DataFrame, name: str, key: str, n: int, path: str, fmt: str = "parquet") -> None:
    """Stores ``df`` in ``n`` buckets by hash of ``key`` and registers it.

    Rows of one key share one bucket, so later grouping or joining on the
    key reads the buckets in place without a shuffle. Repartitioning on the
    key first writes one file per bucket.
    """
    (
        df.repartition(n, key)
        .write.format(fmt)
        .option("path", path)
        .bucketBy(n, key)
        .sortBy(key)
        .saveAsTable(name)
    )


def distribute_round_robin(df: DataFrame, name: str, n: int, path: str, fmt: str = "parquet") -> None:
    """Re-spreads rows evenly over ``n`` files regardless of any key, and registers them."""
    df.repartition(n).write.format(fmt).option("path", path).saveAsTable(name)


def write_partitioned(df: DataFrame, name: str, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Writes a table partitioned by ``by`` (one folder per value) and registers it.

    Rows are rebalanced on the partition columns first: each task writes few
    partition folders, and adaptive execution splits a partition value that
    holds a large share of the rows over several tasks (and merges small ones).
    """
    df.hint("rebalance", *by).write.format(fmt).partitionBy(*by).option("path", path).saveAsTable(name)


def skew_report(spark: SparkSession, table: str, buckets: int) -> DataFrame:
    """Rows and stored bytes per bucket of a bucketed table, empty buckets included.

    The bucket of a file is the number Spark writes into its name. Bytes are
    the sizes of the files of the bucket; ``ratio_to_mean`` compares a
    bucket's rows with the mean over all buckets.
    """
    files = (
        spark.table(table)
        .select(F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_size").alias("size"))
        .groupBy("file", "size")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("distribution", F.regexp_extract("file", r"_([0-9]{5})(\.c[0-9]+)?\.", 1).cast("int"))
    )
    per_bucket = files.groupBy("distribution").agg(
        F.sum("rows").alias("row_count"), F.sum("size").alias("bytes")
    )
    all_buckets = spark.range(buckets).select(F.col("id").cast("int").alias("distribution"))
    report = all_buckets.join(per_bucket, "distribution", "left").select(
        "distribution",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"),
    )
    total = F.sum("row_count").over(Window.partitionBy())
    ratio = F.try_divide(F.col("row_count") * F.lit(float(buckets)), total)
    return report.withColumn("ratio_to_mean", ratio).orderBy("distribution")
