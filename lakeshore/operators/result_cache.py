"""Stored results that are reused until their query or inputs change.

A result is kept under a fingerprint of the query (Spark's semantic hash of
its plan) and of its input files (path, size and modification time). A run
with an unchanged fingerprint reads the stored result instead of computing;
any change to the query or to a file of the inputs gives a new fingerprint
and a recomputation. Each run appends its label, hit or miss, and time to a
run log next to the results.
"""

from __future__ import annotations

import hashlib
import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import storage

RUN_LOG_DDL = "label string, status string, seconds double, fingerprint string, finished_at timestamp"


@dataclass(frozen=True)
class CachedRun:
    result: DataFrame
    label: str
    status: str
    seconds: float
    fingerprint: str


def fingerprint(spark: SparkSession, df: DataFrame) -> str:
    """Hash of the query's canonical plan and of its input files' listings.

    The listing is read by Spark's ``binaryFile`` source without file contents
    and folded by an order-free aggregate (``bit_xor`` of a hash of path,
    size and modification time, and the file count), so even a table of
    very many files is fingerprinted by a distributed job, not by the driver.
    """
    files = df.inputFiles()
    listed = "0:0"
    if files:
        meta = spark.read.format("binaryFile").load([storage.escape_glob(f) for f in files])
        row = meta.agg(
            F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("h"), F.count(F.lit(1)).alias("n")
        ).first()
        listed = f"{row['h']}:{row['n']}"
    h = hashlib.sha256()
    h.update(str(df.semanticHash()).encode())
    h.update(listed.encode())
    return h.hexdigest()[:32]


def materialize_result(spark: SparkSession, df: DataFrame, label: str, root: str, enabled: bool = True) -> CachedRun:
    """Returns ``df``'s rows, from the store when the fingerprint is unchanged.

    With ``enabled=False`` the query always runs and nothing is stored.
    """
    start = time.monotonic()
    fp = fingerprint(spark, df)
    folder = f"{root}/{label}/result-{fp}"
    if enabled and storage.exists(spark, f"{folder}/_SUCCESS"):
        status, result = "hit", spark.read.parquet(folder)
        result.count()
    elif enabled:
        status = "miss"
        df.write.mode("overwrite").parquet(folder)
        result = spark.read.parquet(folder)
    else:
        status, result = "off", df
        result.count()
    seconds = time.monotonic() - start
    log = spark.createDataFrame(
        [(label, status, seconds, fp)], "label string, status string, seconds double, fingerprint string"
    )
    log.withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(f"{root}/{label}/_runs")
    return CachedRun(result, label, status, seconds, fp)


def run_log(spark: SparkSession, root: str, label: str) -> DataFrame:
    """Every recorded run of a stored result."""
    return spark.read.schema(RUN_LOG_DDL).parquet(f"{root}/{label}/_runs")
