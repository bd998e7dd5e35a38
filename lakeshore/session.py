"""Session-level helpers: where a job keeps its own files, and fresh names.

Every job that writes keeps its files under the session's checkpoint folder
(``spark.checkpoint.dir``), which a cluster points at shared storage. Each call
gets a new sub-folder and new table names, so two runs never collide and a
job never touches a path it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session names none, one is set under the session's warehouse
    folder, which is shared storage on a cluster as well.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        spark.sparkContext.setCheckpointDir(warehouse.rstrip("/") + "/_lakeshore_checkpoints")
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder path, unique to this call, under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def new_table_name(label: str) -> str:
    """A table name unique to this call."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def table_file(data_dir: str, name: str) -> str:
    """Location of a named input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
