"""Writing intermediate rows to the session's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from lakeshore.session import new_run_dir


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def staged(df: DataFrame, label: str, batch_rows: int | None = None) -> DataFrame:
    """``df`` written once to a new folder under the checkpoint root, and read back.

    The stored copy outlives any executor, and later steps do not compute the rows
    again. ``batch_rows`` is how many rows go to Python at a time during this
    write; whole texts are long, and batches of the usual size would fill the
    memory beside the heap. The session's own setting is put back afterwards.
    """
    spark = df.sparkSession
    path, usual = new_run_dir(spark, label), spark.conf.get(BATCH_ROWS)
    if batch_rows:
        spark.conf.set(BATCH_ROWS, str(batch_rows))
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(BATCH_ROWS, usual)
    return spark.read.schema(df.schema).parquet(path)
