"""Generated integer keys on append, unique and never reused.

A global ``row_number()`` would run on a single task. Instead the new rows
are staged once, their per-partition counts give each partition an offset
(one small row per partition), and a key is the table's highest issued key
plus the partition offset plus the row's position in its partition. The
highest issued key is kept as a table property, so deleting rows never lets
a key be issued twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HIGH_KEY_PROPERTY = "lakeshore.identity.high"


def create_identity_table(spark: SparkSession, table: str, key: str, key_type: str, columns_ddl: str,
                          location: str, seed: int = 1, step: int = 1, fmt: str = "parquet") -> None:
    """Creates an empty table whose first column ``key`` is generated on insert."""
    spark.sql(
        f"CREATE TABLE {table} ({key} {key_type}, {columns_ddl}) USING {fmt} LOCATION '{location}' "
        f"TBLPROPERTIES ('{HIGH_KEY_PROPERTY}' = '{seed - step}', 'lakeshore.identity.column' = '{key}', "
        f"'lakeshore.identity.step' = '{step}')"
    )


def _properties(spark: SparkSession, table: str) -> dict[str, str]:
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}


def insert_with_identity(spark: SparkSession, table: str, df: DataFrame, columns: Sequence[str],
                         staging_dir: str) -> None:
    """Appends ``df`` by column list, generating the table's key for every row.

    Supplying the key column is an error. Keys are unique and above every key
    issued before; they need not be consecutive.
    """
    props = _properties(spark, table)
    key = props["lakeshore.identity.column"]
    step = int(props["lakeshore.identity.step"])
    high = int(props[HIGH_KEY_PROPERTY])
    if any(c.lower() == key.lower() for c in list(columns) + df.columns):
        raise ValueError(f"{key} is generated by {table}; it cannot be supplied")
    # Stage once so partition numbering is stable between counting and writing.
    df.select(*columns).write.mode("errorifexists").parquet(staging_dir)
    staged = spark.read.parquet(staging_dir).withColumn("_part", F.spark_partition_id())
    positioned = staged.withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(F.col("_part").cast("bigint"), 33))
    counts = positioned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect()
    offsets, running = {}, 0
    for row in sorted(counts, key=lambda r: r["_part"]):
        offsets[row["_part"]] = running
        running += row["_n"]
    if running == 0:
        return
    # One row per input partition: bounded by the partition count, so broadcast.
    offset_table = spark.createDataFrame(list(offsets.items()), "_part int, _offset bigint")
    positioned = positioned.join(F.broadcast(offset_table), "_part")
    offset_col = F.col("_offset")
    # Reserved before anything is written: a failed insert leaves a gap, never a key issued twice.
    spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{HIGH_KEY_PROPERTY}' = '{high + step * running}')")
    target = spark.table(table).schema
    key_type = target[key].dataType
    keyed = positioned.withColumn(
        key, (F.lit(high) + F.lit(step) * (offset_col + F.col("_pos") + F.lit(1))).cast(key_type)
    )
    keyed.select(
        *[(F.col(f.name) if f.name in keyed.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in target.fields]
    ).write.insertInto(table)
