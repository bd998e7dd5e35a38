"""Current stock per store and set, kept from count files in whatever order they land.

Every batch of files stores its newest count of each store and set. The newest of
those is the current stock, so it does not matter which batch brought it, how late
an old count lands, or how often a file is loaded. Counts that name no store, set,
quantity or time are kept aside with the file they came from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.streaming import ingest
from lakeshore.streaming.outputs import BatchOutput, compact

REQUIRED = ("store_code", "set_num", "quantity", "counted_at")
# In this order, the greatest count is the newest: corrections land later.
COUNT = "counted_at timestamp, landed_at timestamp, source_file string, count_id bigint, quantity int"
LEVELS_DDL = f"store_code string, set_num string, newest struct<{COUNT}>"
UNUSABLE_DDL = (f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in ingest.STOCK_COUNT_SCHEMA.fields)}, "
                "_rescued_data string, source_file string, landed_at timestamp")


def counted_rows(files: DataFrame) -> DataFrame:
    """The typed rows of landed count files (a stream or a table), with ``landed_at``."""
    return ingest.bind_records(ingest.split_records(files), ingest.STOCK_COUNT_SCHEMA, keep=["landed_at"])


def _is_usable():
    return ~F.greatest(*[F.col(name).isNull() for name in REQUIRED])


def newest_counts(rows: DataFrame) -> DataFrame:
    """The newest usable count of each store and set; a busy store is reduced before the shuffle."""
    names = [column.split()[0] for column in COUNT.split(", ")]
    return rows.where(_is_usable()).groupBy("store_code", "set_num").agg(F.max(F.struct(*names)).alias("newest"))


def _fold_levels(stored: DataFrame) -> DataFrame:
    return stored.groupBy("store_code", "set_num").agg(F.max("newest").alias("newest"))


def stock_output(path: str) -> BatchOutput:
    return BatchOutput("StockLevels", path, newest_counts, _fold_levels, True)


def unusable_output(path: str) -> BatchOutput:
    return BatchOutput("UnusableCounts", path, lambda rows: rows.where(~_is_usable()))


def read_stock(spark: SparkSession, output: BatchOutput) -> DataFrame:
    """One row per store and set, after all stored batches were folded into one table."""
    compact(spark, output, LEVELS_DDL)
    stored, folded = output.read_parts(spark, LEVELS_DDL)
    return (stored if folded else _fold_levels(stored)).select(
        "store_code", "set_num", "newest.quantity", "newest.counted_at", "newest.source_file")


def read_unusable(spark: SparkSession, output: BatchOutput) -> DataFrame:
    return output.read(spark, UNUSABLE_DDL)
