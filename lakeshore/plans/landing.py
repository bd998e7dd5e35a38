"""Landing-zone jobs: incremental loads of stock-count CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import utc_wall_clock
from lakeshore.operators import curate, resends, tables
from lakeshore.plans.catalog import pages
from lakeshore.session import new_run_dir, new_table_name, table_file
from lakeshore.streaming import ingest, stock
from lakeshore.streaming.outputs import run_to_end

INGEST_COLUMNS = ("count_id", "set_num", "store_code", "quantity", "unit_price", "counted_at", "_rescued_data",
                  "source_file", "processing_time")


def landed_files_path(data_dir: str) -> str:
    return table_file(data_dir, "landed_files")


def new_ingest_paths(spark: SparkSession, label: str) -> ingest.IngestPaths:
    run = new_run_dir(spark, label)
    return ingest.IngestPaths(f"{run}/table", f"{run}/checkpoint", f"{run}/schema")


def run_ingest(spark: SparkSession, data_dir: str, table: str, paths: ingest.IngestPaths, evolve: bool = False) -> None:
    ingest.ingest(spark, ingest.read_landed_stream(spark, landed_files_path(data_dir)), table, paths, evolve)


def ingest_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads every landed file once into a registered table; a rerun adds nothing."""
    table = new_table_name("stock_counts")
    paths = new_ingest_paths(spark, "stock_counts")
    run_ingest(spark, data_dir, table, paths)
    run_ingest(spark, data_dir, table, paths)
    return spark.table(table).select(*INGEST_COLUMNS)


def replay_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuilds the ingested table from every landed file with fresh load state.

    The table definition is dropped and the load starts over with a new
    schema store, progress record and table folder; the old ones are left
    untouched rather than deleted.
    """
    table = new_table_name("stock_counts")
    run_ingest(spark, data_dir, table, new_ingest_paths(spark, "stock_counts"))
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    run_ingest(spark, data_dir, table, new_ingest_paths(spark, "stock_counts_replay"))
    return spark.table(table).select(*INGEST_COLUMNS)


def rescued_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which columns had values rescued, on how many rows and files."""
    return ingest.rescued_value_counts(ingest_landed_files(spark, data_dir))


def landed_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingestion that adds new header names as new string columns of the table."""
    table = new_table_name("stock_counts_evolving")
    paths = new_ingest_paths(spark, "stock_counts_evolving")
    run_ingest(spark, data_dir, table, paths, evolve=True)
    return spark.table(table)


def landed_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Path, size and modification time of every landed file."""
    return ingest.landed_inventory(spark.read.parquet(landed_files_path(data_dir)))


def stock_totals(ingested: DataFrame) -> DataFrame:
    """Per store and counting day (UTC): lines, lines with a quantity, total quantity
    and distinct sets counted. A store holding a large share of the lines is
    aggregated partially in every task before the shuffle."""
    keyed = ingested.select("store_code", F.to_date(utc_wall_clock("counted_at")).alias("count_date"), "quantity", "set_num")
    per_set = keyed.groupBy("store_code", "count_date", "set_num").agg(
        F.count(F.lit(1)).alias("_lines"), F.count("quantity").alias("_with_qty"),
        F.sum("quantity").alias("_qty"))
    return per_set.groupBy("store_code", "count_date").agg(
        F.sum("_lines").cast("bigint").alias("line_count"),
        F.sum("_with_qty").cast("bigint").alias("counted_lines"),
        F.sum("_qty").cast("bigint").alias("total_quantity"),
        F.count("set_num").alias("distinct_sets"),
    )


def stock_count_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock totals per store and day from every ingested landed file."""
    return stock_totals(ingest_landed_files(spark, data_dir))


def stock_by_item_type(counts: DataFrame, items: DataFrame) -> DataFrame:
    """Counted quantities per item type: stock-count lines joined to the current
    items on set number; lines naming no current item fall under a NULL type.

    The join is left to Spark and adaptive execution, which broadcasts the
    items side only when its measured size allows; the aggregate is partial
    before its shuffle.
    """
    joined = counts.select("set_num", "quantity").join(
        items.select(F.col("SetNumber").alias("set_num"), "MinifigType"), "set_num", "left")
    return joined.groupBy("MinifigType").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
    )


def stock_counts_by_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-count quantities per item type from every landed file and the current items."""
    return stock_by_item_type(ingest_landed_files(spark, data_dir), curate.current_items(pages(spark, data_dir)))


def resent_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files under a ``-resend.csv`` path that only repeat rows of an earlier file, with that file.

    Late arrivals count too. A resent file with a new or corrected row is not listed.
    """
    files = spark.read.parquet(landed_files_path(data_dir)).unionByName(
        spark.read.parquet(table_file(data_dir, "late_landed_files"))).select("file_path", "landed_at", "content")
    run = new_run_dir(spark, "resent_files")
    rows = ingest.bind_records(ingest.split_records(files), ingest.STOCK_COUNT_SCHEMA)
    resends.counted_rows(rows, "source_file").write.parquet(f"{run}/rows")
    counted = spark.read.parquet(f"{run}/rows")
    resends.file_contents(counted).write.parquet(f"{run}/contents")
    landed = files.select(F.col("file_path").alias("file"), "landed_at")
    found = resends.repeated_files(landed, counted, spark.read.parquet(f"{run}/contents"),
                                   landed.where(F.col("file").endswith("-resend.csv")))
    return found.select(F.col("file").alias("file_path"), "landed_at", "row_count",
                        F.col("original").alias("original_path"))


def all_landed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files of the landing zone with those that landed after the week, as one stream."""
    return ingest.read_landed_stream(spark, landed_files_path(data_dir)).unionByName(
        ingest.read_landed_stream(spark, table_file(data_dir, "late_landed_files")))


def current_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest usable count of each set in each store; a later run takes only files not loaded before."""
    run = new_run_dir(spark, "stock_levels")
    levels = stock.stock_output(f"{run}/levels")
    run_to_end(stock.counted_rows(all_landed(spark, data_dir)), [levels, stock.unusable_output(f"{run}/unusable")],
               f"{run}/checkpoint")
    return stock.read_stock(spark, levels)


def purge_repeated_files(spark: SparkSession, table: str, landed: DataFrame) -> None:
    """Deletes the rows of every file that only repeats an earlier one from an ingested table.

    ``landed`` holds ``file`` and ``landed_at`` of each file. Line order, line endings
    and byte-order marks make no difference, and a copy cut short repeats its
    original; a file with any new or corrected row stays whole. A second purge deletes
    nothing. It should not run while a failed load waits to be repeated.
    """
    run = new_run_dir(spark, "repeated_files")
    resends.counted_rows(spark.table(table).drop("processing_time"), "source_file").write.parquet(f"{run}/rows")
    counted = spark.read.parquet(f"{run}/rows")
    resends.file_contents(counted).write.parquet(f"{run}/contents")
    repeated = resends.repeated_files(landed, counted, spark.read.parquet(f"{run}/contents"), landed)
    repeated.select(F.col("file").alias("source_file")).write.parquet(f"{run}/repeated")
    tables.delete_matching(spark, table, "source_file", spark.read.parquet(f"{run}/repeated"))


def purge_double_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingested stock counts of all landed files without those that were loaded twice."""
    table = new_table_name("stock_counts")
    ingest.ingest(spark, all_landed(spark, data_dir), table, new_ingest_paths(spark, "stock_counts"))
    landed = spark.read.parquet(landed_files_path(data_dir)).select("file_path", "landed_at").unionByName(
        spark.read.parquet(table_file(data_dir, "late_landed_files")).select("file_path", "landed_at"))
    purge_repeated_files(spark, table, landed.withColumnRenamed("file_path", "file"))
    return spark.table(table).select(*INGEST_COLUMNS)
