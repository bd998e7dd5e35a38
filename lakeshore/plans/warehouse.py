"""Warehouse jobs: curated files to declared, distributed warehouse tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lakeshore.operators import curate, export, identity, layout, tables, warehouse
from lakeshore.operators.warehouse import EXTERNAL_PARQUET_ITEMS, WAREHOUSE_ITEMS
from lakeshore.plans.catalog import pages
from lakeshore.session import new_run_dir, new_table_name

DISTRIBUTIONS = 60


@dataclass(frozen=True)
class Warehouse:
    run: str
    namespace: str
    table: str
    curated_path: str
    external_table: str
    quarantine_table: str


def build_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Curates raw pages into files, declares an external table over them,
    checks every row against the warehouse declaration, quarantines the rows
    that do not fit, and creates the warehouse table from the rest."""
    run = new_run_dir(spark, "warehouse")
    curated_path = f"{run}/curated_items"
    tables.write_table_path(curate.curate_items(pages(spark, data_dir)), curated_path)
    external = new_table_name("external_items")
    spark.sql(f"CREATE TABLE {external} USING parquet LOCATION '{curated_path}'")
    accepted, rejected = warehouse.conform_to_schema(spark.table(external), WAREHOUSE_ITEMS)
    quarantine = new_table_name("warehouse_rejects")
    tables.save_external_table(
        rejected.select("SetNumber", "Name", "NumberOfParts", "reject_column"), quarantine, f"{run}/quarantine"
    )
    namespace = new_table_name("warehouse")
    tables.create_namespace(spark, namespace, location=f"{run}/{namespace}.db")
    table = f"{namespace}.items"
    warehouse.create_declared_table(spark, table, WAREHOUSE_ITEMS)
    accepted.write.insertInto(table)
    return Warehouse(run, namespace, table, curated_path, external, quarantine)


def load_warehouse_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse table: curated rows that fit the declaration, in warehouse order."""
    return spark.table(build_warehouse(spark, data_dir).table)


def warehouse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rows the warehouse load set aside, with the first failing column."""
    return spark.table(build_warehouse(spark, data_dir).quarantine_table)


def external_parquet_item_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated Parquet files read through a narrower declared schema, not loaded."""
    run = new_run_dir(spark, "external_parquet")
    path = f"{run}/curated_items"
    tables.write_table_path(curate.curate_items(pages(spark, data_dir)), path)
    view = warehouse.narrow_view(spark.read.parquet(path), EXTERNAL_PARQUET_ITEMS)
    view.createOrReplaceTempView(new_table_name("external_parquet_items"))
    return view


def external_csv_item_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated records stored as CSV, exposed as all-text columns bound by position."""
    run = new_run_dir(spark, "external_csv")
    path = f"{run}/curated_items_csv"
    curated = curate.curate_items(pages(spark, data_dir))
    export.write_csv_quoted(curated, path, header=False)
    view = warehouse.external_csv_view(spark, path, list(curate.CURATED_COLUMNS))
    view.createOrReplaceTempView(new_table_name("external_csv_items"))
    return view


def _stage_warehouse_rows(spark: SparkSession, wh: Warehouse) -> str:
    staged = f"{wh.run}/staged_items"
    spark.table(wh.table).write.parquet(staged)
    return staged


def copy_into_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stages the warehouse rows as Parquet, then bulk-appends them by position."""
    wh = build_warehouse(spark, data_dir)
    staged = _stage_warehouse_rows(spark, wh)
    warehouse.copy_into(spark, wh.table, staged, WAREHOUSE_ITEMS)
    return spark.table(wh.table)


def truncate_reload_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """After a bulk append, empties the table (definition kept) and reloads the staged files once."""
    wh = build_warehouse(spark, data_dir)
    staged = _stage_warehouse_rows(spark, wh)
    warehouse.copy_into(spark, wh.table, staged, WAREHOUSE_ITEMS)
    warehouse.truncate_reload(spark, wh.table, staged, WAREHOUSE_ITEMS)
    return spark.table(wh.table)


def append_curated_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends the loaded rows to an empty table with the warehouse columns through
    staged files, then reads the table back."""
    wh = build_warehouse(spark, data_dir)
    target = f"{wh.namespace}.items_appended"
    warehouse.create_declared_table(spark, target, WAREHOUSE_ITEMS)
    warehouse.staged_append(spark, spark.table(wh.table), target, f"{wh.run}/append_stage_{new_table_name('s')}")
    return spark.table(target)


def identity_keyed_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse rows in a table whose ``ID int`` key is generated on insert."""
    wh = build_warehouse(spark, data_dir)
    table = f"{wh.namespace}.items_identity"
    identity.create_identity_table(
        spark, table, "ID", "INT", ", ".join(s.ddl().replace(" NOT NULL", "") for s in WAREHOUSE_ITEMS),
        location=f"{wh.run}/items_identity",
    )
    columns = [s.name for s in WAREHOUSE_ITEMS]
    identity.insert_with_identity(spark, table, spark.table(wh.table), columns, f"{wh.run}/identity_stage_1")
    return spark.table(table)


def hash_distributed_table(spark: SparkSession, data_dir: str) -> str:
    wh = build_warehouse(spark, data_dir)
    name = f"{wh.namespace}.items_hash"
    layout.distribute_hash(spark.table(wh.table), name, "SetNumber", DISTRIBUTIONS, f"{wh.run}/items_hash")
    return name


def hash_distribute_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse rows stored in 60 buckets by hash of SetNumber, read back."""
    return spark.table(hash_distributed_table(spark, data_dir))


def items_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, bytes and ratio to the mean per bucket of the hash-distributed table."""
    return layout.skew_report(spark, hash_distributed_table(spark, data_dir), DISTRIBUTIONS)


def round_robin_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse rows re-spread evenly over 60 files regardless of key."""
    wh = build_warehouse(spark, data_dir)
    name = f"{wh.namespace}.items_round_robin"
    layout.distribute_round_robin(spark.table(wh.table), name, DISTRIBUTIONS, f"{wh.run}/items_round_robin")
    return spark.table(name)


