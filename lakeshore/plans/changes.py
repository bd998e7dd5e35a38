"""Jobs that change the stored item tables: inserts, updates, deletes, upserts,
partitioned layouts, incremental snapshot merges and stored reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import storage
from lakeshore.functions import (
    classify_match_case,
    int_or_null,
    iso_calendar_date,
    parse_iso_instant,
    utc_wall_clock,
)
from lakeshore.operators import changes, curate, dedup, layout, result_cache, tables
from lakeshore.operators.curate import CURATED_COLUMNS
from lakeshore.plans.catalog import pages, parts_per_type, store_current_items, store_curated_items
from lakeshore.session import new_run_dir, new_table_name, table_file

# A hand-written item, as text literals; None stands for NULL.
LITERAL_ITEM = {
    "LastModifiedDatetimeOriginal": "2020-05-27T21:47:00.694941Z",
    "LastModifiedDate": "2020-05-16",
    "LastModifiedDatetime": "2020-05-16T05:47:53.181+00:00",
    "Name": "New minifig 1",
    "MinifigType": "Other",
    "NumberOfParts": 4,
    "ImageURL": None,
    "SetNumber": "fig-xxxx1",
    "SetURL": None,
}


def insert_literal_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Appends one literal item to the curated table and reads it back."""
    name, _ = store_curated_items(spark, data_dir)
    tables.insert_values(spark, name, [LITERAL_ITEM])
    return spark.table(name).where(F.col("SetNumber") == F.lit(LITERAL_ITEM["SetNumber"]))


def update_items_where(spark: SparkSession, data_dir: str, set_number: str = "mf-00000042",
                       new_name: str = "Updated Minifig 1") -> DataFrame:
    """Sets Name on the current item with this set number; other rows and columns stay."""
    name, _ = store_current_items(spark, data_dir)
    tables.update_where(spark, name, {"Name": F.lit(new_name)}, F.col("SetNumber") == F.lit(set_number))
    return spark.table(name)


def delete_items_where(spark: SparkSession, data_dir: str, max_parts: int = 0) -> DataFrame:
    """Deletes current items with at most ``max_parts`` parts; NULL counts stay."""
    name, _ = store_current_items(spark, data_dir)
    tables.delete_where(spark, name, F.col("NumberOfParts") <= F.lit(max_parts))
    return spark.table(name)


def item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_file(data_dir, "item_changes"))


def merge_item_changes(current: DataFrame, requested: DataFrame) -> DataFrame:
    """The current items after the requested changes, one row per set number."""
    summary = changes.summarize_changes(
        requested, "set_num", "action", ["requested_at", "change_id"], ["name", "num_parts", "last_modified"],
        dedupe_on=["change_id"],
    )
    new_name = F.col("name__value")
    new_parts = int_or_null("num_parts__value")
    new_time = F.col("last_modified__value")
    name_after = F.coalesce(new_name, F.col("Name"))
    updated = {
        "LastModifiedDatetimeOriginal": F.coalesce(new_time, F.col("LastModifiedDatetimeOriginal")),
        "LastModifiedDate": F.when(new_time.isNotNull(), iso_calendar_date(new_time)).otherwise(F.col("LastModifiedDate")),
        "LastModifiedDatetime": F.when(new_time.isNotNull(), parse_iso_instant(new_time)).otherwise(F.col("LastModifiedDatetime")),
        "Name": name_after,
        "MinifigType": classify_match_case(name_after),
        "NumberOfParts": F.when(F.col("num_parts__value").isNotNull(), new_parts).otherwise(F.col("NumberOfParts")),
    }

    def from_insert(v: str):
        return F.when(F.col(f"{v}__from_insert"), F.col(f"{v}__value"))

    created_time = from_insert("last_modified")
    created_name = from_insert("name")
    created = {
        "LastModifiedDatetimeOriginal": created_time,
        "LastModifiedDate": iso_calendar_date(created_time),
        "LastModifiedDatetime": parse_iso_instant(created_time),
        "Name": created_name,
        "MinifigType": classify_match_case(created_name),
        "NumberOfParts": int_or_null(from_insert("num_parts")),
        "ImageURL": F.lit(None).cast("string"),
        "SetNumber": F.col("set_num"),
        "SetURL": F.lit(None).cast("string"),
    }
    return changes.apply_summary(current, summary, "SetNumber", "set_num", updated, created)


def apply_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upserts the requested inserts, updates and deletes into the current items table."""
    name, _ = store_current_items(spark, data_dir)
    tables.replace_rows(spark, name, merge_item_changes(spark.table(name), item_changes(spark, data_dir)))
    return spark.table(name)


def with_year_month(items: DataFrame) -> DataFrame:
    """Adds Year and Month (UTC) of LastModifiedDatetime as partition columns."""
    utc = utc_wall_clock("LastModifiedDatetime")
    return items.withColumn("Year", F.year(utc)).withColumn("Month", F.month(utc))


def month_partitioned_table(spark: SparkSession, data_dir: str) -> str:
    run = new_run_dir(spark, "items_by_month")
    name = new_table_name("items_by_month")
    layout.write_partitioned(with_year_month(curate.current_items(pages(spark, data_dir))), name,
                             f"{run}/items_by_month", ["Year", "Month"])
    return name


def partition_items_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current items stored partitioned by year and month of last modification."""
    return spark.table(month_partitioned_table(spark, data_dir))


def items_for_month(spark: SparkSession, data_dir: str, year: int = 2025, month: int = 6) -> DataFrame:
    """One month of current items, read from its partition only."""
    name = month_partitioned_table(spark, data_dir)
    return spark.table(name).where((F.col("Year") == F.lit(year)) & (F.col("Month") == F.lit(month)))


# Snapshots downloaded before this instant (UTC) form the initial current items.
INITIAL_SNAPSHOT_CUTOFF = "2026-02-15T00:00:00Z"

_STORED = [*CURATED_COLUMNS, "fetched_at"]


def unmerged_pages(spark: SparkSession, all_pages: DataFrame, progress: str) -> DataFrame:
    """The pages whose ids are not in ``progress``.

    Most are fetched at or after the latest merged time. Older ones, delivered late,
    are found by their ids alone, and records are read only from their time on.
    """
    if not storage.exists(spark, progress):
        return all_pages
    merged = spark.read.parquet(progress)
    latest = merged.agg(F.max("fetched_at")).first()[0]
    if latest is None:
        return all_pages.join(merged, "page_id", "left_anti")
    at_latest = merged.where(F.col("fetched_at") == F.lit(latest)).select("page_id")
    new = all_pages.where(F.col("fetched_at") >= F.lit(latest)).join(at_latest, "page_id", "left_anti")
    earlier = F.coalesce(F.col("fetched_at") < F.lit(latest), F.lit(True))
    late = all_pages.where(earlier).select("page_id", "fetched_at").join(merged.select("page_id"), "page_id", "left_anti")
    count, first, last = late.agg(F.count("*"), F.min("fetched_at"), F.max("fetched_at")).first()
    if count == 0:
        return new
    between = F.col("fetched_at").isNull() | F.col("fetched_at").between(F.lit(first), F.lit(last))
    return new.unionByName(all_pages.where(earlier & between).join(merged.select("page_id"), "page_id", "left_anti"))


def merge_new_pages(spark: SparkSession, all_pages: DataFrame, table: str, progress: str) -> int:
    """Merges the pages not merged before into the stored current items.

    ``progress`` holds the ids and fetch times of merged pages; a page is merged
    once, also when it is delivered after pages fetched later. The
    stored table keeps each row's page time so later merges prefer exactly
    the version a full rebuild would. Returns the number of pages merged.
    """
    new_pages = unmerged_pages(spark, all_pages, progress)
    count = new_pages.count()
    if count == 0:
        return 0
    staged = f"{progress}_staging-{new_table_name('p')}"
    new_pages.write.parquet(staged)
    fresh = dedup.latest_per_key(curate.curate_items(spark.read.parquet(staged), keep=["fetched_at"]),
                                 "SetNumber", curate.version_order(), _STORED)
    # Only keys the new pages carry are compared; the new keys sit on the build
    # side of the joins, so the stored table is read but not shuffled.
    stored = spark.table(table)
    keys = fresh.select("SetNumber")
    unchanged = stored.join(keys, "SetNumber", "left_anti").select(*_STORED)
    rivals = stored.join(keys, "SetNumber", "left_semi").select(*_STORED).unionByName(fresh)
    winners = dedup.latest_per_key(rivals, "SetNumber", curate.version_order(), _STORED)
    tables.replace_rows(spark, table, unchanged.unionByName(winners).select(*_STORED))
    spark.read.parquet(staged).select("page_id", "fetched_at").write.mode("append").parquet(progress)
    return count


def merge_snapshot_into_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds the current items from the two oldest snapshots, then merges the
    later pages incrementally (a second run finds nothing new)."""
    run = new_run_dir(spark, "merge")
    table = new_table_name("current_items_merged")
    all_pages = pages(spark, data_dir)
    initial = all_pages.where(F.col("fetched_at") < F.lit(INITIAL_SNAPSHOT_CUTOFF).cast("timestamp"))
    start = dedup.latest_per_key(curate.curate_items(initial, keep=["fetched_at"]), "SetNumber", curate.version_order(), _STORED)
    tables.save_external_table(start, table, f"{run}/current_items")
    progress = f"{run}/merged_pages"
    initial.select("page_id", "fetched_at").write.parquet(progress)
    merge_new_pages(spark, all_pages, table, progress)
    merge_new_pages(spark, all_pages, table, progress)
    return spark.table(table).select(*CURATED_COLUMNS)


def parts_by_type_cached(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parts-per-type report kept as a stored result: a miss, a hit with the
    inputs unchanged, then a miss after the current items table is rewritten."""
    name, _ = store_current_items(spark, data_dir)
    root = new_run_dir(spark, "result_cache")
    label = "parts_by_type"
    result_cache.materialize_result(spark, parts_per_type(spark.table(name)), label, root)
    result_cache.materialize_result(spark, parts_per_type(spark.table(name)), label, root)
    tables.update_where(spark, name, {"Name": F.col("Name")}, F.lit(False))
    third = result_cache.materialize_result(spark, parts_per_type(spark.table(name)), label, root)
    return third.result
