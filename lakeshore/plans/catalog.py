"""Catalogue jobs: raw downloaded pages to curated and current item tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.functions import fill_default, int_or_null, parse_iso_instant
from lakeshore.operators import aggregate, curate, dedup, history, tables
from lakeshore.session import new_run_dir, new_table_name, table_file
from lakeshore.sources.catalog import preview_pages, read_pages


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_pages(spark, table_file(data_dir, "catalog_pages"))


def store_current_items(spark: SparkSession, data_dir: str, label: str = "current_items") -> tuple[str, str]:
    """Builds the current items from raw pages and stores them as a registered
    table in a new folder. Returns (table name, location)."""
    run = new_run_dir(spark, label)
    name = new_table_name(label)
    location = f"{run}/{label}"
    tables.save_external_table(curate.current_items(pages(spark, data_dir)), name, location)
    return name, location


def store_curated_items(spark: SparkSession, data_dir: str, label: str = "curated_items") -> tuple[str, str]:
    """Curates every record of every page into a registered table in a new folder."""
    run = new_run_dir(spark, label)
    name = new_table_name(label)
    location = f"{run}/{label}"
    tables.save_external_table(curate.curate_items(pages(spark, data_dir)), name, location)
    return name, location


def curate_catalog_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, classified records of all pages, stored as a table at a chosen
    location and read back by that location."""
    _, location = store_curated_items(spark, data_dir)
    return tables.read_table_path(spark, location)


def explore_item_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exploratory typing: names classified ignoring case, Unknown by default."""
    return curate.explore_items(pages(spark, data_dir))


def latest_item_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current items table: the newest version of each set number."""
    name, _ = store_current_items(spark, data_dir)
    return spark.table(name)


def page_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages before unnesting and records after."""
    return curate.count_pages_and_records(pages(spark, data_dir))


def page_previous_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's previous link, with 'Default Value' where it is NULL."""
    return pages(spark, data_dir).select(
        "page_id", fill_default("previous", "Default Value").alias("previousWithoutNulls")
    )


def duplicate_set_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set numbers carried by more than one record, with their counts."""
    records = curate.explode_results(pages(spark, data_dir)).select("set_num")
    return dedup.duplicate_keys(records, "set_num")


def duplicate_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record whose set number is repeated, for review."""
    return dedup.duplicate_rows(curate.review_records(pages(spark, data_dir)), "SetNumber")


def distinct_item_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with exact copies removed; differing versions of a key stay."""
    records = curate.explode_results(pages(spark, data_dir)).select(
        F.col("last_modified_dt").alias("LastModifiedDatetimeOriginal"),
        F.col("name").alias("Name"),
        int_or_null("num_parts").alias("NumberOfPartsInt"),
        F.col("set_img_url").alias("ImageURL"),
        F.col("set_num").alias("SetNumber"),
        F.col("set_url").alias("SetURL"),
    )
    return dedup.distinct_rows(records)


def rank_item_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records, numbered per set number from newest to oldest."""
    records = curate.review_records(pages(spark, data_dir))
    return dedup.number_versions(records, "SetNumber", parse_iso_instant("LastModifiedDatetime"))


def item_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every item over all snapshots, with when it was valid, stored as a table."""
    observed = curate.item_observations(pages(spark, data_dir))
    versions = history.version_history(observed, "SetNumber", "fetched_at", curate.CURATED_COLUMNS, ["page_id", "place"])
    name = new_table_name("item_history")
    tables.save_external_table(versions, name, f"{new_run_dir(spark, 'item_history')}/item_history")
    return spark.table(name)


def catalog_download_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each listing was downloaded completely; files of failed pages are written to a list for fetching again."""
    downloaded = pages(spark, data_dir)
    downloaded.where(F.col("results").isNull()).select(F.col("source_file").alias("value")).write.text(
        f"{new_run_dir(spark, 'download_check')}/fetch_again")
    return curate.listing_completeness(downloaded)


def parts_by_item_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline report: total parts per item type over the current items,
    from raw pages through the stored current items table."""
    name, _ = store_current_items(spark, data_dir)
    return parts_per_type(spark.table(name))


def parts_per_type(items: DataFrame) -> DataFrame:
    return aggregate.sum_by(items, ["MinifigType"], "NumberOfParts", "TotalPartsPerMinifigType").orderBy(
        F.col("TotalPartsPerMinifigType").desc_nulls_last(), "MinifigType"
    )


def items_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of current items per item type."""
    return aggregate.count_by(curate.current_items(pages(spark, data_dir)), ["MinifigType"], "item_count")


def item_lookup(spark: SparkSession, data_dir: str, set_number: str = "mf-00000042") -> DataFrame:
    """The current item with this exact set number (zero or one row).

    The filter is pushed into the scan of the stored table.
    """
    name, _ = store_current_items(spark, data_dir)
    return spark.table(name).where(F.col("SetNumber") == F.lit(set_number))


def approx_distinct_set_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct set numbers over all snapshots."""
    records = curate.explode_results(pages(spark, data_dir)).select("set_num")
    return aggregate.approx_distinct(records, "set_num", "distinct_set_numbers")


def preview_catalog_pages(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """A few whole raw pages, without reading the whole input."""
    return preview_pages(pages(spark, data_dir), n)


def external_table_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """CTAS at a location, describe it, drop the definition, read the files back."""
    run = new_run_dir(spark, "external_items")
    name = new_table_name("external_items")
    location = f"{run}/external_items"
    tables.create_table_as_select(spark, name, curate.curate_items(pages(spark, data_dir)), location=location)
    described = tables.describe_location(spark, name)
    tables.drop_table(spark, name)
    return tables.read_table_path(spark, described)


def managed_items_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """A namespace and a managed table of current items created from a query.

    The namespace keeps its managed tables under its own location, so the
    catalog owns the files and dropping the table removes them.
    """
    run = new_run_dir(spark, "managed")
    namespace = new_table_name("lakeshore")
    tables.create_namespace(spark, namespace, location=f"{run}/{namespace}.db")
    tables.create_table_as_select(spark, f"{namespace}.current_items", curate.current_items(pages(spark, data_dir)))
    return spark.table(f"{namespace}.CURRENT_ITEMS")
