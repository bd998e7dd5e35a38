"""From raw pages to typed, classified item records."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeshore.operators.dedup import latest_per_key
from lakeshore.functions import (
    classify_ignore_case,
    classify_match_case,
    int_or_null,
    iso_calendar_date,
    parse_iso_instant,
)

# Curated item columns, in table order.
CURATED_COLUMNS: tuple[str, ...] = (
    "LastModifiedDatetimeOriginal",
    "LastModifiedDate",
    "LastModifiedDatetime",
    "Name",
    "MinifigType",
    "NumberOfParts",
    "ImageURL",
    "SetNumber",
    "SetURL",
)

# Raw record fields renamed for review queries (time kept as text).
RAW_REVIEW_MAPPING: tuple[tuple[str, str], ...] = (
    ("last_modified_dt", "LastModifiedDatetime"),
    ("name", "Name"),
    ("num_parts", "NumberOfParts"),
    ("set_img_url", "ImageURL"),
    ("set_num", "SetNumber"),
    ("set_url", "SetURL"),
)


def explode_results(pages: DataFrame, keep: Sequence[str] = (), array: str = "results") -> DataFrame:
    """One row per array element with its fields as columns.

    Columns named in ``keep`` are carried from the page; NULL and empty arrays
    give no row.
    """
    return pages.select(*keep, F.explode(array).alias("_record")).select(*keep, "_record.*")


def flatten_struct(df: DataFrame, mapping: Sequence[tuple[str, str]], keep: Sequence[str] = ()) -> DataFrame:
    """Lifts fields to renamed columns: ``mapping`` is (source, new name) pairs."""
    return df.select(*keep, *[F.col(src).alias(dst) for src, dst in mapping])


def curated_columns(
    classify: Callable[[Column], Column] = classify_match_case,
    count_name: str = "NumberOfParts",
) -> dict[str, Column]:
    """The curated expressions over one exploded record, by output name."""
    return {
        "LastModifiedDatetimeOriginal": F.col("last_modified_dt"),
        "LastModifiedDate": iso_calendar_date("last_modified_dt"),
        "LastModifiedDatetime": parse_iso_instant("last_modified_dt"),
        "Name": F.col("name"),
        "MinifigType": classify(F.col("name")),
        count_name: int_or_null("num_parts"),
        "ImageURL": F.col("set_img_url"),
        "SetNumber": F.col("set_num"),
        "SetURL": F.col("set_url"),
    }


def curate_items(pages: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The curated nine-column item records of all pages (one explode, one select).

    Types are parsed strictly but never raise: unparsable times give NULL and
    counts that do not fit an int give NULL. Names are classified
    case-sensitively into Toy, Droid or Other.
    """
    exprs = curated_columns()
    records = explode_results(pages, keep=keep)
    return records.select(*keep, *[exprs[c].alias(c) for c in CURATED_COLUMNS])


def item_observations(pages: DataFrame) -> DataFrame:
    """The curated records with where each was seen: ``fetched_at``, ``page_id`` and its ``place`` on the page."""
    seen = ["fetched_at", "page_id", "place"]
    records = pages.select(*seen[:2], F.posexplode("results").alias("place", "_record")).select(*seen, "_record.*")
    exprs = curated_columns()
    return records.select(*seen, *[exprs[c].alias(c) for c in CURATED_COLUMNS])


def listing_completeness(pages: DataFrame) -> DataFrame:
    """Per listing (the folder of ``source_file``): its pages, failed pages, expected and found records.

    A page without a result list failed; an empty list is no failure. A listing is
    complete when no page failed and it holds as many records as its pages promise.
    A repeated download is a listing of its own.
    """
    folder = F.regexp_extract("source_file", r"(?s)\A(.*)/", 1)
    counted = pages.groupBy(folder.alias("listing")).agg(
        F.count("*").alias("pages"),
        F.count_if(F.col("results").isNull()).alias("failed_pages"),
        F.max("count").alias("expected_records"),
        F.sum(F.coalesce(F.array_size("results"), F.lit(0)).cast("long")).alias("records"),
    )
    complete = (F.col("failed_pages") == 0) & F.col("records").eqNullSafe(F.col("expected_records"))
    return counted.withColumn("is_complete", complete)


def explore_items(pages: DataFrame) -> DataFrame:
    """The exploratory variant: names classified ignoring case (default Unknown),
    the count named ``NumberOfPartsInt`` and placed last."""
    exprs = curated_columns(classify_ignore_case, "NumberOfPartsInt")
    order = [c for c in CURATED_COLUMNS if c != "NumberOfParts"] + ["NumberOfPartsInt"]
    return explode_results(pages).select(*[exprs[c].alias(c) for c in order])


def review_records(pages: DataFrame) -> DataFrame:
    """Raw records with review names: time as text, count as bigint."""
    return flatten_struct(explode_results(pages), RAW_REVIEW_MAPPING)


def count_pages_and_records(pages: DataFrame) -> DataFrame:
    """One row: pages, and records summed over array sizes (NULL arrays count 0)."""
    return pages.agg(
        F.count(F.lit(1)).alias("pages"),
        F.coalesce(F.sum(F.when(F.col("results").isNotNull(), F.size("results"))), F.lit(0))
        .cast("bigint")
        .alias("records"),
    )


def current_items(pages: DataFrame) -> DataFrame:
    """The newest version of each set number over all pages and snapshots.

    Records with a NULL set number are dropped; keys compare exactly. The
    latest parsed time wins (NULL is older than any time), then the page
    fetched last; what remains tied are exact copies.
    """
    records = curate_items(pages, keep=["fetched_at"])
    return latest_per_key(records, "SetNumber", version_order(), CURATED_COLUMNS)


def version_order() -> list[Column]:
    """Preference between versions of an item: a parsed time beats none, a later
    time beats an earlier one, then the page fetched later wins."""
    return [F.col("LastModifiedDatetime").isNotNull(), F.col("LastModifiedDatetime"), F.col("fetched_at")]
