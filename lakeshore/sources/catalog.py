"""Downloaded catalogue pages: one row per page holding an array of records."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

logger = logging.getLogger(__name__)

# A page and its nested records.
PAGE_DDL = (
    "page_id bigint, source_file string, fetched_at timestamp, count bigint, "
    "next string, previous string, "
    "results array<struct<last_modified_dt:string, name:string, num_parts:bigint, "
    "set_img_url:string, set_num:string, set_url:string>>"
)


# What a page says of the listing it belongs to, and its records.
LISTING_COLUMNS = ("count", "next", "previous", "results")


def page_schema() -> StructType:
    return StructType.fromDDL(PAGE_DDL)


def read_pages(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads catalogue pages with the declared nested schema.

    ``fmt`` is any file format Spark reads (``parquet``, ``json``, ...); the
    schema is given, so JSON is not inferred and nested fields prune.
    """
    return spark.read.format(fmt).schema(page_schema()).load(path)


def _completed(declared: DataType, inferred: DataType | None) -> DataType:
    """The inferred type, with fields that no document fills taken from the declared one."""
    if isinstance(declared, ArrayType):
        element = inferred.elementType if isinstance(inferred, ArrayType) else None
        return ArrayType(_completed(declared.elementType, element))
    if isinstance(declared, StructType):
        found = {f.name: f.dataType for f in inferred.fields} if isinstance(inferred, StructType) else {}
        return StructType([StructField(f.name, _completed(f.dataType, found.get(f.name))) for f in declared.fields])
    return inferred if inferred is not None else declared


def read_pages_inferred(spark: SparkSession, path: str, columns: Sequence[str] = LISTING_COLUMNS) -> DataFrame:
    """Reads JSON pages whose schema nobody declared, one document per line.

    Names, nesting and types are inferred from all documents and logged. A field
    that no document fills is read as NULL in the type it has in ``PAGE_DDL``.
    """
    inferred = spark.read.json(path).schema
    logger.info("inferred page schema: %s", inferred.simpleString())
    wanted = StructType([f for f in page_schema().fields if f.name in columns])
    return spark.read.schema(_completed(wanted, inferred)).json(path)


def preview_pages(pages: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` whole pages, reading only as much input as needed."""
    return pages.limit(n)
