"""Reading files by path: SQL on a path and dated folders chosen by run parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeshore.storage import escape_glob


def scan_sql_on_path(spark: SparkSession, fmt: str, path: str) -> DataFrame:
    """``SELECT * FROM fmt.`path```: queries files without registering a table.

    Reader options cannot be given this way, so CSV comes back with ``_c0...``
    columns and the header as a data row.
    """
    quoted = escape_glob(path).replace("`", "``")
    return spark.sql(f"SELECT * FROM {fmt}.`{quoted}`")


def dated_folder(root: str, run_date: dt.date, pattern: str = "Year={y:04d}/Month={m:02d}/Day={d:02d}") -> str:
    """The folder of one run date under ``root``."""
    return f"{root.rstrip('/')}/{pattern.format(y=run_date.year, m=run_date.month, d=run_date.day)}"


def scan_parameterized(spark: SparkSession, root: str, run_date: dt.date, name: str, fmt: str = "parquet",
                       **options: object) -> DataFrame:
    """Reads file or folder ``name`` of one run date's folder, keeping the folder's
    Year, Month and Day as columns (partition discovery from ``root``)."""
    reader = spark.read.format(fmt).option("basePath", root)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(escape_glob(f"{dated_folder(root, run_date)}/{name}"))
