"""Creating, reading and changing file-backed tables.

Tables are Parquet (the format is a parameter) registered in the session
catalog. Changes are rewrite jobs: new rows are written next to the table,
then swapped in, so a failed job leaves the table as it was.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_table_path(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Saves a result at a path; an existing target is an error (no mode given)."""
    df.write.format(fmt).save(path)


def read_table_path(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Reads a table by its location."""
    return spark.read.format(fmt).load(path)


def save_external_table(
    df: DataFrame,
    name: str,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    mode: str = "errorifexists",
) -> None:
    """Writes ``df`` at ``path`` and registers it as table ``name`` at that location.

    Dropping such a table removes only its definition; the files stay.
    """
    writer = df.write.format(fmt).mode(mode).option("path", path)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)


def create_table_as_select(
    spark: SparkSession, name: str, query: DataFrame, fmt: str = "parquet", location: str | None = None
) -> None:
    """``CREATE TABLE name USING fmt [LOCATION ...] AS SELECT ...``; fails if the table exists."""
    view = f"_ctas_src_{uuid.uuid4().hex[:12]}"
    query.createOrReplaceTempView(view)
    try:
        loc = f" LOCATION '{location}'" if location else ""
        spark.sql(f"CREATE TABLE {name} USING {fmt}{loc} AS SELECT * FROM {view}")
    finally:
        spark.catalog.dropTempView(view)


def create_namespace(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Creates a catalog namespace if it is missing."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{loc}")


def describe_location(spark: SparkSession, name: str) -> str:
    """The location a table's files are stored at, from ``DESCRIBE TABLE EXTENDED``."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where(F.col("col_name") == "Location").collect()
    return rows[0]["data_type"]


def drop_table(spark: SparkSession, name: str) -> None:
    spark.sql(f"DROP TABLE IF EXISTS {name}")


def table_location(spark: SparkSession, name: str) -> str:
    return describe_location(spark, name)


def conform_literals(spark: SparkSession, schema: StructType, rows: Sequence[Mapping[str, object]]) -> DataFrame:
    """Literal rows (text for dates and times, None for NULL) cast to ``schema``.

    Text casts follow Spark's ANSI rules, so a malformed literal is an error
    rather than a silent NULL.
    """
    text_schema = StructType.fromDDL(", ".join(f"`{f.name}` string" for f in schema.fields))
    raw = spark.createDataFrame(
        [tuple(None if r.get(f.name) is None else str(r.get(f.name)) for f in schema.fields) for r in rows],
        text_schema,
    )
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def insert_values(spark: SparkSession, table: str, rows: Sequence[Mapping[str, object]]) -> None:
    """Appends literal rows to a table, converting text to the column types."""
    schema = spark.table(table).schema
    conform_literals(spark, schema, rows).write.insertInto(table)


def insert_select(df: DataFrame, table: str, columns: Sequence[str]) -> None:
    """``INSERT INTO table (columns) SELECT ...``: binds ``df`` to the column list by name.

    Table columns outside the list receive NULL.
    """
    target = df.sparkSession.table(table).schema
    exprs = []
    for f in target.fields:
        exprs.append((F.col(f.name) if f.name in columns else F.lit(None)).cast(f.dataType).alias(f.name))
    df.select(*exprs).write.insertInto(table)


@dataclass(frozen=True)
class Layout:
    """How a table's files are laid out: format, partition columns, buckets."""

    fmt: str
    partition_by: tuple[str, ...]
    buckets: int | None = None
    bucket_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()


def _names(text: str) -> tuple[str, ...]:
    return tuple(n.strip().strip("`") for n in text.strip("[]").split(",") if n.strip())


def table_layout(spark: SparkSession, table: str) -> Layout:
    info = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    parts = tuple(c.name for c in spark.catalog.listColumns(table) if c.isPartition)
    buckets = int(info["Num Buckets"]) if info.get("Num Buckets", "").isdigit() else None
    return Layout(
        info.get("Provider", "parquet"),
        parts,
        buckets if buckets and buckets > 0 else None,
        _names(info.get("Bucket Columns", "")),
        _names(info.get("Sort Columns", "")),
    )


def _is_external(spark: SparkSession, table: str) -> bool:
    return spark.catalog.getTable(table).tableType == "EXTERNAL"


def _replace_definition(spark: SparkSession, table: str, location: str,
                        partitions: Sequence[tuple[Row, str]] | None = None) -> None:
    """Gives a partitioned table the location ``location`` and ``partitions`` (by default, those found there).

    The catalog lists each partition with its own path. So a second definition is
    made first and then takes the table's name; if that fails, the old one gets it
    back. A managed table's old version stays registered as ``<table>_replaced_...``,
    since dropping it would delete its files.
    """
    name = lambda label: f"{table.rstrip('`')}_{label}_{uuid.uuid4().hex[:8]}{'`' if table.endswith('`') else ''}"
    fresh, replaced = name("rewrite"), name("replaced")
    external = _is_external(spark, table)
    ddl = spark.sql(f"SHOW CREATE TABLE {table}").first()[0]
    ddl = re.sub(r"^CREATE TABLE .*? \(", lambda _: f"CREATE TABLE {fresh} (", ddl, count=1)
    ddl = re.sub(r"\nLOCATION '[^']*'", "", ddl) + f"\nLOCATION '{location}'"
    spark.sql(ddl)
    if partitions is None:
        spark.sql(f"ALTER TABLE {fresh} RECOVER PARTITIONS")
    else:
        clauses = [f"PARTITION ({_partition_spec(row)}) LOCATION '{_quoted_folder(path)}'" for row, path in partitions]
        for i in range(0, len(clauses), 200):
            spark.sql(f"ALTER TABLE {fresh} ADD {' '.join(clauses[i : i + 200])}")
    spark.sql(f"ALTER TABLE {table} RENAME TO {replaced}")
    try:
        spark.sql(f"ALTER TABLE {fresh} RENAME TO {table}")
    except Exception:
        spark.sql(f"ALTER TABLE {replaced} RENAME TO {table}")
        raise
    if external:
        spark.sql(f"DROP TABLE {replaced}")


def _swap_in(spark: SparkSession, table: str, new_rows: DataFrame, layout: Layout) -> None:
    """Writes ``new_rows`` to a sibling folder in the table's layout, then points the table at it.

    The old files are not touched, so a failure at any step before the switch
    leaves the table unchanged; the previous version stays readable at its
    old location. Partitioning and bucketing are kept.
    """
    location = table_location(spark, table)
    parent = location.rstrip("/").rsplit("/", 1)[0]
    staged = f"{parent}/_rewrite-{uuid.uuid4().hex[:12]}"
    writer = new_rows.write.format(layout.fmt).mode("errorifexists")
    if layout.partition_by:
        writer = writer.partitionBy(*layout.partition_by)
    if layout.buckets:
        # Bucketed files can only be written through a table; a definition is
        # made for the new folder and dropped again, keeping its files.
        writer = writer.bucketBy(layout.buckets, *layout.bucket_by)
        if layout.sort_by:
            writer = writer.sortBy(*layout.sort_by)
        scratch = f"{table.replace('.', '_')}_rewrite_{uuid.uuid4().hex[:8]}"
        writer.option("path", staged).saveAsTable(scratch)
        spark.sql(f"DROP TABLE {scratch}")
    else:
        writer.save(staged)
    if layout.partition_by:
        _replace_definition(spark, table, staged)
    else:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{staged}'")
    spark.catalog.refreshTable(table)


def replace_rows(spark: SparkSession, table: str, new_rows: DataFrame) -> None:
    """Replaces a table's rows with ``new_rows`` (which may read the table itself)."""
    _swap_in(spark, table, new_rows, table_layout(spark, table))


def _quoted_folder(path: str) -> str:
    """A folder as file metadata names it, for use between single quotes."""
    return unquote(path).replace("\\", "\\\\").replace("'", "\\'")


def _partition_spec(partition: Row) -> str:
    text = lambda value: "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return ", ".join(f"`{name}` = {'null' if value is None else text(value)}" for name, value in partition.asDict().items())


def _rewrite_partitions(spark: SparkSession, table: str, layout: Layout, condition: Column, transform) -> None:
    """Rewrites only the partitions holding rows where ``condition`` is true.

    An external table gets a new definition that names the new folders of touched
    partitions and the old ones of all others, and is switched to it in one step.
    A managed table owns its folders, so its partitions are switched (or dropped
    when they end up empty) one by one; a failure part-way leaves some switched.
    What passes through the driver is one row per partition, which the catalog
    lists there anyway.
    """
    current = spark.table(table)
    # One text for all partition values: a filter on it prunes partitions, NULL ones too.
    key = F.to_json(F.struct(*layout.partition_by))
    values = F.struct(*[F.col(name).cast("string").alias(name) for name in layout.partition_by])
    touched = dict(current.where(F.coalesce(condition, F.lit(False))).select(key, values).distinct().collect())
    if not touched:
        return
    location = table_location(spark, table)
    staged = f"{location.rstrip('/').rsplit('/', 1)[0]}/_rewrite-{uuid.uuid4().hex[:12]}"
    transform(current.where(key.isin(list(touched)))).write.format(layout.fmt).mode("errorifexists").partitionBy(
        *layout.partition_by).save(staged)
    folder = F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/[^/]+$", 1)
    written = dict(spark.read.schema(current.schema).format(layout.fmt).load(staged).select(key, folder).distinct().collect())
    if _is_external(spark, table):
        partitions = [
            (row, written.get(partition, path)) for partition, row, path in current.select(key, values, folder).distinct().collect()
            if partition in written or partition not in touched
        ]
        _replace_definition(spark, table, staged, partitions)
        touched = {}
    for partition, row in touched.items():
        if partition in written:
            path = _quoted_folder(written[partition])
            spark.sql(f"ALTER TABLE {table} PARTITION ({_partition_spec(row)}) SET LOCATION '{path}'")
        else:
            spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({_partition_spec(row)})")
    spark.catalog.refreshTable(table)


def _by_partition(spark: SparkSession, table: str, layout: Layout, scope: str | None) -> bool:
    """Whether a change writes only the partitions that it touches."""
    if scope == "table" or not layout.partition_by or layout.buckets:
        return False
    return scope == "partitions" or _is_external(spark, table)


def update_where(spark: SparkSession, table: str, assignments: Mapping[str, Column], condition: Column,
                 scope: str | None = None) -> None:
    """Sets columns on rows where ``condition`` is true; NULL conditions leave the row alone.

    All assignments see the old row. New files are written first and the table is
    switched to them in one step, so a failed run changes nothing. Of a partitioned
    external table only the partitions holding matching rows are written anew, unless
    a partition column is assigned. ``scope="table"`` writes all of it anew, and
    ``scope="partitions"`` spares a managed table that too, at the price of one
    switch for each partition.
    """
    layout = table_layout(spark, table)
    current = spark.table(table)
    hit = F.coalesce(condition, F.lit(False))
    types = {f.name: f.dataType for f in current.schema.fields}

    def transform(rows: DataFrame) -> DataFrame:
        return rows.select(*[
            (F.when(hit, assignments[c].cast(types[c])).otherwise(F.col(c)) if c in assignments else F.col(c)).alias(c)
            for c in rows.columns
        ])

    if _by_partition(spark, table, layout, scope) and not set(assignments) & set(layout.partition_by):
        _rewrite_partitions(spark, table, layout, condition, transform)
    else:
        _swap_in(spark, table, transform(current), layout)


def delete_where(spark: SparkSession, table: str, condition: Column, scope: str | None = None) -> None:
    """Removes rows where ``condition`` is true; rows where it is NULL stay.

    Partitions left without rows disappear. What is written anew, and ``scope``,
    are as for ``update_where``.
    """
    layout = table_layout(spark, table)
    keep = ~F.coalesce(condition, F.lit(False))
    if _by_partition(spark, table, layout, scope):
        _rewrite_partitions(spark, table, layout, condition, lambda rows: rows.where(keep))
    else:
        _swap_in(spark, table, spark.table(table).where(keep), layout)


def delete_matching(spark: SparkSession, table: str, column: str, values: DataFrame) -> None:
    """Removes rows whose ``column`` is among ``values`` (a column of that name), which may be any number.

    The other rows are written to a new folder and the table is switched to it in
    one step. Without ``values``, nothing is written.
    """
    if not values.isEmpty():
        replace_rows(spark, table, spark.table(table).join(values, column, "left_anti").select(*spark.table(table).columns))
