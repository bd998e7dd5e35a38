"""Loading curated files into declared warehouse tables.

A declaration gives each column's type, maximum text length, whether it is
required, and millisecond precision for times. Rows that do not fit are not
cast into wrong values: they are set aside, with the first failing column, in
a quarantine table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType

from lakeshore.functions import round_half_up_millis
from lakeshore.functions.casting import fits_int, fits_smallint


@dataclass(frozen=True)
class ColumnSpec:
    """One declared column: name, Spark type, text length limit, required, ms precision."""

    name: str
    type: str
    max_length: int | None = None
    required: bool = False
    millis: bool = False

    def does_not_fit(self, c: Column) -> Column:
        """True where a non-NULL value is too long or out of the type's range."""
        checks = []
        if self.max_length is not None:
            checks.append(F.char_length(c) > self.max_length)
        if self.type == "smallint":
            checks.append(~fits_smallint(c))
        if self.type == "int":
            checks.append(~fits_int(c))
        out = F.lit(False)
        for chk in checks:
            out = out | F.coalesce(chk, F.lit(False))
        return out

    def violation(self, c: Column) -> Column:
        """True where the value cannot be stored in this column."""
        return (c.isNull() | self.does_not_fit(c)) if self.required else self.does_not_fit(c)

    def conform(self, c: Column) -> Column:
        value = round_half_up_millis(c) if self.millis else c
        return value.cast(self.type)

    def ddl(self) -> str:
        """Column definition for ``CREATE TABLE``, e.g. ``Name VARCHAR(255) NOT NULL``."""
        t = f"VARCHAR({self.max_length})" if self.type == "string" and self.max_length else self.type.upper()
        return f"{self.name} {t}{' NOT NULL' if self.required else ''}"

    def field(self) -> StructField:
        return StructField(self.name, DataType.fromDDL(self.type), not self.required)


# The warehouse item table, in its own column order.
WAREHOUSE_ITEMS: tuple[ColumnSpec, ...] = (
    ColumnSpec("SetNumber", "string", max_length=50, required=True),
    ColumnSpec("LastModifiedDatetime", "timestamp", required=True, millis=True),
    ColumnSpec("Name", "string", max_length=255, required=True),
    ColumnSpec("NumberOfParts", "smallint", required=True),
    ColumnSpec("MinifigType", "string", max_length=50),
)


def create_declared_table(spark: SparkSession, name: str, specs: Sequence[ColumnSpec], fmt: str = "parquet",
                          location: str | None = None) -> None:
    """Creates an empty table with the declared columns (lengths are checked on insert)."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE {name} ({', '.join(s.ddl() for s in specs)}) USING {fmt}{loc}")


def schema_of(specs: Sequence[ColumnSpec]) -> StructType:
    return StructType([s.field() for s in specs])


def first_violation(specs: Sequence[ColumnSpec]) -> Column:
    """Name of the first declared column the row fails, or NULL if it fits."""
    out = None
    for s in specs:
        cond = s.violation(F.col(s.name))
        out = F.when(cond, F.lit(s.name)) if out is None else out.when(cond, F.lit(s.name))
    return out if out is not None else F.lit(None).cast("string")


def check_declared(df: DataFrame, specs: Sequence[ColumnSpec], reject_name: str = "reject_column") -> DataFrame:
    """``df`` with the first failing column of each row (NULL when the row fits)."""
    return df.withColumn(reject_name, first_violation(specs))


def conform_to_schema(df: DataFrame, specs: Sequence[ColumnSpec]) -> tuple[DataFrame, DataFrame]:
    """Splits rows into (accepted rows in declared order and types, rejected rows).

    Rejected rows keep their original columns plus ``reject_column``.
    """
    checked = check_declared(df, specs)
    accepted = checked.where(F.col("reject_column").isNull()).select(
        *[s.conform(F.col(s.name)).alias(s.name) for s in specs]
    )
    rejected = checked.where(F.col("reject_column").isNotNull())
    return accepted, rejected


def narrow_view(df: DataFrame, specs: Sequence[ColumnSpec]) -> DataFrame:
    """Reads ``df`` through declared types: a value that does not fit reads as NULL.

    Nothing is wrapped or cut; times with ms precision are rounded half up.
    """
    return df.select(*[F.when(~s.does_not_fit(F.col(s.name)), s.conform(F.col(s.name))).alias(s.name) for s in specs])


# Curated items as declared over stored Parquet files: text up to 255
# characters, counts as smallint, times at millisecond precision.
EXTERNAL_PARQUET_ITEMS: tuple[ColumnSpec, ...] = (
    ColumnSpec("LastModifiedDatetimeOriginal", "string", max_length=255),
    ColumnSpec("LastModifiedDate", "date"),
    ColumnSpec("LastModifiedDatetime", "timestamp", millis=True),
    ColumnSpec("Name", "string", max_length=255),
    ColumnSpec("MinifigType", "string", max_length=255),
    ColumnSpec("NumberOfParts", "smallint"),
    ColumnSpec("ImageURL", "string", max_length=255),
    ColumnSpec("SetNumber", "string", max_length=255),
    ColumnSpec("SetURL", "string", max_length=255),
)


def external_csv_view(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """All-text columns over quoted CSV files, bound by position; no header line is skipped.

    An unquoted empty field reads as NULL, a quoted empty one as empty text.
    """
    from lakeshore.operators.export import csv_reader
    from lakeshore.storage import escape_glob

    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return csv_reader(spark).schema(schema).option("header", False).csv(escape_glob(path))


def _fits_by_position(source: StructType, target: StructType) -> str | None:
    if len(source.fields) != len(target.fields):
        return f"{len(source.fields)} columns given, {len(target.fields)} declared"
    for i, (s, t) in enumerate(zip(source.fields, target.fields)):
        if s.dataType != t.dataType:
            return f"column {i + 1} is {s.dataType.simpleString()}, declared {t.dataType.simpleString()}"
    return None


def copy_into(spark: SparkSession, table: str, path: str, specs: Sequence[ColumnSpec], fmt: str = "parquet") -> None:
    """Bulk-appends files to an existing table, binding columns by position.

    The files' column count and types must match the declaration, and every
    row must fit it; otherwise nothing is appended. The append is one write
    job, committed as a whole.
    """
    _fitting_rows(spark, table, path, specs, fmt).write.insertInto(table)


def _fitting_rows(spark: SparkSession, table: str, path: str, specs: Sequence[ColumnSpec], fmt: str) -> DataFrame:
    staged = spark.read.format(fmt).load(path)
    target = schema_of(specs)
    problem = _fits_by_position(staged.schema, target)
    if problem:
        raise ValueError(f"cannot copy {path} into {table}: {problem}")
    positional = staged.toDF(*[s.name for s in specs])
    accepted, rejected = conform_to_schema(positional, specs)
    bad = rejected.select("reject_column").limit(1).collect()
    if bad:
        raise ValueError(f"cannot copy {path} into {table}: a row does not fit column {bad[0][0]}")
    return accepted


def truncate_reload(spark: SparkSession, table: str, path: str, specs: Sequence[ColumnSpec], fmt: str = "parquet"
                    ) -> None:
    """Empties a table, keeping its definition and location, then appends the files once.

    Files that do not fit leave the table as it was.
    """
    rows = _fitting_rows(spark, table, path, specs, fmt)
    spark.sql(f"TRUNCATE TABLE {table}")
    rows.write.insertInto(table)


def staged_append(spark: SparkSession, df: DataFrame, table: str, staging_dir: str) -> None:
    """Appends ``df`` to a table by staging files first, then loading the staged
    files in append mode; the table is never overwritten."""
    df.write.mode("errorifexists").parquet(staging_dir)
    spark.read.parquet(staging_dir).write.mode("append").insertInto(table)


def jdbc_append(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Appends rows to a database table over JDBC (append mode only)."""
    df.write.mode("append").jdbc(url, table, properties=properties or {})
