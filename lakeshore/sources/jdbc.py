"""Reading databases over JDBC: tables or queries, in parallel ranges, and table lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_read(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              properties: dict[str, str] | None = None, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int | None = None) -> DataFrame:
    """Reads a database table or query; ``partition_column`` splits the read into parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if query is not None:
        # Spark does not split what is given as a query; a subquery in place of the table it does.
        table = f"({query}) source"
    reader = reader.option("dbtable", table)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower)
            .option("upperBound", upper)
            .option("numPartitions", partitions)
        )
    return reader.load()


# Base tables of a Derby-style catalog: schema and table names, tables only.
DERBY_TABLE_LIST_QUERY = (
    "SELECT t.TABLENAME AS table_name, s.SCHEMANAME AS schema_name, 'U' AS table_type "
    "FROM SYS.SYSTABLES t JOIN SYS.SYSSCHEMAS s ON t.SCHEMAID = s.SCHEMAID WHERE t.TABLETYPE = 'T'"
)


def jdbc_list_tables(spark: SparkSession, url: str, catalog_query: str = DERBY_TABLE_LIST_QUERY,
                     properties: dict[str, str] | None = None) -> DataFrame:
    """Every (schema_name, table_name, table_type) a database lists, read over JDBC."""
    reader = spark.read.format("jdbc").option("url", url).option("query", catalog_query)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
