"""Incremental loading of landed CSV files into a registered table.

The landing zone is read as a stream of files (path, arrival time, content),
either a Parquet table of files or a ``binaryFile`` folder stream. For each
micro-batch:

1. files already loaded are skipped (a progress record of loaded paths);
2. files are split into CSV records (quoted commas, doubled quotes and newlines,
   CRLF, a byte-order mark), long ones by several tasks;
3. header names bind to the stored schema exactly and by name; values are
   typed with ``try_cast``; values that do not parse and columns the schema
   lacks go to ``_rescued_data``, a JSON object in header order;
4. the rows, with ``source_file`` and ``processing_time``, are written to the
   table's folder for that batch, replacing it if the batch runs again.

The schema is stored on the first run and read back on later runs; with
``evolve=True`` new header names become new string columns of the stored
schema and of the table, while rows already stored are not rewritten.
"""

from __future__ import annotations

import csv
import io
import json
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lakeshore import storage
from lakeshore.functions import parse_iso_instant
from lakeshore.operators.export import infer_types
from lakeshore.operators.tables import table_location

# The stock-count files' columns and types.
STOCK_COUNT_SCHEMA = StructType([
    StructField("count_id", LongType()),
    StructField("set_num", StringType()),
    StructField("store_code", StringType()),
    StructField("quantity", IntegerType()),
    StructField("unit_price", DoubleType()),
    StructField("counted_at", TimestampType()),
])

LANDED_FILE_DDL = "file_id bigint, file_path string, landed_at timestamp, content string"

PARTS_DDL = "file_path string, landed_at timestamp, part int, header array<string>, content string"
RECORDS_DDL = "file_path string, landed_at timestamp, header array<string>, fields array<string>"


@dataclass(frozen=True)
class IngestPaths:
    """Where an ingestion keeps its checkpoint, schema and progress, and at first its table files.

    Batches are written to wherever the table is by then, as a deletion moves it.
    """

    table_path: str
    checkpoint: str
    schema_location: str

    @property
    def progress(self) -> str:
        return f"{self.checkpoint}/_loaded_files"


# What one batch reads at most, so that a first run over a full landing zone goes in steps.
BATCH_BYTES = 100 << 30


def read_landed_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Landed files as a stream of (file_path, landed_at, content) rows."""
    files = spark.readStream.schema(LANDED_FILE_DDL).option("maxBytesPerTrigger", batch_bytes).parquet(storage.stream_source_path(spark, path))
    return files.select("file_path", "landed_at", "content")


def read_landing_folder_stream(spark: SparkSession, folder: str, glob: str = "*.csv",
                               batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Files arriving in a folder as the same (file_path, landed_at, content) rows."""
    files = (
        spark.readStream.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True)
        .option("maxBytesPerTrigger", batch_bytes).load(folder)
    )
    return files.select(F.col("path").alias("file_path"), F.col("modificationTime").alias("landed_at"),
                        F.decode("content", "UTF-8").alias("content"))


def record_borders(content: bytes, part_bytes: int) -> Iterator[int]:
    """Offsets that cut CSV text into parts of whole records, about ``part_bytes`` each.

    A line break ends a record where an even number of quotes stands before it. This
    holds while every quote that opens a field is the field's first character; from
    the first one that is not, the rest of the text stays in one part.
    """
    everything, quotes_before = np.frombuffer(content, np.uint8), 0
    for at in range(0, len(content), part_bytes):
        block = everything[at : at + part_bytes]
        quotes = np.flatnonzero(block == ord('"'))
        opening = quotes[quotes_before % 2 :: 2]
        inside_field = (at + opening > 0) & ~np.isin(everything[at + opening - 1], list(b',\r\n"'))
        known = opening[inside_field][0] if inside_field.any() else len(block)
        breaks = np.flatnonzero(block[:known] == ord("\n"))
        ends = breaks[(quotes_before + np.searchsorted(quotes, breaks)) % 2 == 0]
        if at and len(ends):
            yield at + int(ends[0]) + 1
        if known < len(block):
            return
        quotes_before += len(quotes)


def _read_csv(text: str) -> Iterator[list[str]]:
    csv.field_size_limit(sys.maxsize)  # fields may be as long as their file
    return filter(None, csv.reader(io.StringIO(text, newline="")))


def _file_parts(part_bytes: int):
    """Parts of each file; ``header`` is NULL up to the part that begins with it."""
    def parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, landed, text in zip(batch["file_path"], batch["landed_at"], batch["content"]):
                content, header, start = text.encode(), None, 0
                for number, end in enumerate(chain(record_borders(content, part_bytes), [len(content)])):
                    part = content[start:end].decode()
                    yield pd.DataFrame({"file_path": [path], "landed_at": [landed], "part": [number],
                                        "header": [header], "content": [part]})
                    header, start = header or next(_read_csv(part), None), end

    return parts


def _part_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for path, landed, header, text in zip(batch["file_path"], batch["landed_at"], batch["header"], batch["content"]):
            records = _read_csv(text)
            header = next(records, None) if header is None else list(header)
            fields = list(records)
            if fields:
                yield pd.DataFrame({"file_path": path, "landed_at": landed, "header": [header] * len(fields), "fields": fields})


def split_records(files: DataFrame, part_bytes: int = 1 << 25) -> DataFrame:
    """One row per CSV data record of every file (header lines and empty lines excluded).

    Files of up to ``part_bytes`` are parsed where they are read. Longer ones are cut
    between records, and their parts are dealt to tasks. A file without content has no records.
    """
    text, size = F.col("content"), F.octet_length("content")
    unmarked = F.when(text.startswith("\ufeff"), F.substring(text, F.lit(2), F.length(text))).otherwise(text)
    files = files.select("file_path", "landed_at", unmarked.alias("content"))
    short = files.where(size <= part_bytes).withColumn("header", F.lit(None).cast("array<string>"))
    parts = files.where(size > part_bytes).mapInPandas(_file_parts(part_bytes), PARTS_DDL)
    return short.unionByName(parts.repartition("file_path", "part").drop("part")).select(
        "file_path", "landed_at", "header", "content").mapInPandas(_part_records, RECORDS_DDL)


NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def _typed(raw: Column, data_type) -> Column:
    name = data_type.simpleString()
    if name == "string":
        return raw
    if name == "timestamp":
        return parse_iso_instant(raw)
    if isinstance(data_type, NumericType):
        # Spark's cast also takes suffixes such as the d in 12.5d.
        return F.when(raw.rlike(NUMBER_PATTERN), raw.try_cast(data_type))
    return raw.try_cast(data_type)


def _json_string(c: Column) -> Column:
    # A JSON string literal for c: to_json of a one-element array, brackets removed.
    j = F.to_json(F.array(c))
    return F.substring(j, F.lit(2), F.length(j) - F.lit(2))


def bind_records(records: DataFrame, schema: StructType, keep: Sequence[str] = ()) -> DataFrame:
    """Typed schema columns and ``_rescued_data`` from header-named text fields, then ``keep`` as it is.

    Empty and absent fields are NULL. A non-empty value that does not parse as
    its column's type, and any field whose header name the schema lacks
    (names compare exactly), is kept as text in ``_rescued_data``.
    """
    h, v = F.col("header"), F.col("fields")
    cols = []
    for f in schema.fields:
        pos = F.array_position(h, F.lit(f.name))
        raw = F.nullif(F.when(pos > 0, F.try_element_at(v, pos.cast("int"))), F.lit(""))
        cols.append(_typed(raw, f.dataType).alias(f.name))

    def fails(entry: Column) -> Column:
        name, value = entry["name"], entry["value"]
        known = F.lit(False)
        bad = F.lit(False)
        for f in schema.fields:
            is_this = name == F.lit(f.name)
            known = known | is_this
            if f.dataType.simpleString() != "string":
                parsed = _typed(F.nullif(value, F.lit("")), f.dataType)
                bad = bad | (is_this & value.isNotNull() & (value != F.lit("")) & parsed.isNull())
        return (~F.coalesce(known, F.lit(False))) | bad

    indexed = F.transform(
        v, lambda x, i: F.struct(F.coalesce(F.try_element_at(h, i + 1), F.concat(F.lit("_c"), i.cast("string"))).alias("name"),
                                 x.alias("value"))
    )
    rescued = F.filter(indexed, fails)
    entries = F.transform(rescued, lambda e: F.concat(_json_string(e["name"]), F.lit(":"), F.coalesce(_json_string(e["value"]), F.lit("null"))))
    rescued_json = F.when(F.size(rescued) > 0, F.concat(F.lit("{"), F.array_join(entries, ","), F.lit("}")))
    return records.select(*cols, rescued_json.alias("_rescued_data"), F.col("file_path").alias("source_file"),
                          *keep)


SCHEMA_SUFFIX = ".schema.json"


def load_schema(spark: SparkSession, location: str, initial: StructType) -> StructType:
    """The latest stored schema, or ``initial`` stored now as version 0 when none exists.

    Each change of the schema is stored as a new numbered version.
    """
    latest = storage.latest_version(spark, location, SCHEMA_SUFFIX)
    if latest is None:
        storage.write_version(spark, location, 0, initial.json(), SCHEMA_SUFFIX)
        return initial
    return StructType.fromJson(json.loads(latest[1]))


def stored_schema(spark: SparkSession, location: str) -> StructType | None:
    latest = storage.latest_version(spark, location, SCHEMA_SUFFIX)
    return None if latest is None else StructType.fromJson(json.loads(latest[1]))


def infer_schema(records: DataFrame) -> StructType:
    """Column names from the headers (in order of first arrival) and types inferred
    from the values, for a first run with no declared schema."""
    firsts = records.groupBy("header").agg(F.min(F.struct("landed_at", "file_path")).alias("_first"))
    names: list[str] = []
    for row in firsts.orderBy("_first").collect():
        names.extend(n for n in row["header"] if n not in names)
    h, v = F.col("header"), F.col("fields")
    text = records.select(*[
        F.nullif(F.when(F.array_position(h, F.lit(n)) > 0,
                        F.try_element_at(v, F.array_position(h, F.lit(n)).cast("int"))), F.lit("")).alias(n)
        for n in names
    ])
    typed = infer_types(text)
    return StructType([StructField(f.name, f.dataType, True) for f in typed.schema.fields])


def store_schema(spark: SparkSession, location: str, schema: StructType) -> None:
    latest = storage.latest_version(spark, location, SCHEMA_SUFFIX)
    storage.write_version(spark, location, 0 if latest is None else latest[0] + 1, schema.json(), SCHEMA_SUFFIX)


def _new_columns(schema: StructType, headers: Sequence[Sequence[str]]) -> list[str]:
    folded = {f.name.lower() for f in schema.fields}
    found = []
    for header in headers:
        for name in header:
            if name.lower() not in folded:
                folded.add(name.lower())
                found.append(name)
    return found


def table_columns(schema: StructType, extra: Sequence[str] = ()) -> StructType:
    """The table's columns: the file columns, then rescue and lineage columns, then evolved ones."""
    base = [f for f in schema.fields if f.name not in extra]
    tail = [StructField(n, StringType(), True) for n in extra]
    return StructType(
        base
        + [StructField("_rescued_data", StringType(), True),
           StructField("source_file", StringType(), True),
           StructField("processing_time", TimestampType(), True)]
        + tail
    )


def create_ingest_table(spark: SparkSession, table: str, paths: IngestPaths, schema: StructType,
                        evolved: Sequence[str] = ()) -> None:
    """Registers the ingest table over its folder (one sub-folder per batch)."""
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in table_columns(schema, evolved).fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({cols}) USING parquet "
        f"OPTIONS (recursiveFileLookup 'true') LOCATION '{paths.table_path}'"
    )


def _loaded_paths(spark: SparkSession, paths: IngestPaths, before_batch: int) -> DataFrame:
    if not storage.exists(spark, paths.progress):
        return spark.createDataFrame([], "file_path string")
    done = spark.read.parquet(paths.progress)
    return done.where(F.col("batch_id") < before_batch).select("file_path")


def _batch_handler(table: str, paths: IngestPaths, evolve: bool, declared: StructType | None):
    def handle(files: DataFrame, batch_id: int) -> None:
        spark = files.sparkSession
        fresh = files.join(_loaded_paths(spark, paths, batch_id), "file_path", "left_anti")
        staged = f"{paths.checkpoint}/_records/batch_id={batch_id}"
        split_records(fresh).write.mode("overwrite").parquet(staged)
        records = spark.read.parquet(staged)
        schema = stored_schema(spark, paths.schema_location)
        if schema is None:
            schema = load_schema(spark, paths.schema_location, declared if declared is not None else infer_schema(records))
        evolved = [f.name for f in schema.fields if f.metadata.get("evolved")]
        create_ingest_table(spark, table, paths, schema, evolved)
        if evolve:
            headers = [r[0] for r in records.select("header").distinct().collect()]
            added = _new_columns(schema, headers)
            if added:
                schema = StructType(
                    schema.fields + [StructField(n, StringType(), True, {"evolved": True})
                                     for n in added])
                store_schema(spark, paths.schema_location, schema)
                spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({', '.join(f'`{n}` string' for n in added)})")
                evolved += added
        bound = bind_records(records, schema).withColumn("processing_time", F.current_timestamp())
        out = table_columns(schema, evolved)
        bound.select(*[F.col(f.name) for f in out.fields]).write.mode("overwrite").parquet(
            f"{table_location(spark, table)}/batch-{batch_id:08d}")
        fresh.select("file_path").write.mode("overwrite").parquet(f"{paths.progress}/batch_id={batch_id}")
        spark.catalog.refreshTable(table)

    return handle


def ingest(spark: SparkSession, files: DataFrame, table: str, paths: IngestPaths, evolve: bool = False,
           processing_time: str | None = None, schema: StructType | None = STOCK_COUNT_SCHEMA) -> None:
    """Loads the waiting landed files once each into ``table``, then stops.

    ``files`` is a stream from ``read_landed_stream`` or
    ``read_landing_folder_stream``. ``schema`` is stored on the first run;
    with ``schema=None`` the first run infers it from the files it loads. A
    stored schema always wins on later runs. With ``processing_time`` the
    query keeps polling instead of stopping (and is returned running by
    ``start_ingest``).
    """
    query = start_ingest(spark, files, table, paths, evolve, processing_time, schema)
    if processing_time is None:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)


def start_ingest(spark: SparkSession, files: DataFrame, table: str, paths: IngestPaths, evolve: bool = False,
                 processing_time: str | None = None, schema: StructType | None = STOCK_COUNT_SCHEMA):
    known = stored_schema(spark, paths.schema_location)
    if known is None and schema is not None:
        known = load_schema(spark, paths.schema_location, schema)
    if known is not None:
        evolved = [f.name for f in known.fields if f.metadata.get("evolved")]
        create_ingest_table(spark, table, paths, known, evolved)
    writer = files.writeStream.foreachBatch(_batch_handler(table, paths, evolve, schema)).option(
        "checkpointLocation", f"{paths.checkpoint}/stream")
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def rescued_value_counts(ingested: DataFrame) -> DataFrame:
    """Per rescued key: rows whose ``_rescued_data`` holds it and the files they came from."""
    keyed = ingested.where(F.col("_rescued_data").isNotNull()).select(
        F.explode(F.array_distinct(F.json_object_keys("_rescued_data"))).alias("column_name"), "source_file"
    )
    per_file = keyed.groupBy("column_name", "source_file").agg(F.count(F.lit(1)).alias("_n"))
    return per_file.groupBy("column_name").agg(
        F.sum("_n").cast("bigint").alias("line_count"), F.count(F.lit(1)).alias("file_count")
    )


def landed_inventory(files: DataFrame) -> DataFrame:
    """Path, byte size (UTF-8) and arrival time of each landed file, without content."""
    return files.select(F.col("file_path").alias("path"), F.octet_length("content").cast("bigint").alias("size"),
                        F.col("landed_at").alias("modification_time"))


def folder_inventory(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """The same listing for a real folder, from file metadata only (content is not read)."""
    return (
        spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(root)
        .select(F.col("path"), F.col("length").alias("size"), F.col("modificationTime").alias("modification_time"))
    )
