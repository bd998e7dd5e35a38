"""Edge cases of loads, upserts and parsing: long fields, re-inserted keys, failed loads."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from lakeshore.functions import parse_iso_instant
from lakeshore.operators import identity, warehouse
from lakeshore.operators.changes import apply_summary, summarize_changes
from lakeshore.operators.policy import Mask
from lakeshore.plans import changes as change_plans
from lakeshore.session import new_run_dir, new_table_name
from lakeshore.sources.catalog import read_pages_inferred
from lakeshore.streaming import ingest


def test_fields_of_several_megabytes_load(spark):
    content = 'id,note\n1,"' + "x" * 3_000_000 + '"\n'
    files = spark.createDataFrame([("a.csv", None, content)], "file_path string, landed_at timestamp, content string")
    row = ingest.split_records(files).select(F.length(F.col("fields")[1]).alias("n")).first()
    assert row["n"] == 3_000_000


def test_number_text_has_no_java_suffix(spark):
    texts = spark.createDataFrame([("12.5",), ("12.5d",), ("-3",), (" 4 ",), ("1e3",), ("7f\n",)], "t string")
    found = [r[0] for r in texts.select(ingest._typed(F.col("t"), DoubleType())).collect()]
    assert found == [12.5, None, -3.0, 4.0, 1000.0, None]


def test_new_columns_that_differ_only_by_case_are_one():
    schema = StructType([StructField("id", StringType())])
    assert ingest._new_columns(schema, [["ID", "Zone"], ["zone", "Area"]]) == ["Zone", "Area"]


def test_time_text_with_a_trailing_newline_is_malformed(spark):
    texts = spark.createDataFrame([("2020-05-27T21:47:00Z",), ("2020-05-27T21:47:00Z\n",)], "t string")
    assert [r[0] is None for r in texts.select(parse_iso_instant("t")).collect()] == [False, True]


def test_deleted_and_reinserted_key_survives(spark):
    stored = spark.createDataFrame([("a", "old"), ("b", "old"), ("c", "old")], "k string, v string")
    requests = spark.createDataFrame(
        [("a", "delete", None, 1), ("a", "insert", "new", 2), ("b", "delete", None, 1), ("d", "insert", "new", 1)],
        "key string, action string, v string, at int")
    summary = summarize_changes(requests, "key", "action", ["at"], ["v"])
    value = F.coalesce("v__value", "v")
    result = apply_summary(stored, summary, "k", "key", {"v": value}, {"k": F.col("key"), "v": F.col("v__value")})
    assert sorted(map(tuple, result.collect())) == [("a", "new"), ("c", "old"), ("d", "new")]


def test_only_pages_from_the_latest_merged_time_on_are_read(spark):
    pages = spark.sql("SELECT id AS page_id, timestamp_seconds(id div 2) AS fetched_at FROM range(10)")
    folder, progress = new_run_dir(spark, "pages"), new_run_dir(spark, "progress")
    pages.write.parquet(folder)
    pages.where("page_id < 5").write.parquet(progress)
    new = change_plans.unmerged_pages(spark, spark.read.parquet(folder), progress)
    assert sorted(r["page_id"] for r in new.collect()) == [5, 6, 7, 8, 9]
    assert "GreaterThanOrEqual(fetched_at" in new._jdf.queryExecution().executedPlan().toString()


def test_pages_delivered_late_are_merged(spark):
    pages = spark.sql("SELECT id AS page_id, timestamp_seconds(nullif(id, 3)) AS fetched_at FROM range(10)")
    folder, progress = new_run_dir(spark, "pages"), new_run_dir(spark, "progress")
    pages.write.parquet(folder)
    pages.where("page_id IN (0, 1, 4, 6, 7)").write.parquet(progress)
    new = change_plans.unmerged_pages(spark, spark.read.parquet(folder), progress)
    assert sorted(r["page_id"] for r in new.collect()) == [2, 3, 5, 8, 9]


def test_misfit_files_leave_a_table_as_it_was(spark):
    folder, files, table = new_run_dir(spark, "kept"), new_run_dir(spark, "misfit"), new_table_name("kept")
    spark.sql(f"CREATE TABLE {table} (a INT) USING parquet LOCATION '{folder}'")
    spark.sql(f"INSERT INTO {table} VALUES (1)")
    spark.sql("SELECT 1 AS a, 2 AS b").write.parquet(files)
    with pytest.raises(ValueError):
        warehouse.truncate_reload(spark, table, files, [warehouse.ColumnSpec("a", "int")])
    assert spark.table(table).count() == 1


def test_failed_insert_never_issues_a_key_twice(spark):
    table = new_table_name("keyed")
    identity.create_identity_table(spark, table, "id", "bigint", "v int", new_run_dir(spark, "keyed"))
    failing = spark.sql("SELECT id AS v FROM range(3)")
    with pytest.raises(Exception):
        identity.insert_with_identity(spark, table, failing.withColumn("v", F.lit("text")), ["v"], new_run_dir(spark, "s"))
    identity.insert_with_identity(spark, table, failing, ["v"], new_run_dir(spark, "s"))
    assert min(r["id"] for r in spark.table(table).collect()) == 4


def test_default_masks_follow_the_column_type(spark):
    row = spark.sql("SELECT 'a' AS s, 5 AS n, true AS b, date'2020-01-01' AS d, CAST(NULL AS string) AS e")
    masked = row.select(*[Mask("default").apply(F.col(c), t).alias(c) for c, t in row.dtypes]).first()
    assert (masked["s"], masked["n"], masked["b"], str(masked["d"]), masked["e"]) == ("xxxx", 0, False, "1900-01-01", None)


def test_json_pages_are_read_without_a_schema(spark):
    folder = new_run_dir(spark, "json")
    documents = [{"count": 2, "results": []}, {"count": 3, "next": "p2", "results": [{"name": "12", "num_parts": 4}]}]
    spark.createDataFrame([(json.dumps(d),) for d in documents], "value string").write.text(folder)
    rows = sorted(read_pages_inferred(spark, folder).collect(), key=lambda r: r["count"])
    assert rows[0]["results"] == [] and rows[0]["next"] is None and rows[1]["previous"] is None
    assert rows[1]["results"][0].asDict()["name"] == "12" and rows[1]["results"][0]["set_num"] is None
