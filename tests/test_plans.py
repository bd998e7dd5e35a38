"""Physical plans: pruning and pushdown reach the scan, joins and aggregates are
the intended ones, and no Python runs where Spark's own operators suffice."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeshore.operators import curate
from lakeshore.plans import access, catalog, changes
from lakeshore.streaming import scores


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_curation_reads_only_needed_columns_and_stays_in_the_jvm(spark, sf0001):
    plan = _plan(curate.current_items(catalog.pages(spark, sf0001)))
    assert "ReadSchema: struct<fetched_at:timestamp,results:array<struct<" in plan
    assert "page_id" not in plan.split("ReadSchema:")[1].split("\n")[0]
    assert not any(node in plan for node in PYTHON_NODES)


def test_page_defaults_read_two_columns(spark, sf0001):
    plan = _plan(catalog.page_previous_default(spark, sf0001))
    assert "ReadSchema: struct<page_id:bigint,previous:string>" in plan


def test_duplicate_rows_use_a_semi_join(spark, sf0001):
    plan = _plan(catalog.duplicate_item_rows(spark, sf0001))
    assert "LeftSemi" in plan


def test_windows_and_dedup_have_no_python(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/score_events.parquet")
    for df in (
        scores.combine_window_partials(scores.window_partials(events, "enqueued_time", "5 seconds")),
        scores.combine_sliding_partials(scores.sliding_partials(events, "enqueued_time"), 20),
        scores.combine_first_copies(scores.first_copy_partials(events)),
        changes.merge_item_changes(catalog.latest_item_versions(spark, sf0001), changes.item_changes(spark, sf0001)),
    ):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES)


def test_sliding_windows_shuffle_events_once(spark, sf0001):
    events = spark.read.parquet(f"{sf0001}/score_events.parquet")
    plan = _plan(scores.combine_sliding_partials(scores.sliding_partials(events, "enqueued_time"), 20))
    assert plan.split("== Initial Plan ==")[-1].count("Exchange") == 1


def test_access_reads_one_scan_for_all_principals(spark, sf0001):
    df = access.read_items_as_principal(spark, sf0001)
    plan = _plan(df)
    assert plan.count("FileScan parquet") == 2  # the warehouse table and the principals
    assert not any(node in plan for node in PYTHON_NODES)
    assert df.where(F.col("user_name").isNull()).count() == 0
