"""Inserts, updates, deletes, upserts, partitions, snapshot merges and stored reports."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshore.functions import classify_match_case
from lakeshore.operators import result_cache, tables
from lakeshore.plans import catalog, catalog_sql, changes, changes_sql
from tests.compare import assert_same_rows, duckdb_over, rows_of

SQL_CHECKED = [
    ("insert_literal_item", changes_sql.INSERTED_LITERAL_SQL),
    ("update_items_where", changes_sql.UPDATED_ITEMS_SQL),
    ("delete_items_where", changes_sql.DELETED_ITEMS_SQL),
    ("partition_items_by_month", changes_sql.ITEMS_BY_MONTH_SQL),
    ("items_for_month", changes_sql.ITEMS_FOR_MONTH_SQL),
    ("merge_snapshot_into_current", catalog_sql.CURRENT_ITEMS_SQL),
    ("parts_by_type_cached", catalog_sql.PARTS_PER_TYPE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j for j, _ in SQL_CHECKED])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(changes, job)(spark, data_dir), duckdb_over(data_dir), sql)


def test_insert_grows_table_by_one(spark, sf0001):
    name, _ = catalog.store_curated_items(spark, sf0001)
    before = rows_of(spark.table(name))
    tables.insert_values(spark, name, [changes.LITERAL_ITEM])
    after = rows_of(spark.table(name))
    assert sum(after.values()) == sum(before.values()) + 1
    assert not (before - after)


def test_failed_update_leaves_table(spark, sf0001):
    name, _ = catalog.store_current_items(spark, sf0001)
    before = rows_of(spark.table(name))
    with pytest.raises(Exception):
        tables.update_where(spark, name, {"NumberOfParts": F.raise_error(F.lit("boom"))}, F.lit(True))
    assert rows_of(spark.table(name)) == before


def test_null_condition_leaves_row(spark, sf0001):
    name, _ = catalog.store_current_items(spark, sf0001)
    before = rows_of(spark.table(name))
    tables.update_where(spark, name, {"Name": F.lit("x")}, F.lit(None).cast("boolean"))
    tables.delete_where(spark, name, F.lit(None).cast("boolean"))
    assert rows_of(spark.table(name)) == before


def test_delete_removes_emptied_partitions(spark, sf0001, tmp_path):
    items = changes.with_year_month(catalog.latest_item_versions(spark, sf0001))
    from lakeshore.operators import layout

    layout.write_partitioned(items, "months_check", str(tmp_path / "m"), ["Year", "Month"])
    one = items.where("Year IS NOT NULL").select("Year", "Month").first()
    cond = (F.col("Year") == one["Year"]) & (F.col("Month") == one["Month"])
    tables.delete_where(spark, "months_check", cond)
    parts = [r[0] for r in spark.sql("SHOW PARTITIONS months_check").collect()]
    assert f"Year={one['Year']}/Month={one['Month']}" not in parts
    assert spark.table("months_check").where(cond).count() == 0
    spark.sql("DROP TABLE months_check")


def test_items_for_month_reads_one_partition(spark, sf0001):
    plan = changes.items_for_month(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(Year" in plan and "(Month" in plan


def _fold_changes(current: dict, change_rows) -> dict:
    """Brute force: apply each change in order, one at a time."""
    state = {k: dict(v) for k, v in current.items()}
    for ch in sorted(change_rows, key=lambda r: (r["requested_at"], r["change_id"])):
        key, act = ch["set_num"], ch["action"]
        if act == "delete":
            state.pop(key, None)
            continue
        if key not in state:
            if act == "update":
                continue
            state[key] = {"Name": ch["name"], "parts": ch["num_parts"], "time": ch["last_modified"], "img": None}
            continue
        row = state[key]
        for src, dst in (("name", "Name"), ("num_parts", "parts"), ("last_modified", "time")):
            if ch[src] is not None:
                row[dst] = ch[src]
    return state


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_apply_changes_matches_sequential_fold(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    current = {
        r["SetNumber"]: {"Name": r["Name"], "parts": r["NumberOfParts"], "time": r["LastModifiedDatetimeOriginal"],
                         "img": r["ImageURL"]}
        for r in catalog.latest_item_versions(spark, data_dir).collect()
    }
    requested = {r["change_id"]: r for r in changes.item_changes(spark, data_dir).collect()}.values()
    want = _fold_changes(current, requested)
    got = {r["SetNumber"]: r for r in changes.apply_item_changes(spark, data_dir).collect()}
    assert set(got) == set(want)
    for key, w in want.items():
        g = got[key]
        parts = w["parts"] if w["parts"] is None or -(2**31) <= w["parts"] < 2**31 else None
        assert (g["Name"], g["NumberOfParts"], g["LastModifiedDatetimeOriginal"]) == (w["Name"], parts, w["time"]), key
        if key not in current or g["ImageURL"] is None:
            assert g["ImageURL"] is None or g["ImageURL"] == w["img"]
    typed = changes.apply_item_changes(spark, data_dir)
    assert typed.where(classify_match_case("Name") != F.col("MinifigType")).count() == 0


def test_apply_changes_twice_gives_same_table(spark, sf0001):
    name, _ = catalog.store_current_items(spark, sf0001)
    req = changes.item_changes(spark, sf0001)
    tables.replace_rows(spark, name, changes.merge_item_changes(spark.table(name), req))
    once = rows_of(spark.table(name))
    again = changes.merge_item_changes(catalog.latest_item_versions(spark, sf0001), req)
    assert rows_of(again) == once


def test_merge_in_several_runs(spark, odd, tmp_path):
    all_pages = catalog.pages(spark, odd)
    ids = sorted(r[0] for r in all_pages.select("page_id").collect())
    table = "merge_runs_check"
    empty = spark.createDataFrame([], ", ".join(
        f"{f.name} {f.dataType.simpleString()}" for f in catalog.latest_item_versions(spark, odd).schema.fields
    ) + ", fetched_at timestamp")
    tables.save_external_table(empty, table, str(tmp_path / "t"))
    progress = str(tmp_path / "progress")
    half = all_pages.where(F.col("page_id") <= ids[len(ids) // 2])
    assert changes.merge_new_pages(spark, half, table, progress) > 0
    assert changes.merge_new_pages(spark, all_pages, table, progress) > 0
    before = rows_of(spark.table(table))
    assert changes.merge_new_pages(spark, all_pages, table, progress) == 0
    assert rows_of(spark.table(table)) == before
    assert_same_rows(spark.table(table).drop("fetched_at"), duckdb_over(odd), catalog_sql.CURRENT_ITEMS_SQL)
    spark.sql(f"DROP TABLE {table}")


def test_result_cache_miss_hit_miss(spark, sf0001, tmp_path):
    name, _ = catalog.store_current_items(spark, sf0001)
    root = str(tmp_path / "cache")
    runs = [result_cache.materialize_result(spark, catalog.parts_per_type(spark.table(name)), "r", root)]
    runs.append(result_cache.materialize_result(spark, catalog.parts_per_type(spark.table(name)), "r", root))
    tables.update_where(spark, name, {"Name": F.col("Name")}, F.lit(False))
    runs.append(result_cache.materialize_result(spark, catalog.parts_per_type(spark.table(name)), "r", root))
    assert [r.status for r in runs] == ["miss", "hit", "miss"]
    assert rows_of(runs[0].result) == rows_of(runs[1].result) == rows_of(runs[2].result)
    log = result_cache.run_log(spark, root, "r").orderBy("finished_at").collect()
    assert [r["status"] for r in log] == ["miss", "hit", "miss"]


def test_year_month_are_utc_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = spark.createDataFrame([("2025-01-01T02:00:00Z",)], "t string").select(
            F.col("t").cast("timestamp").alias("LastModifiedDatetime"))
        row = changes.with_year_month(df).collect()[0]
        assert (row["Year"], row["Month"]) == (2025, 1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_each_partition_holds_only_its_month(spark, odd):
    df = changes.partition_items_by_month(spark, odd)
    tagged = df.select(
        "Year", "Month",
        F.regexp_extract(F.col("_metadata.file_path"), r"Year=([^/]+)/", 1).alias("y"),
        F.regexp_extract(F.col("_metadata.file_path"), r"Month=([^/]+)/", 1).alias("m"),
    )
    wrong = tagged.where(
        ~(F.coalesce(F.col("Year").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")) == F.col("y"))
        | ~(F.coalesce(F.col("Month").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")) == F.col("m")))
    assert wrong.count() == 0
    assert df.select("SetNumber").distinct().count() == df.count()


def test_partition_scoped_rewrite_touches_only_matching_partitions(spark, sf001, tmp_path):
    from lakeshore.operators import layout

    items = changes.with_year_month(catalog.latest_item_versions(spark, sf001))
    layout.write_partitioned(items, "scoped_check", str(tmp_path / "m"), ["Year", "Month"])

    def locations():
        return {r[0]: r[1] for r in spark.table("scoped_check").select(
            F.concat_ws("/", "Year", "Month"), F.regexp_extract(F.col("_metadata.file_path"), r"^(.*)/[^/]+$", 1)
        ).distinct().collect()}

    before_rows = rows_of(spark.table("scoped_check"))
    before = locations()
    one = items.where("Year IS NOT NULL").select("Year", "Month", "SetNumber").orderBy("SetNumber").first()
    tables.update_where(spark, "scoped_check", {"Name": F.lit("changed")}, F.col("SetNumber") == one["SetNumber"])
    after = locations()
    key = f"{one['Year']}/{one['Month']}"
    assert after[key] != before[key]
    assert all(after[k] == v for k, v in before.items() if k != key)
    got = rows_of(spark.table("scoped_check"))
    assert sum(got.values()) == sum(before_rows.values())
    assert spark.table("scoped_check").where(F.col("Name") == "changed").select("SetNumber").collect()[0][0] == one["SetNumber"]
    # Deleting every row of a partition drops it; other partitions keep their folders.
    cond = (F.col("Year") == one["Year"]) & (F.col("Month") == one["Month"])
    tables.delete_where(spark, "scoped_check", cond)
    parts = [r[0] for r in spark.sql("SHOW PARTITIONS scoped_check").collect()]
    assert f"Year={one['Year']}/Month={one['Month']}" not in parts
    assert spark.table("scoped_check").where(cond).count() == 0
    assert all(locations()[k] == v for k, v in before.items() if k != key)
    # Deleted rows stay away when their partition is filled again.
    items.where(F.col("SetNumber") == one["SetNumber"]).write.insertInto("scoped_check")
    assert spark.table("scoped_check").where(cond).count() == 1
    spark.sql("DROP TABLE scoped_check")


@pytest.mark.parametrize("scope", ["partitions", "table"])
@pytest.mark.parametrize("external", [True, False])
def test_rewrites_with_null_and_text_partitions(spark, tmp_path, scope, external):
    name = f"odd_partitions_{scope}_{external}".lower()
    rows = [(1, None, "a b/ü%"), (2, 3, "x'y\\"), (3, 3, None), (4, 5, "01"), (5, 5, "1"), (6, 3, None)]
    writer = spark.createDataFrame(rows, "v int, p int, q string").write.partitionBy("p", "q")
    (writer.option("path", str(tmp_path / "t")) if external else writer).saveAsTable(name)
    tables.update_where(spark, name, {"v": F.col("v") + 10}, F.col("v").isin(1, 2, 3, 4), scope=scope)
    tables.delete_where(spark, name, (F.col("v") == 12) | (F.col("v") == 6), scope=scope)
    assert sorted(tuple(r) for r in spark.table(name).select("v", "p", "q").collect()) == [
        (5, 5, "1"), (11, None, "a b/ü%"), (13, 3, None), (14, 5, "01")]
    assert spark.sql(f"SHOW PARTITIONS {name}").count() == 4
