"""Catalogue jobs against reference SQL, plus their laws."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeshore.operators.history import version_history
from lakeshore.plans import catalog, catalog_sql
from tests.compare import assert_same_rows, duckdb_over, rows_of

SQL_CHECKED = [
    ("curate_catalog_pages", catalog_sql.CURATED_ITEMS_SQL),
    ("explore_item_types", catalog_sql.EXPLORED_ITEMS_SQL),
    ("latest_item_versions", catalog_sql.CURRENT_ITEMS_SQL),
    ("page_record_counts", catalog_sql.PAGE_RECORD_COUNTS_SQL),
    ("page_previous_default", catalog_sql.PAGE_PREVIOUS_DEFAULT_SQL),
    ("duplicate_set_numbers", catalog_sql.DUPLICATE_SET_NUMBERS_SQL),
    ("duplicate_item_rows", catalog_sql.DUPLICATE_ITEM_ROWS_SQL),
    ("distinct_item_rows", catalog_sql.DISTINCT_ITEM_ROWS_SQL),
    ("parts_by_item_type", catalog_sql.PARTS_PER_TYPE_SQL),
    ("items_per_type", catalog_sql.ITEMS_PER_TYPE_SQL),
    ("item_lookup", catalog_sql.ITEM_LOOKUP_SQL),
    ("external_table_round_trip", catalog_sql.CURATED_ITEMS_SQL),
    ("managed_items_table", catalog_sql.CURRENT_ITEMS_SQL),
    ("item_version_history", catalog_sql.ITEM_HISTORY_SQL),
    ("catalog_download_check", catalog_sql.DOWNLOAD_CHECK_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j for j, _ in SQL_CHECKED])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(catalog, job)(spark, data_dir), duckdb_over(data_dir), sql)


def test_rank_item_versions_numbers_each_group(spark, odd):
    ranked = catalog.rank_item_versions(spark, odd)
    con = duckdb_over(odd)
    records = con.execute("SELECT count(*) FROM (SELECT unnest(results) FROM catalog_pages)").fetchall()[0][0]
    assert ranked.count() == records
    # RN runs 1..n in each group.
    bad = (
        ranked.groupBy("SetNumber")
        .agg(F.count(F.lit(1)).alias("n"), F.min("RN").alias("lo"), F.max("RN").alias("hi"),
             F.countDistinct("RN").alias("d"))
        .where("lo != 1 OR hi != n OR d != n")
    )
    assert bad.count() == 0
    # Newer parsed times never get a larger number than older ones.
    from lakeshore.functions import parse_iso_instant

    t = ranked.withColumn("t", parse_iso_instant("LastModifiedDatetime"))
    a, b = t.alias("a"), t.alias("b")
    wrong = a.join(b, a.SetNumber.eqNullSafe(b.SetNumber)).where(
        (F.col("a.RN") < F.col("b.RN"))
        & (F.col("b.t").isNotNull())
        & (F.col("a.t").isNull() | (F.col("a.t") < F.col("b.t")))
    )
    assert wrong.count() == 0


def test_latest_is_idempotent_and_complete(spark, odd):
    current = catalog.latest_item_versions(spark, odd)
    keys = current.select("SetNumber")
    assert keys.count() == keys.distinct().count()
    con = duckdb_over(odd)
    n = con.execute(
        "SELECT count(DISTINCT r.set_num) FROM (SELECT unnest(results) AS r FROM catalog_pages)"
    ).fetchall()[0][0]
    assert keys.count() == n


def test_record_law_and_duplicate_law(spark, odd):
    counts = catalog.page_record_counts(spark, odd).collect()[0]
    assert counts["records"] == catalog.curate_catalog_pages(spark, odd).count()
    dup = catalog.duplicate_set_numbers(spark, odd).where(F.col("set_num").isNotNull())
    total = dup.agg(F.sum("count")).collect()[0][0]
    assert catalog.duplicate_item_rows(spark, odd).count() == total


def test_explore_type_ignores_case(spark, odd):
    explored = catalog.explore_item_types(spark, odd)
    flipped = explored.select(F.lower("Name").alias("n"), "MinifigType").union(
        explored.select(F.upper("Name").alias("n"), "MinifigType"))
    assert flipped.groupBy("n").agg(F.countDistinct("MinifigType").alias("k")).where("k > 1").count() == 0


def test_approx_distinct_within_three_percent(spark, sf001):
    est = catalog.approx_distinct_set_numbers(spark, sf001).collect()[0][0]
    con = duckdb_over(sf001)
    true = con.execute("SELECT count(DISTINCT r.set_num) FROM (SELECT unnest(results) AS r FROM catalog_pages)").fetchall()[0][0]
    assert abs(est - true) <= 0.03 * true


def test_preview_returns_whole_distinct_pages(spark, sf001):
    preview = catalog.preview_catalog_pages(spark, sf001, n=7)
    assert preview.count() == 7
    assert preview.select("page_id").distinct().count() == 7
    assert rows_of(preview) <= rows_of(catalog.pages(spark, sf001))


def test_managed_table_second_create_fails(spark, sf0001):
    from lakeshore.operators import curate, tables

    catalog.managed_items_table(spark, sf0001)
    ns = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("lakeshore_")][-1]
    with pytest.raises(Exception):
        tables.create_table_as_select(
            spark, f"{ns}.Current_Items", curate.current_items(catalog.pages(spark, sf0001)))


def test_item_lookup_pushes_filter(spark, sf0001):
    plan = catalog.item_lookup(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(SetNumber), EqualTo(SetNumber,mf-00000042)]" in plan


def test_dropping_managed_table_removes_files(spark, sf0001):
    from lakeshore import storage
    from lakeshore.operators import tables

    catalog.managed_items_table(spark, sf0001)
    ns = [d.name for d in spark.catalog.listDatabases() if d.name.startswith("lakeshore_")][-1]
    location = tables.describe_location(spark, f"{ns}.current_items")
    assert storage.exists(spark, location)
    spark.sql(f"DROP TABLE {ns}.current_items")
    assert not storage.exists(spark, location)


def test_dropping_external_table_keeps_files(spark, sf0001):
    from lakeshore import storage
    from lakeshore.operators import tables

    name, location = catalog.store_curated_items(spark, sf0001)
    tables.drop_table(spark, name)
    assert storage.exists(spark, location)


def test_sql_over_views_with_a_cte(spark, odd):
    from lakeshore.operators import curate
    from lakeshore.operators.sql import sql_over_views

    records = curate.review_records(catalog.pages(spark, odd))
    by_sql = sql_over_views(
        {"review_records": records},
        """
        WITH repeated AS (
          SELECT SetNumber FROM review_records WHERE SetNumber IS NOT NULL
          GROUP BY SetNumber HAVING count(*) > 1
        )
        SELECT * FROM review_records WHERE SetNumber IN (SELECT SetNumber FROM repeated)
        """,
    )
    assert rows_of(by_sql) == rows_of(catalog.duplicate_item_rows(spark, odd))
    assert "LeftSemi" in by_sql._jdf.queryExecution().executedPlan().toString()


def test_history_of_made_up_observations(spark):
    """Equal neighbours fold, NULL equals NULL, a return to old values opens a version, the last of a tie counts."""
    rows = [(1, "a", None), (2, "a", None), (3, "b", 1), (5, "a", None), (5, "c", 2), (5, "b", 9), (7, "b", 9), (8, None, None)]
    df = spark.createDataFrame([("k", t, i, name, n) for i, (t, name, n) in enumerate(rows)]
                               + [(None, 1, 0, "x", 1), ("j", None, 0, "x", 1), ("j", 4, 0, "x", 1)],
                               "key string, version int, tie int, name string, n int").withColumnRenamed("version", "seen")
    got = version_history(df, "key", "seen", ["key", "name", "n"], ["tie"]).collect()
    assert sorted(map(tuple, got), key=str) == [
        ("j", "x", 1, 1, 4, None, True), ("k", "a", None, 1, 1, 3, False), ("k", "b", 1, 2, 3, 5, False),
        ("k", "b", 9, 3, 5, 8, False), ("k", None, None, 4, 8, None, True)]


def test_histories_have_one_current_version(spark, sf001):
    history = catalog.item_version_history(spark, sf001)
    current = history.groupBy("SetNumber").agg(F.count_if("is_current").alias("current"))
    assert current.where("current != 1").count() == 0
