"""Per-user reads under grants, the row filter and masks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeshore.operators import policy as pol
from lakeshore.plans import access, warehouse_sql
from tests.compare import assert_same_rows, duckdb_over, rows_of, sql_rows

SQL_CHECKED = [
    ("column_grant_read", warehouse_sql.STUDENT_COLUMNS_SQL),
    ("row_filter_type_counts", warehouse_sql.ROW_FILTER_TYPE_COUNTS_SQL),
    ("access_predicate_rows", warehouse_sql.ACCESS_PREDICATE_ROWS_SQL),
    ("read_after_policy_drop", warehouse_sql.WAREHOUSE_ITEMS_SQL),
    ("denied_item_readers", warehouse_sql.DENIED_READERS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j for j, _ in SQL_CHECKED])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(access, job)(spark, data_dir), duckdb_over(data_dir), sql)


def _check_masked(df, con, sql):
    rows = df.collect()
    assert all(r["LastModifiedDatetime"] == dt.datetime(1900, 1, 1) for r in rows)
    assert all(1 <= r["NumberOfParts"] <= 100 for r in rows)
    true_rows = sql_rows(con, f"SELECT SetNumber, Name, MinifigType FROM ({sql})")
    assert rows_of(df.select("SetNumber", "Name", "MinifigType")) == true_rows


def test_masked_items(spark, odd):
    _check_masked(access.masked_items(spark, odd), duckdb_over(odd), warehouse_sql.TEACHER_TRUE_ROWS_SQL)


def test_masked_lookup_uses_true_values(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    sql = warehouse_sql.TEACHER_TRUE_ROWS_SQL + " AND NumberOfParts = 18"
    got = access.masked_lookup_guess(spark, data_dir)
    _check_masked(got, duckdb_over(data_dir), sql)
    assert got.count() > 0


def test_masks_are_drawn_anew(spark, sf001):
    a = [r["NumberOfParts"] for r in access.masked_items(spark, sf001).orderBy("SetNumber", "Name").collect()]
    b = [r["NumberOfParts"] for r in access.masked_items(spark, sf001).orderBy("SetNumber", "Name").collect()]
    assert a != b


def test_read_as_each_principal(spark, odd):
    con = duckdb_over(odd)
    got = access.read_items_as_principal(spark, odd)
    users = {r[0] for r in got.select("user_name").distinct().collect()}
    assert users == {"dbo", "Teacher"}
    owner = got.where(F.col("user_name") == "dbo").drop("user_name")
    assert rows_of(owner) == sql_rows(con, warehouse_sql.WAREHOUSE_ITEMS_SQL)
    _check_masked(got.where(F.col("user_name") == "Teacher").drop("user_name"), con,
                  warehouse_sql.TEACHER_TRUE_ROWS_SQL)
    denied = {r["user_name"] for r in access.denied_item_readers(spark, odd).collect()}
    assert "Student" not in denied and "guest" in denied


def test_grants_are_checked(spark, sf0001):
    items = access.warehouse_items(spark, sf0001)
    with pytest.raises(PermissionError):
        pol.read_as(items, access.GRANTS_ONLY, "Student", ["SetNumber", "NumberOfParts"])
    with pytest.raises(PermissionError):
        pol.read_as(items, access.GRANTS_ONLY, "Student", ["*"])
    with pytest.raises(PermissionError):
        pol.read_as(items, access.GRANTS_ONLY, "guest", ["SetNumber"])
    assert pol.read_as(items, access.GRANTS_ONLY, "STUDENT", ["Name"]).count() == items.count()


def test_row_filter_hides_all_rows_from_unlisted_users(spark, sf0001):
    items = access.warehouse_items(spark, sf0001)
    assert pol.read_as(items, access.ITEM_POLICY, "Student", ["SetNumber", "Name"]).count() == 0
    teacher = pol.read_as(items, access.ITEM_POLICY, "teacher", ["MinifigType"])
    assert {r[0] for r in teacher.distinct().collect()} <= {"Droid", "Toy"}


def test_filter_and_sort_see_true_values(spark, sf001):
    items = access.warehouse_items(spark, sf001)
    got = pol.read_as(items, access.ITEM_POLICY, "Teacher", ["SetNumber", "NumberOfParts"],
                      order=[F.col("NumberOfParts").desc(), F.col("SetNumber")])
    true_order = [r[0] for r in items.where(F.col("MinifigType").isin("Droid", "Toy"))
                  .orderBy(F.col("NumberOfParts").desc(), "SetNumber").select("SetNumber").collect()]
    assert [r[0] for r in got.collect()] == true_order


def test_keyed_mask_is_repeatable_and_in_range(spark, sf001):
    items = access.warehouse_items(spark, sf001)
    keyed = pol.TablePolicy(grants={"Teacher": None},
                            masks={"Teacher": {"NumberOfParts": pol.Mask("random", low=1, high=100, key="k1")}})
    a = rows_of(pol.read_as(items, keyed, "Teacher", ["SetNumber", "NumberOfParts"]))
    b = rows_of(pol.read_as(items, keyed, "Teacher", ["SetNumber", "NumberOfParts"]))
    assert a == b
    assert all(1 <= r[1] <= 100 for r in a)
