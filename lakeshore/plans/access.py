"""Per-user reads of the warehouse items under grants, a row filter and masks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.operators import policy as pol
from lakeshore.plans.warehouse import build_warehouse
from lakeshore.session import new_table_name, table_file

ITEM_COLUMNS = ("SetNumber", "LastModifiedDatetime", "Name", "NumberOfParts", "MinifigType")

# The item table's policy: the owner and the teaching user read every column,
# the student only SetNumber and Name; the row filter lets the teaching user
# see Droid and Toy items and the owner every row; the teaching user reads a
# constant time and a random part count.
ITEM_POLICY = pol.TablePolicy(
    grants={"dbo": None, "Teacher": None, "Student": ("SetNumber", "Name")},
    row_filter={
        "dbo": lambda: F.lit(True),
        "Teacher": lambda: F.col("MinifigType").isin("Droid", "Toy"),
    },
    masks={
        "Teacher": {
            "LastModifiedDatetime": pol.Mask("default", constant="1900-01-01 00:00:00"),
            "NumberOfParts": pol.Mask("random", low=1, high=100),
        }
    },
)

# The same grants with no row filter or masks.
GRANTS_ONLY = ITEM_POLICY.without_masks().without_row_filter()

# The row-access predicate as an inline SQL table function: one row when the
# user may see items of the type, none otherwise.
ACCESS_PREDICATE_FUNCTION = """
CREATE OR REPLACE TEMPORARY FUNCTION {name}(item_type STRING, user_name STRING)
RETURNS TABLE (securityPredicateResult INT)
RETURN SELECT 1 AS securityPredicateResult
WHERE (item_type IN ('Droid', 'Toy') AND upper(user_name) = 'TEACHER') OR upper(user_name) = 'DBO'
"""


def principals(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_file(data_dir, "principals"))


def warehouse_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.table(build_warehouse(spark, data_dir).table)


def read_items_as_principal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every principal's view of the items: granted columns (others NULL),
    filtered rows, masked values; principals without a grant get no rows."""
    return pol.read_as_each(warehouse_items(spark, data_dir), ITEM_POLICY, principals(spark, data_dir),
                            columns=ITEM_COLUMNS)


def denied_item_readers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principals that hold no grant on the items."""
    return pol.denied_principals(principals(spark, data_dir), ITEM_POLICY)


def column_grant_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The student's read of its two granted columns, with the reading user's name."""
    return pol.read_as(warehouse_items(spark, data_dir), GRANTS_ONLY, "Student", ["SetNumber", "Name"],
                       user_column="User")


def row_filter_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per type as each principal allowed to read the type sees them."""
    return pol.count_visible_by(warehouse_items(spark, data_dir), ITEM_POLICY, principals(spark, data_dir),
                                "MinifigType")


def masked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The teaching user's SELECT of all columns: filtered rows, masked values."""
    return pol.read_as(warehouse_items(spark, data_dir), ITEM_POLICY, "Teacher", ITEM_COLUMNS)


def masked_lookup_guess(spark: SparkSession, data_dir: str, parts: int = 18) -> DataFrame:
    """The teaching user filtering on the masked part count: the filter sees true values."""
    return pol.read_as(warehouse_items(spark, data_dir), ITEM_POLICY, "Teacher", ITEM_COLUMNS,
                       where=F.col("NumberOfParts") == F.lit(parts))


def read_after_policy_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """The teaching user's read once the masks and the row policy are dropped."""
    return pol.read_as(warehouse_items(spark, data_dir), GRANTS_ONLY, "Teacher", ITEM_COLUMNS)


def access_predicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The row-access table function evaluated for every principal and item type.

    The distinct item types (classification labels) are one array, made by a
    scalar subquery and expanded onto each principal; the table function is then
    applied with ``LATERAL``.
    """
    name = new_table_name("access_predicate")
    spark.sql(ACCESS_PREDICATE_FUNCTION.format(name=name))
    types = warehouse_items(spark, data_dir).agg(F.collect_set("MinifigType"))
    pairs = principals(spark, data_dir).select("user_name", F.explode(types.scalar()).alias("MinifigType"))
    view = new_table_name("principal_types")
    pairs.createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT p.user_name, p.MinifigType, f.securityPredicateResult "
        f"FROM {view} p, LATERAL {name}(p.MinifigType, p.user_name) f"
    )
