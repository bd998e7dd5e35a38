"""Reference SQL (DuckDB dialect) for the table-change jobs, used by the tests."""

from lakeshore.plans.catalog_sql import CURRENT_ITEMS_SQL

INSERTED_LITERAL_SQL = """
SELECT '2020-05-27T21:47:00.694941Z', DATE '2020-05-16', TIMESTAMP '2020-05-16 05:47:53.181', 'New minifig 1',
       'Other', 4, NULL, 'fig-xxxx1', NULL
"""

UPDATED_ITEMS_SQL = f"""
SELECT LastModifiedDatetimeOriginal, LastModifiedDate, LastModifiedDatetime,
       CASE WHEN SetNumber = 'mf-00000042' THEN 'Updated Minifig 1' ELSE Name END AS Name,
       MinifigType, NumberOfParts, ImageURL, SetNumber, SetURL
FROM ({CURRENT_ITEMS_SQL})
"""

DELETED_ITEMS_SQL = f"SELECT * FROM ({CURRENT_ITEMS_SQL}) WHERE NOT coalesce(NumberOfParts <= 0, FALSE)"

ITEMS_BY_MONTH_SQL = f"""
SELECT *, CAST(year(LastModifiedDatetime) AS INTEGER) AS Year, CAST(month(LastModifiedDatetime) AS INTEGER) AS Month
FROM ({CURRENT_ITEMS_SQL})
"""

ITEMS_FOR_MONTH_SQL = f"SELECT * FROM ({ITEMS_BY_MONTH_SQL}) WHERE Year = 2025 AND Month = 6"
