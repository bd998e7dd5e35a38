"""Reference SQL (DuckDB dialect) for the warehouse and access jobs, used by the tests."""

from lakeshore.plans.catalog_sql import CURATED_ITEMS_SQL

_MS = "make_timestamp(((epoch_us(LastModifiedDatetime) + 500) // 1000) * 1000)"

_CHECKED = f"""
SELECT *, CASE
    WHEN SetNumber IS NULL OR length(SetNumber) > 50 THEN 'SetNumber'
    WHEN LastModifiedDatetime IS NULL THEN 'LastModifiedDatetime'
    WHEN Name IS NULL OR length(Name) > 255 THEN 'Name'
    WHEN NumberOfParts IS NULL OR NumberOfParts NOT BETWEEN -32768 AND 32767 THEN 'NumberOfParts'
  END AS reject_column
FROM ({CURATED_ITEMS_SQL})
"""

WAREHOUSE_ITEMS_SQL = f"""
SELECT SetNumber, {_MS} AS LastModifiedDatetime, Name, CAST(NumberOfParts AS SMALLINT) AS NumberOfParts,
       MinifigType
FROM ({_CHECKED}) WHERE reject_column IS NULL
"""

WAREHOUSE_REJECTS_SQL = f"""
SELECT SetNumber, Name, NumberOfParts, reject_column FROM ({_CHECKED}) WHERE reject_column IS NOT NULL
"""

EXTERNAL_PARQUET_ITEMS_SQL = f"""
SELECT CASE WHEN length(LastModifiedDatetimeOriginal) <= 255 THEN LastModifiedDatetimeOriginal END
         AS LastModifiedDatetimeOriginal,
       LastModifiedDate,
       {_MS} AS LastModifiedDatetime,
       CASE WHEN length(Name) <= 255 THEN Name END AS Name,
       MinifigType,
       CASE WHEN NumberOfParts BETWEEN -32768 AND 32767 THEN CAST(NumberOfParts AS SMALLINT) END AS NumberOfParts,
       CASE WHEN length(ImageURL) <= 255 THEN ImageURL END AS ImageURL,
       CASE WHEN length(SetNumber) <= 255 THEN SetNumber END AS SetNumber,
       CASE WHEN length(SetURL) <= 255 THEN SetURL END AS SetURL
FROM ({CURATED_ITEMS_SQL})
"""

WAREHOUSE_ITEMS_TWICE_SQL = f"SELECT * FROM ({WAREHOUSE_ITEMS_SQL}) UNION ALL SELECT * FROM ({WAREHOUSE_ITEMS_SQL})"

STUDENT_COLUMNS_SQL = f"SELECT 'Student' AS \"User\", SetNumber, Name FROM ({WAREHOUSE_ITEMS_SQL})"

ROW_FILTER_TYPE_COUNTS_SQL = f"""
SELECT p.user_name, w.MinifigType, count(*) AS row_count
FROM principals p JOIN ({WAREHOUSE_ITEMS_SQL}) w
  ON upper(p.user_name) = 'DBO' OR (upper(p.user_name) = 'TEACHER' AND w.MinifigType IN ('Droid', 'Toy'))
GROUP BY p.user_name, w.MinifigType
"""

ACCESS_PREDICATE_ROWS_SQL = f"""
SELECT p.user_name, t.MinifigType, 1 AS securityPredicateResult
FROM principals p JOIN (SELECT DISTINCT MinifigType FROM ({WAREHOUSE_ITEMS_SQL})) t
  ON upper(p.user_name) = 'DBO' OR (upper(p.user_name) = 'TEACHER' AND t.MinifigType IN ('Droid', 'Toy'))
"""

TEACHER_TRUE_ROWS_SQL = f"""
SELECT SetNumber, Name, NumberOfParts, MinifigType FROM ({WAREHOUSE_ITEMS_SQL})
WHERE MinifigType IN ('Droid', 'Toy')
"""

DENIED_READERS_SQL = """
SELECT principal_id, user_name, timezone('UTC', created_at) AS created_at
FROM principals WHERE lower(user_name) NOT IN ('dbo', 'teacher', 'student')
"""
