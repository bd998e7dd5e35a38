"""Reference SQL (DuckDB dialect) for the catalogue jobs, used by the tests.

Each constant states, over the raw input tables registered under their own
names, the rows a job returns. Times come out as UTC timestamps without zone.
"""

# ISO-8601 instant text accepted by the curated time columns.
_ISO = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})$'"

_PARSED = (
    f"CASE WHEN regexp_matches(r.last_modified_dt, {_ISO}) "
    "THEN timezone('UTC', try_cast(r.last_modified_dt AS TIMESTAMPTZ)) END"
)

_RECORDS = "SELECT p.fetched_at, unnest(p.results) AS r FROM catalog_pages p"

_CURATED_SELECT = f"""
    r.last_modified_dt AS LastModifiedDatetimeOriginal,
    CASE WHEN {_PARSED} IS NOT NULL THEN CAST(substr(r.last_modified_dt, 1, 10) AS DATE) END AS LastModifiedDate,
    {_PARSED} AS LastModifiedDatetime,
    r.name AS Name,
    CASE WHEN contains(r.name, 'Toy') THEN 'Toy' WHEN contains(r.name, 'Droid') THEN 'Droid' ELSE 'Other' END AS MinifigType,
    CASE WHEN r.num_parts BETWEEN -2147483648 AND 2147483647 THEN CAST(r.num_parts AS INTEGER) END AS NumberOfParts,
    r.set_img_url AS ImageURL,
    r.set_num AS SetNumber,
    r.set_url AS SetURL
"""

CURATED_ITEMS_SQL = f"SELECT {_CURATED_SELECT} FROM ({_RECORDS})"

EXPLORED_ITEMS_SQL = f"""
SELECT LastModifiedDatetimeOriginal, LastModifiedDate, LastModifiedDatetime, Name,
       CASE WHEN contains(upper(Name), 'TOY') THEN 'Toy' WHEN contains(upper(Name), 'DROID') THEN 'Droid'
            ELSE 'Unknown' END AS MinifigType,
       ImageURL, SetNumber, SetURL, NumberOfParts AS NumberOfPartsInt
FROM ({CURATED_ITEMS_SQL})
"""

CURRENT_ITEMS_SQL = f"""
SELECT LastModifiedDatetimeOriginal, LastModifiedDate, LastModifiedDatetime, Name, MinifigType,
       NumberOfParts, ImageURL, SetNumber, SetURL
FROM (
  SELECT *, row_number() OVER (PARTITION BY SetNumber
                               ORDER BY LastModifiedDatetime DESC NULLS LAST, fetched_at DESC) AS rn
  FROM (SELECT fetched_at, {_CURATED_SELECT} FROM ({_RECORDS}))
  WHERE SetNumber IS NOT NULL
)
WHERE rn = 1
"""

PAGE_RECORD_COUNTS_SQL = """
SELECT count(*) AS pages, CAST(coalesce(sum(coalesce(len(results), 0)), 0) AS BIGINT) AS records
FROM catalog_pages
"""

PAGE_PREVIOUS_DEFAULT_SQL = """
SELECT page_id, coalesce(previous, 'Default Value') AS previousWithoutNulls FROM catalog_pages
"""

DUPLICATE_SET_NUMBERS_SQL = f"""
SELECT r.set_num AS set_num, count(*) AS count FROM ({_RECORDS}) GROUP BY r.set_num HAVING count(*) > 1
"""

DUPLICATE_ITEM_ROWS_SQL = f"""
SELECT r.last_modified_dt AS LastModifiedDatetime, r.name AS Name, r.num_parts AS NumberOfParts,
       r.set_img_url AS ImageURL, r.set_num AS SetNumber, r.set_url AS SetURL
FROM ({_RECORDS})
WHERE r.set_num IN (SELECT r.set_num FROM ({_RECORDS}) WHERE r.set_num IS NOT NULL
                    GROUP BY r.set_num HAVING count(*) > 1)
"""

DISTINCT_ITEM_ROWS_SQL = f"""
SELECT DISTINCT r.last_modified_dt AS LastModifiedDatetimeOriginal, r.name AS Name,
       CASE WHEN r.num_parts BETWEEN -2147483648 AND 2147483647 THEN CAST(r.num_parts AS INTEGER) END
         AS NumberOfPartsInt,
       r.set_img_url AS ImageURL, r.set_num AS SetNumber, r.set_url AS SetURL
FROM ({_RECORDS})
"""

PARTS_PER_TYPE_SQL = f"""
SELECT MinifigType, CAST(sum(NumberOfParts) AS BIGINT) AS TotalPartsPerMinifigType
FROM ({CURRENT_ITEMS_SQL}) GROUP BY MinifigType
"""

ITEMS_PER_TYPE_SQL = f"""
SELECT MinifigType, count(*) AS item_count FROM ({CURRENT_ITEMS_SQL}) GROUP BY MinifigType
"""

ITEM_LOOKUP_SQL = f"SELECT * FROM ({CURRENT_ITEMS_SQL}) WHERE SetNumber = 'mf-00000042'"

ITEM_HISTORY_SQL = f"""
SELECT * EXCLUDE (fetched_at, row, opens), CAST(row_number() OVER w AS INTEGER) AS version, timezone('UTC', fetched_at) AS valid_from,
       timezone('UTC', lead(fetched_at) OVER w) AS valid_to, lead(fetched_at) OVER w IS NULL AS is_current
FROM (
  SELECT *, row IS DISTINCT FROM lag(row) OVER (PARTITION BY SetNumber ORDER BY fetched_at) AS opens
  FROM (
    SELECT * EXCLUDE (page_id, place), row(LastModifiedDatetimeOriginal, LastModifiedDate, LastModifiedDatetime, Name,
                                           MinifigType, NumberOfParts, ImageURL, SetNumber, SetURL) AS row
    FROM (
      SELECT page_id, fetched_at, place, {_CURATED_SELECT}
      FROM (SELECT page_id, fetched_at, unnest(results) AS r, unnest(range(len(results))) AS place FROM catalog_pages)
    )
    WHERE SetNumber IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY SetNumber, fetched_at ORDER BY page_id DESC, place DESC) = 1
  )
)
WHERE opens
WINDOW w AS (PARTITION BY SetNumber ORDER BY fetched_at)
"""

DOWNLOAD_CHECK_SQL = """
SELECT *, failed_pages = 0 AND records = expected_records AS is_complete
FROM (
  SELECT CASE WHEN contains(source_file, '/') THEN regexp_replace(source_file, '/[^/]*$', '') ELSE '' END AS listing,
         count(*) AS pages, count(*) FILTER (results IS NULL) AS failed_pages, max("count") AS expected_records,
         CAST(sum(coalesce(len(results), 0)) AS BIGINT) AS records
  FROM catalog_pages GROUP BY 1
)
"""
