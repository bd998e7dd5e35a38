"""Reference SQL (DuckDB dialect) for the source database jobs, used by the tests."""

QUALIFIED_TABLE_NAMES_SQL = """
SELECT '[' || replace(schema_name, ']', ']]') || ']' AS schemaName,
       '[' || replace(table_name, ']', ']]') || ']' AS tableName,
       '[' || replace(schema_name, ']', ']]') || '].[' || replace(table_name, ']', ']]') || ']' AS qualifiedName
FROM source_tables WHERE table_type = 'U'
"""

PEOPLE_AS_TEXT_SQL = """
SELECT CAST(person_id AS VARCHAR) AS person_id, first_name, last_name, email, phone, city, country_code,
       strftime(birth_date, '%Y-%m-%d') AS birth_date,
       CASE WHEN is_active THEN 'true' WHEN NOT is_active THEN 'false' END AS is_active,
       notes,
       strftime(timezone('UTC', modified_at), '%Y-%m-%dT%H:%M:%S.%fZ') AS modified_at
FROM people
"""

PEOPLE_FOR_DATE_SQL = f"SELECT *, 2026 AS Year, 3 AS Month, 5 AS Day FROM ({PEOPLE_AS_TEXT_SQL})"

PEOPLE_RAW_ROWS_SQL = f"""
SELECT 'person_id', 'first_name', 'last_name', 'email', 'phone', 'city', 'country_code', 'birth_date',
       'is_active', 'notes', 'modified_at'
UNION ALL SELECT * FROM ({PEOPLE_AS_TEXT_SQL})
"""

FREQUENT_LAST_NAMES_SQL = """
SELECT last_name AS LastName, count(*) AS NameCount FROM people GROUP BY last_name HAVING count(*) > 5
"""

MASKED_PEOPLE_SQL = """
SELECT person_id, CASE WHEN first_name IS NOT NULL THEN 'xxxx' END AS first_name,
       CASE WHEN last_name IS NOT NULL THEN 'xxxx' END AS last_name, CASE WHEN email IS NOT NULL THEN 'xxxx' END AS email,
       CASE WHEN phone IS NOT NULL THEN 'xxxx' END AS phone, CASE WHEN city IS NOT NULL THEN 'xxxx' END AS city, country_code,
       CASE WHEN birth_date IS NOT NULL THEN DATE '1900-01-01' END AS birth_date,
       CASE WHEN is_active IS NOT NULL THEN false END AS is_active, CASE WHEN notes IS NOT NULL THEN 'xxxx' END AS notes,
       CASE WHEN modified_at IS NOT NULL THEN TIMESTAMP '1900-01-01 00:00:00' END AS modified_at
FROM people
"""
