"""Reference SQL (DuckDB dialect) for the landing-zone listing, used by the tests."""

LANDED_INVENTORY_SQL = """
SELECT file_path AS path, CAST(strlen(content) AS BIGINT) AS size, timezone('UTC', landed_at) AS modification_time FROM landed_files
"""
