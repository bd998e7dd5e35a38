"""lakeshore: a lakehouse toolkit on PySpark.

Raw catalogue pages, a source database, landed CSV files and a score event
stream are taken to curated tables, warehouse loads, per-user reads and
windowed aggregates, using DataFrames, Spark SQL and Structured Streaming.
"""

__version__ = "0.1.0"
