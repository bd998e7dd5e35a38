"""Files whose rows all stand in an earlier file: double loads to clean up.

Files with equal rows are one content, so a file sent again a thousand times is
compared once. A content can only be held by contents that have its rarest row;
those are looked up by that row, and only they are compared in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text forms of rows keep every microsecond and do not depend on the session.
ROW_FORMAT = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "timeZone": "UTC"}


def counted_rows(rows: DataFrame, file: str) -> DataFrame:
    """How often each file holds each row: ``file``, ``row`` (a digest of all other columns) and ``times``.

    NULL equals NULL. Grouping comes first, as it makes 0.0 and -0.0 the same.
    """
    columns = [name for name in rows.columns if name != file]
    counted = rows.groupBy(file, *columns).agg(F.count("*").alias("times"))
    return counted.select(F.col(file).alias("file"), F.md5(F.to_json(F.struct(*columns), ROW_FORMAT)).alias("row"), "times")


def file_contents(counted: DataFrame) -> DataFrame:
    """One row per file: ``content`` (equal for files with equal rows) and ``row_count``."""
    entry = F.concat_ws(" ", "row", "times")
    return counted.groupBy("file").agg(
        F.md5(F.concat_ws(",", F.sort_array(F.collect_list(entry)))).alias("content"), F.sum("times").alias("row_count"))


def repeated_files(files: DataFrame, counted: DataFrame, contents: DataFrame, suspects: DataFrame) -> DataFrame:
    """The ``suspects`` whose rows another, earlier file holds at least as often.

    ``files`` has ``file`` and ``landed_at`` for every file, ``suspects`` some of
    its rows; ``counted`` and ``contents`` come from the functions above and are
    read several times. Returns ``file``, ``landed_at``, ``row_count`` and
    ``original``, the earliest such file. Of files that landed together, the
    smaller name is earlier. Files without rows repeat nothing.
    """
    place = F.struct("landed_at", "file")
    known = files.join(contents, "file")
    firsts = known.groupBy("content").agg(F.min(place).alias("first"))
    held = counted.join(firsts.select(F.col("first.file").alias("file"), "content"), "file").select("content", "row", "times")

    asked = held.join(suspects.join(contents, "file").select("content").distinct(), "content", "left_semi")
    spread = held.groupBy("row").agg(F.count("*").alias("contents"))
    rarest = asked.join(spread, "row").groupBy("content").agg(
        F.min_by(F.struct("row", "times"), F.struct("contents", "row")).alias("rarest"), F.count("*").alias("size"))

    holder = held.select(F.col("content").alias("holder"), "row", F.col("times").alias("holder_times"))
    pairs = rarest.select("content", "size", F.col("rarest.row").alias("row"), F.col("rarest.times").alias("times")).join(
        holder, "row").where("holder_times >= times").select("content", "size", "holder")
    whole = pairs.join(asked, "content").join(holder, ["holder", "row"]).where("holder_times >= times").groupBy(
        "content", "holder", "size").agg(F.count("*").alias("found")).where("found = size")
    originals = whole.join(firsts.withColumnRenamed("content", "holder"), "holder").groupBy("content").agg(
        F.min("first").alias("original"))
    return suspects.join(contents, "file").join(originals, "content").where(F.col("original") < place).select(
        "file", "landed_at", "row_count", F.col("original.file").alias("original"))
