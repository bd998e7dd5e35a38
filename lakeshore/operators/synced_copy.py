"""A copy of a source table kept in step by reading only rows changed since the last run.

A copy is a base of Parquet files and, for each later run, the rows that it changed.
What a run adds follows the number of changes, not the size of the table; once the
changes make up a good part of the base, a run writes a new base instead.

Each run ends by writing one small numbered file that names the folders in use and
how far the source was read. A run that fails before leaves the copy as it was, and
the next one reads the same changes again.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore import storage
from lakeshore.operators.dedup import latest_per_key
from lakeshore.session import new_run_dir

# A new base is written when changed rows exceed this share of it.
LARGEST_SHARE = 0.25


@dataclass(frozen=True)
class _Version:
    base: str
    base_rows: int
    changes: list[str]
    changed_rows: int
    read_up_to: int | None  # microseconds since 1970


@dataclass(frozen=True)
class SyncedCopy:
    """The copy at ``path`` of a table with unique ``key`` and a time ``changed_at`` that every change moves on."""

    path: str
    key: str
    changed_at: str

    def _latest(self, spark: SparkSession) -> tuple[int, _Version] | None:
        found = storage.latest_version(spark, f"{self.path}/_versions")
        return None if found is None else (found[0], _Version(**json.loads(found[1])))

    def _rows(self, spark: SparkSession, version: _Version) -> DataFrame:
        base = spark.read.parquet(version.base)
        if not version.changes:
            return base
        runs = [spark.read.schema(base.schema).parquet(path).select(F.lit(i).alias("run"), F.struct("*").alias("row"))
                for i, path in enumerate(version.changes)]
        changes = reduce(DataFrame.unionByName, runs).withColumn("key", F.col("row")[self.key])
        changed = latest_per_key(changes, "key", [F.col("run")], ["row"]).select("row.*")
        return base.join(changed.select(self.key), self.key, "left_anti").select(*base.columns).unionByName(changed)

    def read(self, spark: SparkSession) -> DataFrame:
        """The rows of the copy as of the last finished run."""
        latest = self._latest(spark)
        if latest is None:
            raise ValueError(f"nothing was copied to {self.path} yet")
        return self._rows(spark, latest[1])

    def sync(self, source: DataFrame) -> int:
        """Takes over what changed in ``source`` and returns the number of rows taken; the first run takes all.

        The time filter is part of the read, so a database or Parquet source sends
        only rows changed since. Rows that share the last time seen are read again,
        and taken unless the copy has them. Rows deleted at the source stay in the copy.
        """
        spark = source.sparkSession
        latest = self._latest(spark)
        number, version = latest or (-1, None)
        changed = source
        if version is not None and version.read_up_to is not None:
            mark, time = F.timestamp_micros(F.lit(version.read_up_to)), F.col(self.changed_at)
            copied = self._rows(spark, version)
            changed = source.where(time > mark).unionByName(
                source.where(time == mark).exceptAll(copied.where(time == mark).select(*source.columns)))
        written = new_run_dir(spark, "changed-rows")
        changed.write.parquet(written)
        rows, newest = spark.read.schema(source.schema).parquet(written).agg(
            F.count("*"), F.max(F.unix_micros(self.changed_at))).first()
        if version is None:
            following = _Version(written, rows, [], 0, newest)
        elif not rows:
            return 0
        else:
            following = _Version(version.base, version.base_rows, [*version.changes, written], version.changed_rows + rows, newest)
            if following.changed_rows > LARGEST_SHARE * following.base_rows:
                base = new_run_dir(spark, "copied-rows")
                self._rows(spark, following).write.parquet(base)
                following = _Version(base, spark.read.parquet(base).count(), [], 0, newest)
        if not storage.write_version(spark, f"{self.path}/_versions", number + 1, json.dumps(asdict(following))):
            raise RuntimeError(f"another run changed the copy at {self.path} meanwhile")
        return rows
