"""Sessions: runs of a key's events in which no two neighbours are a given gap apart.

A key's time is cut into blocks as long as the gap. Events of one block are less
than the gap apart, so they always share a session, and a block comes down to its
first and last event, counts and sums, added up before any shuffle. Only blocks are
put in order; a key has no more of them than its time span holds gaps, however many
events it has.

A stream stores the events that sessions need, one narrow row for each event id and
batch. A late event, or an earlier copy of a known one, therefore joins or splits
sessions on the next read, and the order of the batches makes no difference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.streaming.outputs import BatchOutput, compact
from lakeshore.streaming.scores import combine_first_copies, first_copy_partials, fold_first_copies

SESSION_EVENT = ("event_id bigint, player_id bigint, episode_id bigint, score bigint, enqueued_time timestamp, "
                 "partition_id int, sequence_number bigint")
STORED_DDL = f"event_id bigint, best struct<{SESSION_EVENT}>"


def gap_sessions(events: DataFrame, key: str, time: str, gap_seconds: int, category: str, value: str) -> DataFrame:
    """One row per ``key`` and session: ``session_start``, ``session_end``, ``event_count``,
    ``category_count`` (different non-NULL categories) and ``total`` (of non-NULL values; NULL without any).

    An event ``gap_seconds`` or more after the key's previous one opens a session.
    NULL is a key of its own; events without a time are left out.
    """
    gap = gap_seconds * 1_000_000
    parts = events.where(F.col(time).isNotNull()).select(
        F.col(key).alias("key"), F.col(time).alias("time"), F.col(category).alias("category"), F.col(value).alias("value"),
        F.floor(F.unix_micros(time) / gap).alias("block"),
    ).groupBy("key", "block", "category").agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count("*").alias("events"), F.sum("value").alias("total"))

    blocks = parts.groupBy("key", "block").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("key").orderBy("block")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(in_order))
    opened = blocks.select("key", "block", F.when(F.coalesce(pause, F.lit(gap)) >= gap, F.col("first")).alias("opens"))
    placed = opened.select(F.col("key").alias("of_key"), F.col("block").alias("of_block"),
                           F.last("opens", ignorenulls=True).over(in_order).alias("session_start"))

    return (
        parts.join(placed, F.col("key").eqNullSafe(F.col("of_key")) & (F.col("block") == F.col("of_block")))
        .groupBy("key", "session_start", "category")
        .agg(F.max("last").alias("last"), F.sum("events").alias("events"), F.sum("total").alias("total"))
        .groupBy(F.col("key").alias(key), "session_start")
        .agg(F.max("last").alias("session_end"), F.sum("events").alias("event_count"),
             F.count("category").alias("category_count"), F.sum("total").alias("total"))
    )


def session_events_output(path: str) -> BatchOutput:
    """Stores what sessions need of the first copy of each event."""
    needed = [column.split()[0] for column in SESSION_EVENT.split(", ")]
    return BatchOutput("SessionEvents", path, lambda batch: first_copy_partials(batch.select(*needed)), fold_first_copies, True)


def read_player_sessions(spark: SparkSession, output: BatchOutput, gap_seconds: int) -> DataFrame:
    """Playing sessions over everything that the output has stored, each event counted once."""
    compact(spark, output, STORED_DDL)
    events = combine_first_copies(*output.read_parts(spark, STORED_DDL))
    return gap_sessions(events, "player_id", "enqueued_time", gap_seconds, "episode_id", "score").withColumnsRenamed(
        {"category_count": "episode_count", "total": "total_score"})
