"""Score event windows, passthrough and deduplication over a stream of events.

Windows are computed from additive partial aggregates: each micro-batch
stores, per episode and window end, its row count, its count of non-NULL
scores and their sum. Summing those over batches gives the exact result
however late a row arrives, and the streaming engine keeps no window state
at all, so late rows neither get dropped nor force unbounded state. The
sliding window is expressed as change points: an event adds itself at its
time and removes itself a window's length later, and running totals of those
changes give every window at every instant an event enters or leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore import storage
from lakeshore.streaming.outputs import BatchOutput, compact

SCORE_EVENT_DDL = (
    "event_id bigint, episode_id bigint, player_id bigint, score bigint, event_time timestamp, "
    "enqueued_time timestamp, partition_id int, sequence_number bigint, properties string"
)

WINDOW_DDL = "EpisodeId bigint, WindowEndTime timestamp, ScoreCount bigint, AverageScore double"

PARTIAL_DDL = "EpisodeId bigint, WindowEndTime timestamp, n bigint, scored bigint, total bigint"



# What one micro-batch takes from a backlog at most.
MAX_BYTES_PER_TRIGGER = 64 << 30


def read_score_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Score events as a stream from Parquet files at ``path`` (a folder, or one file).

    A backlog is taken in batches of ``max_files_per_trigger`` files, or else of
    ``MAX_BYTES_PER_TRIGGER``.
    """
    reader = spark.readStream.schema(SCORE_EVENT_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER)
    return reader.parquet(storage.stream_source_path(spark, path))


def window_ends(time: Column, length: str, every: str | None = None) -> Column:
    """End of each window holding ``time``, windows covering ``(end - length, end]``.

    Spark's windows cover ``[start, end)``; shifting the time back by one
    microsecond turns that into ``(start, end]``, so an event exactly on an
    end belongs to the window ending there.
    """
    shifted = F.timestamp_micros(F.unix_micros(time) - F.lit(1))
    w = F.window(shifted, length, every) if every else F.window(shifted, length)
    return w.end


def window_partials(events: DataFrame, time: str, length: str, every: str | None = None) -> DataFrame:
    """Per episode and window end: rows, non-NULL scores and their sum, for one batch."""
    timed = events.where(F.col(time).isNotNull())
    return (
        timed.select(F.col("episode_id").alias("EpisodeId"), window_ends(F.col(time), length, every).alias("WindowEndTime"),
                     "score")
        .groupBy("EpisodeId", "WindowEndTime")
        .agg(F.count(F.lit(1)).alias("n"), F.count("score").alias("scored"), F.sum("score").alias("total"))
    )


def fold_window_partials(partials: DataFrame) -> DataFrame:
    """Window partials summed per episode and window end (same shape)."""
    return partials.groupBy("EpisodeId", "WindowEndTime").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("scored").cast("bigint").alias("scored"),
        F.sum("total").cast("bigint").alias("total"))


def combine_window_partials(partials: DataFrame, folded: bool = False) -> DataFrame:
    """Exact window counts and averages from the partials of any number of batches.

    ``folded`` partials (one row per episode and window) skip the summing.
    """
    summed = partials if folded else fold_window_partials(partials)
    return (
        summed
        .select(
            "EpisodeId",
            "WindowEndTime",
            F.col("n").cast("bigint").alias("ScoreCount"),
            F.try_divide(F.col("total").cast("double"), F.col("scored")).alias("AverageScore"),
        )
    )


SLIDE_PARTIAL_DDL = "EpisodeId bigint, instant timestamp, n bigint, scored bigint, total bigint"


def sliding_partials(events: DataFrame, time: str) -> DataFrame:
    """What sliding windows need of one batch: each event's episode, time, and score.

    Event times are rarely equal, so summing per instant inside a batch would
    shuffle without reducing; the events are summed once when the output is read.
    """
    return events.where(F.col(time).isNotNull()).select(
        F.col("episode_id").alias("EpisodeId"),
        F.col(time).alias("instant"),
        F.lit(1).cast("bigint").alias("n"),
        F.col("score").isNotNull().cast("bigint").alias("scored"),
        F.coalesce("score", F.lit(0)).cast("bigint").alias("total"),
    )


def fold_sliding_partials(partials: DataFrame) -> DataFrame:
    """Events summed per episode and instant (same shape)."""
    return partials.groupBy("EpisodeId", "instant").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("scored").cast("bigint").alias("scored"),
        F.sum("total").cast("bigint").alias("total"))


# Events that one task puts in order for sliding windows, about; up to four times as many in very long histories.
EVENTS_PER_TASK = 500_000


def sliding_tasks(spark: SparkSession, events: int, events_per_task: int = EVENTS_PER_TASK) -> int:
    """How many tasks put ``events`` events in order.

    Spark writes a shuffle to at most ``spark.shuffle.sort.bypassMergeThreshold`` tasks
    straight to disk. For more, each writing task holds its share of the input in memory,
    which is far more than one window task needs. So the number of tasks stops there
    until they would get four times ``events_per_task``.
    """
    direct = int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))
    wanted = max(min(events // events_per_task, direct), events // (4 * events_per_task))
    return max(spark.sparkContext.defaultParallelism, wanted)


def combine_sliding_partials(partials: DataFrame, length_seconds: int, min_count: int = 3, min_average: float = 3.0,
                             block_seconds: int = 600, events_per_task: int = EVENTS_PER_TASK) -> DataFrame:
    """Windows at every instant an event enters or leaves (``length_seconds`` later), kept
    when ScoreCount > ``min_count`` and AverageScore > ``min_average``.

    An episode's time is cut into blocks that are computed alone: events that enter in
    one block and leave in the next count in both. So one shuffle by episode and block
    is enough, and an episode with a large share of all events is spread over many tasks.
    The partials are counted first (stored ones from their file footers), as the number
    of tasks follows them.
    """
    length, size = length_seconds * 1_000_000, block_seconds * 1_000_000
    block = lambda time: F.floor(F.unix_micros(time) / size)
    leaves = F.timestamp_micros(F.unix_micros("instant") + length)
    tasks = sliding_tasks(partials.sparkSession, partials.count(), events_per_task)
    # Events are dealt whole and become an entry and an exit only then, which halves the rows shuffled.
    dealt = partials.withColumn("block", F.explode(F.sequence(block(F.col("instant")), block(leaves)))).repartition(
        tasks, "EpisodeId", "block")
    change = lambda time, sign: F.struct(
        time.alias("instant"), *[(F.col(name) * sign).alias(name) for name in ("n", "scored", "total")])
    entry = change(F.col("instant"), 1)
    changes = dealt.select("EpisodeId", "block", F.inline(
        F.when(block(leaves) == F.col("block"), F.array(entry, change(leaves, -1))).otherwise(F.array(entry))))
    in_order = Window.partitionBy("EpisodeId", "block").orderBy("instant")
    upto = in_order.rangeBetween(Window.unboundedPreceding, Window.currentRow)  # with all changes of the same instant
    windows = changes.select(
        "EpisodeId",
        F.col("instant").alias("WindowEndTime"),
        F.sum("n").over(upto).cast("bigint").alias("ScoreCount"),
        F.try_divide(F.sum("total").over(upto).cast("double"), F.sum("scored").over(upto)).alias("AverageScore"),
        (block(F.col("instant")) == F.col("block")).alias("own"),
        F.lead("instant").over(in_order).eqNullSafe(F.col("instant")).alias("repeated"),
    )
    return windows.where(
        F.col("own") & ~F.col("repeated") & (F.col("ScoreCount") > min_count) & (F.col("AverageScore") > min_average)
    ).drop("own", "repeated")


DEDUP_PARTIAL_DDL = (
    "event_id bigint, best struct<event_id:bigint, episode_id:bigint, player_id:bigint, score:bigint, "
    "event_time:timestamp, enqueued_time:timestamp, partition_id:int, sequence_number:bigint, properties:string>"
)


def first_copy_partials(events: DataFrame) -> DataFrame:
    """Per event id, the copy with the earliest enqueued time, then lowest
    partition, then lowest sequence number (one batch)."""
    order = F.struct("enqueued_time", "partition_id", "sequence_number")
    return events.groupBy("event_id").agg(F.min_by(F.struct(*events.columns), order).alias("best"))


def fold_first_copies(partials: DataFrame) -> DataFrame:
    """Per event id, the first copy among the stored ones (same shape)."""
    order = F.struct("best.enqueued_time", "best.partition_id", "best.sequence_number")
    return partials.groupBy("event_id").agg(F.min_by(F.col("best"), order).alias("best"))


def combine_first_copies(partials: DataFrame, folded: bool = False) -> DataFrame:
    return (partials if folded else fold_first_copies(partials)).select("best.*")


def episode_summary(events: DataFrame) -> DataFrame:
    """Per episode (NULL is one): rows, non-NULL scores, their mean, first and last arrival."""
    return events.groupBy("episode_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.count("score").alias("scored_count"),
        F.avg("score").alias("average_score"),
        F.min("enqueued_time").alias("first_enqueued"),
        F.max("enqueued_time").alias("last_enqueued"),
    )


def passthrough_output(path: str) -> BatchOutput:
    return BatchOutput("PassthroughOutput", path, lambda batch: batch, copies=True)


def tumbling_output(path: str, time: str = "enqueued_time", length: str = "5 seconds",
                    name: str = "TumblingOutput") -> BatchOutput:
    return BatchOutput(name, path, lambda batch: window_partials(batch, time, length), fold_window_partials, True)


def hopping_output(path: str, time: str = "enqueued_time", length: str = "10 seconds", every: str = "5 seconds",
                   name: str = "HoppingOutput") -> BatchOutput:
    return BatchOutput(name, path, lambda batch: window_partials(batch, time, length, every), fold_window_partials,
                       True)


def sliding_output(path: str, time: str = "enqueued_time", name: str = "SlidingOutput") -> BatchOutput:
    return BatchOutput(name, path, lambda batch: sliding_partials(batch, time), fold_sliding_partials)


def dedup_output(path: str) -> BatchOutput:
    return BatchOutput("DeduplicatedOutput", path, first_copy_partials, fold_first_copies, True)


def read_windows(spark: SparkSession, output: BatchOutput) -> DataFrame:
    partials, folded = output.read_parts(spark, PARTIAL_DDL)
    return combine_window_partials(partials, folded)


def read_sliding(spark: SparkSession, output: BatchOutput, length_seconds: int = 20) -> DataFrame:
    return combine_sliding_partials(output.read(spark, SLIDE_PARTIAL_DDL), length_seconds)


def compact_output(spark: SparkSession, output: BatchOutput) -> int | None:
    """Folds an output's stored partials into one snapshot (see ``outputs.compact``)."""
    schemas = {
        "PassthroughOutput": SCORE_EVENT_DDL,
        "SlidingOutput": SLIDE_PARTIAL_DDL,
        "DeduplicatedOutput": DEDUP_PARTIAL_DDL,
    }
    return compact(spark, output, schemas.get(output.name, PARTIAL_DDL))


def read_passthrough(spark: SparkSession, output: BatchOutput) -> DataFrame:
    return output.read(spark, SCORE_EVENT_DDL)


def read_deduplicated(spark: SparkSession, output: BatchOutput) -> DataFrame:
    partials, folded = output.read_parts(spark, DEDUP_PARTIAL_DDL)
    return combine_first_copies(partials, folded)


def watermarked_windows(events: DataFrame, time: str, length: str, every: str | None = None,
                        delay: str = "2 hours") -> DataFrame:
    """Spark's own stateful window aggregation, for streams where rows later than
    ``delay`` behind the newest time may be dropped.

    The engine keeps one state row per open window and discards it once the
    watermark passes; in append mode each window is emitted once, when final.
    Use the partial outputs above when every row must count however late.
    Windows cover ``(end - length, end]`` as elsewhere.
    """
    shifted = events.where(F.col(time).isNotNull()).withColumn(
        "_t", F.timestamp_micros(F.unix_micros(time) - F.lit(1))).withWatermark("_t", delay)
    w = F.window("_t", length, every) if every else F.window("_t", length)
    return (
        shifted.groupBy(F.col("episode_id"), w.alias("_w"))
        .agg(F.count(F.lit(1)).alias("n"), F.count("score").alias("scored"), F.sum("score").alias("total"))
        .select(
            F.col("episode_id").alias("EpisodeId"),
            F.col("_w.end").alias("WindowEndTime"),
            F.col("n").cast("bigint").alias("ScoreCount"),
            F.try_divide(F.col("total").cast("double"), F.col("scored")).alias("AverageScore"),
        )
    )
