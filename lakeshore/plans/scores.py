"""Score event jobs: one read of the event stream feeding named outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeshore.session import new_run_dir, table_file
from lakeshore.streaming import scores, sessions
from lakeshore.streaming.outputs import BatchOutput, run_to_end


def score_events_path(data_dir: str) -> str:
    return table_file(data_dir, "score_events")


def _run(spark: SparkSession, data_dir: str, make_outputs) -> list[BatchOutput]:
    run = new_run_dir(spark, "scores")
    outputs = make_outputs(run)
    run_to_end(scores.read_score_stream(spark, score_events_path(data_dir)), outputs, f"{run}/_checkpoint")
    return outputs


def score_passthrough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every event copied from the stream unchanged (append only)."""
    (out,) = _run(spark, data_dir, lambda run: [scores.passthrough_output(f"{run}/passthrough")])
    return scores.read_passthrough(spark, out)


def score_tumbling_5s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean score per episode in 5 s windows of arrival time, by window end."""
    (out,) = _run(spark, data_dir, lambda run: [scores.tumbling_output(f"{run}/tumbling")])
    return scores.read_windows(spark, out)


def score_hopping_10s(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and mean score per episode in 10 s windows starting every 5 s."""
    (out,) = _run(spark, data_dir, lambda run: [scores.hopping_output(f"{run}/hopping")])
    return scores.read_windows(spark, out)


def score_sliding_20s(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 s windows at every instant an event enters or leaves, kept when more
    than three events averaged above three."""
    (out,) = _run(spark, data_dir, lambda run: [scores.sliding_output(f"{run}/sliding")])
    return scores.read_sliding(spark, out)


def score_tumbling_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """5 s windows by the device's event time; rows without one are left out.

    However late a row arrives it adds to its window's partials; compaction
    folds the stored partials to one row per episode and window.
    """
    (out,) = _run(spark, data_dir, lambda run: [scores.tumbling_output(f"{run}/tumbling_event", time="event_time")])
    scores.compact_output(spark, out)
    return scores.read_windows(spark, out)


def fan_out_outputs(run: str) -> list[BatchOutput]:
    return [
        scores.passthrough_output(f"{run}/PassthroughOutput"),
        scores.tumbling_output(f"{run}/TumblingOutput"),
        scores.hopping_output(f"{run}/HoppingOutput"),
        scores.sliding_output(f"{run}/SlidingOutput"),
    ]


def read_fan_out(spark: SparkSession, outputs: list[BatchOutput]) -> DataFrame:
    """The three window outputs together, tagged with their output names."""
    _, tumbling, hopping, sliding = outputs
    parts = [
        scores.read_windows(spark, tumbling).withColumn("output_name", F.lit(tumbling.name)),
        scores.read_windows(spark, hopping).withColumn("output_name", F.lit(hopping.name)),
        scores.read_sliding(spark, sliding).withColumn("output_name", F.lit(sliding.name)),
    ]
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return union.select("output_name", "EpisodeId", "WindowEndTime", "ScoreCount", "AverageScore")


def score_stream_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """The event job: one stream feeding a passthrough and three window outputs."""
    return read_fan_out(spark, _run(spark, data_dir, fan_out_outputs))


def deduplicated_score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event once: the copy that arrived first (then lowest partition and sequence).

    Each batch stores its first copy per event id; compaction folds those to
    one row per event id, the output itself.
    """
    (out,) = _run(spark, data_dir, lambda run: [scores.dedup_output(f"{run}/dedup")])
    scores.compact_output(spark, out)
    return scores.read_deduplicated(spark, out)


def player_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 300) -> DataFrame:
    """When and how long each player plays: events less than ``gap_seconds`` apart are one session."""
    (out,) = _run(spark, data_dir, lambda run: [sessions.session_events_output(f"{run}/sessions")])
    return sessions.read_player_sessions(spark, out, gap_seconds)


def episode_score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per episode over the whole history: rows, scores, mean, first and last arrival."""
    return scores.episode_summary(spark.read.parquet(score_events_path(data_dir)))


def late_events(events: DataFrame, threshold_seconds: int = 30) -> DataFrame:
    """Per episode: events arriving more than ``threshold_seconds`` after their
    device time, and the largest such delay in seconds."""
    delay = (F.unix_micros("enqueued_time") - F.unix_micros("event_time")) / F.lit(1_000_000.0)
    late = events.where(F.col("event_time").isNotNull() & (delay > F.lit(threshold_seconds)))
    return late.groupBy("episode_id").agg(
        F.count(F.lit(1)).alias("late_count"), F.max(delay).alias("max_delay_seconds"))


def late_score_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late arrivals per episode over the whole event history."""
    return late_events(spark.read.parquet(score_events_path(data_dir)))


def top_players(events: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` players with the highest total score in each episode, over each
    event once (the first copy of every event id).

    Totals are a grouped sum per episode and player; ranking runs on those
    totals (one row per player, not per event), ties broken by player id.
    """
    once = scores.combine_first_copies(scores.first_copy_partials(events))
    totals = once.groupBy("episode_id", "player_id").agg(
        F.coalesce(F.sum("score"), F.lit(0)).cast("bigint").alias("total_score"),
        F.count(F.lit(1)).alias("event_count"),
    )
    order = Window.partitionBy("episode_id").orderBy(F.col("total_score").desc(), F.col("player_id").asc())
    ranked = totals.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k)


def top_players_per_episode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top three players by total score in each episode, over deduplicated events."""
    return top_players(spark.read.parquet(score_events_path(data_dir)))
