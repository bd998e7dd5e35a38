"""Score event stream jobs against reference SQL, restarts and late rows."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from lakeshore.plans import scores as score_plans
from lakeshore.plans import scores_sql
from lakeshore.streaming import scores, sessions
from lakeshore.streaming.outputs import run_to_end
from tests.compare import assert_same_rows, duckdb_over

SQL_CHECKED = [
    ("score_passthrough", scores_sql.PASSTHROUGH_SQL),
    ("score_tumbling_5s", scores_sql.TUMBLING_5S_SQL),
    ("score_hopping_10s", scores_sql.HOPPING_10S_SQL),
    ("score_sliding_20s", scores_sql.SLIDING_20S_SQL),
    ("score_tumbling_event_time", scores_sql.TUMBLING_EVENT_TIME_SQL),
    ("deduplicated_score_events", scores_sql.DEDUPLICATED_SQL),
    ("episode_score_summary", scores_sql.EPISODE_SUMMARY_SQL),
    ("score_stream_fan_out", scores_sql.FAN_OUT_SQL),
    ("player_sessions", scores_sql.PLAYER_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CHECKED, ids=[j for j, _ in SQL_CHECKED])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(score_plans, job)(spark, data_dir), duckdb_over(data_dir), sql)


def _events(spark, rows):
    return spark.createDataFrame(
        [(i, ep, 1, s, None, t, 0, i, None) for i, (ep, t, s) in enumerate(rows)], scores.SCORE_EVENT_DDL)


def test_window_edges_and_sliding_brute_force(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, 0)

    def sec(s):
        return base + dt.timedelta(seconds=s)

    # Made-up events: on an edge, equal times, one entering as another leaves, NULL score, NULL episode.
    rows = [(1, sec(5), 4), (1, sec(5), 5), (1, sec(7.5), None), (1, sec(25), 4), (1, sec(26), 4),
            (1, sec(27), 4), (None, sec(10), 1), (2, sec(3), 4), (2, sec(4), 4), (2, sec(4), 4), (2, sec(4), 4)]
    ev = _events(spark, rows)
    tumbling = {(r[0], r[1]): (r[2], r[3]) for r in scores.combine_window_partials(
        scores.window_partials(ev, "enqueued_time", "5 seconds")).collect()}
    assert tumbling[(1, sec(5))] == (2, 4.5)
    assert tumbling[(1, sec(10))] == (1, None)
    assert tumbling[(None, sec(10))] == (1, 1.0)
    got = {(r[0], r[1]): (r[2], r[3]) for r in scores.combine_sliding_partials(
        scores.sliding_partials(ev, "enqueued_time"), 20).collect()}
    want = {}
    for ep in {r[0] for r in rows}:
        times = [t for e, t, _ in rows if e == ep]
        for end in set(times) | {t + dt.timedelta(seconds=20) for t in times}:
            inside = [s for e, t, s in rows if e == ep and end - dt.timedelta(seconds=20) < t <= end]
            scored = [s for s in inside if s is not None]
            avg = sum(scored) / len(scored) if scored else None
            if len(inside) > 3 and avg is not None and avg > 3:
                want[(ep, end)] = (len(inside), avg)
    assert got == want


def test_sliding_tasks_follow_the_number_of_events(spark):
    """More events make more tasks, not larger ones, and neither tasks nor blocks change the windows."""
    random.seed(4)
    base = dt.datetime(2026, 3, 2)
    # Made-up events: half of them in one episode, many at equal times.
    events = _events(spark, [
        (random.choice([1, 1, 2, None]), base + dt.timedelta(seconds=random.randint(0, 4000) / 2), random.choice([None, 2, 4, 5]))
        for _ in range(6000)])
    partials = scores.sliding_partials(events, "enqueued_time").localCheckpoint()
    want = sorted(scores.combine_sliding_partials(partials, 20).collect(), key=str)
    assert len(want) > 1000
    assert len({row[:2] for row in want}) == len(want)
    spread = scores.combine_sliding_partials(partials, 20, block_seconds=7, events_per_task=100)
    assert spread.rdd.getNumPartitions() == 60
    assert sorted(spread.collect(), key=str) == want
    largest = spread.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert largest < len(want) / 10


def test_many_sliding_events_are_shuffled_without_holding_them_in_memory(spark):
    """Up to 200 tasks Spark writes shuffled rows straight to disk; a history that is a little longer stays there."""
    base = dt.datetime(2026, 3, 2)
    # Made-up events, one a second.
    events = _events(spark, [(i % 3, base + dt.timedelta(seconds=i), 4) for i in range(3000)])
    partials = scores.sliding_partials(events, "enqueued_time").localCheckpoint()
    windows = scores.combine_sliding_partials(partials, 20, events_per_task=10)
    assert windows.rdd.getNumPartitions() == 200
    assert sorted(windows.collect()) == sorted(scores.combine_sliding_partials(partials, 20).collect())
    assert scores.sliding_tasks(spark, 1_000_000, 1000) == 250


def _split_source(spark, data_dir, folder, parts=4):
    events = spark.read.parquet(f"{data_dir}/score_events.parquet")
    # Arrival blocks: files of increasing enqueued time, so later files hold late rows too.
    for i in range(parts):
        lo, hi = i / parts, (i + 1) / parts
        chunk = events.where((F.abs(F.xxhash64("event_id", "sequence_number")) % 1000) / 1000 >= lo)
        chunk = chunk.where((F.abs(F.xxhash64("event_id", "sequence_number")) % 1000) / 1000 < hi)
        chunk.write.parquet(f"{folder}/part={i}")
    return [f"{folder}/part={i}" for i in range(parts)]


def test_fan_out_restart_equals_one_run(spark, sf0001, tmp_path):
    parts = _split_source(spark, sf0001, str(tmp_path / "split"))
    source = str(tmp_path / "landing")
    run = str(tmp_path / "job")
    outputs = score_plans.fan_out_outputs(run)
    # First run sees two arrivals, the restarted job the rest.
    for p in parts[:2]:
        spark.read.parquet(p).write.mode("append").parquet(source)
    run_to_end(scores.read_score_stream(spark, source, max_files_per_trigger=1), outputs, f"{run}/_checkpoint")
    for p in parts[2:]:
        spark.read.parquet(p).write.mode("append").parquet(source)
    run_to_end(scores.read_score_stream(spark, source, max_files_per_trigger=1), outputs, f"{run}/_checkpoint")
    # A rerun with nothing new changes nothing.
    run_to_end(scores.read_score_stream(spark, source, max_files_per_trigger=1), outputs, f"{run}/_checkpoint")
    con = duckdb_over(sf0001)
    assert_same_rows(score_plans.read_fan_out(spark, outputs), con, scores_sql.FAN_OUT_SQL)
    assert_same_rows(scores.read_passthrough(spark, outputs[0]), con, scores_sql.PASSTHROUGH_SQL)


def test_fan_out_spreads_sliding_windows_whatever_the_shuffle_setting(spark, sf0001):
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        rows = score_plans.score_stream_fan_out(spark, sf0001).where("output_name = 'SlidingOutput'")
        assert rows.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)


def test_replayed_batch_is_not_counted_twice(spark, sf0001, tmp_path):
    out = scores.tumbling_output(str(tmp_path / "t"))
    batch = spark.read.parquet(f"{sf0001}/score_events.parquet")
    from lakeshore import storage

    for _ in range(2):
        out.derive(batch).write.mode("overwrite").parquet(out.batch_path(0))
        storage.write_new_text(spark, out.commit_path(0), "")
    # A batch written but not committed is not read.
    out.derive(batch).write.mode("overwrite").parquet(out.batch_path(1))
    assert_same_rows(scores.read_windows(spark, out), duckdb_over(sf0001), scores_sql.TUMBLING_5S_SQL)


def test_sliding_plan_spreads_hot_episode(spark, sf001):
    plan = score_plans.score_sliding_20s(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(EpisodeId#\d+L?, block#", plan)



@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_late_events(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(score_plans.late_score_events(spark, data_dir), duckdb_over(data_dir), scores_sql.LATE_EVENTS_SQL)


def test_compaction_keeps_results_and_later_batches(spark, sf0001, tmp_path):
    parts = _split_source(spark, sf0001, str(tmp_path / "split"))
    source = str(tmp_path / "landing")
    run = str(tmp_path / "job")
    outputs = [scores.tumbling_output(f"{run}/t", time="event_time"), scores.dedup_output(f"{run}/d"),
               scores.sliding_output(f"{run}/s")]
    spark.read.parquet(parts[0]).write.mode("append").parquet(source)
    run_to_end(scores.read_score_stream(spark, source, max_files_per_trigger=1), outputs, f"{run}/_checkpoint")
    for out in outputs:
        assert scores.compact_output(spark, out) is not None
    for p in parts[1:]:
        spark.read.parquet(p).write.mode("append").parquet(source)
    run_to_end(scores.read_score_stream(spark, source, max_files_per_trigger=1), outputs, f"{run}/_checkpoint")
    con = duckdb_over(sf0001)
    assert_same_rows(scores.read_windows(spark, outputs[0]), con, scores_sql.TUMBLING_EVENT_TIME_SQL)
    assert_same_rows(scores.read_deduplicated(spark, outputs[1]), con, scores_sql.DEDUPLICATED_SQL)
    assert_same_rows(scores.read_sliding(spark, outputs[2]), con, scores_sql.SLIDING_20S_SQL)
    for out in outputs:
        scores.compact_output(spark, out)
    assert_same_rows(scores.read_windows(spark, outputs[0]), con, scores_sql.TUMBLING_EVENT_TIME_SQL)
    assert_same_rows(scores.read_sliding(spark, outputs[2]), con, scores_sql.SLIDING_20S_SQL)
    folded = spark.read.parquet(f"{run}/t/compacted/upto={outputs[0].compacted_upto(spark)}")
    assert folded.count() == folded.select("EpisodeId", "WindowEndTime").distinct().count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_top_players(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(score_plans.top_players_per_episode(spark, data_dir), duckdb_over(data_dir),
                     scores_sql.TOP_PLAYERS_SQL)


def test_polling_trigger_processes_waiting_files(spark, sf0001, tmp_path):
    from lakeshore.streaming.outputs import start_fan_out

    run = str(tmp_path / "poll")
    outputs = [scores.tumbling_output(f"{run}/t")]
    query = start_fan_out(scores.read_score_stream(spark, score_plans.score_events_path(sf0001)), outputs,
                          f"{run}/_checkpoint", processing_time="1 second")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(scores.read_windows(spark, outputs[0]), duckdb_over(sf0001), scores_sql.TUMBLING_5S_SQL)


def test_watermarked_windows_match_reference_in_complete_mode(spark, sf0001):
    stream = scores.read_score_stream(spark, score_plans.score_events_path(sf0001))
    name = "watermarked_windows_check"
    query = (scores.watermarked_windows(stream, "enqueued_time", "5 seconds").writeStream.outputMode("complete")
             .format("memory").queryName(name).trigger(availableNow=True).start())
    query.awaitTermination()
    assert_same_rows(spark.table(name), duckdb_over(sf0001), scores_sql.TUMBLING_5S_SQL)


def test_sessions_do_not_depend_on_batches(spark, tmp_path):
    """Batches in any order give the same sessions, with resends, bridging late events and a player who has a third."""
    random.seed(6)
    base = dt.datetime(2026, 3, 2)
    rows = []
    for i in range(600):
        time = base + dt.timedelta(seconds=random.choice([10, 30, 60]) * random.randint(0, 400))
        player = 1 if i % 3 == 0 else random.randint(2, 30)
        rows.append((i, random.choice([1, 2, None]), player, random.choice([None, 3, 5]), None, time, 0, i, None))
        if i % 10 == 0:  # sent again later
            rows.append((*rows[-1][:5], time + dt.timedelta(seconds=random.randint(0, 900)), 1, i, None))
    firsts = {}
    for row in rows:
        if row[0] not in firsts or row[5:8] < firsts[row[0]][5:8]:
            firsts[row[0]] = row
    want = {}
    for player in {row[2] for row in rows}:
        session, before = None, None
        for row in sorted((row for row in firsts.values() if row[2] == player), key=lambda row: row[5]):
            if before is None or row[5] - before >= dt.timedelta(seconds=60):
                session = want[player, row[5]] = []
            session.append(row)
            before = row[5]
    expected = {
        (player, start, events[-1][5], len(events), len({e[1] for e in events} - {None}),
         sum(e[3] for e in events if e[3]) if any(e[3] for e in events) else None)
        for (player, start), events in want.items()}
    for attempt in range(2):
        random.shuffle(rows)
        folder = f"{tmp_path}/events{attempt}"
        for part in range(3):
            spark.createDataFrame(rows[part::3], scores.SCORE_EVENT_DDL).coalesce(1).write.mode("append").parquet(folder)
        output = sessions.session_events_output(f"{tmp_path}/out{attempt}")
        run_to_end(scores.read_score_stream(spark, folder, 1), [output], f"{tmp_path}/checkpoint{attempt}")
        assert len(output.committed(spark)) == 3
        assert {tuple(row) for row in sessions.read_player_sessions(spark, output, 60).collect()} == expected
