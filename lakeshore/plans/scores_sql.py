"""Reference SQL (DuckDB dialect) for the score event jobs, used by the tests.

Window ends are whole multiples of the window step since 1970-01-01 UTC and
windows cover ``(end - length, end]``. The sliding window is stated as a
brute-force range join over every candidate end.
"""

_US = "epoch_us(enqueued_time)"


def _tumbling(us: str, where: str = "TRUE") -> str:
    return f"""
SELECT episode_id AS EpisodeId, make_timestamp(((({us}) - 1) // 5000000 + 1) * 5000000) AS WindowEndTime,
       count(*) AS ScoreCount, avg(score) AS AverageScore
FROM score_events WHERE {where}
GROUP BY 1, 2
"""


TUMBLING_5S_SQL = _tumbling(_US)

TUMBLING_EVENT_TIME_SQL = _tumbling("epoch_us(event_time)", "event_time IS NOT NULL")

HOPPING_10S_SQL = f"""
SELECT EpisodeId, make_timestamp(end_us) AS WindowEndTime, count(*) AS ScoreCount, avg(score) AS AverageScore
FROM (
  SELECT episode_id AS EpisodeId, score, ((({_US}) - 1) // 5000000 + 1) * 5000000 + k * 5000000 AS end_us
  FROM score_events, (VALUES (0), (1)) AS hops(k)
)
GROUP BY 1, 2
"""

SLIDING_20S_SQL = f"""
WITH e AS (SELECT episode_id, {_US} AS us, score FROM score_events),
ends AS (
  SELECT DISTINCT episode_id, us AS end_us FROM e
  UNION SELECT DISTINCT episode_id, us + 20000000 FROM e
)
SELECT ends.episode_id AS EpisodeId, make_timestamp(ends.end_us) AS WindowEndTime,
       count(*) AS ScoreCount, avg(e.score) AS AverageScore
FROM ends JOIN e
  ON e.episode_id IS NOT DISTINCT FROM ends.episode_id AND e.us > ends.end_us - 20000000 AND e.us <= ends.end_us
GROUP BY 1, 2
HAVING count(*) > 3 AND avg(e.score) > 3
"""

_EVENT_COLUMNS = """event_id, episode_id, player_id, score, timezone('UTC', event_time) AS event_time,
       timezone('UTC', enqueued_time) AS enqueued_time, partition_id, sequence_number, properties"""

PASSTHROUGH_SQL = f"SELECT {_EVENT_COLUMNS} FROM score_events"

DEDUPLICATED_SQL = f"""
SELECT {_EVENT_COLUMNS}
FROM (SELECT *, row_number() OVER (PARTITION BY event_id
                                   ORDER BY enqueued_time, partition_id, sequence_number) AS rn
      FROM score_events)
WHERE rn = 1
"""

EPISODE_SUMMARY_SQL = """
SELECT episode_id, count(*) AS event_count, count(score) AS scored_count, avg(score) AS average_score,
       timezone('UTC', min(enqueued_time)) AS first_enqueued, timezone('UTC', max(enqueued_time)) AS last_enqueued
FROM score_events GROUP BY episode_id
"""

FAN_OUT_SQL = f"""
SELECT 'TumblingOutput' AS output_name, * FROM ({TUMBLING_5S_SQL})
UNION ALL SELECT 'HoppingOutput', * FROM ({HOPPING_10S_SQL})
UNION ALL SELECT 'SlidingOutput', * FROM ({SLIDING_20S_SQL})
"""

LATE_EVENTS_SQL = """
SELECT episode_id, count(*) AS late_count,
       max((epoch_us(enqueued_time) - epoch_us(event_time)) / 1000000.0) AS max_delay_seconds
FROM score_events
WHERE event_time IS NOT NULL AND (epoch_us(enqueued_time) - epoch_us(event_time)) / 1000000.0 > 30
GROUP BY episode_id
"""

TOP_PLAYERS_SQL = f"""
SELECT episode_id, player_id, total_score, event_count, rank FROM (
  SELECT episode_id, player_id, CAST(coalesce(sum(score), 0) AS BIGINT) AS total_score, count(*) AS event_count,
         row_number() OVER (PARTITION BY episode_id ORDER BY coalesce(sum(score), 0) DESC, player_id) AS rank
  FROM ({DEDUPLICATED_SQL}) GROUP BY episode_id, player_id
) WHERE rank <= 3
"""

PLAYER_SESSIONS_SQL = f"""
SELECT player_id, min(enqueued_time) AS session_start, max(enqueued_time) AS session_end, count(*) AS event_count,
       count(DISTINCT episode_id) AS episode_count, CAST(sum(score) AS BIGINT) AS total_score
FROM (
  SELECT *, sum(opens) OVER (PARTITION BY player_id ORDER BY enqueued_time, event_id ROWS UNBOUNDED PRECEDING) AS session
  FROM (
    SELECT *, CASE WHEN enqueued_time - lag(enqueued_time) OVER (PARTITION BY player_id ORDER BY enqueued_time, event_id)
                        < INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS opens
    FROM ({DEDUPLICATED_SQL})
  )
) GROUP BY player_id, session
"""
