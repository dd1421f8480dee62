"""Expected-result SQL (DuckDB) for the telemetry queries, used to test them.

Each statement restates a query's rules in plain single-node SQL over views
named after the input tables.  They share the decoding and de-duplication
steps below.  Decoding is checked value by value: the raw JSON text of every
number must follow the JSON number grammar (so NaN is refused), the key list
sorted must be exactly the nine keys (so a repeated key is refused).
"""

_NUM = r"'-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'"
_INT = r"'-?(0|[1-9][0-9]*)'"

CHECKED_MESSAGES_CTE = f"""
raw_ AS (
  SELECT delivery_seq, message_id, publish_ts, ordering_key, try(decode(payload)) AS txt
  FROM sensor_messages
),
parsed_ AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) THEN txt::JSON END AS j FROM raw_
),
checked_ AS (
  SELECT *,
    coalesce(j IS NOT NULL
      AND json_type(j) = 'OBJECT'
      AND list_sort(json_keys(j)) = ['co','humidity','light','lpg','motion','sensor','smoke','temp','timestamp']
      AND json_type(j, '$.sensor') = 'VARCHAR'
      AND json_type(j, '$.light') = 'BOOLEAN'
      AND json_type(j, '$.motion') = 'BOOLEAN'
      AND regexp_full_match(json_extract(j, '$.timestamp')::VARCHAR, {_INT})
      AND regexp_full_match(json_extract(j, '$.co')::VARCHAR, {_NUM})
      AND regexp_full_match(json_extract(j, '$.humidity')::VARCHAR, {_NUM})
      AND regexp_full_match(json_extract(j, '$.lpg')::VARCHAR, {_NUM})
      AND regexp_full_match(json_extract(j, '$.smoke')::VARCHAR, {_NUM})
      AND regexp_full_match(json_extract(j, '$.temp')::VARCHAR, {_NUM}), false) AS ok
  FROM parsed_
),
decoded_ AS (
  SELECT delivery_seq, message_id, publish_ts, ordering_key,
    j->>'$.sensor' AS sensor,
    CAST(json_extract(j, '$.timestamp')::VARCHAR AS BIGINT) AS timestamp,
    epoch_ms(CAST(json_extract(j, '$.timestamp')::VARCHAR AS BIGINT)) AS event_ts,
    CAST(json_extract(j, '$.co')::VARCHAR AS DOUBLE) AS co,
    CAST(json_extract(j, '$.humidity')::VARCHAR AS DOUBLE) AS humidity,
    (j->>'$.light') = 'true' AS light,
    CAST(json_extract(j, '$.lpg')::VARCHAR AS DOUBLE) AS lpg,
    (j->>'$.motion') = 'true' AS motion,
    CAST(json_extract(j, '$.smoke')::VARCHAR AS DOUBLE) AS smoke,
    CAST(json_extract(j, '$.temp')::VARCHAR AS DOUBLE) AS temp
  FROM checked_ WHERE ok
),
readings AS (
  SELECT message_id, min(delivery_seq) AS first_seq, count(*) AS deliveries,
    any_value(publish_ts) AS publish_ts, any_value(ordering_key) AS ordering_key,
    any_value(sensor) AS sensor, any_value(timestamp) AS timestamp, any_value(event_ts) AS event_ts,
    any_value(co) AS co, any_value(humidity) AS humidity, any_value(light) AS light,
    any_value(lpg) AS lpg, any_value(motion) AS motion, any_value(smoke) AS smoke, any_value(temp) AS temp
  FROM decoded_ GROUP BY message_id
)
"""


def _with(body: str) -> str:
    return f"WITH {CHECKED_MESSAGES_CTE}\n{body}"


DECODE_READINGS_SQL = _with("""
SELECT delivery_seq, message_id, publish_ts, sensor, timestamp, event_ts,
       co, humidity, light, lpg, motion, smoke, temp
FROM decoded_""")

MESSAGE_REJECTS_SQL = _with("""
SELECT delivery_seq, message_id, publish_ts, ordering_key, 'invalid' AS reason
FROM checked_ WHERE NOT ok""")

DEDUPE_MESSAGES_SQL = _with("""
SELECT message_id, first_seq, deliveries, publish_ts, sensor, timestamp, event_ts,
       co, humidity, light, lpg, motion, smoke, temp
FROM readings""")

MINUTE_AVERAGES_SQL = _with("""
SELECT time_bucket(INTERVAL 60 SECOND, publish_ts::TIMESTAMP) AS window_start,
       time_bucket(INTERVAL 60 SECOND, publish_ts::TIMESTAMP) + INTERVAL 60 SECOND AS window_end,
       avg(temp) AS avg_temp, count(*) AS readings
FROM readings GROUP BY 1, 2""")

PAYLOAD_TIME_AVERAGES_SQL = _with("""
SELECT time_bucket(INTERVAL 60 SECOND, event_ts) AS window_start,
       time_bucket(INTERVAL 60 SECOND, event_ts) + INTERVAL 60 SECOND AS window_end,
       avg(temp) AS avg_temp, count(*) AS readings
FROM readings GROUP BY 1, 2""")

OVERALL_TEMPERATURE_SQL = _with("""
SELECT coalesce(avg(temp), 0.0) AS avg_temp, count(*) AS readings FROM readings""")

SENSOR_WINDOW_AVERAGES_SQL = _with("""
SELECT sensor, time_bucket(INTERVAL 60 SECOND, event_ts) AS window_start,
       avg(temp) AS avg_temp, min(temp) AS min_temp, max(temp) AS max_temp, count(*) AS readings
FROM readings GROUP BY 1, 2""")

SLIDING_WINDOW_AVERAGES_SQL = _with("""
SELECT s.ws AS window_start, s.ws + INTERVAL 300 SECOND AS window_end, avg(temp) AS avg_temp, count(*) AS readings
FROM readings r,
     LATERAL (SELECT time_bucket(INTERVAL 60 SECOND, r.publish_ts::TIMESTAMP) - INTERVAL (k * 60) SECOND AS ws
              FROM range(0, 5) t(k)) s
GROUP BY 1, 2""")

HOURLY_SENSOR_ROLLUP_SQL = _with("""
SELECT sensor, time_bucket(INTERVAL 1 HOUR, event_ts) AS hour, count(*) AS readings,
       avg(temp) AS temp_avg, min(temp) AS temp_min, max(temp) AS temp_max,
       avg(humidity) AS humidity_avg, max(co) AS co_max, max(smoke) AS smoke_max,
       count(*) FILTER (WHERE motion) AS motion_readings
FROM readings GROUP BY 1, 2""")

SENSOR_DAY_ROLLUP_SQL = _with("""
SELECT CASE WHEN grouping(day, sensor) = 0 THEN 'sensor_day' WHEN grouping(day, sensor) = 1 THEN 'day'
            ELSE 'all' END AS level,
       day, sensor, count(*) AS readings, count(*) FILTER (WHERE temp > 26.0) AS hot_readings,
       avg(temp) AS avg_temp
FROM (SELECT CAST(event_ts AS DATE) AS day, sensor, temp FROM readings)
GROUP BY ROLLUP (day, sensor)""")

TOP_HOT_SENSORS_SQL = _with("""
SELECT day, place, sensor, hot_readings FROM (
  SELECT day, sensor, hot_readings,
         row_number() OVER (PARTITION BY day ORDER BY hot_readings DESC, sensor) AS place
  FROM (SELECT CAST(event_ts AS DATE) AS day, sensor, count(*) AS hot_readings
        FROM readings WHERE temp > 26.0 GROUP BY 1, 2))
WHERE place <= 5""")

DELIVERY_LAG_SQL = _with("""
SELECT sensor, count(*) AS readings, avg(lag) AS avg_lag_ms, min(lag) AS min_lag_ms, max(lag) AS max_lag_ms,
       count(*) FILTER (WHERE lag > 300000) AS late_readings, count(*) FILTER (WHERE lag < 0) AS ahead_readings
FROM (SELECT sensor, epoch_us(publish_ts) / 1000.0 - timestamp AS lag FROM readings)
GROUP BY sensor""")

SENSOR_INVENTORY_SQL = _with("""
SELECT sensor, min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts,
       min(publish_ts) AS first_publish_ts, max(publish_ts) AS last_publish_ts, count(*) AS readings,
       count(*) FILTER (WHERE ordering_key IS NOT NULL AND ordering_key <> sensor) AS key_mismatches
FROM readings GROUP BY sensor""")

TELEMETRY_QUALITY_REPORT_SQL = _with("""
SELECT c.ordering_key, count(*) AS deliveries, count(DISTINCT c.message_id) AS messages,
       count(*) - count(DISTINCT c.message_id) AS repeats,
       count(*) FILTER (WHERE NOT c.ok) AS invalid,
       count(*) FILTER (WHERE c.ok AND c.ordering_key IS NOT NULL AND d.sensor <> c.ordering_key) AS mismatched
FROM checked_ c LEFT JOIN decoded_ d ON c.delivery_seq = d.delivery_seq
GROUP BY c.ordering_key""")

LATEST_SENSOR_STATE_SQL = _with("""
SELECT sensor, message_id, event_ts, publish_ts, temp, humidity, light, motion FROM (
  SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY timestamp DESC, publish_ts DESC, message_id DESC) AS rn
  FROM readings) WHERE rn = 1""")

SENSOR_ZSCORE_ANOMALIES_SQL = _with("""
SELECT message_id, sensor, event_ts, temp, mean_temp, std_temp, (temp - mean_temp) / std_temp AS z FROM (
  SELECT *, avg(temp) OVER (PARTITION BY sensor) AS mean_temp, stddev_pop(temp) OVER (PARTITION BY sensor) AS std_temp
  FROM readings)
WHERE std_temp > 0 AND abs(temp - mean_temp) > 3 * std_temp""")

ABOVE_WINDOW_AVERAGE_SQL = _with("""
SELECT r.message_id, r.sensor, r.event_ts, r.temp, w.ws AS window_start, w.a AS window_avg
FROM readings r JOIN (
  SELECT time_bucket(INTERVAL 60 SECOND, publish_ts::TIMESTAMP) AS ws, avg(temp) AS a FROM readings GROUP BY 1) w
ON time_bucket(INTERVAL 60 SECOND, r.publish_ts::TIMESTAMP) = w.ws
WHERE r.temp > 26.0""")

READING_DELTAS_SQL = _with("""
SELECT message_id, sensor, event_ts, temp,
       lag(message_id) OVER w AS prev_message_id,
       temp - lag(temp) OVER w AS temp_delta,
       epoch_ms(event_ts) - epoch_ms(lag(event_ts) OVER w) AS elapsed_ms
FROM readings WINDOW w AS (PARTITION BY sensor ORDER BY event_ts, message_id)""")

READING_GAPS_SQL = _with("""
SELECT sensor, prev_ts AS gap_start, event_ts AS gap_end, epoch_ms(event_ts) - epoch_ms(prev_ts) AS gap_ms FROM (
  SELECT sensor, event_ts, lag(event_ts) OVER (PARTITION BY sensor ORDER BY event_ts, message_id) AS prev_ts
  FROM readings)
WHERE epoch_ms(event_ts) - epoch_ms(prev_ts) > 3600000""")

SENSOR_SESSIONS_SQL = _with("""
SELECT sensor, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS readings,
       avg(temp) AS avg_temp
FROM (
  SELECT *, sum(CASE WHEN prev_ts IS NULL OR epoch_ms(event_ts) - epoch_ms(prev_ts) > 600000 THEN 1 ELSE 0 END)
            OVER (PARTITION BY sensor ORDER BY event_ts, message_id ROWS UNBOUNDED PRECEDING) AS sid
  FROM (SELECT *, lag(event_ts) OVER (PARTITION BY sensor ORDER BY event_ts, message_id) AS prev_ts FROM readings))
GROUP BY sensor, sid""")

HOT_STREAKS_SQL = _with("""
SELECT sensor, arg_min(message_id, rk) AS first_message_id, min(event_ts) AS streak_start,
       max(event_ts) AS streak_end, count(*) AS readings, max(temp) AS max_temp
FROM (
  SELECT *, rk - row_number() OVER (PARTITION BY sensor ORDER BY event_ts, message_id) AS grp
  FROM (SELECT *, row_number() OVER (PARTITION BY sensor ORDER BY event_ts, message_id) AS rk,
               temp > 26.0 AS hot FROM readings)
  WHERE hot)
GROUP BY sensor, grp""")

MOTION_ONSETS_SQL = _with("""
SELECT sensor, CAST(event_ts AS DATE) AS day,
       count(*) FILTER (WHERE motion AND coalesce(NOT prev_motion, true)) AS onsets,
       count(*) FILTER (WHERE motion) AS motion_readings
FROM (SELECT *, lag(motion) OVER (PARTITION BY sensor ORDER BY event_ts, message_id) AS prev_motion FROM readings)
GROUP BY 1, 2""")

MOVING_AVERAGE_SQL = _with("""
SELECT message_id, sensor, event_ts, temp,
       avg(temp) OVER w AS avg_10min, count(*) OVER w AS n_10min
FROM readings
WINDOW w AS (PARTITION BY sensor ORDER BY event_ts RANGE BETWEEN INTERVAL 600 SECOND PRECEDING AND CURRENT ROW)""")

HOURLY_GRID_FILL_SQL = _with(""", h AS (
  SELECT sensor, time_bucket(INTERVAL 1 HOUR, publish_ts::TIMESTAMP) AS hour, count(*) AS n,
         arg_max(temp, (publish_ts, message_id)) AS last_temp
  FROM readings GROUP BY 1, 2),
g AS (
  SELECT sensor, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h GROUP BY sensor)
SELECT g.sensor, g.hour,
       last_value(h.last_temp IGNORE NULLS) OVER (PARTITION BY g.sensor ORDER BY g.hour
                                                  ROWS UNBOUNDED PRECEDING) AS temp,
       coalesce(h.n, 0) AS readings_in_hour, h.n IS NULL AS filled
FROM g LEFT JOIN h ON g.sensor = h.sensor AND g.hour = h.hour""")

LATE_READINGS_SQL = _with("""
SELECT message_id, first_seq, sensor, event_ts, high - timestamp AS lateness_ms FROM (
  SELECT *, max(timestamp) OVER (ORDER BY first_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
  FROM readings)
WHERE timestamp < high - 300000""")

STAMP_PROCESSING_TIME_SQL = _with("""
SELECT message_id, sensor, timestamp AS event_timestamp, co, humidity, light, lpg, motion, smoke, temp,
       '2024-07-01 00:00:00' AS processing_timestamp
FROM readings""")

LABELLED_WINDOW_AVERAGES_SQL = _with("""
SELECT avg(temp) AS avg, strftime(time_bucket(INTERVAL 60 SECOND, publish_ts::TIMESTAMP), '%Y-%m-%dT%H:%M:%S') AS timestamp,
       count(*) AS count
FROM readings GROUP BY time_bucket(INTERVAL 60 SECOND, publish_ts::TIMESTAMP)""")


# Every start of a silence counts one up, every end one down; the running sum holds until the next instant where it changes.
SILENT_SENSORS_TIMELINE_SQL = _with("""
SELECT ts AS start_ts, next_ts AS end_ts, open AS silent_sensors FROM (
  SELECT ts, sum(step) OVER (ORDER BY ts) AS open, lead(ts) OVER (ORDER BY ts) AS next_ts FROM (
    SELECT ts, sum(step) AS step FROM (
      SELECT unnest([{'ts': prev, 'step': 1}, {'ts': publish_ts, 'step': -1}], recursive := true) FROM (
        SELECT publish_ts, lag(publish_ts) OVER (PARTITION BY translate(trim(sensor, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
          'abcdefghijklmnopqrstuvwxyz') ORDER BY publish_ts) AS prev FROM readings)
      WHERE epoch_us(publish_ts) - epoch_us(prev) > 3600000000)
    GROUP BY ts HAVING sum(step) <> 0))
WHERE open > 0""")

CORRECT_DEVICE_CLOCKS_SQL = _with("""
SELECT message_id, sensor, event_ts, offset_us, make_timestamp(epoch_us(event_ts) + offset_us) AS corrected_ts
FROM readings JOIN (
  SELECT sensor, quantile_disc(epoch_us(publish_ts) - epoch_us(event_ts), 0.5) AS offset_us FROM readings GROUP BY sensor)
USING (sensor)""")
