"""Expected-result SQL (DuckDB) for the CSV export queries, used to test them."""

# Finite decimal text with optional sign, fraction and exponent; single underscores between digits.
_D = r"[0-9](_?[0-9])*"
_NUMBER = rf"'[+-]?({_D}(\.({_D})?)?|\.{_D})([eE][+-]?{_D})?'"

TYPED_LINES_CTE = f"""
lines_ AS (
  SELECT *, {{num}} FROM sensor_csv WHERE line_no > 1
),
typed_ AS (
  SELECT source_file, line_no, sensor,
    CAST(round_even(n_ts * 1000, 0) AS BIGINT) AS timestamp,
    n_co AS co, n_humidity AS humidity, lower(light) IN ('yes', 'true', 't', '1') AS light,
    n_lpg AS lpg, lower(motion) IN ('yes', 'true', 't', '1') AS motion, n_smoke AS smoke, n_temp AS temp,
    (ts IS NULL OR sensor IS NULL OR co IS NULL OR humidity IS NULL OR light IS NULL OR lpg IS NULL
     OR motion IS NULL OR smoke IS NULL OR temp IS NULL OR n_ts IS NULL OR n_co IS NULL
     OR n_humidity IS NULL OR n_lpg IS NULL OR n_smoke IS NULL OR n_temp IS NULL) AS rejected,
    ts AS raw_ts, temp AS raw_temp
  FROM lines_
),
readings_ AS (SELECT * FROM typed_ WHERE NOT rejected)
"""


def _num(c: str) -> str:
    s = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return (f"CASE WHEN regexp_full_match({s}, {_NUMBER}) "
            f"THEN CAST(replace({s}, '_', '') AS DOUBLE) END AS n_{c}")


def _with(body: str) -> str:
    nums = ", ".join(_num(c) for c in ["ts", "co", "humidity", "lpg", "smoke", "temp"])
    return "WITH " + TYPED_LINES_CTE.replace("{num}", nums) + body


TYPE_READINGS_SQL = _with("""
SELECT source_file, line_no, sensor, timestamp, co, humidity, light, lpg, motion, smoke, temp FROM readings_""")

SENSOR_CSV_REJECTS_SQL = _with("""
SELECT source_file, line_no, raw_ts AS ts, raw_temp AS temp, 'rejected' AS reason FROM typed_ WHERE rejected""")

FILTER_SENSOR_SQL = _with("""
SELECT source_file, line_no, sensor, timestamp, co, humidity, light, lpg, motion, smoke, temp FROM readings_
WHERE sensor = '0a:7c:31:00:be:ef'""")

DEDUPE_CSV_READINGS_SQL = _with("""
SELECT sensor, timestamp, co, humidity, light, lpg, motion, smoke, temp, count(*) AS copies,
       arg_min(source_file, (source_file, line_no)) AS source_file, arg_min(line_no, (source_file, line_no)) AS line_no
FROM readings_ GROUP BY sensor, timestamp, co, humidity, light, lpg, motion, smoke, temp""")

CSV_FILE_SUMMARY_SQL = _with("""
SELECT source_file, count(*) AS data_lines, count(*) FILTER (WHERE NOT rejected) AS accepted,
       count(*) FILTER (WHERE rejected) AS rejected, count(DISTINCT sensor) FILTER (WHERE NOT rejected) AS sensors,
       epoch_ms(min(timestamp) FILTER (WHERE NOT rejected)) AS first_reading,
       epoch_ms(max(timestamp) FILTER (WHERE NOT rejected)) AS last_reading
FROM typed_ GROUP BY source_file""")

BACKFILL_FROM_CSV_SQL = _with("""
SELECT time_bucket(INTERVAL 60 SECOND, epoch_ms(timestamp)) AS timestamp, avg(temp) AS avg, count(*) AS count
FROM readings_ GROUP BY 1""")
