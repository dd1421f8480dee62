"""Expected-result SQL (DuckDB) for the catalog queries, used to test them."""

_FIELDS = ", ".join(f"'{f}': {f}" for f in
                    ["name", "status", "species", "type", "gender", "origin", "location", "image", "episode", "url",
                     "created"])

RECORDS_CTE = f"""
records_ AS (
  SELECT run_id, id, arg_max(landed_at, landed_at) AS landed_at,
         arg_max({{{_FIELDS}}}, landed_at) AS r, count(*) AS copies
  FROM character_landing GROUP BY run_id, id
),
catalog_ AS (
  SELECT id, arg_max(run_id, run_id) AS run_id, arg_max(r, run_id) AS r
  FROM records_ GROUP BY id
),
appearances_ AS (
  SELECT DISTINCT CAST(regexp_extract(link, '/([0-9]+)$', 1) AS BIGINT) AS episode, id
  FROM (SELECT id, unnest(r.episode) AS link FROM catalog_)
  WHERE regexp_full_match(link, '.*/[0-9]+')
)
"""


def _with(body: str) -> str:
    return "WITH " + RECORDS_CTE + body


DEDUPE_LANDING_RECORDS_SQL = _with("""
SELECT run_id, id, landed_at, r.name, r.status, r.species, r.type, r.gender, r.origin, r.location, r.image,
       r.episode, r.url, r.created, copies FROM records_""")

MERGE_CHARACTER_UPDATES_SQL = _with("""
SELECT id, run_id, run_id = (SELECT max(run_id) FROM character_landing) AS in_latest_run,
       r.name, r.status, r.species, r.type, r.gender, r.origin, r.location, r.image, r.episode, r.url, r.created
FROM catalog_""")

EPISODE_APPEARANCES_SQL = _with("SELECT episode, id FROM appearances_")

EPISODE_CAST_SIZES_SQL = _with("SELECT episode, count(*) AS cast_size FROM appearances_ GROUP BY episode")

TOP_EPISODES_BY_CAST_SQL = _with("""
SELECT place, episode, cast_size FROM (
  SELECT episode, cast_size, row_number() OVER (ORDER BY cast_size DESC, episode) AS place
  FROM (SELECT episode, count(*) AS cast_size FROM appearances_ GROUP BY episode))
WHERE place <= 10""")

SPECIES_STATUS_COUNTS_SQL = _with("""
SELECT r.species AS species, lower(regexp_replace(r.status, '^\\s+|\\s+$', '', 'g')) AS status,
       count(*) AS characters
FROM catalog_ GROUP BY 1, 2""")

ORIGIN_COUNTS_SQL = _with("""
SELECT r.origin.name AS origin_name, count(*) AS characters,
       count(*) FILTER (WHERE r.location.name = r.origin.name AND r.location.url = r.origin.url) AS at_origin
FROM catalog_ GROUP BY 1""")

CHARACTER_CO_APPEARANCES_SQL = _with("""
SELECT a.id AS id_a, b.id AS id_b, count(*) AS shared
FROM appearances_ a JOIN appearances_ b ON a.episode = b.episode AND a.id < b.id
GROUP BY 1, 2 HAVING count(*) >= 2""")

LANDING_RUN_SUMMARY_SQL = """
WITH d AS (
  SELECT run_id, id, landed_at, created, count(*) AS n
  FROM character_landing
  GROUP BY run_id, landed_at, id, name, status, species, type, gender, origin, location, image, episode, url, created
), p AS (
  SELECT run_id, id, sum(n) AS n, count(*) AS variants,
         sum(CASE WHEN NOT regexp_full_match(created,
               '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,6})?Z?')
               OR try_cast(replace(replace(created, 'T', ' '), 'Z', '') AS TIMESTAMP) IS NULL
             THEN n ELSE 0 END) AS bad,
         min(landed_at) AS lo, max(landed_at) AS hi
  FROM d GROUP BY run_id, id
)
SELECT run_id, sum(n) AS row_count, count(*) AS ids, sum(n) - sum(variants) AS exact_repeats,
       count(*) FILTER (WHERE variants >= 2) AS conflicting_ids, sum(bad) AS bad_created,
       min(lo) AS first_landed_at, max(hi) AS last_landed_at
FROM p GROUP BY run_id"""
