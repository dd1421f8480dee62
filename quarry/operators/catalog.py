"""Character landing area and catalog: de-duplication, casting, history, changes, episodes, counts."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quarry.functions.timecols import parse_created_utc
from quarry.schemas import CHARACTER_FIELDS

# The twelve record fields (content), without run_id and landed_at.
RECORD_FIELDS = CHARACTER_FIELDS
LANDING_COLUMNS = ["run_id", "landed_at"] + RECORD_FIELDS


def dedupe_landing_records(landing: DataFrame) -> DataFrame:
    """One record per (run_id, id): the latest landed copy, plus the number of landed copies."""
    best = F.max_by(F.struct("landed_at", *[c for c in RECORD_FIELDS if c != "id"]), F.col("landed_at"))
    return landing.groupBy("run_id", "id").agg(best.alias("r"), F.count(F.lit(1)).alias("copies")).select(
        "run_id", "id", "r.landed_at", *[F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS if c != "id"], "copies"
    )


def cast_character_table(landing: DataFrame) -> DataFrame:
    """Load-time coercion: created text -> UTC timestamp (null when not an existing instant)."""
    return landing.select("run_id", "landed_at", "id", "created", parse_created_utc(F.col("created")).alias("created_ts"))


def to_table_rows(records: DataFrame) -> DataFrame:
    """Records -> typed character table rows (id BIGINT, created TIMESTAMP), with ``created_ok``."""
    ts = parse_created_utc(F.col("created"))
    return records.withColumn("id", F.col("id").cast("long")).withColumn("created_ok", ts.isNotNull()).withColumn(
        "created", ts
    )


def landing_run_summary(landing: DataFrame) -> DataFrame:
    """Per run: rows, ids, exact repeats, ids with conflicting copies, bad creation text, landing span."""
    distinct_rows = landing.groupBy(*LANDING_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    bad = parse_created_utc(F.col("created")).isNull()
    per_id = distinct_rows.groupBy("run_id", "id").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("variants"),
        F.sum(F.when(bad, F.col("n")).otherwise(0)).alias("bad"),
        F.min("landed_at").alias("lo"),
        F.max("landed_at").alias("hi"),
    )
    return per_id.groupBy("run_id").agg(
        F.sum("n").alias("row_count"),
        F.count(F.lit(1)).alias("ids"),
        (F.sum("n") - F.sum("variants")).alias("exact_repeats"),
        F.count(F.when(F.col("variants") >= 2, 1)).alias("conflicting_ids"),
        F.sum("bad").alias("bad_created"),
        F.min("lo").alias("first_landed_at"),
        F.max("hi").alias("last_landed_at"),
    )


def current_catalog(landing: DataFrame) -> DataFrame:
    """The catalog after upserting every run in run order: per id its record from the latest run holding it.

    Equivalent to applying the runs one by one (see ``quarry.plans.catalog_merge``),
    computed here as one aggregation.
    """
    records = dedupe_landing_records(landing)
    best = F.max_by(F.struct("run_id", *[c for c in RECORD_FIELDS if c != "id"]), F.col("run_id"))
    latest = records.agg(F.max("run_id")).first()[0]
    return records.groupBy("id").agg(best.alias("r")).select(
        "id", "r.run_id", (F.col("r.run_id") == F.lit(latest)).alias("in_latest_run"),
        *[F.col(f"r.{c}").alias(c) for c in RECORD_FIELDS if c != "id"],
    )


def _run_index(records: DataFrame) -> DataFrame:
    """Distinct run ids with their 0-based position in ascending order (one row per run)."""
    runs = records.select("run_id").distinct()
    return runs.select("run_id", (F.row_number().over(Window.orderBy("run_id")) - 1).alias("idx"))


def _content(prefix: str = "") -> F.Column:
    return F.struct(*[F.col(f"{prefix}{c}").alias(c) for c in RECORD_FIELDS])


def character_history(landing: DataFrame) -> DataFrame:
    """One row per stretch of consecutive runs in which an id kept the same record."""
    records = dedupe_landing_records(landing)
    runs = _run_index(records)
    r = records.join(runs, "run_id").withColumn("_c", _content())
    w = Window.partitionBy("id").orderBy("idx")
    prev_idx = F.lag("idx").over(w)
    prev_c = F.lag("_c").over(w)
    starts = prev_idx.isNull() | (prev_idx != F.col("idx") - 1) | ~prev_c.eqNullSafe(F.col("_c"))
    r = r.withColumn("_new", starts.cast("int"))
    r = r.withColumn("_v", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    versions = r.groupBy("id", "_v").agg(
        F.min("idx").alias("first_idx"), F.max("idx").alias("last_idx"),
        F.min_by(F.struct("name", "status", "species", "location", "episode"), F.col("idx")).alias("rec"),
    )
    from_run = runs.select(F.col("idx").alias("first_idx"), F.col("run_id").alias("valid_from"))
    to_run = runs.select((F.col("idx") - 1).alias("last_idx"), F.col("run_id").alias("valid_to"))
    out = versions.join(from_run, "first_idx").join(to_run, "last_idx", "left")
    return out.select(
        "id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
        "rec.name", "rec.status", "rec.species", F.col("rec.location.name").alias("location_name"),
        F.size("rec.episode").alias("episode_count"),
    )


def character_change_log(landing: DataFrame) -> DataFrame:
    """Inserts, updates (with the changed fields) and deletes between consecutive runs."""
    records = dedupe_landing_records(landing)
    runs = _run_index(records)
    r = records.join(runs, "run_id").select("id", "idx", *RECORD_FIELDS[1:])
    cur = r.select("id", "idx", _content().alias("c"))
    prv = r.select("id", (F.col("idx") + 1).alias("idx"), _content().alias("p"))
    last = runs.agg(F.max("idx")).first()[0]
    both = cur.join(prv, ["id", "idx"], "full_outer").where(F.col("idx") <= F.lit(last))
    changed = F.array_compact(F.array(*[
        F.when(~F.col(f"c.{f}").eqNullSafe(F.col(f"p.{f}")), F.lit(f)) for f in sorted(RECORD_FIELDS)
    ]))
    change = (
        F.when(F.col("p").isNull(), "insert")
        .when(F.col("c").isNull(), "delete")
        .when(F.size(changed) > 0, "update")
    )
    out = both.withColumn("change", change).where(F.col("change").isNotNull())
    out = out.join(runs, "idx")
    return out.select(
        "run_id", "id", "change",
        F.when(F.col("change") == "update", changed).otherwise(F.array().cast("array<string>")).alias("changed_fields"),
    )


def episode_appearances(catalog: DataFrame) -> DataFrame:
    """Distinct (episode number, id) pairs; the number is the all-digit text after the link's last slash."""
    tail = F.regexp_extract(F.col("link"), r"/([^/]*)\z", 1)
    number = F.when(tail.rlike(r"\A[0-9]+\z"), tail.try_cast("long"))
    return (
        catalog.select("id", F.explode("episode").alias("link"))
        .select(number.alias("episode"), "id")
        .where(F.col("episode").isNotNull())
        .distinct()
    )


def episode_cast_sizes(appearances: DataFrame) -> DataFrame:
    return appearances.groupBy("episode").agg(F.count(F.lit(1)).alias("cast_size"))


def top_episodes_by_cast(cast_sizes: DataFrame, k: int = 10) -> DataFrame:
    """The k largest casts (ties by episode number); a distributed top-k, then places 1..k."""
    top = cast_sizes.orderBy(F.col("cast_size").desc(), F.col("episode").asc()).limit(k)
    w = Window.orderBy(F.col("cast_size").desc(), F.col("episode").asc())
    return top.select(F.row_number().over(w).cast("int").alias("place"), "episode", "cast_size")


def approx_episode_cast_sizes(catalog: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Cast size per episode from a HyperLogLog++ sketch per episode, without a distinct shuffle."""
    tail = F.regexp_extract(F.col("link"), r"/([^/]*)\z", 1)
    number = F.when(tail.rlike(r"\A[0-9]+\z"), tail.try_cast("long"))
    links = catalog.select("id", F.explode("episode").alias("link")).select(number.alias("episode"), "id")
    return links.where(F.col("episode").isNotNull()).groupBy("episode").agg(
        F.approx_count_distinct("id", rsd).alias("cast_size")
    )


_EDGE_SPACE = r"(?U)\A\s+|\s+\z"


def species_status_counts(catalog: DataFrame) -> DataFrame:
    status = F.lower(F.regexp_replace(F.col("status"), _EDGE_SPACE, ""))
    return catalog.groupBy("species", status.alias("status")).agg(F.count(F.lit(1)).alias("characters"))


def origin_counts(catalog: DataFrame) -> DataFrame:
    at_origin = (F.col("location.name") == F.col("origin.name")) & (F.col("location.url") == F.col("origin.url"))
    return catalog.groupBy(F.col("origin.name").alias("origin_name")).agg(
        F.count(F.lit(1)).alias("characters"), F.count(F.when(at_origin, 1)).alias("at_origin")
    )


def name_key(names):
    """NFKC form, full case folding, white space runs collapsed and trimmed (Arrow-batched pandas UDF).

    The function is defined inline so workers need nothing but the standard library.
    """

    def keys(batch: pd.Series) -> pd.Series:
        import unicodedata as ud

        return batch.map(lambda s: None if s is None else " ".join(ud.normalize("NFKC", ud.normalize("NFKC", s).casefold()).split()))

    return pandas_udf(keys, "string")(names)


def name_variants(catalog: DataFrame) -> DataFrame:
    """Keys shared by at least two ids, with the distinct original spellings in code-point order."""
    keyed = catalog.select("id", "name", name_key(F.col("name")).alias("norm_name"))
    return (
        keyed.groupBy("norm_name")
        .agg(F.count_distinct("id").alias("ids"), F.array_sort(F.collect_set("name")).alias("names"))
        .where(F.col("ids") >= 2)
    )
