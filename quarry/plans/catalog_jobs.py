"""Catalog jobs: extract fetched pages to an Avro staging extract, load it into the typed table.

extract: pages of a run -> one usable fetch per page -> flatten results ->
         conform to the character schema -> Avro extract (+ quarantine, + missing pages)
latest:  per page the newest run that has it -> typed table, whatever newer runs failed to fetch
load:    Avro extract (read with its embedded schema) -> typed table rows,
         creation text parsed to UTC; bad creation text goes to a quarantine;
         the table is created if missing and all its rows replaced.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.catalog import to_table_rows
from quarry.operators.pages import (
    _record_values, check_records, collect_pages, flatten_pages_variant, newest_usable_pages, pages_to_refetch)
from quarry.schemas import CHARACTER_AVRO_SCHEMA, CHARACTER_FIELDS, CHARACTER_TABLE_FIELDS
from quarry.session import cut_lineage
from quarry.sources.avro import read_avro, write_avro
from quarry.sources.tables import register_table, write_table


def _with_provenance(schema_json: str) -> str:
    """The character Avro schema with leading page and pos fields naming each record's source."""
    schema = json.loads(schema_json)
    schema["name"] = "ExtractedCharacter"
    schema["fields"] = [{"name": "page", "type": "long"}, {"name": "pos", "type": "int"}] + schema["fields"]
    return json.dumps(schema)


EXTRACT_AVRO_SCHEMA = _with_provenance(CHARACTER_AVRO_SCHEMA)


@dataclass(frozen=True)
class ExtractPaths:
    extract: str
    quarantine: str
    missing_pages: str


def extract_catalog(spark: SparkSession, pages: DataFrame, run_id: int, out: ExtractPaths) -> DataFrame:
    """Stage run ``run_id``'s conformed records as an Avro extract; returns the extract read back.

    Rerunning replaces the previous extract, quarantine and missing-page report.
    """
    run_pages = pages.where(F.col("run_id") == F.lit(run_id))
    checked = check_records(flatten_pages_variant(collect_pages(run_pages))).persist()
    accepted = checked.where(F.col("error").isNull()).select("page", "pos", *_record_values(F.col("element")))
    write_avro(accepted, out.extract, EXTRACT_AVRO_SCHEMA)
    rejects = checked.where(F.col("error").isNotNull()).select(
        "run_id", "page", "pos", F.to_json("element").alias("record"), F.col("error").alias("reason")
    )
    write_table(rejects, out.quarantine)
    checked.unpersist()
    write_table(pages_to_refetch(pages, run_id), out.missing_pages)
    return read_avro(spark, out.extract)


def stage_characters_avro(landing: DataFrame, run_id: int, path: str) -> DataFrame:
    """Write a landed run's records as an Avro extract under the declared character schema."""
    records = landing.where(F.col("run_id") == F.lit(run_id)).select(
        F.col("id").cast("int").alias("id"), *[c for c in CHARACTER_FIELDS if c != "id"]
    )
    write_avro(records, path, CHARACTER_AVRO_SCHEMA)
    return read_avro(landing.sparkSession, path)


@dataclass(frozen=True)
class LoadPaths:
    table: str
    quarantine: str


def load_catalog(spark: SparkSession, extract_path: str, out: LoadPaths, table_name: str | None = None) -> DataFrame:
    """Replace the character table with the extract's records; returns the table read back.

    Columns of the extract before the twelve character fields (such as page
    and pos) are kept in front.  Records whose creation text is not an
    existing instant go to the quarantine with their original text.  With
    ``table_name`` the folder is also registered as that catalog table.
    """
    staged = read_avro(spark, extract_path)
    lead = [c for c in staged.columns if c not in CHARACTER_FIELDS]
    rows = to_table_rows(staged.withColumn("created_text", F.col("created")))
    write_table(rows.where("created_ok").select(*lead, *CHARACTER_TABLE_FIELDS), out.table)
    bad = rows.where(~F.col("created_ok")).select(*lead, "id", F.col("created_text").alias("created"),
                                                  F.lit("created is not a timestamp").alias("reason"))
    write_table(bad, out.quarantine)
    if table_name:
        register_table(spark, table_name, out.table)
        return spark.table(table_name)
    return spark.read.parquet(out.table)


def refresh_catalog(spark: SparkSession, pages: DataFrame, run_id: int, work: str) -> DataFrame:
    """Extract then load: run ``run_id``'s pages become the typed table through an Avro extract."""
    ex = ExtractPaths(f"{work}/extract", f"{work}/extract_quarantine", f"{work}/missing_pages")
    extract_catalog(spark, pages, run_id, ex)
    return load_catalog(spark, ex.extract, LoadPaths(f"{work}/table", f"{work}/load_quarantine"))


def latest_known_catalog(spark: SparkSession, pages: DataFrame, out: LoadPaths) -> DataFrame:
    """Replace the character table with what the last run that got each page says; returns the table read back.

    A run that stopped early so leaves the pages that it lacks as they were,
    while a page that it found empty loses its records.  Of an id found more
    than once, the record of the greatest run, page and position stays.
    Records that do not conform, or whose creation text is not an existing
    instant, go to the quarantine with their run, page and position.
    """
    latest_run = pages.agg(F.max("run_id")).first()[0]
    place = ["run_id", "page", "pos"]
    checked = cut_lineage(check_records(flatten_pages_variant(newest_usable_pages(pages))))
    records = to_table_rows(checked.where(F.col("error").isNull()).select(*place, F.to_json("element").alias("record"), *_record_values(F.col("element"))))
    unfit = checked.where(F.col("error").isNotNull()).select(*place, F.to_json("element").alias("record"), F.col("error").alias("reason"))
    undated = records.where(~F.col("created_ok")).select(*place, "record", F.lit("created is not a timestamp").alias("reason"))
    write_table(unfit.unionByName(undated), out.quarantine)
    kept = records.where("created_ok").groupBy("id").agg(
        F.max_by(F.struct(*place, *[c for c in CHARACTER_TABLE_FIELDS if c != "id"]), F.struct(*place)).alias("r"))
    fields = [f"r.{c}" for c in CHARACTER_TABLE_FIELDS if c != "id"]
    write_table(kept.select("id", "r.run_id", "r.page", (F.col("r.run_id") == F.lit(latest_run)).alias("in_latest_run"), *fields), out.table)
    return spark.read.parquet(out.table)
