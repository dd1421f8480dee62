"""Queries over the fetch log of the paged character API (``api_pages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import pages as P
from quarry.operators.drift import schema_drift
from quarry.plans import catalog_jobs as J
from quarry.session import new_work_dir, pin_utc
from quarry.sources.tables import read_table

API_PAGES = "api_pages"


def _pages(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, API_PAGES)


def latest_run(pages: DataFrame) -> int:
    """The greatest run id in the fetch log: the run an extract job picks when none is named."""
    return pages.agg(F.max("run_id")).first()[0]


def collect_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.collect_pages(_pages(spark, data_dir))


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.flatten_pages(P.collect_pages(_pages(spark, data_dir)))


def conform_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.conform_characters(P.flatten_pages_variant(P.collect_pages(_pages(spark, data_dir))))


def character_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.character_rejects(P.flatten_pages_variant(P.collect_pages(_pages(spark, data_dir))))


def page_fetch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.page_fetch_report(_pages(spark, data_dir))


def resume_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.pages_to_refetch(_pages(spark, data_dir))


def extract_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract job for the latest run: its staged Avro extract, read back."""
    pages = _pages(spark, data_dir)
    work = new_work_dir(spark, "extract")
    out = J.ExtractPaths(f"{work}/extract", f"{work}/quarantine", f"{work}/missing_pages")
    return J.extract_catalog(spark, pages, latest_run(pages), out)


def refresh_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract then load for the latest run: the typed character table, read back."""
    pages = _pages(spark, data_dir)
    return J.refresh_catalog(spark, pages, latest_run(pages), new_work_dir(spark, "refresh"))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields and JSON types that each run's records really hold, and whether the character schema declares them."""
    return schema_drift(P.flatten_pages_variant(P.collect_pages(_pages(spark, data_dir))))


def latest_known_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The character table from the newest run that has each page, complete although the last run stopped early."""
    work = new_work_dir(spark, "latest-known")
    return J.latest_known_catalog(spark, _pages(spark, data_dir), J.LoadPaths(f"{work}/table", f"{work}/quarantine"))
