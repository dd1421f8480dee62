"""Fetch run: request the pages of a paged API once, and log every request for the extract."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.pages import check_fetches
from quarry.sources.paged_api import fetch_pages
from quarry.sources.tables import write_table


@dataclass(frozen=True)
class FetchPaths:
    log: str
    missing_pages: str


def fetch_run(pages: DataFrame, base_url: str, run_id: int, out: FetchPaths, **how) -> DataFrame:
    """Fetch the pages in column ``page`` and return the log read back; ``how`` is passed to ``fetch_pages``.

    Pages left without a usable reply are reported in ``out.missing_pages``
    (run_id, page, requests); that table can be given as ``pages`` to a later run.
    A rerun replaces both tables.
    """
    write_table(fetch_pages(pages, base_url, run_id, **how), out.log)
    log = pages.sparkSession.read.parquet(out.log)
    asked = check_fetches(log).groupBy("run_id", "page").agg(F.count(F.lit(1)).alias("requests"), F.bool_or("usable").alias("usable"))
    write_table(asked.where(~F.col("usable")).drop("usable"), out.missing_pages)
    return log
