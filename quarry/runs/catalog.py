"""Queries over the character landing area (``character_landing``) and the current catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import catalog as C
from quarry.operators import graph as G
from quarry.plans import catalog_jobs as J
from quarry.plans import catalog_merge as MG
from quarry.session import new_work_dir, pin_utc
from quarry.sources.tables import read_table

LANDING = "character_landing"


def _landing(spark: SparkSession, data_dir: str) -> DataFrame:
    pin_utc(spark)
    return read_table(spark, data_dir, LANDING)


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.current_catalog(_landing(spark, data_dir))


def _appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.episode_appearances(_catalog(spark, data_dir))


def dedupe_landing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.dedupe_landing_records(_landing(spark, data_dir))


def cast_character_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.cast_character_table(_landing(spark, data_dir))


def landing_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.landing_run_summary(_landing(spark, data_dir))


def character_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.character_history(_landing(spark, data_dir))


def character_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.character_change_log(_landing(spark, data_dir))


def episode_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return _appearances(spark, data_dir)


def episode_cast_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.episode_cast_sizes(_appearances(spark, data_dir))


def top_episodes_by_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.top_episodes_by_cast(C.episode_cast_sizes(_appearances(spark, data_dir)))


def approx_episode_cast_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.approx_episode_cast_sizes(_catalog(spark, data_dir))


def species_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.species_status_counts(_catalog(spark, data_dir))


def origin_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.origin_counts(_catalog(spark, data_dir))


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.name_variants(_catalog(spark, data_dir))


def character_co_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.co_appearances(_appearances(spark, data_dir))


def co_appearance_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.connected_components(_appearances(spark, data_dir))


def character_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.centrality(_appearances(spark, data_dir))


def merge_character_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every landed run in order to a fresh target table; returns the current catalog."""
    return MG.merge_character_updates(spark, _landing(spark, data_dir), new_work_dir(spark, "catalog"))


def stage_characters_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the latest landed run as an Avro extract under the declared schema; returns it read back."""
    landing = _landing(spark, data_dir)
    run = landing.agg({"run_id": "max"}).first()[0]
    return J.stage_characters_avro(landing, run, f"{new_work_dir(spark, 'stage')}/extract")
