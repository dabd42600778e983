"""Races of one season against a selection of circuits: filters and every join type.

Both sides are the processed tables (races one row per raceId from its
latest delivery). Both are filtered before they meet, so the season and
circuit-id predicates reach the scans. Equality on circuit id never matches
a null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.plans.context import Run
from pitwall.plans.processed import full_processed


def season_races(spark: SparkSession, tables_dir: str, season: int) -> DataFrame:
    run = Run.start(spark)
    races = full_processed(spark, tables_dir, "races", run.data_source, run.load_time)
    return races.filter(F.col("race_year") == season)


def selected_circuits(spark: SparkSession, tables_dir: str, below_id: int) -> DataFrame:
    run = Run.start(spark)
    circuits = full_processed(spark, tables_dir, "circuits", run.data_source, run.load_time)
    return (circuits.filter(F.col("circuit_id") < below_id)
            .select(F.col("name").alias("circuit_name"), "circuit_id", "location", "country"))


def races_filtered(spark: SparkSession, tables_dir: str, season: int = 2019, round_: int = 5,
                   up_to_round: bool = False) -> DataFrame:
    """Races of a season whose round equals (or is at most) ``round_``."""
    races = season_races(spark, tables_dir, season)
    # The combined condition as SQL text, as analysts write it.
    test = f"race_year = {int(season)} AND round {'<=' if up_to_round else '='} {int(round_)}"
    return races.filter(test).select("race_id", "race_year", "round", "circuit_id", "name",
                                     "race_timestamp")


def _sides(spark, tables_dir, season, below_id):
    circuits = selected_circuits(spark, tables_dir, below_id).alias("c")
    races = (season_races(spark, tables_dir, season)
             .select("race_id", F.col("name").alias("race_name"), "round", "circuit_id")
             .alias("r"))
    return circuits, races


def _pairs(spark, tables_dir, season, below_id, how) -> DataFrame:
    circuits, races = _sides(spark, tables_dir, season, below_id)
    joined = circuits.join(races, F.col("c.circuit_id") == F.col("r.circuit_id"), how)
    return joined.select("c.circuit_name", "c.circuit_id", "c.location", "c.country",
                         "r.race_name", "r.round")


def races_circuits_inner(spark: SparkSession, tables_dir: str, season: int = 2019,
                         below_id: int = 70) -> DataFrame:
    """Circuit and race pairs with equal circuit id."""
    return _pairs(spark, tables_dir, season, below_id, "inner")


def races_circuits_left(spark: SparkSession, tables_dir: str, season: int = 2019,
                        below_id: int = 70) -> DataFrame:
    """Every selected circuit, with its races of the season or nulls."""
    return _pairs(spark, tables_dir, season, below_id, "left")


def races_circuits_right(spark: SparkSession, tables_dir: str, season: int = 2019,
                         below_id: int = 70) -> DataFrame:
    """Every race of the season, with its selected circuit or nulls (circuit id included)."""
    return _pairs(spark, tables_dir, season, below_id, "right")


def races_circuits_full(spark: SparkSession, tables_dir: str, season: int = 2019,
                        below_id: int = 70) -> DataFrame:
    """Matched pairs plus unmatched rows of both sides; keys are not merged."""
    return _pairs(spark, tables_dir, season, below_id, "full")


def circuits_with_races(spark: SparkSession, tables_dir: str, season: int = 2019,
                        below_id: int = 70) -> DataFrame:
    """Selected circuits that held at least one race in the season, each once."""
    circuits, races = _sides(spark, tables_dir, season, below_id)
    return circuits.join(races, F.col("c.circuit_id") == F.col("r.circuit_id"), "left_semi")


def circuits_without_races(spark: SparkSession, tables_dir: str, season: int = 2019,
                           below_id: int = 70) -> DataFrame:
    """Selected circuits that held no race in the season."""
    circuits, races = _sides(spark, tables_dir, season, below_id)
    return circuits.join(races, F.col("c.circuit_id") == F.col("r.circuit_id"), "left_anti")


def races_without_circuit(spark: SparkSession, tables_dir: str, season: int = 2019,
                          below_id: int = 70) -> DataFrame:
    """Races of the season with no selected circuit (null or unknown circuit id included)."""
    circuits, races = _sides(spark, tables_dir, season, below_id)
    return races.join(circuits, F.col("r.circuit_id") == F.col("c.circuit_id"), "left_anti")


def races_circuits_cross(spark: SparkSession, tables_dir: str, season: int = 2019,
                         below_id: int = 70) -> DataFrame:
    """Every race of the season paired with every selected circuit.

    The product is the feature here, and both sides are filtered first: one
    season's races times the circuits below an id.
    """
    circuits, races = _sides(spark, tables_dir, season, below_id)
    return (races.crossJoin(circuits)
            .select("r.race_id", "r.race_name", "r.round", "c.circuit_id", "c.circuit_name"))
