"""Telling driver from car: what each driver, and each team in each season, adds to a result.

A score is explained as the mean score plus the strength of the driver plus that of the team
in its season. Strengths minimise the squared errors plus a penalty on squared strengths, so
there is one solution even where a driver and a team only ever meet each other.

Given the teams' strengths, each driver's follows from the driver's own career. So only the
teams' are searched for, by conjugate gradients: in every step Spark goes once over the
careers, one row per driver, without a shuffle of them. Only values per team and season reach
the driver process; their number depends on teams and seasons, not on races or drivers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.tables import Staging
from pitwall.plans.context import Run
from pitwall.plans.processed import full_processed, incremental_processed

PENALTY = 10.0
#: No team's strength is further than this from the exact solution.
TOLERANCE = 1e-6

_SEASONS = 10_000  # more than any year: a team's key is its constructor id times this, plus the year


def uniform_scores(results: DataFrame, races: DataFrame) -> DataFrame:
    """``driver_id, team, score`` of all results of known races: 11 minus the position for the
    first ten, else 0. ``team`` stands for a constructor in one season."""
    score = F.when(F.col("position").between(1, 10), 11 - F.col("position")).otherwise(0)
    seasons = races.where("race_year is not null").select("race_id", "race_year")
    return results.join(seasons, "race_id").select(
        "driver_id", (F.col("constructor_id") * _SEASONS + F.col("race_year")).alias("team"), score.alias("score"))


def driver_careers(scores: DataFrame) -> DataFrame:
    """One row per driver: starts, sum of scores, and the starts for each team. A career has
    few teams, however many starts there are."""
    stints = scores.groupBy("driver_id", "team").agg(F.count("*").alias("starts"), F.sum("score").alias("score"))
    return stints.groupBy("driver_id").agg(F.sum("starts").alias("starts"), F.sum("score").alias("score"),
                                           F.collect_list(F.struct("team", "starts")).alias("stints"))


class _Careers:
    """A batch of careers as arrays, with the drivers' strengths for given strengths of teams."""

    def __init__(self, batch: pa.RecordBatch, teams: np.ndarray, mean: float, penalty: float) -> None:
        stints = batch.column("stints")
        self.driver = np.repeat(np.arange(batch.num_rows), stints.value_lengths().to_numpy(zero_copy_only=False))
        team, starts = stints.flatten().flatten()
        self.team, self.starts = np.searchsorted(teams, team.to_numpy()), starts.to_numpy()
        total = batch.column("starts").to_numpy()
        self.above_mean, self.weight = batch.column("score").to_numpy() - mean * total, total + penalty

    def strengths(self, of_teams: np.ndarray) -> np.ndarray:
        given = np.bincount(self.driver, self.starts * of_teams[self.team], len(self.weight))
        return (self.above_mean - given) / self.weight


def _drivers_share(careers: DataFrame, teams: np.ndarray, mean: float, penalty: float, of_teams: np.ndarray) -> np.ndarray:
    """For each team the sum of its drivers' strengths over all its starts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(teams))
        for batch in batches:
            if batch.num_rows:
                rows = _Careers(batch, teams, mean, penalty)
                total += np.bincount(rows.team, rows.starts * rows.strengths(of_teams)[rows.driver], len(teams))
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array(at), pa.array(total[at])], names=["at", "total"])

    found = careers.mapInArrow(run, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).toArrow()
    share = np.zeros(len(teams))
    share[found["at"].to_numpy()] = found["total"].to_numpy()
    return share


def _solve(careers: DataFrame, teams: np.ndarray, starts: np.ndarray, above_mean: np.ndarray,
           mean: float, penalty: float) -> np.ndarray:
    """The teams' strengths. What is left to explain, divided by the penalty, bounds how far
    they are from the exact solution."""
    strength, diagonal = np.zeros(len(teams)), starts + penalty
    at_zero = _drivers_share(careers, teams, mean, penalty, strength)
    left = above_mean - at_zero
    step = left / diagonal
    size = left @ step
    while np.linalg.norm(left) > penalty * TOLERANCE:
        change = diagonal * step + _drivers_share(careers, teams, mean, penalty, step) - at_zero
        length = size / (step @ change)
        strength += length * step
        left -= length * change
        before, size = size, left @ (left / diagonal)
        step = left / diagonal + size / before * step
    return strength


def strengths(scores: DataFrame, staging: Staging, penalty: float = PENALTY) -> DataFrame:
    """``kind, id, race_year, starts, strength`` of every driver and every team and season.

    ``scores`` is what ``uniform_scores`` returns. An empty table gives an empty one.
    """
    if penalty <= 0:
        raise ValueError("without a penalty there is no single solution")
    spark = scores.sparkSession
    careers = driver_careers(scores)
    found = scores.groupBy("team").agg(F.count("*").alias("starts"), F.sum("score").alias("score")).orderBy("team").toArrow()
    teams, starts = found["team"].to_numpy(), found["starts"].to_numpy()
    score = found["score"].to_numpy()
    mean = float(score.sum() / max(starts.sum(), 1))
    with staging:
        of_teams = _solve(staging.stage(careers, "careers"), teams, starts, score - mean * starts, mean, penalty)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                own = _Careers(batch, teams, mean, penalty).strengths(of_teams)
                yield pa.record_batch([batch.column("driver_id"), batch.column("starts"), pa.array(own)], names=["id", "starts", "strength"])

    drivers = careers.mapInArrow(run, "id long, starts long, strength double").select(
        F.lit("driver").alias("kind"), "id", F.lit(None).cast("int").alias("race_year"), "starts", "strength")
    rows = pd.DataFrame({"kind": "team", "id": teams // _SEASONS, "race_year": teams % _SEASONS, "starts": starts, "strength": of_teams})
    return drivers.union(spark.createDataFrame(rows, "kind string, id long, race_year int, starts long, strength double"))


def driver_and_team_strength(spark: SparkSession, tables_dir: str, penalty: float = PENALTY) -> DataFrame:
    """How many points each driver, and each team in each season, adds to a result."""
    run = Run.start(spark)
    results = incremental_processed(spark, tables_dir, "results", run.data_source, run.load_time)
    races = full_processed(spark, tables_dir, "races", run.data_source, run.load_time)
    return strengths(uniform_scores(results, races), Staging(spark, run.lake.staging), penalty)
