"""Reports over the results mart and the uniform-score table.

Every report is an aggregate (partial sums combined map-side, then one
shuffle on the group key) followed at most by a sort or a rank over the much
smaller grouped rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import mean_half_up, uniform_score
from pitwall.operators.ranking import rank_within


def calculated_race_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                            constructors: DataFrame, top: int = 10) -> DataFrame:
    """Top-ten finishes scored on one scale for every era (11 minus position).

    ``results`` is the incremental results table (one row per race and
    driver); results missing their driver, team or race drop out.
    """
    finishes = (results.filter(F.col("position").between(1, top))
                .select("race_id", "driver_id", "constructor_id", "position", "points"))
    teams = constructors.select("constructor_id", F.col("name").alias("team_name"))
    people = drivers.select("driver_id", F.col("name").alias("driver_name"))
    seasons = races.select("race_id", "race_year")
    joined = (finishes.join(seasons, "race_id", "inner")
              .join(teams, "constructor_id", "inner")
              .join(people, "driver_id", "inner"))
    return joined.select("race_year", "team_name", "driver_id", "driver_name", "race_id",
                         "position", "points",
                         uniform_score("position", top).alias("calc_points"))


def dominance(scored: DataFrame, by: str, min_count: int,
              first_season: int | None = None, last_season: int | None = None) -> DataFrame:
    """Best average uniform score per driver or team among those with many finishes.

    ``total_races`` counts top-ten rows (two cars of a team in one race count
    twice); groups with fewer than ``min_count`` rows are left out; the mean
    is rounded half up to two decimals; best mean first.
    """
    rows = scored
    if first_season is not None and last_season is not None:
        rows = rows.filter(F.col("race_year").between(first_season, last_season))
    grouped = (rows.groupBy(by)
               .agg(F.count(F.lit(1)).alias("total_races"),
                    F.sum("calc_points").cast("long").alias("total_points"))
               .filter(F.col("total_races") >= min_count))
    return (grouped.withColumn("avg_points", mean_half_up("total_points", "total_races"))
            .orderBy(F.col("avg_points").desc()))


def dominant_drivers(scored: DataFrame, first_season: int = 1981, last_season: int = 1990,
                     min_count: int = 50) -> DataFrame:
    return dominance(scored, "driver_name", min_count, first_season, last_season)


def dominant_teams(scored: DataFrame, min_count: int = 101) -> DataFrame:
    return dominance(scored, "team_name", min_count)


def dominant_teams_period(scored: DataFrame, first_season: int = 2001, last_season: int = 2010,
                          min_count: int = 101) -> DataFrame:
    return dominance(scored, "team_name", min_count, first_season, last_season)


def season_totals(mart: DataFrame, season: int = 2020) -> DataFrame:
    """Result rows, distinct race names and points of one season (one row)."""
    return (mart.filter(F.col("race_year") == season)
            .agg(F.count(F.lit(1)).alias("result_rows"),
                 F.count_distinct("race_name").alias("race_names"),
                 F.sum("points").alias("total_points")))


def driver_season_totals(mart: DataFrame, driver_name, season: int = 2020) -> DataFrame:
    """One driver name's points and distinct race names in a season (one row)."""
    name = driver_name if not isinstance(driver_name, str) else F.lit(driver_name)
    return (mart.filter((F.col("race_year") == season) & (F.col("driver_name") == name))
            .agg(F.sum("points").alias("total_points"),
                 F.count_distinct("race_name").alias("race_names")))


def driver_points_by_name(mart: DataFrame, season: int = 2020) -> DataFrame:
    """Points and distinct race names per driver name in a season, best first."""
    return (mart.filter(F.col("race_year") == season)
            .groupBy("driver_name")
            .agg(F.sum("points").alias("total_points"),
                 F.count_distinct("race_name").alias("race_names"))
            .orderBy(F.col("total_points").desc_nulls_last()))


def driver_year_rank(mart: DataFrame, seasons: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Points and race names per driver name and season, ranked within the season."""
    totals = (mart.filter(F.col("race_year").isin(list(seasons)))
              .groupBy("driver_name", "race_year")
              .agg(F.sum("points").alias("total_points"),
                   F.count_distinct("race_name").alias("race_names")))
    return rank_within(totals, "race_year", ["total_points"], "season_rank")


def top_race_results(mart: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring mart rows in a fixed total order (a top-k report)."""
    return (mart.select("race_id", "driver_id", "constructor_id", "race_year", "driver_name",
                        "team", "points")
            .orderBy(F.col("points").desc_nulls_last(), "race_id", "driver_id",
                     "constructor_id")
            .limit(n))
