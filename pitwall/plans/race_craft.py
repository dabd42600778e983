"""Race-craft reports: where overtaking happens and who beats their team-mate.

Both read the results as the incremental load leaves them (one row per race
and driver) and aggregate map-side before their one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.context import Run
from pitwall.plans.processed import full_processed, incremental_processed


def grid_to_finish(results: DataFrame, races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Per circuit, classified finishes from a grid slot and the places they gained.

    Pit-lane starts (grid 0) and unclassified results are left out; places
    gained is grid minus finishing position (negative when places were lost).
    """
    finishes = (results.filter((F.col("grid") > 0) & F.col("position").isNotNull())
                .select("race_id", (F.col("grid") - F.col("position")).alias("gained")))
    venue = races.select("race_id", "circuit_id")
    names = circuits.select("circuit_id", F.col("name").alias("circuit_name"))
    return (finishes.join(venue, "race_id", "inner")
            .groupBy("circuit_id")
            .agg(F.count(F.lit(1)).alias("finishes"),
                 F.sum("gained").cast("long").alias("total_places_gained"))
            .join(names, "circuit_id", "inner")
            .select("circuit_id", "circuit_name", "finishes", "total_places_gained",
                    (F.col("total_places_gained") / F.col("finishes")).alias("avg_places_gained")))


def teammate_head_to_head(results: DataFrame, races: DataFrame, drivers: DataFrame,
                          constructors: DataFrame) -> DataFrame:
    """Per season, team and driver: races with a classified team-mate, and how
    many classified team-mates the driver finished ahead of.

    Of the n classified cars of a team in a race, a driver beat those placed
    behind: n minus the cars placed at or ahead of them (a running count over
    the team's cars by position), so no pairs of team-mates are ever formed.
    """
    classified = results.filter(F.col("position").isNotNull()).select(
        "race_id", "constructor_id", "driver_id", "position")
    team_race = Window.partitionBy("race_id", "constructor_id")
    ranked = (classified
              .withColumn("cars", F.count(F.lit(1)).over(team_race))
              .withColumn("place_in_team",
                          F.count(F.lit(1)).over(team_race.orderBy("position"))))
    seasons = races.select("race_id", "race_year")
    per_driver = (ranked.filter(F.col("cars") > 1).join(seasons, "race_id", "inner")
                  .groupBy("race_year", "constructor_id", "driver_id")
                  .agg(F.count(F.lit(1)).alias("races_with_teammate"),
                       F.sum(F.col("cars") - F.col("place_in_team")).cast("long")
                       .alias("teammates_beaten")))
    teams = constructors.select("constructor_id", F.col("name").alias("team"))
    people = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return (per_driver.join(teams, "constructor_id", "left").join(people, "driver_id", "left")
            .select("race_year", "constructor_id", "team", "driver_id", "driver_name",
                    "races_with_teammate", "teammates_beaten"))


def _inputs(spark: SparkSession, tables_dir: str):
    run = Run.start(spark)
    load = (spark, tables_dir)
    results = incremental_processed(*load, "results", run.data_source, run.load_time)
    dims = {n: full_processed(*load, n, run.data_source, run.load_time)
            for n in ("races", "circuits", "drivers", "constructors")}
    return results, dims


def grid_to_finish_by_circuit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where overtaking happens: places gained from grid to finish per circuit."""
    results, dims = _inputs(spark, tables_dir)
    return grid_to_finish(results, dims["races"], dims["circuits"])


def teammate_head_to_head_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who beats their team-mate, per season and team."""
    results, dims = _inputs(spark, tables_dir)
    return teammate_head_to_head(results, dims["races"], dims["drivers"], dims["constructors"])
