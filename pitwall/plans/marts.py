"""The results mart and season standings.

The mart joins each result to its team, driver, race and the race's circuit.
Races and circuits are joined first (dimension to dimension), so the fact
meets three dimensions. No join is hinted: Spark broadcasts a dimension only
when its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise shuffles both sides, with adaptive execution splitting skewed
partitions (the hot driver) at runtime.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions.columns import date_text, joined_text, win_flag
from pitwall.operators.ranking import rank_within

# Columns of the full-load mart, in table order.
RACE_RESULTS_COLUMNS = (
    "constructor_id", "driver_id", "race_id", "fastest_lap", "grid", "race_time", "points",
    "position", "team", "driver_name", "driver_nationality", "driver_number", "circuit_id",
    "race_name", "race_year", "race_date", "circuit_name", "circuit_location",
    "circuit_country", "created_date", "wins")

# Columns of the incremental mart, in table order.
RACE_RESULTS_INCREMENTAL_COLUMNS = (
    "race_id", "race_year", "race_name", "race_date", "circuit_name", "circuit_location",
    "driver_id", "driver_name", "driver_nationality", "team", "grid", "fastest_lap",
    "race_time", "position", "points", "wins", "file_date", "created_date")


def race_dimension(races: DataFrame, circuits: DataFrame) -> DataFrame:
    """Races with their circuit; races whose circuit is unknown drop out."""
    r = races.select("race_id", "circuit_id", F.col("name").alias("race_name"), "race_year",
                     date_text("race_timestamp").alias("race_date"),
                     *(["race_valid_from", "race_valid_to"]
                       if "race_valid_from" in races.columns else []))
    c = circuits.select("circuit_id", F.col("name").alias("circuit_name"),
                        joined_text("location", "country").alias("circuit_location"),
                        F.col("country").alias("circuit_country"))
    return r.join(c, "circuit_id", "inner")


def enrich_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                   constructors: DataFrame, circuits: DataFrame) -> DataFrame:
    """Each result with team, driver, race and circuit; orphans drop out."""
    teams = constructors.select("constructor_id", F.col("name").alias("team"))
    people = drivers.select("driver_id", F.col("name").alias("driver_name"),
                            F.col("nationality").alias("driver_nationality"),
                            F.col("number").alias("driver_number"))
    fact = results.withColumnRenamed("time", "race_time")
    return (fact.join(teams, "constructor_id", "inner")
            .join(people, "driver_id", "inner")
            .join(race_dimension(races, circuits), "race_id", "inner"))


def race_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                 constructors: DataFrame, circuits: DataFrame, created: datetime) -> DataFrame:
    """The full-load results mart: one row per result row with all four matches."""
    facts = results.select("constructor_id", "driver_id", "race_id", "fastest_lap", "grid",
                           "time", "points", "position")
    enriched = enrich_results(facts, races, drivers, constructors, circuits)
    return enriched.select(
        *[c for c in RACE_RESULTS_COLUMNS if c not in ("created_date", "wins")],
        F.lit(created).cast("timestamp").alias("created_date"),
        win_flag("position").alias("wins"))


def race_results_incremental(results: DataFrame, races_versions: DataFrame, drivers: DataFrame,
                             constructors: DataFrame, circuits: DataFrame,
                             created: datetime) -> DataFrame:
    """The incremental mart for kept result rows (one per race and driver).

    Each result meets the race as known at the result's own delivery:
    ``races_versions`` holds every delivered version of a race with the
    delivery range ``[race_valid_from, race_valid_to)`` in which it was the
    latest, so the lookup is an equi-join on race id plus a range filter.
    """
    facts = results.select("race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
                           "time", "position", "points", "file_date")
    enriched = enrich_results(facts, races_versions, drivers, constructors, circuits)
    in_force = ((F.col("file_date") >= F.col("race_valid_from"))
                & (F.col("race_valid_to").isNull() | (F.col("file_date") < F.col("race_valid_to"))))
    plain = [c for c in RACE_RESULTS_INCREMENTAL_COLUMNS
             if c not in ("wins", "file_date", "created_date")]
    return enriched.filter(in_force).select(
        *plain, win_flag("position").alias("wins"), "file_date",
        F.lit(created).cast("timestamp").alias("created_date"))


def driver_standings(mart: DataFrame, by_team: bool = True) -> DataFrame:
    """Points and wins per season and driver (and team, for the full load), ranked.

    Aggregation combines partial sums map-side before the shuffle; the rank
    then runs over one row per competitor and season.
    """
    grain = ["race_year", "driver_id", "driver_name", "driver_nationality"]
    if by_team:
        grain.append("team")
    totals = mart.groupBy(*grain).agg(F.sum("points").alias("points"),
                                      F.sum("wins").alias("wins"))
    return rank_within(totals, "race_year", ["points", "wins"], "driver_ranking")


def constructor_standings(mart: DataFrame) -> DataFrame:
    """Points and wins per season and team name, ranked within the season."""
    totals = mart.groupBy("race_year", "team").agg(F.sum("points").alias("points"),
                                                  F.sum("wins").alias("wins"))
    return rank_within(totals, "race_year", ["points", "wins"], "team_ranking")
