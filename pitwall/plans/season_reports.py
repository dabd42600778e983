"""Reports over the racing tables as they stand after all deliveries.

They compute the incremental mart straight from the delivered feeds, without writing
it, so they can be run beside a lakehouse or without one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans import incremental as inc
from pitwall.plans import marts
from pitwall.plans.context import Run
from pitwall.plans.processed import incremental_processed, processed_dimensions
from pitwall.sources.deliveries import DeliveredTables
from pitwall.sources.feeds import FEEDS, delivered_table


def _loaded(spark: SparkSession, tables_dir: str, upto: str | None) -> tuple[Run, DataFrame, DataFrame, dict[str, DataFrame]]:
    """A run, the loaded results, every version of the races, and the other dimensions."""
    run = Run.start(spark)
    results = incremental_processed(spark, tables_dir, "results", run.data_source, run.load_time, upto)
    races = inc.race_versions(run, DeliveredTables(spark, tables_dir), upto)
    return run, results, races, processed_dimensions(spark, tables_dir, run.data_source, run.load_time)


def incremental_mart(spark: SparkSession, tables_dir: str, upto: str | None = None) -> DataFrame:
    """The incremental results mart after all deliveries, or those up to a date."""
    run, results, races, dims = _loaded(spark, tables_dir, upto)
    return marts.race_results_incremental(results, races, dims["drivers"], dims["constructors"], dims["circuits"], run.load_time)


def driver_career_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One career record per driver: seasons, races, wins, podiums, poles, points, and
    seasons that the standings give to the driver (shared first places count)."""
    mart = incremental_mart(spark, tables_dir)
    firsts = (marts.driver_standings(mart, by_team=False).filter("driver_ranking = 1")
              .groupBy("driver_id").agg(F.count_distinct("race_year").alias("seasons_ranked_first")))
    careers = mart.groupBy("driver_id").agg(
        F.max("driver_name").alias("driver_name"), F.min("race_year").alias("first_season"), F.max("race_year").alias("last_season"),
        F.count_distinct("race_year").alias("seasons"), F.count(F.lit(1)).alias("races"), F.sum("wins").cast("bigint").alias("wins"),
        F.count_if(F.col("position").between(1, 3)).alias("podiums"), F.count_if(F.col("grid") == 1).alias("poles"),
        F.sum("points").alias("points"))
    return (careers.join(firsts, "driver_id", "left")
            .withColumn("seasons_ranked_first", F.coalesce("seasons_ranked_first", F.lit(0)).cast("bigint")))


def championship_lead_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who led the season's driver standings after every race, and by how many points.

    Points are never negative, so a driver's total only grows. The best total so far is then
    a running maximum over the races, and nobody has to be paired with races they missed.
    """
    dates = inc.races_as_of(DeliveredTables(spark, tables_dir), None).select(F.col("raceId").alias("race_id"), "date")
    race, in_order = ["race_year", "race_id"], ["date", "race_id"]
    so_far = Window.partitionBy("race_year", "driver_id").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, 0)
    totals = incremental_mart(spark, tables_dir).join(dates, "race_id").select(
        *race, "date", "driver_id", "driver_name", F.sum("points").over(so_far).alias("points"), F.sum("wins").over(so_far).alias("wins"))
    # Equal points go to more wins, then to the lower id. Null is below every number.
    standing = F.struct("points", "wins", (-F.col("driver_id")).alias("low_id"), "driver_name")
    season = Window.partitionBy("race_year").orderBy(*in_order)
    led = (totals.groupBy(*race, "date").agg(F.max(standing).alias("best"))
           .withColumn("leader", F.max("best").over(season.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("before", F.lag("leader").over(season))
           .withColumn("lead_changed", F.coalesce(F.col("before.low_id") != F.col("leader.low_id"), F.lit(False))))
    others = (totals.join(led.select(*race, "leader"), race).filter(F.col("driver_id") != -F.col("leader.low_id"))
              .groupBy(*race).agg(F.max("points").alias("other")))
    # While one driver leads, the best rival is the leader before or scored since then.
    reign = Window.partitionBy("race_year", "reign").orderBy(*in_order).rowsBetween(Window.unboundedPreceding, 0)
    rival = F.max(F.greatest("other", F.when(F.col("lead_changed"), F.col("before.points")))).over(reign)
    return (led.join(others, race, "left")
            .withColumn("reign", F.sum(F.col("lead_changed").cast("int")).over(season.rowsBetween(Window.unboundedPreceding, 0)))
            .select(*race, (-F.col("leader.low_id")).alias("leader_id"), F.col("leader.driver_name").alias("leader_name"),
                    F.col("leader.points").alias("leader_points"), (F.col("leader.points") - rival).alias("lead_points"), "lead_changed"))


def results_missing_from_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loaded results that have no mart row, and which of their driver, team, race or
    circuit is unknown."""
    _, results, races, dims = _loaded(spark, tables_dir, None)
    known = lambda name, key: dims[name].select(key, F.lit(True).alias(f"has_{name}"))
    versions = races.select("race_id", "circuit_id", "race_valid_from", "race_valid_to")
    # A result delivered before its race meets no version of it.
    in_force = ((versions["race_id"] == results["race_id"]) & (results["file_date"] >= versions["race_valid_from"])
                & (versions["race_valid_to"].isNull() | (results["file_date"] < versions["race_valid_to"])))
    found = (results.join(versions.withColumn("has_race", F.lit(True)), in_force, "left").drop(versions["race_id"])
             .join(known("drivers", "driver_id"), "driver_id", "left")
             .join(known("constructors", "constructor_id"), "constructor_id", "left")
             .join(known("circuits", "circuit_id"), "circuit_id", "left"))
    return found.select(
        "race_id", "driver_id", "result_id", "constructor_id", "points", "file_date",
        F.col("has_drivers").isNull().alias("driver_missing"), F.col("has_constructors").isNull().alias("constructor_missing"),
        F.col("has_race").isNull().alias("race_missing"),
        (F.col("has_race").isNotNull() & F.col("has_circuits").isNull()).alias("circuit_missing"),
    ).filter("driver_missing or constructor_missing or race_missing or circuit_missing")


def standings_changes_by_delivery(spark: SparkSession, tables_dir: str, file_date: str | None = None) -> DataFrame:
    """How one delivery (default: the latest with results) changed the season driver
    standings: every driver whose points, wins or rank differ from before."""
    source = DeliveredTables(spark, tables_dir)
    file_date = file_date or source.dates(("results",))[-1]
    earlier = max((d for d in source.dates() if d < file_date), default="")
    keys, values = ["race_year", "driver_id"], {"points": "points", "wins": "wins", "driver_ranking": "ranking"}

    def standings(upto: str, when: str) -> DataFrame:
        rows = marts.driver_standings(incremental_mart(spark, tables_dir, upto), by_team=False)
        return rows.select(*keys, F.col("driver_name").alias(f"name_{when}"), F.lit(True).alias(f"in_{when}"),
                           *[F.col(c).alias(f"{n}_{when}") for c, n in values.items()])

    both = standings(earlier, "before").join(standings(file_date, "after"), keys, "full_outer")
    same = F.col("in_before").eqNullSafe(F.col("in_after"))
    for name in values.values():
        same = same & F.col(f"{name}_before").eqNullSafe(F.col(f"{name}_after"))
    return both.filter(~same).select(
        *keys, F.coalesce("name_after", "name_before").alias("driver_name"),
        *[f"{n}_{when}" for n in values.values() for when in ("before", "after")])


def stint_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Laps and mean lap time per race, driver and stint. A stint ends with the lap on
    which the driver pits."""
    run = Run.start(spark)
    laps, stops = (incremental_processed(spark, tables_dir, name, run.data_source, run.load_time) for name in ("lap_times", "pit_stops"))
    driver = ["race_id", "driver_id"]
    pits = stops.select(*driver, "lap").distinct().withColumn("pits", F.lit(1))
    before = Window.partitionBy(*driver).orderBy("lap").rangeBetween(Window.unboundedPreceding, -1)
    timeline = laps.select(*driver, "lap", "milliseconds", F.lit(0).alias("pits")).unionByName(
        pits.withColumn("milliseconds", F.lit(None).cast("int")))
    numbered = timeline.withColumn("stint", (1 + F.coalesce(F.sum("pits").over(before), F.lit(0))).cast("int"))
    return (numbered.filter("pits = 0").groupBy(*driver, "stint")
            .agg(F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"), F.count(F.lit(1)).alias("laps"),
                 F.avg("milliseconds").alias("mean_lap_ms")))


def refused_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pit stop and lap time deliveries that the incremental load refuses, with the keys
    that cause it. The report is kept as a table of the lakehouse."""
    run = Run.start(spark)
    found = None
    for name in ("pit_stops", "lap_times"):
        rows = inc.conflicts(FEEDS[name], delivered_table(spark, tables_dir, name))
        found = rows if found is None else found.unionByName(rows)
    if not inc.record_refusals(run, found):
        return found
    return spark.table(inc.refused_table(run)).select(*found.columns)
