"""Analysis jobs over the mart and the timing feeds, and quality checks after a load.

Each job takes the folder of delivered feed tables and returns its report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.operators.dedupe import duplicate_keys, latest_per_key, rows_per_key
from pitwall.plans import reports
from pitwall.plans.context import Run
from pitwall.plans.full_load import mart_frame
from pitwall.plans.processed import (
    full_processed,
    incremental_processed,
    latest_races,
)
from pitwall.sources.feeds import delivered_table

# Relative error of approximate distinct counts (the reports allow 5%).
DISTINCT_RELATIVE_ERROR = 0.01
# Accuracy of approximate quantiles: rank error at most 1/accuracy.
QUANTILE_ACCURACY = 10000


def _mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mart_frame(spark, tables_dir, Run.start(spark))


def results_season_totals(spark: SparkSession, tables_dir: str, season: int = 2020) -> DataFrame:
    """Result rows, distinct race names and points of one season in the mart."""
    return reports.season_totals(_mart(spark, tables_dir), season)


def driver_season_totals(spark: SparkSession, tables_dir: str, season: int = 2020,
                         driver_name: str | None = None) -> DataFrame:
    """One driver name's points and distinct race names in a season.

    Without a name, the season's driver with the lowest id is looked up
    (a single value brought to the driver).
    """
    mart = _mart(spark, tables_dir)
    if driver_name is None:
        first = (mart.filter((F.col("race_year") == season) & F.col("driver_name").isNotNull())
                 .orderBy("driver_id").select("driver_name").first())
        driver_name = first[0] if first else ""
    return reports.driver_season_totals(mart, driver_name, season)


def driver_points_by_name(spark: SparkSession, tables_dir: str, season: int = 2020) -> DataFrame:
    """Points and distinct race names per driver name in a season, best first."""
    return reports.driver_points_by_name(_mart(spark, tables_dir), season)


def driver_year_rank(spark: SparkSession, tables_dir: str,
                     seasons: Sequence[int] = (2019, 2020)) -> DataFrame:
    """Per driver name and season, points and race names, ranked within the season."""
    return reports.driver_year_rank(_mart(spark, tables_dir), seasons)


def top_race_results(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-scoring mart rows."""
    return reports.top_race_results(_mart(spark, tables_dir), n)


def approx_distinct_drivers_per_season(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct drivers per season over every delivered result row.

    HyperLogLog sketches merge map-side, so only one small sketch per season
    and task crosses the shuffle however many rows a season holds.
    """
    results = delivered_table(spark, tables_dir, "results").select("raceId", "driverId")
    seasons = latest_races(delivered_table(spark, tables_dir, "races")).select(
        "raceId", F.col("year").alias("race_year"))
    return (results.join(seasons, "raceId", "inner")
            .groupBy("race_year")
            .agg(F.approx_count_distinct("driverId", DISTINCT_RELATIVE_ERROR).alias("drivers")))


def approx_lap_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile lap time per race.

    Lap times are first reduced to one row per race, driver and lap (latest
    delivery). Quantile sketches are built per task and merged, so a race
    with many laps never gathers its values in one place.
    """
    laps = latest_per_key(delivered_table(spark, tables_dir, "lap_times")
                          .select("raceId", "driverId", "lap", "milliseconds", "file_date"),
                          ["raceId", "driverId", "lap"])
    quantiles = F.percentile_approx("milliseconds", [0.5, 0.9], QUANTILE_ACCURACY)
    return (laps.groupBy(F.col("raceId").alias("race_id"))
            .agg(F.count("milliseconds").alias("laps_counted"), quantiles.alias("q"))
            .select("race_id", "laps_counted",
                    F.col("q")[0].cast("int").alias("p50_ms"),
                    F.col("q")[1].cast("int").alias("p90_ms")))


def pit_stop_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stops, total pit-lane time and longest stop per race and driver."""
    run = Run.start(spark)
    stops = incremental_processed(spark, tables_dir, "pit_stops", run.data_source, run.load_time)
    return (stops.groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("stops"),
                 F.sum("milliseconds").cast("long").alias("total_ms"),
                 F.max("milliseconds").alias("longest_ms")))


def fastest_laps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fastest lap of every race with the driver who set it (ties all appear).

    Laps are ranked by time within their race, where ties share the first place.
    """
    run = Run.start(spark)
    laps = incremental_processed(spark, tables_dir, "lap_times", run.data_source, run.load_time)
    laps = laps.select("race_id", "driver_id", "lap", "milliseconds", "time")
    by_time = Window.partitionBy("race_id").orderBy("milliseconds")
    best = (laps.filter("milliseconds is not null").withColumn("place", F.rank().over(by_time))
            .filter("place = 1"))
    drivers = full_processed(spark, tables_dir, "drivers", run.data_source, run.load_time)
    names = drivers.select("driver_id", F.col("name").alias("driver_name"))
    return (best.join(names, "driver_id", "left")
            .select("race_id", "driver_id", "lap", "milliseconds", "time", "driver_name"))


def qualifying_vs_result(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Qualifying position against finishing order for each race and driver."""
    run = Run.start(spark)
    results = incremental_processed(spark, tables_dir, "results", run.data_source, run.load_time)
    qualifying = latest_per_key(delivered_table(spark, tables_dir, "qualifying"),
                                ["raceId", "driverId"], tiebreak=[F.col("qualifyId").desc()])
    q = qualifying.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
                          F.col("position").alias("qualifying_position"))
    return (q.join(results.select("race_id", "driver_id", "grid", "position_order"),
                   ["race_id", "driver_id"], "inner")
            .select("race_id", "driver_id", "qualifying_position", "grid", "position_order",
                    (F.col("qualifying_position") - F.col("position_order"))
                    .alias("places_gained")))


def rows_per_race_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Result rows the loaded results table holds per race, newest race id first."""
    run = Run.start(spark)
    results = incremental_processed(spark, tables_dir, "results", run.data_source, run.load_time)
    return rows_per_key(results, "race_id", "result_rows")


def results_duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Race and driver pairs delivered more than once, with ids and deliveries.

    Two phases: a cheap count per pair finds the repeated ones (a small share),
    and only their rows are gathered into id lists, so no list is built for
    the pairs delivered once.
    """
    results = delivered_table(spark, tables_dir, "results").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"),
        "resultId", "file_date")
    keys = ["race_id", "driver_id"]
    repeated = duplicate_keys(results, keys).select(*keys)
    return (results.join(repeated, keys, "left_semi")
            .groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.sort_array(F.collect_set("resultId")).alias("result_ids"),
                 F.count_distinct("file_date").alias("deliveries")))


def lap_time_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pace consistency per race and driver, from the loaded lap times.

    Laps counted are those with a time; ``best_ms`` is the fastest, ``p25_ms``
    and ``p75_ms`` approximate quartiles (rank error at most 1/accuracy), and
    ``laps_within_107`` counts laps no slower than 107% of the best.
    """
    run = Run.start(spark)
    laps = incremental_processed(spark, tables_dir, "lap_times", run.data_source, run.load_time)
    best = F.min("milliseconds").over(Window.partitionBy("race_id", "driver_id"))
    timed = (laps.filter(F.col("milliseconds").isNotNull())
             .select("race_id", "driver_id", "milliseconds", best.alias("best_ms")))
    return (timed.groupBy("race_id", "driver_id")
            .agg(F.count(F.lit(1)).alias("laps"), F.min("best_ms").alias("best_ms"),
                 F.percentile_approx("milliseconds", [0.25, 0.75], QUANTILE_ACCURACY).alias("q"),
                 F.count_if(F.col("milliseconds") * 100 <= F.col("best_ms") * 107).alias("laps_within_107"))
            .select("race_id", "driver_id", "laps", "best_ms",
                    F.col("q")[0].cast("int").alias("p25_ms"),
                    F.col("q")[1].cast("int").alias("p75_ms"), "laps_within_107"))
