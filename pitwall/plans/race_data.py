"""Reports on the timing feeds of every race: how the race unfolded, and what its data lack.

All read the feeds as the incremental loads leave them, one row per key. Every step works
within a race, so the laps are shuffled by race once and stay there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitwall.plans.context import Run
from pitwall.plans.processed import full_processed, incremental_processed

#: Lap times as text: minutes, seconds and thousandths, such as 1:23.456.
LAP_TIME_TEXT = r"^([0-9]+):([0-5][0-9])\.([0-9]{3})$"


def trace_laps(laps: DataFrame) -> DataFrame:
    """Each driver's total time after every lap, and the gaps to the leader and the car ahead.

    A lap without milliseconds takes them from its time text. From a driver's first lap that
    is missing or has no time on, totals and gaps are null. Drivers are compared after the
    same number of laps, whether lapped or not; equal totals are ordered by driver id.
    """
    minutes, seconds, thousandths = (F.regexp_extract("time", LAP_TIME_TEXT, i).cast("bigint") for i in (1, 2, 3))
    from_text = F.when(F.col("time").rlike(LAP_TIME_TEXT), minutes * 60_000 + seconds * 1_000 + thousandths)
    timed = laps.select("race_id", "driver_id", "lap", F.coalesce(F.col("milliseconds").cast("bigint"), from_text).alias("lap_ms"))
    so_far = Window.partitionBy("race_id", "driver_id").orderBy("lap").rowsBetween(Window.unboundedPreceding, 0)
    counted = F.when(F.col("lap") >= 1, F.col("lap_ms"))
    total = F.when(F.count(counted).over(so_far) == F.col("lap"), F.sum(counted).over(so_far))
    after_lap = Window.partitionBy("race_id", "lap")
    ahead = F.lag("race_ms").over(after_lap.orderBy(F.asc_nulls_last("race_ms"), "driver_id"))
    return timed.withColumn("race_ms", total).select(
        "race_id", "driver_id", "lap", "lap_ms", "race_ms",
        (F.col("race_ms") - F.min("race_ms").over(after_lap)).alias("gap_to_leader_ms"),
        (F.col("race_ms") - ahead).alias("gap_ahead_ms"))


def feed_agreement(results: DataFrame, races: DataFrame, qualifying: DataFrame, laps: DataFrame,
                   stops: DataFrame) -> DataFrame:
    """Per race that any feed names, how far the feeds agree.

    An entry explains a lap or a stop of its driver up to the number of laps it ran. As a
    driver's laps are loaded once each, those that an entry lacks are the laps it ran less
    the laps it explains, and no list of expected laps is built.
    """
    driver = ["race_id", "driver_id"]
    entries = results.select(*driver, F.coalesce("laps", F.lit(0)).alias("laps_run"))
    explained = F.coalesce(F.col("lap").between(1, F.col("laps_run")), F.lit(False))

    def against_entries(rows: DataFrame) -> DataFrame:
        return rows.select(*driver, "lap").join(entries, driver, "left").withColumn("explained", explained)

    qualified = qualifying.select(*driver).distinct().withColumn("qualified", F.lit(True))
    parts = [
        races.select("race_id", F.lit(1).alias("known")),
        qualifying.select("race_id"),
        entries.join(qualified, driver, "left").select(
            "race_id", "laps_run", F.lit(1).alias("entries"), F.col("qualified").isNull().cast("int").alias("without_qualifying")),
        against_entries(laps).select("race_id", F.col("explained").cast("int").alias("laps_found"),
                                     (~F.col("explained")).cast("int").alias("laps_extra")),
        against_entries(stops).select("race_id", (~F.col("explained")).cast("int").alias("stops_extra")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part, allowMissingColumns=True)
    total = lambda name: F.coalesce(F.sum(name), F.lit(0))
    return rows.where("race_id is not null").groupBy("race_id").agg(
        F.max("known").isNotNull().alias("race_known"), total("entries").alias("entries"),
        total("without_qualifying").alias("without_qualifying"), total("laps_run").alias("laps_run"),
        (total("laps_run") - total("laps_found")).alias("laps_missing"), total("laps_extra").alias("laps_extra"),
        total("stops_extra").alias("stops_extra"))


def race_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every race lap by lap: total times and gaps."""
    run = Run.start(spark)
    return trace_laps(incremental_processed(spark, tables_dir, "lap_times", run.data_source, run.load_time))


def race_data_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which races analysts can rely on: what each one's feeds lack or have too much."""
    run = Run.start(spark)
    results, qualifying, laps, stops = (incremental_processed(spark, tables_dir, name, run.data_source, run.load_time)
                                        for name in ("results", "qualifying", "lap_times", "pit_stops"))
    races = full_processed(spark, tables_dir, "races", run.data_source, run.load_time)
    return feed_agreement(results, races, qualifying, laps, stops)
