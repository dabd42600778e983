"""Full-load jobs: the results mart, standings, uniform scores and dominance reports.

Each job takes the folder of delivered feed tables, computes its output from
them and, where the output is a table, replaces that table whole in the
presentation layer and returns it as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.operators.tables import overwrite_table
from pitwall.plans import marts, reports
from pitwall.plans.context import Run
from pitwall.plans.processed import full_processed, incremental_processed, processed_dimensions


def mart_frame(spark: SparkSession, tables_dir: str, run: Run) -> DataFrame:
    """The full-load results mart as a DataFrame (not yet written)."""
    dims = processed_dimensions(spark, tables_dir, run.data_source, run.load_time)
    results = full_processed(spark, tables_dir, "results", run.data_source, run.load_time)
    return marts.race_results(results, dims["races"], dims["drivers"], dims["constructors"],
                              dims["circuits"], run.load_time)


def scored_frame(spark: SparkSession, tables_dir: str, run: Run) -> DataFrame:
    """Top-ten finishes on the uniform scale, from the incrementally loaded results."""
    dims = processed_dimensions(spark, tables_dir, run.data_source, run.load_time)
    results = incremental_processed(spark, tables_dir, "results", run.data_source, run.load_time)
    return reports.calculated_race_results(results, dims["races"], dims["drivers"],
                                           dims["constructors"])


def _publish(run: Run, df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    table = run.layers().presentation(name)
    overwrite_table(df, table, partition_by)
    return run.spark.table(table)


def race_results(spark: SparkSession, tables_dir: str, run: Run | None = None) -> DataFrame:
    """Build the results mart and replace the presentation race_results table."""
    run = run or Run.start(spark)
    return _publish(run, mart_frame(spark, tables_dir, run), "race_results")


def driver_standings(spark: SparkSession, tables_dir: str, run: Run | None = None,
                     mart: DataFrame | None = None) -> DataFrame:
    """Season driver standings per driver and team; replaces the standings table."""
    run = run or Run.start(spark)
    mart = mart if mart is not None else mart_frame(spark, tables_dir, run)
    return _publish(run, marts.driver_standings(mart, by_team=True), "driver_standings")


def constructor_standings(spark: SparkSession, tables_dir: str, run: Run | None = None,
                          mart: DataFrame | None = None) -> DataFrame:
    """Season team standings; replaces the constructor_standings table."""
    run = run or Run.start(spark)
    mart = mart if mart is not None else mart_frame(spark, tables_dir, run)
    return _publish(run, marts.constructor_standings(mart), "constructor_standings")


def calculated_race_results(spark: SparkSession, tables_dir: str,
                            run: Run | None = None) -> DataFrame:
    """Materialise the uniform-score table in the presentation layer."""
    run = run or Run.start(spark)
    return _publish(run, scored_frame(spark, tables_dir, run), "calculated_race_results")


def dominant_drivers(spark: SparkSession, tables_dir: str, first_season: int = 1981,
                     last_season: int = 1990, min_count: int = 50,
                     scored: DataFrame | None = None) -> DataFrame:
    """Drivers with the best mean uniform score in a period (at least ``min_count`` finishes)."""
    if scored is None:
        scored = scored_frame(spark, tables_dir, Run.start(spark))
    return reports.dominant_drivers(scored, first_season, last_season, min_count)


def dominant_teams(spark: SparkSession, tables_dir: str, min_count: int = 101,
                   scored: DataFrame | None = None) -> DataFrame:
    """Teams with the best mean uniform score over all seasons."""
    if scored is None:
        scored = scored_frame(spark, tables_dir, Run.start(spark))
    return reports.dominant_teams(scored, min_count)


def dominant_teams_period(spark: SparkSession, tables_dir: str, first_season: int = 2001,
                          last_season: int = 2010, min_count: int = 101,
                          scored: DataFrame | None = None) -> DataFrame:
    """Teams with the best mean uniform score within a period."""
    if scored is None:
        scored = scored_frame(spark, tables_dir, Run.start(spark))
    return reports.dominant_teams_period(scored, first_season, last_season, min_count)


def full_refresh(run: Run, folder_of, deliveries, file_date: str | None = None) -> DataFrame:
    """The whole full load in dependency order; one row count per table written.

    All eight feeds are loaded from their undated folders (``folder_of``),
    then the mart, both standings, the uniform-score table (from the
    deliveries' latest row per race and driver) and the three dominance
    reports. The first failure stops the run; nothing after it is written.
    """
    from pitwall.operators.dedupe import latest_per_key
    from pitwall.operators.shaping import shape
    from pitwall.plans.ingest import ingest_all_full
    from pitwall.sources.feeds import FEEDS

    spark = run.spark
    counts = [tuple(r) for r in ingest_all_full(run, folder_of, file_date).collect()]
    lake = run.layers()

    def processed(name: str) -> DataFrame:
        return spark.table(lake.processed(name))

    def publish(df: DataFrame, name: str) -> DataFrame:
        out = _publish(run, df, name)
        counts.append((name, out.count()))
        return out

    mart = publish(marts.race_results(processed("results"), processed("races"),
                                      processed("drivers"), processed("constructors"),
                                      processed("circuits"), run.load_time), "race_results")
    publish(marts.driver_standings(mart, by_team=True), "driver_standings")
    publish(marts.constructor_standings(mart), "constructor_standings")
    shaped = shape(FEEDS["results"], deliveries.raw("results"), run.data_source,
                   run.load_time, keep_file_date=True)
    kept = latest_per_key(shaped, list(FEEDS["results"].keys),
                          tiebreak=[F.col("result_id").asc()])
    scored = publish(reports.calculated_race_results(kept, processed("races"),
                                                     processed("drivers"),
                                                     processed("constructors")),
                     "calculated_race_results")
    publish(reports.dominant_drivers(scored), "dominant_drivers")
    publish(reports.dominant_teams(scored), "dominant_teams")
    publish(reports.dominant_teams_period(scored), "dominant_teams_period")
    return spark.createDataFrame(counts, "table_name string, row_count bigint")
