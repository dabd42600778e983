from conftest import assert_same_rows

from pitwall.plans import full_load
from pitwall.plans import full_load_sql as sql


def test_race_results_matches_sql(spark, medium_dir):
    df = full_load.race_results(spark, medium_dir)
    assert df.columns[-2:] == ["created_date", "wins"]
    assert df.select("created_date").distinct().count() == 1
    assert_same_rows(df, medium_dir, sql.RACE_RESULTS_SQL, drop=["created_date"])


def test_driver_standings_matches_sql(spark, medium_dir):
    df = full_load.driver_standings(spark, medium_dir)
    assert df.columns == ["race_year", "driver_id", "driver_name", "driver_nationality", "team",
                          "points", "wins", "driver_ranking"]
    assert_same_rows(df, medium_dir, sql.DRIVER_STANDINGS_SQL)


def test_constructor_standings_matches_sql(spark, medium_dir):
    df = full_load.constructor_standings(spark, medium_dir)
    assert_same_rows(df, medium_dir, sql.CONSTRUCTOR_STANDINGS_SQL)


def test_calculated_race_results_matches_sql(spark, medium_dir):
    df = full_load.calculated_race_results(spark, medium_dir)
    assert_same_rows(df, medium_dir, sql.CALCULATED_RACE_RESULTS_SQL)


def test_dominance_reports_match_sql(spark, medium_dir):
    assert_same_rows(full_load.dominant_drivers(spark, medium_dir), medium_dir,
                     sql.DOMINANT_DRIVERS_SQL)
    assert_same_rows(full_load.dominant_teams(spark, medium_dir), medium_dir,
                     sql.DOMINANT_TEAMS_SQL)
    assert_same_rows(full_load.dominant_teams_period(spark, medium_dir), medium_dir,
                     sql.DOMINANT_TEAMS_PERIOD_SQL)


def test_dominance_is_sorted_best_first(spark, medium_dir):
    rows = full_load.dominant_teams(spark, medium_dir, min_count=1).collect()
    means = [r.avg_points for r in rows]
    assert means == sorted(means, reverse=True)


def test_reports_on_odd_tables(spark, odd_dir):
    assert_same_rows(full_load.driver_standings(spark, odd_dir), odd_dir,
                     sql.DRIVER_STANDINGS_SQL)
    assert_same_rows(full_load.calculated_race_results(spark, odd_dir), odd_dir,
                     sql.CALCULATED_RACE_RESULTS_SQL)
