from conftest import assert_same_rows, rows_of_spark, rows_of_sql

from pitwall.plans import results_changes, season_reports
from pitwall.plans import season_reports_sql as sql


def test_career_summary_and_stints_match_sql(spark, medium_dir):
    assert_same_rows(season_reports.driver_career_summary(spark, medium_dir), medium_dir, sql.DRIVER_CAREER_SUMMARY_SQL)
    assert_same_rows(season_reports.stint_pace(spark, medium_dir), medium_dir, sql.STINT_PACE_SQL)


def test_championship_leads_match_sql(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        assert_same_rows(season_reports.championship_lead_history(spark, folder), folder, sql.CHAMPIONSHIP_LEAD_HISTORY_SQL)


def test_missing_results_are_those_without_a_mart_row(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        missing = season_reports.results_missing_from_mart(spark, folder).select("race_id", "driver_id")
        assert rows_of_spark(missing) == rows_of_sql(folder, sql.MISSING_RESULT_KEYS_SQL)


def test_refused_deliveries_list_differing_keys_only(spark, odd_dir):
    rows = season_reports.refused_deliveries(spark, odd_dir).collect()
    assert rows and all(r.differing_rows >= 2 and r.delivered_rows >= r.differing_rows for r in rows)
    con_rows = rows_of_sql(odd_dir, """
        SELECT file_date, raceId, driverId, stop FROM (SELECT DISTINCT * FROM pit_stops)
        GROUP BY ALL HAVING count(*) > 1""")
    assert con_rows == sorted((r.file_date, r.race_id, r.driver_id, r.item) for r in rows if r.feed == "pit_stops")


def test_change_history_restores_what_it_deleted(spark, small_dir):
    rows = results_changes.results_change_history(spark, small_dir).collect()
    of = lambda version, change: {(r.race_id, r.driver_id) for r in rows if (r.version, r.change) == (version, change)}
    assert {r.version for r in rows} == {1, 2, 3}
    assert of(2, "delete") and of(2, "delete") == of(3, "insert")
    assert of(1, "update") == of(3, "update")
