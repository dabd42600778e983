"""Reports on timing feeds against plain SQL, and on small rows made up for the tests."""

from conftest import assert_same_rows

from pitwall.plans import race_data
from pitwall.plans import race_data_sql as sql


def test_race_traces_match_sql(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        assert_same_rows(race_data.race_trace(spark, folder), folder, sql.RACE_TRACE_SQL)


def test_completeness_matches_sql(spark, medium_dir, odd_dir):
    for folder in (medium_dir, odd_dir):
        assert_same_rows(race_data.race_data_completeness(spark, folder), folder, sql.RACE_DATA_COMPLETENESS_SQL)


def test_a_missing_lap_ends_a_drivers_totals(spark):
    rows = [(1, 7, 1, 60_000, "1:00.000"), (1, 7, 2, None, "1:01.500"), (1, 7, 3, None, "61.5"), (1, 7, 4, 60_000, None),
            (1, 8, 1, 60_000, None), (1, 8, 3, 50_000, None), (1, 9, 1, 59_000, None), (1, 9, 2, 62_500, None)]
    laps = spark.createDataFrame(rows, "race_id long, driver_id long, lap int, milliseconds int, time string")
    got = {(r.driver_id, r.lap): (r.lap_ms, r.race_ms, r.gap_to_leader_ms, r.gap_ahead_ms) for r in race_data.trace_laps(laps).collect()}
    assert got == {
        (9, 1): (59_000, 59_000, 0, None), (7, 1): (60_000, 60_000, 1_000, 1_000), (8, 1): (60_000, 60_000, 1_000, 0),
        (7, 2): (61_500, 121_500, 0, None), (9, 2): (62_500, 121_500, 0, 0),
        (7, 3): (None,) * 4, (8, 3): (50_000, None, None, None), (7, 4): (60_000, None, None, None)}
