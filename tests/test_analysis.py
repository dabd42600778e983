import pytest
from conftest import assert_same_rows, duck

from pitwall.plans import analysis, circuit_races
from pitwall.plans import analysis_sql as asql
from pitwall.plans import circuit_races_sql as csql

MART_REPORTS = [
    (analysis.results_season_totals, asql.RESULTS_SEASON_TOTALS_SQL),
    (analysis.driver_season_totals, asql.DRIVER_SEASON_TOTALS_SQL),
    (analysis.driver_points_by_name, asql.DRIVER_POINTS_BY_NAME_SQL),
    (analysis.driver_year_rank, asql.DRIVER_YEAR_RANK_SQL),
    (analysis.top_race_results, asql.TOP_RACE_RESULTS_SQL),
    (analysis.pit_stop_summary, asql.PIT_STOP_SUMMARY_SQL),
    (analysis.fastest_laps, asql.FASTEST_LAPS_SQL),
    (analysis.qualifying_vs_result, asql.QUALIFYING_VS_RESULT_SQL),
    (analysis.rows_per_race_check, asql.ROWS_PER_RACE_CHECK_SQL),
    (analysis.results_duplicate_keys, asql.RESULTS_DUPLICATE_KEYS_SQL),
]

JOIN_REPORTS = [
    (circuit_races.races_filtered, csql.RACES_FILTERED_SQL),
    (circuit_races.races_circuits_inner, csql.RACES_CIRCUITS_INNER_SQL),
    (circuit_races.races_circuits_left, csql.RACES_CIRCUITS_LEFT_SQL),
    (circuit_races.races_circuits_right, csql.RACES_CIRCUITS_RIGHT_SQL),
    (circuit_races.races_circuits_full, csql.RACES_CIRCUITS_FULL_SQL),
    (circuit_races.circuits_with_races, csql.CIRCUITS_WITH_RACES_SQL),
    (circuit_races.circuits_without_races, csql.CIRCUITS_WITHOUT_RACES_SQL),
    (circuit_races.races_without_circuit, csql.RACES_WITHOUT_CIRCUIT_SQL),
    (circuit_races.races_circuits_cross, csql.RACES_CIRCUITS_CROSS_SQL),
]


@pytest.mark.parametrize("job,sql", MART_REPORTS + JOIN_REPORTS,
                         ids=lambda x: getattr(x, "__name__", "sql"))
def test_report_matches_sql(spark, medium_dir, job, sql):
    assert_same_rows(job(spark, medium_dir), medium_dir, sql)


@pytest.mark.parametrize("job,sql", MART_REPORTS + JOIN_REPORTS,
                         ids=lambda x: getattr(x, "__name__", "sql"))
def test_report_matches_sql_on_odd_tables(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir), odd_dir, sql)


def test_top_results_are_in_order(spark, medium_dir):
    rows = analysis.top_race_results(spark, medium_dir, n=25).collect()
    keys = [(-(r.points if r.points is not None else float("-inf")), r.race_id, r.driver_id,
             r.constructor_id) for r in rows]
    assert keys == sorted(keys)
    assert len(rows) == 25


def test_joins_keep_unmatched_rows(spark, medium_dir):
    left = circuit_races.races_circuits_left(spark, medium_dir).count()
    inner = circuit_races.races_circuits_inner(spark, medium_dir).count()
    without = circuit_races.circuits_without_races(spark, medium_dir).count()
    assert left == inner + without
    full = circuit_races.races_circuits_full(spark, medium_dir).count()
    orphans = circuit_races.races_without_circuit(spark, medium_dir).count()
    assert full == inner + without + orphans


def test_approx_distinct_drivers_within_five_percent(spark, medium_dir):
    got = {r.race_year: r.drivers
           for r in analysis.approx_distinct_drivers_per_season(spark, medium_dir).collect()}
    exact = dict(duck(medium_dir).execute(asql.EXACT_DISTINCT_DRIVERS_PER_SEASON_SQL).fetchall())
    assert got.keys() == exact.keys()
    for season, n in exact.items():
        assert abs(got[season] - n) <= 0.05 * n, season


def test_approx_lap_quantiles_within_rank_error(spark, medium_dir):
    import bisect
    df = analysis.approx_lap_time_quantiles(spark, medium_dir)
    got = {r.race_id: r for r in df.collect()}
    con = duck(medium_dir)
    values = {}
    for race, ms in con.execute(
            "SELECT raceId, list(milliseconds) FROM (SELECT DISTINCT ON (raceId, driverId, lap) "
            "raceId, milliseconds FROM lap_times ORDER BY raceId, driverId, lap, file_date DESC) "
            "GROUP BY raceId").fetchall():
        values[race] = sorted(v for v in ms if v is not None)
    assert got.keys() == values.keys()
    for race, vals in values.items():
        row = got[race]
        assert row.laps_counted == len(vals)
        if not vals:
            continue
        for target, v in ((0.5, row.p50_ms), (0.9, row.p90_ms)):
            frac = bisect.bisect_right(vals, v) / len(vals)
            assert abs(frac - target) <= 0.01 + 1.0 / len(vals), (race, target)


def test_race_craft_reports_match_sql(spark, medium_dir, odd_dir):
    from pitwall.plans import race_craft
    from pitwall.plans import race_craft_sql as rsql
    for tables in (medium_dir, odd_dir):
        assert_same_rows(race_craft.grid_to_finish_by_circuit(spark, tables), tables,
                         rsql.GRID_TO_FINISH_BY_CIRCUIT_SQL)
        assert_same_rows(race_craft.teammate_head_to_head_report(spark, tables), tables,
                         rsql.TEAMMATE_HEAD_TO_HEAD_SQL)


def test_lap_time_consistency_against_brute_force(spark, small_dir):
    import bisect
    got = {(r.race_id, r.driver_id): r
           for r in analysis.lap_time_consistency(spark, small_dir).collect()}
    con = duck(small_dir)
    rows = con.execute(
        "SELECT raceId, driverId, list(milliseconds) FROM (SELECT DISTINCT ON "
        "(raceId, driverId, lap) * FROM lap_times ORDER BY raceId, driverId, lap, "
        "file_date DESC) WHERE milliseconds IS NOT NULL GROUP BY raceId, driverId").fetchall()
    assert len(got) == len(rows)
    for race, driver, ms in rows:
        vals = sorted(ms)
        r = got[(race, driver)]
        assert r.laps == len(vals) and r.best_ms == vals[0]
        assert r.laps_within_107 == sum(1 for v in vals if v * 100 <= vals[0] * 107)
        slack = 0.01 + 1.0 / len(vals)
        for target, v in ((0.25, r.p25_ms), (0.75, r.p75_ms)):
            below = bisect.bisect_left(vals, v) / len(vals)
            at_most = bisect.bisect_right(vals, v) / len(vals)
            assert below - slack <= target <= at_most + slack
