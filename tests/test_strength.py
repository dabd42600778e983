"""Strengths of drivers and teams against a direct solution of the same equations."""

import numpy as np
import pytest
from conftest import duck

from pitwall.operators.tables import Staging
from pitwall.plans import strength
from pitwall.plans.full_load_sql import LATEST_RACES_SQL, RESULTS_AFTER_ALL_DELIVERIES_SQL

SCORES_SQL = f"""
SELECT r.driverId, r.constructorId, ra.year, CASE WHEN r.position BETWEEN 1 AND 10 THEN 11 - r.position ELSE 0 END
FROM ({RESULTS_AFTER_ALL_DELIVERIES_SQL}) r JOIN ({LATEST_RACES_SQL}) ra ON r.raceId = ra.raceId
"""


def direct_solution(rows, penalty):
    names = sorted({("driver", d, None) for d, *_ in rows}) + sorted({("team", c, y) for _, c, y, _ in rows})
    at = {name: i for i, name in enumerate(names)}
    design = np.zeros((len(rows), len(names)))
    for i, (driver, team, year, _) in enumerate(rows):
        design[i, [at["driver", driver, None], at["team", team, year]]] = 1
    score = np.array([float(r[3]) for r in rows])
    solved = np.linalg.solve(design.T @ design + penalty * np.eye(len(names)), design.T @ (score - score.mean()))
    return dict(zip(names, zip(design.sum(0), solved, strict=True), strict=True))


@pytest.mark.parametrize("penalty", [10.0, 0.5])
def test_strengths_solve_the_equations(spark, small_dir, odd_dir, penalty):
    for folder in (small_dir, odd_dir):
        want = direct_solution(duck(folder).execute(SCORES_SQL).fetchall(), penalty)
        got = strength.driver_and_team_strength(spark, folder, penalty).collect()
        assert len(got) == len(want)
        for row in got:
            starts, exact = want[row.kind, row.id, row.race_year]
            assert row.starts == starts and abs(row.strength - exact) < 1e-4
        sums = [sum(r.strength for r in got if r.kind == kind) for kind in ("driver", "team")]
        assert sums[0] == pytest.approx(sums[1], abs=1e-3)


def test_no_results_have_no_strengths(spark, tmp_path):
    none = spark.createDataFrame([], "driver_id long, team long, score int")
    assert strength.strengths(none, Staging(spark, str(tmp_path))).count() == 0
    with pytest.raises(ValueError):
        strength.strengths(none, Staging(spark, str(tmp_path)), penalty=0)
