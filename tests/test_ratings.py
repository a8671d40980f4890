"""Driver ratings against a dense solution, and the accuracy of podium forecasts."""

from __future__ import annotations

import numpy as np
import pytest

from pitwall.jobs.common import warehouse_from_tables
from pitwall.operators.ratings import driver_car_ratings

RACES = "season int, round int, constructor_id string, driver_id string, session_type string, finish_position int"


def _dense_ratings(rows: list[tuple]) -> dict[str, tuple]:
    """Starts, mean score and rating, by the normal equations over all rows."""
    races: dict = {}
    for season, round_, car, driver, kind, position in rows:
        if kind == "RACE" and position is not None:
            races.setdefault((season, round_), []).append((driver, (season, car), position))
    scored = [
        (d, c, (sum(q > p for *_, q in race) + 0.5 * (sum(q == p for *_, q in race) - 1)) / (len(race) - 1))
        for race in races.values() if len(race) > 1 for d, c, p in race
    ]
    names = [None, *sorted({d for d, _, _ in scored}), *sorted({c for _, c, _ in scored})]
    x = np.zeros((len(scored), len(names)))
    for i, (d, c, _) in enumerate(scored):
        x[i, [0, names.index(d), names.index(c)]] = 1
    y = np.array([s for *_, s in scored])
    solved = np.linalg.solve(x.T @ x + np.diag([0.0] + [5.0] * (len(names) - 1)), x.T @ y)
    result = {}
    for d in {d for d, _, _ in scored}:
        own = [s for e, _, s in scored if e == d]
        result[d] = (len(own), np.mean(own), solved[0] + solved[names.index(d)])
    return result


def _compare(rows, found):
    expected, found = _dense_ratings(rows), {r.driver_id: tuple(r)[1:] for r in found}
    assert found.keys() == expected.keys()
    for driver, values in expected.items():
        assert found[driver] == pytest.approx(values, abs=1e-8)


def test_ratings_equal_the_dense_solution(spark):
    random = np.random.default_rng(3)
    rows = [
        (season, round_, f"car{d // 2}", f"d{(d + season) % 9}", "RACE" if round_ else "SPRINT", int(p) if p < 8 else None)
        for season in range(4) for round_ in range(5) for d, p in enumerate(random.integers(1, 10, 8))
    ]
    rows += [(9, 1, "car0", "alone", "RACE", 1), (8, 1, "", "", "RACE", 2), (8, 1, "car1", "d1", "RACE", 2)]
    _compare(rows, driver_car_ratings(spark.createDataFrame(rows, RACES)).collect())
    assert driver_car_ratings(spark.createDataFrame(rows[-3:-2], RACES)).count() == 0


def test_ratings_of_the_loaded_seasons(spark, sf0001):
    fact = warehouse_from_tables(spark, sf0001).scoring_fact().select(*[c.split()[0] for c in RACES.split(", ")])
    _compare([tuple(r) for r in fact.collect()], driver_car_ratings(fact).collect())
