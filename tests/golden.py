"""A hand-made two-batch landing store with every edge case of the cleaning rules.

All names, teams and numbers are made up for the tests.  Batch 1 is
2025-01-01 and batch 2 is 2025-02-01; sources with no lines in batch 2 are
present but empty.
"""

from __future__ import annotations

import json
import os

B1, B2 = "2025-01-01", "2025-02-01"

DRIVERS_B1 = [
    {"driverId": "ana", "name": {"givenName": "ANA", "familyName": "de la vega"}, "nationality": "spanish"},
    {"driverId": "bo", "name": {"givenName": "bo", "familyName": "o'neil"}, "nationality": "NEW ZEALANDER"},
    {"driverId": "cy", "name": {"familyName": "cy"}, "nationality": "Argentine-Italian"},
    {"driverId": "di", "nationality": "martian"},
    {"name": {"givenName": "no", "familyName": "key"}, "nationality": "british"},
]
CONSTRUCTORS_B1 = [
    {"constructorId": "red", "name": "red works", "nationality": "british"},
    {"constructorId": "blue", "name": "Blue GP", "nationality": "martian"},
]


def _session(season, constructor, driver, position, points):
    row = {"season": season, "round": 1, "raceName": "test grand prix", "date": f"{season}-03-01"}
    if constructor is not None:
        row["constructorId"] = constructor
    if driver is not None:
        row["driverId"] = driver
    if position is not None:
        row["position"] = position
        row["positionText"] = str(position)
    if points is not None:
        row["points"] = points
    return row


RESULTS_B1 = [
    _session(2024, "red", "ana", 1, 25.0),
    _session(2024, "red", "ana", 1, 25.0),
    _session(2024, "blue", "bo", 2, 18.0),
    _session(2024, "blue", "cy", 3, 15.0),
    _session(2024, "red", "di", None, None),
    _session(2024, "red", None, 4, 12.0),
    _session(2024, "red", "ghost", 5, 10.0),
    _session(2025, "blue", "bo", 1, 25.0),
    _session(2025, "red", "ana", 2, 18.0),
    _session(2025, "blue", "cy", 3, 15.0),
]
SPRINTS_B1 = [_session(2025, "red", "ana", 1, 8.0), _session(2025, "blue", "bo", 8, 1.0)]
RESULTS_B2 = [_session(2024, "red", "ana", 11, 0.0), _session(2024, "blue", "bo", 1, 25.0)]

CIRCUITS_HEADER = "circuitId,url,circuitName,lat,long,locality,country"
RACES_HEADER = "season,round,url,raceName,date,circuitId"

# (season, driver) -> (starts, points, wins, podiums, standing)
DRIVERS_AFTER_B1 = {
    (2024, "ana"): (1, 25.0, 1, 1, 1), (2024, "bo"): (1, 18.0, 0, 1, 2),
    (2024, "cy"): (1, 15.0, 0, 1, 3), (2024, "di"): (1, None, 0, 0, 4),
    (2025, "ana"): (2, 26.0, 1, 2, 1), (2025, "bo"): (2, 26.0, 1, 1, 1),
    (2025, "cy"): (1, 15.0, 0, 1, 3),
}
DRIVERS_AFTER_B2 = dict(DRIVERS_AFTER_B1)
DRIVERS_AFTER_B2.update({
    (2024, "ana"): (1, 0.0, 0, 0, 3), (2024, "bo"): (1, 25.0, 1, 1, 1),
    (2024, "cy"): (1, 15.0, 0, 1, 2),
})
CONSTRUCTORS_AFTER_B1 = {
    (2024, "red"): (3, 35.0, 1, 1, 1), (2024, "blue"): (2, 33.0, 0, 2, 2),
    (2025, "blue"): (3, 41.0, 1, 2, 1), (2025, "red"): (2, 26.0, 1, 2, 2),
}
CONSTRUCTORS_AFTER_B2 = dict(CONSTRUCTORS_AFTER_B1)
CONSTRUCTORS_AFTER_B2.update({(2024, "red"): (3, 10.0, 0, 0, 2), (2024, "blue"): (2, 40.0, 1, 2, 1)})


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def _lines(rows) -> str:
    return "".join(json.dumps(r) + "\n" for r in rows)


def write_golden_landing(parent: str) -> str:
    """Write both batches under ``<parent>/files`` and return that root."""
    root = os.path.join(parent, "files")
    b1, b2 = os.path.join(root, B1), os.path.join(root, B2)
    _write(f"{b1}/drivers.json", _lines(DRIVERS_B1))
    _write(f"{b1}/constructors.json", _lines(CONSTRUCTORS_B1))
    _write(f"{b1}/circuits.csv", CIRCUITS_HEADER + "\nc1,u,test ring,oops,7.5,old town,Nowhere\n")
    _write(f"{b1}/races.csv", RACES_HEADER + "\n2024,1,u,test grand prix,2024-03-01,c1\n"
           "2025,1,u,test grand prix,2025-03-01,c1\n")
    _write(f"{b1}/results_00000.json", _lines(RESULTS_B1))
    _write(f"{b1}/sprints_00000.json", json.dumps(SPRINTS_B1))
    _write(f"{b2}/drivers.json", "")
    _write(f"{b2}/constructors.json", "")
    _write(f"{b2}/circuits.csv", CIRCUITS_HEADER + "\n")
    _write(f"{b2}/races.csv", RACES_HEADER + "\n2025,2,u,second test race,2025-04-01,c1\n")
    _write(f"{b2}/results_00000.json", _lines(RESULTS_B2))
    _write(f"{b2}/sprints_00000.json", "[]")
    _write(f"{root}/_manifest.txt", "listing of the landing store\n")
    return root


def standings_map(df, id_col: str) -> dict:
    return {
        (r["season"], r[id_col]): (r["race_starts"], r["total_points"], r["number_of_wins"],
                                   r["number_of_podiums"], r["standing"])
        for r in df.collect()
    }
