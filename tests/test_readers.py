"""Loads that must fail, and the permissive circuit read."""

from __future__ import annotations

import gzip
import json
import os

import pytest

from pitwall.plans import load
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.files import MissingLandingFile, read_landing_batch
from tests import golden as g


def _root(tmp_path, files: dict[str, str]) -> str:
    root = tmp_path / "files" / "2025-03-01"
    os.makedirs(root, exist_ok=True)
    for name, text in files.items():
        (root / name).write_text(text, encoding="utf-8")
    return str(tmp_path / "files")


def _must_fail(spark, root, entity):
    with pytest.raises(Exception):
        read_landing_batch(spark, root, entity, "2025-03-01").collect()


def test_non_numeric_season_fails_races(spark, tmp_path):
    root = _root(tmp_path, {"races.csv": g.RACES_HEADER + "\n20x4,1,u,r,2024-03-01,c1\n"})
    _must_fail(spark, root, "races")


def test_bad_date_and_fractional_round_fail_races(spark, tmp_path):
    root = _root(tmp_path, {"races.csv": g.RACES_HEADER + "\n2024,12.5,u,r,2024-03-01,c1\n"})
    _must_fail(spark, root, "races")
    root2 = _root(tmp_path / "x", {"races.csv": g.RACES_HEADER + "\n2024,1,u,r,01/03/2024,c1\n"})
    _must_fail(spark, root2, "races")


def test_truncated_json_line_fails(spark, tmp_path):
    root = _root(tmp_path, {"results_00000.json": '{"season": 2024, "round": 1\n'})
    _must_fail(spark, root, "results")


def test_string_position_fails(spark, tmp_path):
    root = _root(tmp_path, {"results_00000.json": json.dumps({"season": 2024, "position": "1"}) + "\n"})
    _must_fail(spark, root, "results")


def test_missing_sprints_file_fails(spark, tmp_path):
    root = _root(tmp_path, {"results_00000.json": "{}\n"})
    with pytest.raises(MissingLandingFile):
        read_landing_batch(spark, root, "sprints", "2025-03-01")


def test_empty_batch_id_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError):
        load.incremental_refresh(Warehouse(spark, str(tmp_path / "wh")), str(tmp_path), "")


def test_empty_sprint_array_loads_zero_rows(spark, tmp_path):
    root = _root(tmp_path, {"sprints_00000.json": "[]"})
    assert read_landing_batch(spark, root, "sprints", "2025-03-01").count() == 0


def test_circuits_read_permissively(spark, tmp_path):
    text = g.CIRCUITS_HEADER + "\nc1,u,a,n/a,45.5,x,y\nc2,u,b,\"45,12\",N 45.1,x,y\nc3,u,c,,1e2,x,y\n"
    root = _root(tmp_path, {"circuits.csv": text})
    rows = {r["circuitId"]: r for r in read_landing_batch(spark, root, "circuits", "2025-03-01").collect()}
    assert rows["c1"]["lat"] is None and rows["c1"]["long"] == 45.5
    assert rows["c2"]["lat"] is None and rows["c2"]["long"] is None
    assert rows["c3"]["lat"] is None and rows["c3"]["long"] == 100.0
    assert rows["c1"]["source_file"].endswith("2025-03-01/circuits.csv")


def test_failed_batch_fails_only_its_steps(spark, tmp_path):
    parent = tmp_path / "land"
    root = g.write_golden_landing(str(parent))
    (parent / "files" / g.B2 / "races.csv").write_text(g.RACES_HEADER + "\nbad,1,u,r,2024-03-01,c1\n")
    wh = Warehouse(spark, str(tmp_path / "wh"))
    assert load.incremental_refresh(wh, root, g.B1).ok
    rep = load.incremental_refresh(wh, root, g.B2)
    failed = {step for step, _, _ in rep.failures}
    assert failed == {"bronze.races", "silver.races", "gold.dim_races"}
    assert wh.read("gold", "fact_session_results").count() == 10


def test_compressed_files_read_like_plain_ones(spark, tmp_path):
    line = '{"constructorId": "c1", "name": "C", "nationality": "n", "url": "u"}\n'
    folder = os.path.join(_root(tmp_path, {}), "2025-03-01")
    for name in ("constructors.json.gz", "results_00000.json.gz"):
        with gzip.open(os.path.join(folder, name), "wt", encoding="utf-8") as f:
            f.write(line)
    for entity, name in (("constructors", "constructors.json"), ("results", "results_00000.json")):
        rows = read_landing_batch(spark, str(tmp_path / "files"), entity, "2025-03-01").collect()
        assert [(r.constructorId, r.source_file.rsplit("/", 2)[1:]) for r in rows] == [("c1", ["2025-03-01", name])]
