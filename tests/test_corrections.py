"""Withdrawn batches, repaired files, views and landing stores of other shapes, on the hand-made batches."""

from __future__ import annotations

import os
import shutil

import pytest

from pitwall.operators.model import landed_sessions
from pitwall.plans import load
from pitwall.plans.publish import column_profile, create_layers
from pitwall.plans.steps import load_steps
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.entities import ENTITIES
from pitwall.sources.files import MissingLandingFile, read_landing_batch
from tests import golden as g

TABLES = [("silver", n) for n in ENTITIES] + [("gold", n) for n in load.GOLD_DEPENDS]


def contents(wh: Warehouse) -> dict:
    ignored = ("ingestion_timestamp", "created_timestamp", "updated_timestamp")
    return {t: sorted(map(str, wh.read(*t).drop(*ignored).collect())) for t in TABLES}


def test_session_files_in_subfolders(spark, scratch):
    root = g.write_golden_landing(scratch)
    folder = f"{root}/{g.B1}"
    os.makedirs(f"{folder}/results")
    shutil.copy(f"{folder}/results_00000.json", f"{folder}/results/results_00000.json")
    os.makedirs(f"{folder}/sprints")
    os.rename(f"{folder}/sprints_00000.json", f"{folder}/sprints/sprints_00000.json")
    results, sprints = (read_landing_batch(spark, root, n, g.B1) for n in ("results", "sprints"))
    rows = landed_sessions(results, sprints).collect()
    assert len(rows) == len(g.RESULTS_B1) + len(g.SPRINTS_B1)
    assert {r.landing_path for r in rows if r.session_type == "SPRINT"} == {f"{g.B1}/sprints/sprints_00000.json"}
    assert len({r.landing_path for r in rows}) == 2
    os.rename(f"{folder}/sprints/sprints_00000.json", f"{folder}/sprints/other.json")
    with pytest.raises(MissingLandingFile):
        read_landing_batch(spark, root, "sprints", g.B1)


def test_views_keep_batch_ids_as_text(spark, scratch):
    root = g.write_golden_landing(scratch)
    for old, new in ((g.B1, "09"), (g.B2, "10")):
        os.rename(f"{root}/{old}", f"{root}/{new}")
    wh = Warehouse(spark, f"{scratch}/warehouse")
    assert load.load_batches(wh, root, ["09", "10"]).ok
    create_layers(wh, "text_ids")
    create_layers(wh, "text_ids")
    shown = spark.table("text_ids_gold.fact_session_results").drop("created_timestamp", "updated_timestamp")
    assert sorted(map(str, shown.collect())) == sorted(map(str, wh.read("gold", "fact_session_results").select(*shown.columns).collect()))
    assert {r.batch_id for r in spark.table("text_ids_silver.results").select("batch_id").distinct().collect()} == {"09", "10"}
    profile = {(r.schema_name, r.table_name, r.column_name): r for r in column_profile(wh, "text_ids").collect()}
    assert len({k[:2] for k in profile}) == 18
    name = profile["bronze", "drivers", "name"]
    assert (name.data_type, name.row_count, name.null_rows) == ("struct<givenName:string,familyName:string>", 5, 1)


def test_a_race_moved_to_an_unknown_circuit_loses_its_pair(spark, scratch):
    root = g.write_golden_landing(scratch)
    with open(f"{root}/{g.B2}/races.csv", "a") as f:
        f.write("2024,1,u,test grand prix,2024-03-01,nowhere\n")
    wh = Warehouse(spark, f"{scratch}/warehouse")
    for batch in (g.B1, g.B2):
        assert load.load_batches(wh, root, [batch], entities=("races", "circuits"), races_scope="affected").ok
    assert {(r.season, r["round"]) for r in wh.read("gold", "dim_races").collect()} == {(2025, 1), (2025, 2)}
