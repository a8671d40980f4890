"""The hand-made two-batch scenario, through the lazy rebuild and the stored loads."""

from __future__ import annotations

import pytest

from pitwall.operators import analytics
from pitwall.plans import load
from pitwall.plans.rebuild import rebuild
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.entities import ENTITIES
from pitwall.sources.files import read_landing_batch
from tests import golden as g


@pytest.fixture(scope="module")
def landing_root(tmp_path_factory):
    return g.write_golden_landing(str(tmp_path_factory.mktemp("golden")))


def _bronze(spark, root, batches):
    out = {}
    for name, e in ENTITIES.items():
        frames = [read_landing_batch(spark, root, e, b) for b in batches]
        df = frames[0]
        for f in frames[1:]:
            df = df.unionByName(f)
        out[name] = df
    return out


def _stored_standings(wh):
    fact = wh.read("gold", "fact_session_results")
    d = analytics.driver_standings(fact, wh.read("gold", "dim_drivers"))
    c = analytics.constructor_standings(fact, wh.read("gold", "dim_constructors"))
    return g.standings_map(d, "driver_id"), g.standings_map(c, "constructor_id")


def test_lazy_rebuild_after_each_batch(spark, landing_root):
    one = rebuild(spark, _bronze(spark, landing_root, [g.B1]))
    assert g.standings_map(one.driver_standings(), "driver_id") == g.DRIVERS_AFTER_B1
    assert g.standings_map(one.constructor_standings(), "constructor_id") == g.CONSTRUCTORS_AFTER_B1
    both = rebuild(spark, _bronze(spark, landing_root, [g.B1, g.B2]))
    assert g.standings_map(both.driver_standings(), "driver_id") == g.DRIVERS_AFTER_B2
    assert g.standings_map(both.constructor_standings(), "constructor_id") == g.CONSTRUCTORS_AFTER_B2
    assert both.fact.count() == 10
    assert both.gold["dim_races"].count() == 2
    current = rebuild(spark, _bronze(spark, landing_root, [g.B1, g.B2]), races_scope="current")
    assert current.gold["dim_races"].count() == 3


def test_cleaned_drivers_and_regions(spark, landing_root):
    state = rebuild(spark, _bronze(spark, landing_root, [g.B1]))
    dims = {r["driver_id"]: r for r in state.gold["dim_drivers"].collect()}
    assert set(dims) == {"ana", "bo", "cy", "di"}
    assert dims["ana"]["driver_name"] == "Ana De La Vega" and dims["ana"]["nationality_region"] == "Europe"
    assert dims["bo"]["driver_name"] == "Bo O'neil" and dims["bo"]["nationality"] == "New Zealander"
    assert dims["cy"]["nationality"] == "Argentine-italian" and dims["cy"]["nationality_region"] == "Europe"
    assert dims["di"]["driver_name"] == "" and dims["di"]["nationality_region"] is None
    cons = {r["constructor_id"]: r for r in state.gold["dim_constructors"].collect()}
    assert cons["red"]["constructor_name"] == "red works" and cons["red"]["nationality_region"] == "Europe"
    assert cons["blue"]["nationality_region"] is None
    circuit = state.silver["circuits"].first()
    assert circuit["latitude"] is None and circuit["longitude"] == 7.5
    flags = {r["driver_id"]: r for r in state.fact.where("season = 2024").collect()}
    assert flags["di"]["is_win"] is None and flags["di"]["has_points"] is None
    assert flags["cy"]["is_podium"] is True


def test_greatness_scores(spark, landing_root):
    one = rebuild(spark, _bronze(spark, landing_root, [g.B1]))
    scores = {r["driver_name"]: r["greatness_score"] for r in analytics.dominant_drivers(one.driver_standings()).collect()}
    assert scores == {"Ana De La Vega": 229, "Bo O'neil": 116}
    both = rebuild(spark, _bronze(spark, landing_root, [g.B1, g.B2]))
    scores = {r["driver_name"]: r["greatness_score"] for r in analytics.dominant_drivers(both.driver_standings()).collect()}
    assert scores == {"Bo O'neil": 226, "Ana De La Vega": 116}


def test_stored_loads_replay_and_any_order(spark, landing_root, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "in_order"))
    r1 = load.incremental_refresh(wh, landing_root, g.B1)
    assert r1.ok, r1.failures
    assert r1.counts["results"] == {"input_rows": 10, "null_key_rows": 1, "duplicate_rows": 1, "kept_rows": 8}
    assert _stored_standings(wh) == (g.DRIVERS_AFTER_B1, g.CONSTRUCTORS_AFTER_B1)
    assert load.incremental_refresh(wh, landing_root, g.B2).ok
    assert _stored_standings(wh) == (g.DRIVERS_AFTER_B2, g.CONSTRUCTORS_AFTER_B2)
    assert wh.read("gold", "fact_session_results").count() == 10
    assert wh.read("gold", "dim_races").count() == 2
    # Replaying batch 1 after batch 2 changes nothing.
    assert load.incremental_refresh(wh, landing_root, g.B1).ok
    assert _stored_standings(wh) == (g.DRIVERS_AFTER_B2, g.CONSTRUCTORS_AFTER_B2)
    assert wh.read("bronze", "results").where(f"batch_id = '{g.B1}'").count() == 10
    # Loading batch 2 first ends in the same place.
    rev = Warehouse(spark, str(tmp_path / "reversed"))
    assert load.incremental_refresh(rev, landing_root, g.B2).ok
    assert load.incremental_refresh(rev, landing_root, g.B1).ok
    assert _stored_standings(rev) == (g.DRIVERS_AFTER_B2, g.CONSTRUCTORS_AFTER_B2)


def test_multi_batch_load_equals_one_by_one(spark, landing_root, tmp_path):
    a = Warehouse(spark, str(tmp_path / "a"))
    for b in (g.B1, g.B2):
        load.incremental_refresh(a, landing_root, b)
    both = Warehouse(spark, str(tmp_path / "b"))
    assert load.load_batches(both, landing_root, [g.B1, g.B2]).ok
    for layer, name in [("silver", n) for n in ENTITIES] + [("gold", "dim_races"), ("gold", "dim_drivers"),
                                                           ("gold", "fact_session_results")]:
        cols = [c for c in a.read(layer, name).columns
                if c not in ("ingestion_timestamp", "created_timestamp", "updated_timestamp")]
        x = a.read(layer, name).select(*cols)
        y = both.read(layer, name).select(*cols)
        assert x.exceptAll(y).count() == 0 and y.exceptAll(x).count() == 0, (layer, name)


def test_full_refresh_matches_and_affected_scope(spark, landing_root, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "full"))
    load.load_batches(wh, landing_root, [g.B1, g.B2])
    before = sorted(tuple(r)[:15] for r in wh.read("gold", "fact_session_results").collect())
    load.full_refresh(wh)
    after = sorted(tuple(r)[:15] for r in wh.read("gold", "fact_session_results").collect())
    assert before == after
    assert wh.read("gold", "dim_races").count() == 3
    aff = Warehouse(spark, str(tmp_path / "affected"))
    for b in (g.B1, g.B2):
        load.load_batches(aff, landing_root, [b], entities=("races", "circuits"), races_scope="affected")
    assert aff.read("gold", "dim_races").count() == 3
