"""Loads and views after failures and changes: stored rows stay, names follow the data."""

from __future__ import annotations

import os

from pitwall.plans import load
from pitwall.plans.publish import create_layers, publish_standings_views, register_gold
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.files import landing_listing
from tests import golden as g


def test_failed_reload_keeps_the_stored_batch(spark, scratch):
    root = g.write_golden_landing(scratch)
    wh = Warehouse(spark, f"{scratch}/warehouse")
    assert load.load_batches(wh, root, [g.B1]).ok
    before = wh.read("bronze", "results").count()
    folder = f"{root}/{g.B1}"
    name = next(n for n in sorted(os.listdir(folder)) if n.startswith("results"))
    with open(f"{folder}/{name}", "a") as f:
        f.write('\n{"season": "a line damaged for this test"\n')
    assert not load.load_batches(wh, root, [g.B1]).ok
    assert wh.read("bronze", "results").count() == before > 0


def test_a_name_follows_the_warehouse_registered_last(spark, scratch):
    root = g.write_golden_landing(scratch)
    seen = []
    rows = lambda df: sorted(map(str, df.select("season", "driver_id", "points").collect()))
    for batches in ([g.B1], [g.B1, g.B2]):
        wh = Warehouse(spark, f"{scratch}/warehouse{len(batches)}")
        load.load_batches(wh, root, batches)
        register_gold(wh, "registered_last")
        seen.append(rows(spark.table("registered_last.fact_session_results")))
        assert seen[-1] == rows(wh.read("gold", "fact_session_results"))
    assert seen[0] != seen[1]


def test_listing_under_a_root_whose_name_occurs_twice(spark, scratch):
    root = f"{scratch}/files/x/files"
    os.makedirs(f"{root}/2024-01-01")
    with open(f"{root}/2024-01-01/results_1.json", "w") as f:
        f.write("{}")
    assert [r.path for r in landing_listing(spark, root).collect()] == ["files/2024-01-01/results_1.json"]


def test_views_show_a_later_load(spark, scratch):
    root = g.write_golden_landing(scratch)
    wh = Warehouse(spark, f"{scratch}/warehouse")
    load.load_batches(wh, root, [g.B1])
    publish_standings_views(wh, "later_load")
    for batches, expected in (([], g.DRIVERS_AFTER_B1), ([g.B2], g.DRIVERS_AFTER_B2)):
        if batches:
            assert load.load_batches(wh, root, batches).ok
        assert g.standings_map(spark.table("later_load.vw_driver_standings"), "driver_id") == expected


def test_setup_creates_an_empty_ledger(spark, scratch):
    assert create_layers(Warehouse(spark, f"{scratch}/warehouse"), "new_layers") == ["new_layers_control.batch_control"]
    assert spark.table("new_layers_control.batch_control").count() == 0


def test_a_load_leaves_no_staging_copies(spark, scratch):
    root = g.write_golden_landing(scratch)
    wh = Warehouse(spark, f"{scratch}/warehouse")
    for batch in (g.B1, g.B2):
        load.load_batches(wh, root, [batch])
    assert [files for _, _, files in os.walk(f"{scratch}/warehouse/_staging") if files] == []
