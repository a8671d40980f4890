"""Every query over the landed-line tables against its DuckDB reference SQL."""

from __future__ import annotations

import os

import pytest

from pitwall.jobs import ledger, ledger_sql, quality, quality_sql, standings, standings_sql
from pitwall.jobs.common import warehouse_from_tables
from tests.compare import assert_same_rows
from tests.conftest import data_root

CASES = [
    (standings, standings_sql, n) for n in (
        "driver_standings", "constructor_standings", "season_champions", "constructor_champions",
        "driver_career_totals", "constructor_career_totals", "wins_by_region",
        "session_counts_by_type", "dominant_drivers", "season_driver_table",
        "season_constructor_table", "season_options", "points_by_driver", "points_by_constructor",
        "wins_share_by_driver", "wins_share_by_constructor", "championships_by_driver",
        "greatness_by_driver", "fact_history", "teammate_duels", "circuit_record_winners", "title_race",
        "constructor_reliability",
    )
] + [
    (quality, quality_sql, n) for n in (
        "batch_quality_report", "null_key_counts", "duplicate_counts", "rows_per_season",
        "cross_batch_keys", "late_season_rows", "batch_change_summary", "rejected_session_rows",
        "race_file_validation", "circuit_parse_report", "unmapped_nationalities",
        "orphan_session_results", "races_missing_circuit", "audit_classifications",
    )
] + [
    (ledger, ledger_sql, n) for n in (
        "ledger_status", "stuck_batches", "landing_batches", "batch_session_files", "next_batch",
    )
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,sql_module,name", CASES, ids=[c[2] for c in CASES])
def test_query_matches_reference_sql(spark, module, sql_module, name, folder):
    tables = os.path.join(data_root(), folder)
    if not os.path.isdir(tables):
        pytest.skip(f"{tables} is missing")
    df = getattr(module, name)(spark, tables)
    assert_same_rows(df, getattr(sql_module, f"{name.upper()}_SQL"), tables)


def test_standings_as_of_last_batch_equal_standings(spark, sf001):
    last = standings.standings_as_of_batch(spark, sf001, "2025-12-01").drop("as_of_batch")
    full = standings.driver_standings(spark, sf001)
    assert last.exceptAll(full).count() == 0 and full.exceptAll(last).count() == 0
    assert standings.standings_as_of_batch(spark, sf001, "2000-01-01").count() == 0


@pytest.mark.parametrize("entry", ["driver", "constructor"])
def test_standings_diff_is_the_difference(spark, sf001, entry):
    diff_of = {"driver": standings.standings_diff, "constructor": standings.constructor_standings_diff}[entry]
    diff = diff_of(spark, sf001, "2025-06-01")
    before, after = (
        getattr(warehouse_from_tables(spark, sf001, as_of_batch=b), f"{entry}_standings")()
        for b in ("2025-05-01", "2025-06-01")
    )
    b = {tuple(r)[:2]: tuple(r) for r in before.collect()}
    a = {tuple(r)[:2]: tuple(r) for r in after.collect()}
    expected = {}
    for k in set(a) | set(b):
        if k not in b:
            expected[k] = "added"
        elif k not in a:
            expected[k] = "removed"
        elif a[k] != b[k]:
            expected[k] = "changed"
    got = {tuple(r)[:2]: r["change"] for r in diff.collect()}
    assert got == expected and got
