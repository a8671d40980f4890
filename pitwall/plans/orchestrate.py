"""Orchestrated steps over the ledger: pick the next batch, record it, load it.

The ledger is the warehouse's ``control/batch_control`` table.  A step loads
at most one batch: the earliest landed batch the ledger does not track; it
is begun (an ``in_progress`` row), loaded through all tables, and completed
only if the load succeeded.  A failed batch stays ``in_progress`` and is not
chosen again unless the tracked statuses are narrowed to ``completed``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from pitwall.operators import ledger as ops
from pitwall.plans.load import LoadReport, incremental_refresh
from pitwall.plans.warehouse import Warehouse
from pitwall.sources.files import landing_listing

LEDGER = ("control", "batch_control")


def read_ledger(wh: Warehouse) -> DataFrame | None:
    return wh.read_or_none(*LEDGER)


def create_ledger(wh: Warehouse) -> None:
    """Create an empty ledger table if it does not exist."""
    if not wh.exists(*LEDGER):
        wh.create_empty(*LEDGER, ops.LEDGER_SCHEMA)


def begin_batch(wh: Warehouse, batch_id: str, now: dt.datetime | None = None) -> None:
    """Append an in_progress row; beginning twice adds two rows."""
    ops.check_batch_id(batch_id)
    create_ledger(wh)
    wh.append(*LEDGER, ops.begin_rows(wh.spark, batch_id, now))


def complete_batch(wh: Warehouse, batch_id: str, now: dt.datetime | None = None) -> None:
    """Turn the batch's in_progress rows into completed; other rows are unchanged."""
    ops.check_batch_id(batch_id)
    create_ledger(wh)
    wh.overwrite(*LEDGER, ops.completed(wh.read(*LEDGER), batch_id, now))


def reset_ledger(wh: Warehouse) -> None:
    """Empty the ledger; the table stays, so every landed batch is pending again."""
    wh.create_empty(*LEDGER, ops.LEDGER_SCHEMA)


def choose_next(wh: Warehouse, landing_root: str,
                statuses: tuple[str, ...] = ops.TRACKED) -> str | None:
    """The next batch to load, or None (one row is collected: the choice itself)."""
    row = ops.next_batch(landing_listing(wh.spark, landing_root), read_ledger(wh), statuses).first()
    return row["batch_id"] if row is not None and row["has_batch"] else None


def process_next_batch(
    wh: Warehouse, landing_root: str, statuses: tuple[str, ...] = ops.TRACKED
) -> tuple[str | None, LoadReport | None]:
    """One orchestrated step; returns the batch it loaded (or None) and the load report."""
    batch = choose_next(wh, landing_root, statuses)
    if batch is None:
        return None, None
    begin_batch(wh, batch)
    report = incremental_refresh(wh, landing_root, batch)
    if report.ok:
        complete_batch(wh, batch)
    return batch, report


def drain_pending_batches(
    wh: Warehouse, landing_root: str, statuses: tuple[str, ...] = ops.TRACKED
) -> list[tuple[str, bool]]:
    """Repeat the step until no landed batch is pending; returns (batch, loaded ok) pairs."""
    done: list[tuple[str, bool]] = []
    while True:
        batch, report = process_next_batch(wh, landing_root, statuses)
        if batch is None:
            return done
        done.append((batch, report.ok))
