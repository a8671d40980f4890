"""The outcome of every load step, kept in the warehouse so that an operator sees why a run failed."""

from __future__ import annotations

import datetime as dt
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.plans.warehouse import Warehouse

if TYPE_CHECKING:
    from pitwall.plans.load import LoadReport

STEPS = ("control", "load_steps")
SCHEMA = (
    "batch_id string, entity string, ingest string, conform string, model string, input_rows bigint, null_key_rows bigint, "
    "duplicate_rows bigint, kept_rows bigint, error string, run_failed boolean, loaded_at timestamp"
)
#: The gold table that each entity's rows end in.
MODELLED_IN = {
    "circuits": "dim_races", "races": "dim_races", "constructors": "dim_constructors", "drivers": "dim_drivers",
    "results": "fact_session_results", "sprints": "fact_session_results",
}
SKIPPED = "skipped: "


def record_steps(wh: Warehouse, report: LoadReport, entities: tuple[str, ...]) -> None:
    """Append one row per batch and entity of a load: what became of its three steps, and the cleaning counts."""
    failures = {(step, batch): error for step, batch, error in report.failures}
    now, rows = dt.datetime.now(dt.timezone.utc), []
    for batch in report.batches:
        broken = any(b == batch and not error.startswith(SKIPPED) for (_, b), error in failures.items())
        for entity in entities:
            errors = [failures.get((step, batch)) for step in (f"bronze.{entity}", f"silver.{entity}", f"gold.{MODELLED_IN[entity]}")]
            states = ["succeeded" if e is None else "skipped" if e.startswith(SKIPPED) else "failed" for e in errors]
            cause = next((e for e in errors if e is not None and not e.startswith(SKIPPED)), None)
            counts = report.batch_counts.get((entity, batch), {})
            rows.append((batch, entity, *states, *[counts.get(c) for c in ("input_rows", "null_key_rows", "duplicate_rows", "kept_rows")], cause, broken, now))
    wh.spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(wh.path(*STEPS))


def load_steps(wh: Warehouse) -> DataFrame:
    """The steps of each batch's last load: succeeded, failed, or skipped for want of an input.

    Counts are NULL where no file could be read; ``run_failed`` marks all rows of a batch with a failed step.
    """
    stored = wh.spark.read.schema(SCHEMA).parquet(wh.path(*STEPS))
    last = stored.groupBy("batch_id", "entity").agg(F.max_by(F.struct(*stored.columns), "loaded_at").alias("last"))
    return last.select("last.*").drop("loaded_at")
