"""Loading batches into the stored warehouse: bronze, silver and gold.

``load_batches`` takes one or more batch ids and runs the same three stages
an incremental refresh of each batch would, in dependency order:

1. **bronze**  every (entity, batch) is read from its landing folder with the
   entity's strict or permissive reader and replaces exactly that batch's
   bronze partition.  The six entity branches are independent and are
   submitted as concurrent Spark jobs; a failed read fails only its own
   (entity, batch) step.
2. **silver**  each entity's loaded batches are cleaned (NULL keys dropped,
   one row per key and batch) and stored beside the other batches.  Readers
   take per key the row of the greatest batch, so an older batch loaded late
   never overrules a newer one.
3. **gold**    the lookup is rewritten; dimensions and the fact store the rows
   that the loaded batches' silver rows give; the race dimension pairs each
   batch's own race and circuit rows (batch scope).

A load reads and writes rows of its own batches alone, so it costs what they
cost.  ``full_refresh`` drops the rows that a greater batch has overruled.

A step whose input failed is skipped.  The report says which steps failed, and
the warehouse keeps it (``steps``).  ``incremental_refresh`` is the one-batch case.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.operators import conform, merge, model
from pitwall.operators.repeats import repeated_keys, split_repeated
from pitwall.plans.steps import record_steps
from pitwall.plans.warehouse import Warehouse, files_side_by_side
from pitwall.sources.entities import ENTITIES, Entity
from pitwall.sources.files import read_landing_batch

GOLD_DEPENDS = {
    "dim_races": ("races", "circuits"),
    "dim_constructors": ("constructors",),
    "dim_drivers": ("drivers",),
    "fact_session_results": ("results", "sprints"),
}


COUNTS = ("input_rows", "null_key_rows", "duplicate_rows", "kept_rows")
#: Up to so many repeated keys are sent to every task that cleans lines; more are sent as bitmaps.
REPEATED_KEYS = 2_000_000


@dataclass
class LoadReport:
    """What a load did: loaded and failed steps, and the cleaning counts per entity."""

    batches: list[str]
    bronze_ok: dict[str, list[str]] = field(default_factory=dict)
    failures: list[tuple[str, str, str]] = field(default_factory=list)  # (step, batch, error)
    batch_counts: dict[tuple[str, str], dict[str, int]] = field(default_factory=dict)  # (entity, batch)
    seconds: dict[str, float] = field(default_factory=dict)

    @property
    def ok(self) -> bool:
        return not self.failures

    @property
    def counts(self) -> dict[str, dict[str, int]]:
        """The cleaning counts of each entity over all batches."""
        total: dict[str, dict[str, int]] = {}
        for (entity, _), counts in self.batch_counts.items():
            own = total.setdefault(entity, dict.fromkeys(COUNTS, 0))
            for name, n in counts.items():
                own[name] += n
        return total

    def fail(self, step: str, batch: str, err: BaseException | str) -> None:
        self.failures.append((step, batch, str(err) or type(err).__name__))


def _ingest_one(wh: Warehouse, landing_root: str, e: Entity, batch_id: str, t: dt.datetime) -> None:
    df = read_landing_batch(wh.spark, landing_root, e, batch_id, t)
    wh.replace_batch(e.name, df, batch_id)


def ingest(
    wh: Warehouse, landing_root: str, batch_ids: list[str], report: LoadReport,
    entities: tuple[str, ...] = tuple(ENTITIES), parallelism: int = 8,
) -> None:
    """Bronze stage: replace each (entity, batch) partition from its landing files."""
    times = {b: dt.datetime.now(dt.timezone.utc) for b in batch_ids}
    tasks = [(ENTITIES[n], b) for n in entities for b in sorted(batch_ids)]

    def run(task):
        e, b = task
        try:
            _ingest_one(wh, landing_root, e, b, times[b])
            return e.name, b, None
        except Exception as exc:
            return e.name, b, exc

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(run, tasks))
    for name, b, exc in results:
        if exc is None:
            report.bronze_ok.setdefault(name, []).append(b)
        else:
            report.fail(f"bronze.{name}", b, exc)


def kept_rows(
    wh: Warehouse, e: Entity, bronze: DataFrame, choose: Callable[[DataFrame, Entity], DataFrame], key: tuple[str, ...]
) -> DataFrame:
    """The rows that ``choose`` keeps of ``bronze``, one for each ``key`` (landing names).

    Most session lines share their key with no other line.  These are kept where they are read: only
    hashes of the keys are shuffled, and the lines of repeated keys.
    """
    if e.session_type is None or bronze.count() <= conform.LINES_PER_TASK:
        return choose(bronze, e)
    lines = bronze.dropna(subset=list(e.required_landing)).withColumn("_key", F.xxhash64(*key))
    repeated = wh.stage(repeated_keys(lines), f"repeated_{e.name}")
    if repeated.count() > REPEATED_KEYS:
        once, compared = split_repeated(lines, repeated)
    else:
        once, compared = [lines.join(F.broadcast(repeated), "_key", kind) for kind in ("left_anti", "left_semi")]
    return conform.clean_lines(once, e).unionByName(choose(compared, e))


def conform_entity(
    wh: Warehouse, e: Entity, batches: list[str], now: Column, bronze: DataFrame | None = None
) -> DataFrame | None:
    """Silver stage of one entity: clean the batches, store the rows each keeps and return them as stored."""
    if bronze is None:
        bronze = wh.read("bronze", e.name)
    kept = kept_rows(wh, e, bronze.where(F.col("batch_id").isin(batches)), conform.clean_batches, ("batch_id", *e.key_landing))
    return store_batches(wh, "silver", e.name, kept, batches, now)


def cleaning_counts(
    wh: Warehouse, e: Entity, batches: list[str], kept: DataFrame | None
) -> dict[tuple[str, str], dict[str, int]]:
    """Per batch, the lines that landed and how many cleaning dropped and kept; ``kept`` holds the latter (None: no row)."""
    landed = conform.to_silver_columns(wh.read("bronze", e.name).where(F.col("batch_id").isin(batches)), e)
    lines = landed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.count_if(~conform.key_present(e)).alias("invalid"))
    rows = {} if kept is None else {r.batch_id: r["count"] for r in kept.groupBy("batch_id").count().collect()}
    counts = {(e.name, b): dict.fromkeys(COUNTS, 0) for b in batches}
    for b, n, invalid in lines.collect():
        counts[e.name, b] = dict(zip(COUNTS, (n, invalid, n - invalid - rows.get(b, 0), rows.get(b, 0))))
    return counts


def uncleaned_counts(wh: Warehouse, e: Entity, batches: list[str]) -> dict[tuple[str, str], dict[str, int]]:
    """The same counts for batches that could not be stored, from their keys."""
    per_batch = conform.quality_counts(wh.read("bronze", e.name).where(F.col("batch_id").isin(batches)), e)
    found = {r.batch_id: {c: r[c] for c in COUNTS} for r in per_batch.collect()}
    return {(e.name, b): found.get(b, dict.fromkeys(COUNTS, 0)) for b in batches}


def store_batches(
    wh: Warehouse, layer: str, name: str, rows: DataFrame, batches: list[str], now: Column
) -> DataFrame | None:
    """Store the rows that ``batches`` give a table, beside those of all other batches, and return them (None: no row).

    A batch loaded before is merged with its own stored rows: they keep their
    creation time, and a key that the batch no longer sends stays.  No file of
    another batch is read or written; readers take each key's greatest batch.
    """
    prior = wh.stored_batches(layer, name, batches)
    if prior is not None:
        # Stored first: the merge reads it twice, and Spark chooses the joins by its bytes.
        rows = wh.stage(rows, f"source_{layer}_{name}")
    key = (*wh.version_key(layer, name), "batch_id")
    wh.replace_partitions(layer, name, merge.upsert(prior, rows, key, False, now), gather=len(batches) > 1)
    return rows if prior is not None else wh.stored_batches(layer, name, batches)


def affected_races(wh: Warehouse, batches: list[str]) -> DataFrame:
    """Season and round of every silver race that ``batches`` sent, or that was ever held at a circuit they sent.

    No other race can get another pair through their load.
    """
    races, sent = wh.stored("silver", "races"), F.col("batch_id").isin(batches)
    circuits = wh.stage(wh.stored("silver", "circuits").where(sent).select("circuit_id"), "sent_circuits")
    moved = races.join(circuits, "circuit_id", "left_semi")
    # Stored first: by its bytes Spark sees that it can reach the races without a shuffle of them.
    return wh.stage(races.where(sent).select("season", "round").unionByName(moved.select("season", "round")).distinct(), "affected_races")


def drop_unpaired_races(wh: Warehouse, paired: DataFrame, among: DataFrame | None = None) -> None:
    """Remove stored race pairs whose (season, round) is not among ``paired``: their race or circuit is no longer known.

    ``among`` limits this to some races, of which ``paired`` then has to hold no others.
    """
    stored, key = wh.stored("gold", "dim_races"), ["season", "round"]
    compared = stored if among is None else stored.join(among, key, "left_semi")
    unpaired = compared.join(paired, key, "left_anti").select(*key, "batch_id")
    batches = [r.batch_id for r in unpaired.select("batch_id").distinct().collect()]
    if not batches:
        return
    kept = wh.stage(stored.where(F.col("batch_id").isin(batches)).join(unpaired.select(*key), key, "left_anti").select(*stored.columns), "paired_races")
    wh.replace_partitions("gold", "dim_races", kept)
    for batch in set(batches) - {r.batch_id for r in kept.select("batch_id").distinct().collect()}:
        wh.clear_batch("gold", "dim_races", batch)


def build_gold(
    wh: Warehouse, report: LoadReport, silver_ok: dict[str, list[str]], now: Column,
    races_scope: str = "batch", tables: tuple[str, ...] = tuple(GOLD_DEPENDS),
) -> None:
    """Gold stage: lookup, dimensions and fact from the silver rows of the loaded batches.

    ``races_scope="batch"`` pairs each batch's own race and circuit rows;
    ``"affected"`` refreshes every pair whose race or circuit the load changed
    from the full silver tables.
    """
    lookup = wh.regions()
    wh.overwrite("gold", "ref_nationality_region", lookup, staged=False)

    def source(table: str, batches: list[str]) -> DataFrame:
        silver = {n: wh.stored_batches("silver", n, batches) for n in GOLD_DEPENDS[table]}
        # A batch without a valid row leaves no stored batch.
        silver = {n: df if df is not None else wh.empty("silver", n) for n, df in silver.items()}
        if table == "dim_races":
            return model.race_circuit_pairs(silver["races"], silver["circuits"], same_batch=True)
        if table == "dim_constructors":
            return model.dim_constructors(silver["constructors"], lookup, "batch_id")
        if table == "dim_drivers":
            return model.dim_drivers(silver["drivers"], lookup, "batch_id")
        return model.fact_session_results(silver["results"], silver["sprints"], "batch_id")

    def run(table: str) -> None:
        batches = sorted(set.intersection(*[set(silver_ok.get(d, [])) for d in GOLD_DEPENDS[table]]))
        for b in sorted(set(report.batches) - set(batches)):
            report.fail(f"gold.{table}", b, "skipped: an input step failed")
        if not batches:
            return
        try:
            if table == "dim_races" and races_scope == "affected":
                affected = affected_races(wh, batches)
                races, circuits = wh.read("silver", "races", affected), wh.read("silver", "circuits")
                touched = wh.stage(model.dim_races_touched(races, circuits, batches), "touched_races")
                stamps = [r[0] for r in touched.select("batch_id").distinct().collect()]
                store_batches(wh, "gold", table, touched, stamps, now)
                # Loads take no circuit away, so only a race that was sent can have lost its own.
                sent = wh.stage(wh.stored("silver", "races").where(F.col("batch_id").isin(batches)).select("season", "round").distinct(), "sent_races")
                drop_unpaired_races(wh, model.dim_races_current(wh.read("silver", "races", sent), circuits), sent)
            else:
                store_batches(wh, "gold", table, source(table, batches), batches, now)
        except Exception as exc:
            for b in batches:
                report.fail(f"gold.{table}", b, exc)

    # The gold tables depend only on silver, not on each other: run them concurrently.
    with ThreadPoolExecutor(max_workers=max(1, len(tables))) as pool:
        list(pool.map(run, tables))


def load_batches(
    wh: Warehouse, landing_root: str, batch_ids: list[str], parallelism: int = 8,
    entities: tuple[str, ...] = tuple(ENTITIES), races_scope: str = "batch",
) -> LoadReport:
    """Load the given batches through bronze, silver and gold (see the module doc).

    ``entities`` limits the load to some entities; gold tables whose inputs
    are not all among them are left alone.
    """
    batches = sorted(set(batch_ids))
    for b in batches:
        if b is None or str(b).strip() == "":
            raise ValueError("batch_id must be a non-empty string")
    report = LoadReport(batches=batches)
    try:
        with files_side_by_side(wh.spark):
            _load(wh, landing_root, report, parallelism, entities, races_scope)
        record_steps(wh, report, entities)
    finally:
        wh.drop_staging()
    return report


def _load(
    wh: Warehouse, landing_root: str, report: LoadReport, parallelism: int,
    entities: tuple[str, ...], races_scope: str,
) -> None:
    batches = report.batches
    t0 = time.perf_counter()
    ingest(wh, landing_root, batches, report, entities=entities, parallelism=parallelism)
    report.seconds["bronze"] = time.perf_counter() - t0
    now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    silver_ok: dict[str, list[str]] = {}

    def run(name: str) -> None:
        e = ENTITIES[name]
        ok = sorted(report.bronze_ok.get(name, []))
        for b in sorted(set(batches) - set(ok)):
            report.fail(f"silver.{name}", b, "skipped: bronze step failed")
        if not ok:
            return
        t0 = time.perf_counter()
        try:
            try:
                kept = conform_entity(wh, e, ok, now)
            except Exception:
                report.batch_counts |= uncleaned_counts(wh, e, ok)
                raise
            report.batch_counts |= cleaning_counts(wh, e, ok, kept)
            report.seconds[f"silver.{name}"] = time.perf_counter() - t0
            silver_ok[name] = ok
        except Exception as exc:
            for b in ok:
                report.fail(f"silver.{name}", b, exc)

    # The six entity branches are independent: submit them as concurrent Spark jobs.
    t0 = time.perf_counter()
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(run, [n for n in ENTITIES if n in entities]))
    report.seconds["silver"] = time.perf_counter() - t0
    gold_tables = tuple(t for t, deps in GOLD_DEPENDS.items() if set(deps) <= set(entities))
    t0 = time.perf_counter()
    build_gold(wh, report, silver_ok, now, races_scope, gold_tables)
    report.seconds["gold"] = time.perf_counter() - t0


def incremental_refresh(wh: Warehouse, landing_root: str, batch_id: str) -> LoadReport:
    """Load one batch into all seventeen tables."""
    if batch_id is None or str(batch_id).strip() == "":
        raise ValueError("batch_id must be a non-empty string")
    return load_batches(wh, landing_root, [batch_id])


def full_refresh(wh: Warehouse, parallelism: int = 6) -> None:
    """Rebuild every silver and gold table from all bronze batches in one pass.

    Per key only the greatest batch's row is stored; races join their current
    circuits.  Silver tables are written first, straight from bronze (they do not
    read themselves, so no staging copy is needed), and gold is built from the
    written silver.  The ledger is not touched.
    """
    try:
        with files_side_by_side(wh.spark):
            _refresh(wh, parallelism)
    finally:
        wh.drop_staging()


def _refresh(wh: Warehouse, parallelism: int) -> None:
    now = F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp")
    names = [n for n in ENTITIES if wh.exists("bronze", n)]

    def write_silver(name: str) -> None:
        e = ENTITIES[name]
        # Other rows come straight from bronze files, which hold one batch each.
        latest = kept_rows(wh, e, wh.read("bronze", name), lambda rows, e: conform.latest_per_key(rows, e).hint("rebalance", "batch_id"), e.key_landing)
        wh.overwrite("silver", name, conform.with_audit(latest, now), staged=False, gather=False)
        wh.mark_settled("silver", name)

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        list(pool.map(write_silver, names))

    lookup = wh.regions()
    silver = {n: wh.stored("silver", n) for n in names}
    gold: dict[str, DataFrame] = {"ref_nationality_region": lookup}
    if {"races", "circuits"} <= set(silver):
        gold["dim_races"] = conform.with_audit(
            model.dim_races_current(silver["races"], silver["circuits"], "batch_id"), now)
    if "constructors" in silver:
        gold["dim_constructors"] = conform.with_audit(
            model.dim_constructors(silver["constructors"], lookup, "batch_id"), now)
    if "drivers" in silver:
        gold["dim_drivers"] = conform.with_audit(model.dim_drivers(silver["drivers"], lookup, "batch_id"), now)
    if {"results", "sprints"} <= set(silver):
        gold["fact_session_results"] = conform.with_audit(
            model.fact_session_results(silver["results"], silver["sprints"], "batch_id"), now)

    def write_gold(name: str) -> None:
        # The fact's rows come straight from silver files, which hold one batch each.
        wh.overwrite("gold", name, gold[name], staged=False, gather=name != "fact_session_results")
        if wh.version_key("gold", name):
            wh.mark_settled("gold", name)

    with ThreadPoolExecutor(max_workers=max(1, len(gold))) as pool:
        list(pool.map(write_gold, gold))


TABLES = tuple(
    [("bronze", n) for n in ENTITIES] + [("silver", n) for n in ENTITIES]
    + [("gold", n) for n in ("dim_races", "dim_constructors", "dim_drivers",
                             "fact_session_results", "ref_nationality_region")]
)


def table_counts(wh: Warehouse) -> DataFrame:
    """Row count of each of the seventeen tables: (table_name, row_count).

    Each count is a Spark aggregate over the stored table; a table not yet
    written counts 0.
    """
    frames = []
    for layer, name in TABLES:
        label = F.lit(f"{layer}.{name}").alias("table_name")
        if wh.exists(layer, name):
            frames.append(wh.read(layer, name).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                          .select(label, "row_count"))
        else:
            frames.append(wh.spark.range(1).select(label, F.lit(0).cast("bigint").alias("row_count")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
