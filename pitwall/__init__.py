"""pitwall: incremental batch analytics for a motor-racing results feed on Apache Spark.

Dated landing batches of CSV and JSON files are ingested against explicit
schemas into bronze tables, cleaned and upserted into silver tables with a
guard against out-of-order batches, modelled into a star schema (gold) and
ranked into season standings and all-time leaderboards.  A ledger records
which batches have been loaded.

Subpackages:

* ``functions``  column functions (title case, typed-cell checks) and the
  nationality lookup.
* ``sources``    entity specifications, landing-file readers and the landed-line
  table source, both producing bronze DataFrames.
* ``operators``  DataFrame -> DataFrame transforms: conform, merge, model,
  analytics, quality and ledger.
* ``plans``      whole loads: the warehouse layout, incremental and full
  refreshes, orchestration and the set-based rebuild.
* ``streaming``  Structured Streaming versions of the landing and silver loads.
* ``jobs``       ready-made queries over a folder of landed-line tables.
"""

__version__ = "0.1.0"
