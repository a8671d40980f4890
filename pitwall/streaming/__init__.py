"""Structured Streaming versions of the loads.

* ``bronze_stream``     landing result files -> bronze, as a file stream.
* ``silver_stream``     bronze results -> silver, merged per micro-batch.
* ``standings_stream``  landing batches -> all tables -> refreshed standings.

Each stream keeps a checkpoint, so a stopped stream resumes where it left
off: the file sink's commit log makes the bronze stream exactly-once, and
the batch_id guard makes re-running a ``foreachBatch`` merge harmless.
"""
