"""Ready-made queries over a folder of landed-line tables.

Each function takes ``(spark, tables_dir)``, where ``tables_dir`` holds one
Parquet table per landed entity (``result_rows.parquet``, ...), plus the
ledger (``batch_ledger.parquet``) and the landing listing
(``landing_files.parquet``), and returns a lazy DataFrame.
"""
