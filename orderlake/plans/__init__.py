"""Complete jobs. Each takes a session and the folder holding the source tables
(``<root>/<table>.parquet``) and returns a DataFrame; jobs that store layers
write them under a fresh folder inside ``spark.checkpoint.dir`` and return what
they read back.

Modules that can state a job's result in plain SQL carry it as a ``*_SQL``
constant next to the job, written for DuckDB over views named like the tables.
"""
