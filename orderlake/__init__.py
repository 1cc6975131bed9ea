"""Order-lifecycle analytics on Spark.

Snapshots an order system's tables into a layered Parquet lake (bronze, silver,
gold), joins orders to their status history, measures time between lifecycle
milestones and reports delivery speed and volume by branch, alongside audits,
funnels, change-data capture and status-feed ingestion.

Subpackages:

* ``sources``   - table readers and writers (Parquet, JDBC, the status feed).
* ``functions`` - column expressions (exact time arithmetic, text keys).
* ``operators`` - DataFrame -> DataFrame building blocks.
* ``plans``     - complete jobs over a folder of source tables.
* ``streaming`` - Structured Streaming jobs over the status feed and captured changes.
"""

__version__ = "0.1.0"
