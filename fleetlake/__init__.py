"""fleetlake: Spark jobs that ingest, validate, store and analyse vehicle sensor telemetry.

Readings arrive three ways -- as JSON messages on a broker topic, as semicolon-separated
device log files dropped in a landing folder, and as all-string Parquet archive batches --
and end up in an hour-partitioned warehouse table.  Every job here is a plain
``DataFrame -> DataFrame`` transformation or a Structured Streaming query built from the
DataFrame API, so Catalyst plans it and Tungsten runs it; nothing is parsed row by row in
Python.

Subpackages:

* ``functions`` -- column expressions (text to time, text to number, JSON, formatting).
* ``sources``   -- readers for the landed tables, log files and archive.
* ``operators`` -- reusable transformations (message parsing, profiles, sessions, ordinals).
* ``sinks``     -- writers for the raw zone, warehouse partitions, exports and models.
* ``streaming`` -- checkpointed streaming queries over the message and reading streams.
* ``plans``     -- the named jobs, each a function of ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
