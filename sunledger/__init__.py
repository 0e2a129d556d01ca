"""sunledger: Spark jobs for solar inverter fleet telemetry.

The package turns broker messages, device polls and imported history into
stored readings, daily/monthly/yearly yield and feed-in credit, dashboard
answers, state-change and availability alerts.  Everything is expressed with
DataFrames and Structured Streaming so that the same code runs on a laptop
and on a cluster.

Layout:

* ``sources``   -- table readers, message decoding, CSV import, table sinks.
* ``functions`` -- reusable column expressions (time buckets, rounding,
  JSON encoding) and the ordered-scan helper used by per-sensor sequences.
* ``operators`` -- DataFrame -> DataFrame transformations.
* ``plans``     -- runnable jobs of ``(spark, tables_dir)`` that read the
  stored tables, run operators and sinks, and return a result DataFrame.
* ``streaming`` -- Structured Streaming forms of the ingest, roll-up and
  monitoring jobs.
"""

__version__ = "0.1.0"
