"""fleetbook: snapshot sync, integrity checks and bookkeeping reports as Spark jobs.

The package is a set of functions from DataFrames to DataFrames:

- ``sources``   read and write typed table snapshots (JSON lines, XML rows);
- ``operators`` generic relational building blocks (merge classification,
  integrity checks, global numbering, graph resolution, sketches);
- ``functions`` column expressions for money, calendar and time arithmetic;
- ``plans``     the business reports and sync jobs built from those pieces;
- ``streaming`` Structured Streaming versions of the ingest and balance jobs.

``fleetbook.jobs`` holds one entry point per job taking ``(spark, folder)``
where ``folder`` holds one Parquet file per table.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "jobs"]
