"""feedstar: turn paginated JSON feeds into tested, analysis-ready Spark tables.

The package is organised by role:

* ``functions`` - Column expressions: typed JSON extraction, file-key parsing.
* ``sources``   - readers and writers at the edges: raw tables, landing folders,
  the remote feed service.
* ``operators`` - DataFrame -> DataFrame building blocks: flattening, reload
  resolution, incremental cursors, type-2 history, data-quality checks, sketches.
* ``plans``     - the models and analyses composed from the operators.
* ``streaming`` - Structured Streaming versions of the load and staging jobs.
* ``jobs``      - ready-made entry points taking ``(spark, folder)``, where
  ``folder`` holds the raw tables as Parquet.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "jobs"]
