"""carelens: Spark DataFrame operators for measuring where the need for care outstrips nearby supply.

The package is organised as:

* ``sources``   -- reading the raw tables, landing them as text, exporting and incremental state;
* ``functions`` -- Column expressions (cleaning, casts, keys, distances, slot parsing, code catalogues);
* ``operators`` -- generic ``DataFrame -> DataFrame`` building blocks (radius join, weighted survey
  estimates, quantiles, ranks, forecasts, regression, ledger appraisal, matching, data checks);
* ``plans``     -- the observatory's jobs, each a function of ``(spark, source_dir)`` returning a DataFrame;
* ``streaming`` -- Structured Streaming versions of the incremental directory and hour-log counts.
"""

__version__ = "0.1.0"
