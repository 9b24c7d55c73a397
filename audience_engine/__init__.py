"""Audience selection and campaign analytics on Spark.

The package builds reproducible daily audiences from profile, activity,
suppression and model-score tables, gates them on score freshness and size,
plans and delivers sends in exact batches from the executors, keeps the sent
ledger and run history idempotent, and reports on delivery health.

Layout:

* ``sources``    -- table readers with declared schemas, legacy ledger files,
                    the shared work folder.
* ``functions``  -- column expressions shared by the operators (UTC dates,
                    usable scores, status classes).
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``      -- named jobs of ``(spark, tables_dir)`` that read a folder of
                    tables and run one operator chain; the ones with effects
                    write into the work folder.
* ``streaming``  -- Structured Streaming forms of the continuous jobs.
"""

__version__ = "0.1.0"
