"""ledgerclean: cleanse, consolidate and migrate dirty sales data on Spark.

The package turns four raw source tables (customers, products, invoices and
invoice lines) and the JSON batch files that feed them into a consolidated
target: standardized values, duplicate customers and products merged into
golden records, foreign keys re-pointed at the survivors, quality issues
reported, and an idempotent load with quarantine, lineage and
reconciliation.  Every operator is a DataFrame transformation built from
Spark's native functions.

Layout:

* ``functions``  -- Column -> Column building blocks (text, dates, JSON).
* ``operators``  -- DataFrame -> DataFrame operators (standardize, resolve,
  profile, rules, checks, load, ingest).
* ``sources``    -- readers and writers: declared-schema tables, JDBC,
  snapshot stores and saved transform results.
* ``plans``      -- composite jobs (transform, load, migrate, batch apply)
  and reports, plus one entry function per job taking ``(spark, data_dir)``.
* ``streaming``  -- continuous ingest of arriving batch files.
"""

__version__ = "0.1.0"
