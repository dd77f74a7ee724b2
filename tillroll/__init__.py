"""tillroll: cleaning, loading and analysing retail exports on Apache Spark.

The package turns three raw shop exports (customers, products, transactions)
into validated, de-duplicated tables, loads them with constraint checks,
builds revenue per customer, and reports on data quality.  Every job is a
composition of DataFrame operations on built-in Spark expressions, so the
same code runs on a laptop and on a large cluster.

Sub-packages:

* ``functions``  column expressions: null tokens, emails, numbers, dates,
  categories, money.
* ``operators``  reusable DataFrame operators: keep-first de-duplication,
  reference checks, ranking, connected components, constraint checks.
* ``sources``    reading raw tables, CSV import/export, a versioned table store
  with all-or-nothing publishing, hash-bucketed keyed tables.
* ``plans``      the jobs themselves: cleaning, loading, revenue, reports,
  profiling, quarantine, segmentation, synthetic data.
* ``streaming``  continuous and incremental loading of the transaction feed.
* ``jobs``       one ready-to-run ``(spark, data_dir)`` function per job.
* ``session``    recommended settings, shuffle sizing, the shared working folder.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "jobs", "session"]
