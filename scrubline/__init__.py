"""scrubline: clean, merge and explore messy tabular data with Spark.

The library is a set of ``DataFrame -> DataFrame`` operators built from Spark's
own expressions, plus jobs that chain them:

* ``scrubline.functions``  column expressions (collation-aware text, number and
  date parsing).
* ``scrubline.operators``  reusable cleaning, deduplication, filling, profiling
  and analytic operators.
* ``scrubline.sources``    reading tables with declared schemas, staging copies,
  versioned publishing and clustered layouts.
* ``scrubline.plans``      end-to-end jobs: the layoff-feed cleaning job and its
  reports, and the employee database queries.
* ``scrubline.streaming``  incremental loads with Structured Streaming.
"""

__version__ = "0.1.0"
