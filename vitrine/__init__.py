"""vitrine: Spark-native analytics for an online shop.

The package turns raw shop-API records and the daily clickstream export into a
star schema with a customer-360 view, checks it with declarative data tests and
computes the dashboard metrics on top of it.  Everything is a lazy DataFrame
transformation; input and output happen only at the edges (``sources`` and the
load plans in ``plans``).

Layout:

* ``vitrine.sources``    declared schemas, raw-table, API-page and clickstream-file readers
* ``vitrine.functions``  column expressions (lenient parsing, top-1 choice, rounding)
* ``vitrine.operators``  snapshots, clickstream rollups, staging, marts, metrics, data tests
* ``vitrine.plans``      end-to-end jobs: extract-load, incremental clickstream loads,
                         the model build, the nightly run and the dashboard refresh
* ``vitrine.streaming``  Structured Streaming forms of the clickstream loads
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
