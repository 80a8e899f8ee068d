"""quantlake: daily price-bar (OHLCV) analytics on Spark.

The package turns raw bar deliveries into a gated, feature-rich bar table and
a small star schema of per-ticker and per-sector summaries. Every stage is a
DataFrame transformation built from Spark's own scan, aggregate and window
operators, so Catalyst plans it and the work scales with the cluster.

Layout:

* ``quantlake.sources``   readers, the delivery merge, text-extract parsing,
                          universes and trading calendars, audit sinks
* ``quantlake.functions`` column helpers: rounding, clipping, trailing windows,
                          exponential decay
* ``quantlake.operators`` row gate, features, summaries, signals, quality checks
* ``quantlake.plans``     warehouse tables, the daily run, incremental refresh
* ``quantlake.streaming`` streaming upsert of deliveries into a keyed table
* ``quantlake.jobs``      one entry point per query, taking (spark, data_dir)
"""

__version__ = "1.0.0"

#: Version stamped on the staging and fact rows.
PIPELINE_VERSION = "1.0.0"
