"""churnlens: customer, revenue and churn analytics for an online shop, on Spark.

The package turns raw shop extracts (customers, catalog, order feed, order
lines, login activity, churn scores and a model-run log) into curated tables,
per-customer features, business reports, data-quality checks, churn models
and their scores. Every operator takes and returns Spark DataFrames, so the
same code runs on a laptop and on a cluster.

Layout:

* ``sources``    declared table schemas, table loading, database and table writers
* ``functions``  reusable column helpers: current versions, exact ratios,
                 distributed order statistics and running totals, labels
* ``operators``  the analytics: features, reports, quality, profiling,
                 modelling, evaluation, approximate summaries, maintenance
* ``plans``      runnable jobs that read a table folder and compose operators
* ``streaming``  Structured Streaming jobs over the order feed
"""

__version__ = "0.1.0"
