"""churnwise: customer-retention analytics on Apache Spark.

The package turns a customer export and a product-usage log into behavioural
features, prepares them for learning, trains and evaluates a class-weighted
random forest with Spark MLlib, and scores customers, request logs and score
logs into churn probabilities and risk tiers, in batch or as streams.

Layout:

* ``churnwise.sources``    declared-schema readers and writers (Parquet, CSV, JSON)
* ``churnwise.functions``  column expressions shared by every job (rounding, dates, tiers)
* ``churnwise.operators``  DataFrame -> DataFrame building blocks
* ``churnwise.plans``      jobs that read tables from a folder, run operators and write results
* ``churnwise.streaming``  Structured Streaming versions of the request, event and score jobs
"""

__version__ = "0.1.0"
