"""Jobs: each reads the raw tables from a folder, runs operators and writes results.

Every job takes the Spark session and the folder that holds the Parquet
tables (``customers``, ``usage_events``, ``score_requests``, ``churn_scores``)
and returns a DataFrame; jobs with outputs write them to ``out_dir``, or to a
fresh folder under the cluster's ``spark.checkpoint.dir`` when none is given.
"""
