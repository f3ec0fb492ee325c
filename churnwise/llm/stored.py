"""Intermediate tables in the cluster's shared folder.

Writing a table and reading it back cuts its lineage: a lost executor costs the
tasks that were running, not the work before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnwise.session import new_work_dir


def store(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir``; returns the table read back and its path."""
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a table that ``store`` wrote earlier in this run and that nothing reads any more."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
