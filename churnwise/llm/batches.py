"""Size of the batches in which Spark hands rows with texts to Python workers."""

from __future__ import annotations

from pyspark.sql import DataFrame

_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def in_small_batches(docs: DataFrame, most_bytes: int = 4_000_000) -> DataFrame:
    """``docs``, in a session whose Arrow batches are bounded by bytes and not by rows alone.

    Thousands of long texts in one batch take many times their size, in Spark and in the worker.
    A bound that the session has already stays as it is.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES, None) is None:
        conf.set(_BATCH_BYTES, str(most_bytes))
    return docs
