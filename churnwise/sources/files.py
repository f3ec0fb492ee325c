"""Writers and readers of exchange files: CSV, JSON records and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV settings shared by export and read-back.  White space is kept on both
# sides, NULL is an empty field and an empty string is written quoted (""),
# so text survives the round trip exactly.
_CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Text may hold line breaks, so a file is read as a whole; this bounds its size.
_ROWS_PER_FILE = 1_000_000

# The reader would turn a quoted empty field into NULL as well; it is read as
# this marker instead and turned back into the empty string.
_EMPTY_MARKER = "\u0000empty\u0000"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a folder of comma-separated parts, each with a header line.

    Doubles are written in their shortest exact text, so they read back bit
    for bit.  No ``coalesce(1)``: every task writes its own part.
    """
    df.write.mode("overwrite").options(**_CSV_OPTIONS).option("maxRecordsPerFile", _ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV folder with a declared schema; a malformed line fails the job."""
    raw = (
        spark.read.options(**_CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARKER)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .schema(schema)
        .csv(path)
    )
    cols = [
        F.when(F.col(f.name) == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if isinstance(f.dataType, T.StringType)
        else F.col(f.name)
        for f in schema.fields
    ]
    return raw.select(*cols)


def write_json_records(df: DataFrame, path: str) -> None:
    """Write one JSON object per line, NULL fields left out."""
    df.write.mode("overwrite").json(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Store a Parquet table, replacing what the folder held."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``; other partitions stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )
