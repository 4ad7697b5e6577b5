"""File readers and writers: headered CSV and (partitioned) Parquet datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"

# Text the reader substitutes for an empty unquoted field (the writer's null);
# a quoted empty field ("") stays an empty string. It never appears in files.
_NULL_MARK = "\u0000null\u0000"

# CSV options shared by reader and writer so that a round trip is lossless:
# padding is kept, null is an empty unquoted field, "" is an empty string.
_CSV_COMMON = {
    "header": "true",
    "encoding": "UTF-8",
    "timestampFormat": TIMESTAMP_TEXT,
    "timeZone": "UTC",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "\"\"",
}


def read_csv(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Read headered CSV, binding columns by position to a declared schema.

    The header's names are ignored, so one file can be read under different
    column names. A field that does not parse as its type reads as null.
    multi_line=True is needed when quoted values may contain line breaks (as
    write_csv writes them); it reads each file in one task, so keep it off
    for a single very large foreign file whose values have no line breaks.
    """
    options = dict(_CSV_COMMON, nullValue=_NULL_MARK, emptyValue="", enforceSchema="true",
                   mode="PERMISSIVE", multiLine=str(multi_line).lower())
    return spark.read.options(**options).schema(schema).csv(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write UTF-8 CSV with a header line and times as yyyy-MM-dd HH:mm:ss in UTC."""
    df.write.mode(mode).options(**_CSV_COMMON).option("quoteAll", "false").csv(path)


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet dataset; partition columns are recovered from folder names.

    Pass a schema when a partition value's type matters: without one, Spark
    infers types from folder names (a date-like text would become a date).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None,
                  max_rows_per_file: int | None = None, mode: str = "overwrite") -> None:
    """Replace a Parquet dataset, optionally one folder per value of partition_by.

    Null and empty partition values both go to Spark's default folder and
    read back as null.
    """
    writer = df.write.mode(mode)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_rows_per_file))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
