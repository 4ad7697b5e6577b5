"""Writing and reading back: CSV and Parquet round trips, province layout, messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from paylens.operators import layout, quality, reconcile
from paylens.plans import common
from paylens.session import materialize, output_dir, run_dir
from paylens.sources import files, messages
from paylens.sources.schemas import CUSTOMER_SCHEMA, MESSAGE_SCHEMA, TRANSACTION_SCHEMA
from paylens.sources.topic import publish_to_folder

PARTITION_COLUMN = "province"
MAX_ROWS_PER_FILE = 100_000


def mapped_read_schema() -> StructType:
    """Schema of the province-partitioned dataset: province (a folder name) read as text."""
    fields = [f for f in TRANSACTION_SCHEMA.fields]
    customer_id, rest = fields[1], [f for i, f in enumerate(fields) if i != 1]
    customer_attrs = [f for f in CUSTOMER_SCHEMA.fields if f.name not in ("customer_id", PARTITION_COLUMN)]
    return StructType([customer_id, *rest, *customer_attrs, StructField(PARTITION_COLUMN, StringType(), True)])


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions written as headered UTF-8 CSV and read back by position."""
    path = run_dir(spark, "csv-round-trip")
    files.write_csv(common.raw_transactions(spark, data_dir), path)
    # our own files: any value may hold a quoted line break, and each file is one write task's output
    return files.read_csv(spark, path, TRANSACTION_SCHEMA, multi_line=True)


def parquet_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions written to a replaced Parquet dataset and read back with its own schema."""
    path = run_dir(spark, "parquet-round-trip")
    tx = common.raw_transactions(spark, data_dir)
    files.write_parquet(tx, path)
    files.write_parquet(tx, path)  # replacing, not appending: still one copy
    return files.read_parquet(spark, path)


ROWS_PER_FILE = 1_000_000


def write_mapped_by_province(spark: SparkSession, data_dir: str, path: str,
                             max_rows_per_file: int | None = None) -> None:
    """Mapped rows in one folder per province, replacing earlier content.

    With max_rows_per_file, every file but a folder's last holds exactly that
    many rows; without it, folders get about ROWS_PER_FILE rows per file.
    Either way a hot province is written by many tasks and no task writes a
    file for every province.
    """
    rows = materialize(common.mapped(spark, data_dir))
    if max_rows_per_file:
        laid_out = layout.balanced_for_files(rows, [PARTITION_COLUMN], max_rows_per_file)
    else:
        laid_out = layout.spread_for_files(rows, [PARTITION_COLUMN], ROWS_PER_FILE)
    files.write_parquet(laid_out, path, partition_by=[PARTITION_COLUMN], max_rows_per_file=max_rows_per_file)


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mapped rows written with one folder per province, read back (province as text)."""
    path = output_dir(spark, "mapped-by-province")
    write_mapped_by_province(spark, data_dir, path)
    return files.read_parquet(spark, path, mapped_read_schema())


def partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folders of the province-partitioned dataset, with the rows and files in each."""
    path = output_dir(spark, "province-inventory")
    write_mapped_by_province(spark, data_dir, path)
    return reconcile.partition_inventory(spark, path, PARTITION_COLUMN, mapped_read_schema())


def compact_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province folders written with at most 100,000 rows per file and no needless small files."""
    path = output_dir(spark, "mapped-compact")
    write_mapped_by_province(spark, data_dir, path, max_rows_per_file=MAX_ROWS_PER_FILE)
    return reconcile.partition_inventory(spark, path, PARTITION_COLUMN, mapped_read_schema())


def write_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows written to Parquet, then counted back."""
    path = output_dir(spark, "error-records")
    rejected = quality.rejected_rows(common.raw_transactions(spark, data_dir))
    files.write_parquet(rejected, path)
    return reconcile.verify_write(spark, rejected, path)


def encode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each transaction row as a keyed JSON message to a new topic folder; the messages there."""
    topic = run_dir(spark, "transaction-topic")
    publish_to_folder(messages.encode_messages(common.raw_transactions(spark, data_dir)), topic, "transactions")
    return spark.read.schema(MESSAGE_SCHEMA).parquet(topic).select("key", "value")
