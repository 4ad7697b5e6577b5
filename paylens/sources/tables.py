"""Readers for the three source tables stored as Parquet in one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from paylens.sources.schemas import CUSTOMER_SCHEMA, MESSAGE_SCHEMA, TRANSACTION_SCHEMA

TRANSACTIONS = "transaction_records"
CUSTOMERS = "customer_records"
MESSAGES = "transaction_messages"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read one table by name with a declared schema (columns bind by name)."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The versioned transaction export."""
    return read_table(spark, data_dir, TRANSACTIONS, TRANSACTION_SCHEMA)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer dimension export, as stored (repeats included)."""
    return read_table(spark, data_dir, CUSTOMERS, CUSTOMER_SCHEMA)


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction topic as landed from the broker, read in batch."""
    return read_table(spark, data_dir, MESSAGES, MESSAGE_SCHEMA)
