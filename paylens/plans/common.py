"""The shared stages of the batch jobs: raw facts, validation, latest versions, enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.operators.joins import distinct_rows, split_matches
from paylens.operators.quality import valid_rows
from paylens.operators.versions import keep_latest
from paylens.sources import tables


def raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.transactions(spark, data_dir)


def raw_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.customers(spark, data_dir)


def customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers without exact repeats; a re-registered id keeps both rows."""
    return distinct_rows(raw_customers(spark, data_dir))


def valid_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return valid_rows(raw_transactions(spark, data_dir))


def latest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate first, then keep each id's newest valid version."""
    return keep_latest(valid_transactions(spark, data_dir))


def enriched(spark: SparkSession, data_dir: str):
    """Latest valid facts split into those that found a customer and those that did not."""
    return split_matches(latest_transactions(spark, data_dir), customer_dimension(spark, data_dir))


def mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(spark, data_dir).mapped


def unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return enriched(spark, data_dir).unmapped
