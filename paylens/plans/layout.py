"""Partition layout and skew diagnosis over the transaction export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import aggregates, layout, skew
from paylens.plans import common

PARTITIONS = 8
SALT_COUNTS = (8, 16, 32)


def sort_within_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows ordered by customer and amount inside each partition; no row changes partition."""
    tx = common.raw_transactions(spark, data_dir)
    return tx.sortWithinPartitions(F.col("customer_id").asc_nulls_first(), F.col("amount").asc_nulls_first())


def coalesce_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows in at most two partitions, merged without a shuffle."""
    return layout.redistribute(common.raw_transactions(spark, data_dir), n=2, shuffle=False)


def rebalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows spread round-robin over exactly eight partitions."""
    return layout.redistribute(common.raw_transactions(spark, data_dir), n=PARTITIONS)


def hash_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows hashed by customer id into eight partitions, with the partition index."""
    moved = layout.redistribute(common.raw_transactions(spark, data_dir), n=PARTITIONS, by=["customer_id"])
    return layout.with_partition_id(moved)


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent customer references with their share of all rows."""
    return skew.hot_keys(common.raw_transactions(spark, data_dir), k=5)


def partition_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per Murmur3 hash bucket (of eight) of the customer id."""
    return skew.bucket_sizes(common.raw_transactions(spark, data_dir), buckets=PARTITIONS)


def skew_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, largest bucket, its share and its ratio to the median bucket."""
    return skew.skew_summary(partition_sizes(spark, data_dir))


def salt_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest join partition share and customer-side replication for 8, 16 and 32 salts."""
    return skew.salt_sweep(common.valid_transactions(spark, data_dir),
                           common.customer_dimension(spark, data_dir),
                           buckets=SALT_COUNTS, partitions=PARTITIONS)


def salted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer count and exact amount, aggregated in two steps over eight salts."""
    return aggregates.salted_totals(common.valid_transactions(spark, data_dir), buckets=8)
