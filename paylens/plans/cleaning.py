"""Cleaning stages over the transaction export: validate, reduce versions, enrich, audit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import aggregates, projection, quality, reconcile
from paylens.plans import common
from paylens.sources.generate import inject_defects as add_defects


def tag_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction row with is_valid and the reasons it fails."""
    return quality.tag_errors(common.raw_transactions(spark, data_dir))


def valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that break no rule; versions and repeats stay."""
    return common.valid_transactions(spark, data_dir)


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that break a rule, with error_reason, kept for audit."""
    return quality.rejected_rows(common.raw_transactions(spark, data_dir))


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blank customer references turned into null; everything else as stored."""
    return quality.blank_to_null(common.raw_transactions(spark, data_dir))


def filter_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transactions above 1,000: customer, amount and the amount in thousands."""
    tx = common.raw_transactions(spark, data_dir)
    # NaN compares above every number in Spark, so it is excluded explicitly
    return projection.filter_project(
        tx, where=(F.col("amount") > F.lit(1000.0)) & ~F.isnan("amount"),
        columns=["customer_id", "amount"], derived={"amount_k": F.col("amount") / F.lit(1000.0)})


def dedup_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest valid version of each transaction id."""
    return common.latest_transactions(spark, data_dir)


def mapped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid facts with the matching customer's name, province and registration time."""
    return common.mapped(spark, data_dir)


def unmapped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest valid facts whose customer id matches no customer."""
    return common.unmapped(spark, data_dir)


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean latest facts with versions, missing customers, bad amounts and orphans added."""
    latest = common.latest_transactions(spark, data_dir).filter(F.col("transaction_id").isNotNull())
    return add_defects(latest)


def row_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts through the cleaning stages, with the conservation laws built in."""
    return reconcile.row_funnel(spark, common.raw_transactions(spark, data_dir),
                                common.raw_customers(spark, data_dir))


def join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """What joining latest valid facts to the stored customer rows keeps and loses."""
    return reconcile.join_audit(spark, common.latest_transactions(spark, data_dir),
                                common.raw_customers(spark, data_dir))


def customer_dimension_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer ids listed more than once, and whether the copies conflict."""
    return aggregates.duplicate_keys(common.raw_customers(spark, data_dir))
