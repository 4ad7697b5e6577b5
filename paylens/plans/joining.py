"""Joins of transactions to customers under different strategies, and skew studies."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.money import exact_sum_decimal
from paylens.operators import joins, reconcile, skew
from paylens.operators.aggregates import totals
from paylens.plans import common
from paylens.session import skew_session

log = logging.getLogger(__name__)

SALT_BUCKETS = 8
HOT_KEY_MIN_SHARE = 0.01


def _facts_and_customers(spark: SparkSession, data_dir: str):
    return common.raw_transactions(spark, data_dir), common.customer_dimension(spark, data_dir)


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fact row paired with each customer row of exactly its id."""
    fact, dim = _facts_and_customers(spark, data_dir)
    return joins.enrich(fact, dim, how="inner")


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner join plus every fact that found no customer, with null customer columns."""
    fact, dim = _facts_and_customers(spark, data_dir)
    return joins.enrich(fact, dim, how="left")


def sort_merge_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner join, executed by shuffling and sorting both sides on customer_id."""
    fact, dim = _facts_and_customers(spark, data_dir)
    return joins.enrich(fact, dim, strategy="merge")


def broadcast_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner join, executed by shipping the (measured) customer table to every task."""
    fact, dim = _facts_and_customers(spark, data_dir)
    return joins.enrich(fact, dim, strategy="broadcast")


def replicate_by_salt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct customer row once per salt value 0..7."""
    return joins.replicate(common.customer_dimension(spark, data_dir), SALT_BUCKETS)


def salted_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner join with every key's facts spread over 8 salt values."""
    fact, dim = _facts_and_customers(spark, data_dir)
    return joins.salted_join(fact, dim, buckets=SALT_BUCKETS)


def hot_key_split_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inner join, with keys holding at least 1% of rows joined by broadcast."""
    fact, dim = _facts_and_customers(spark, data_dir)
    hot = joins.hot_key_values(fact, min_share=HOT_KEY_MIN_SHARE)
    return joins.split_hot_join(fact, dim, hot)


def junk_key_bypass_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """The left join, with null and blank keys kept out of the join's shuffle."""
    fact, dim = _facts_and_customers(spark, data_dir)
    return joins.bypass_blank_keys_join(fact, dim)


def checksum_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and exact sums of the sort-merge and broadcast joins, and whether they agree."""
    return reconcile.compare_totals(spark, sort_merge_join(spark, data_dir), broadcast_join(spark, data_dir))


def province_join_totals(joined: DataFrame) -> DataFrame:
    return totals(joined, by=["province"], count_name="n_tx", sum_name="total_amount")


def adaptive_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid facts joined to customers with runtime splitting of oversized partitions.

    The settings live on a child session (see skew_session), so they apply
    when the returned DataFrame runs and never leak into other jobs.
    """
    local = skew_session(spark)
    fact = common.valid_transactions(local, data_dir)
    dim = common.customer_dimension(local, data_dir)
    return joins.enrich(fact, dim, strategy="merge")


def adaptive_skew_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-province rows and amount of the runtime-split join of valid facts to customers."""
    return province_join_totals(adaptive_join(spark, data_dir))


class SkewStudy(NamedTuple):
    province_totals: DataFrame  # per province: joined rows and exact amount
    agreement: DataFrame        # per strategy: joined rows and exact amount
    hot_key: DataFrame          # the most frequent key with its rows and share
    partition_loads: DataFrame  # hash-partition summary of the facts on the join key


def study_skewed_join(fact: DataFrame, dim: DataFrame, adaptive: DataFrame,
                      buckets: int = SALT_BUCKETS) -> SkewStudy:
    """Join facts to customers by plain, salted and runtime-split joins, and check they agree.

    Raises AssertionError if the strategies differ in row count or exact
    amount (three small aggregates, collected). The hot key and partition
    loads describe why the join is skewed.
    """
    plain = joins.enrich(fact, dim, strategy="merge")
    salted = joins.salted_join(fact, dim, buckets=buckets)
    # each total runs in its own join's session, so the third is split at run time
    measured = [(name, *df.agg(F.count(F.lit(1)), exact_sum_decimal("amount")).first())
                for name, df in (("plain", plain), ("salted", salted), ("adaptive", adaptive))]
    if len({(rows, total) for _, rows, total in measured}) != 1:
        raise AssertionError(f"join strategies disagree: {measured}")
    agreement = fact.sparkSession.createDataFrame(measured, "strategy string, rows long, total_amount decimal(38,2)")
    return SkewStudy(
        province_totals=province_join_totals(plain),
        agreement=agreement,
        hot_key=skew.hot_keys(fact, k=1),
        partition_loads=skew.skew_summary(skew.bucket_sizes(fact, buckets=buckets)),
    )


def skew_join_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain, salted and runtime-split joins of valid facts to customers, checked to agree.

    Fails if the three joins differ in row count or exact amount; logs the
    hot key's rows and the largest hash partition's share; returns the
    per-province totals of the joined rows.
    """
    fact = common.valid_transactions(spark, data_dir)
    dim = common.customer_dimension(spark, data_dir)
    study = study_skewed_join(fact, dim, adaptive_join(spark, data_dir))
    hot, loads = study.hot_key.first(), study.partition_loads.first()
    if hot is not None and loads is not None:
        log.warning("hot key %r holds %d rows (%.1f%%); largest of %d partitions holds %.1f%%",
                 hot["customer_id"], hot["rows"], 100 * hot["share"], loads["partitions"],
                 100 * loads["largest_share"])
    return study.province_totals
