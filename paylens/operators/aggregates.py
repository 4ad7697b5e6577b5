"""Aggregations. Every one is a hash (or sort) aggregate with a map-side partial
phase, so a customer holding a third of all rows is reduced before the shuffle.
Money sums are exact (see paylens.functions.money)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.money import MONEY, exact_average, exact_sum, exact_sum_decimal, round_half_up
from paylens.functions.hashing import row_salt
from paylens.operators.versions import expand_latest, latest_struct

CUSTOMER_GROUP = ["customer_id", "customer_name", "province"]


def totals(df: DataFrame, by: list[str] | None = None, value: str = "amount",
           count_name: str = "n", sum_name: str = "total") -> DataFrame:
    """Row count and exact sum of value, per group or over the whole table.

    Over the whole table, an empty input gives one row with count 0 and a
    null sum.
    """
    aggs = [F.count(F.lit(1)).alias(count_name), exact_sum(value).alias(sum_name)]
    if not by:
        return df.agg(*aggs)
    return df.groupBy(*by).agg(*aggs)


def customer_measures():
    """Aggregates: transactions with an id, exact amount over all statuses, SUCCESS count."""
    return [
        F.count("transaction_id").alias("total_transactions"),
        exact_sum("amount").alias("total_amount"),
        F.count_if(F.col("status") == F.lit("SUCCESS")).alias("success_count"),
    ]


def customer_totals(mapped: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Per customer: transactions with an id, exact amount over all statuses, SUCCESS count."""
    return mapped.groupBy(*(group or CUSTOMER_GROUP)).agg(*customer_measures())


def customer_summary(mapped: DataFrame, group: list[str] | None = None) -> DataFrame:
    """customer_totals plus the customer's latest transaction, in one aggregate."""
    agg = mapped.groupBy(*(group or CUSTOMER_GROUP)).agg(*customer_measures(), latest_struct())
    return expand_latest(agg)


def measures_per_customer(facts: DataFrame, customers: DataFrame, latest: Column | None = None) -> DataFrame:
    """The customer measures of facts joined to customers, with the facts reduced before the join.

    One row per fact customer reaches the join, so a hot customer is never a
    hot join key. An id registered several times under one name and province
    counts that many times, as in the join of the rows. total_amount is the
    exact decimal and _latest the latest transaction; see customer_report. latest
    is another aggregate named _latest to take in place of versions.latest_struct.
    """
    reduced = facts.groupBy("customer_id").agg(
        F.count("transaction_id").alias("total_transactions"), exact_sum_decimal("amount").alias("total_amount"),
        F.count_if(F.col("status") == F.lit("SUCCESS")).alias("success_count"),
        F.count(F.lit(1)).alias("_rows"), latest_struct() if latest is None else latest)
    people = customers.groupBy(*CUSTOMER_GROUP).agg(F.count(F.lit(1)).alias("_copies"))
    times = {c: (F.col(c) * F.col("_copies")).alias(c) for c in ("total_transactions", "success_count", "_rows")}
    total = (F.col("total_amount") * F.col("_copies")).cast(MONEY).alias("total_amount")
    return people.join(reduced, "customer_id").select(
        *CUSTOMER_GROUP, times["total_transactions"], total, times["success_count"], times["_rows"], "_latest")


def measures_of_mapped(mapped: DataFrame) -> DataFrame:
    """The columns of measures_per_customer from rows that are joined to their customers already."""
    return mapped.groupBy(*CUSTOMER_GROUP).agg(
        F.count("transaction_id").alias("total_transactions"), exact_sum_decimal("amount").alias("total_amount"),
        F.count_if(F.col("status") == F.lit("SUCCESS")).alias("success_count"), F.count(F.lit(1)).alias("_rows"), latest_struct())


def customer_report(measures: DataFrame, latest: bool = True) -> DataFrame:
    """measures_per_customer for readers: the amount as a double, the latest transaction as columns."""
    measures = measures.withColumn("total_amount", F.col("total_amount").cast("double")).drop("_rows")
    return expand_latest(measures) if latest else measures.drop("_latest")


def distinct_keys(df: DataFrame, columns: list[str] | str = "customer_id") -> DataFrame:
    """Distinct values of the columns, null included once."""
    cols = [columns] if isinstance(columns, str) else list(columns)
    return df.select(*cols).distinct()


def salted_totals(df: DataFrame, by: str = "customer_id", value: str = "amount",
                  buckets: int = 8, count_name: str = "n", sum_name: str = "total") -> DataFrame:
    """Count and exact sum per key in two steps: per (key, salt), then per key.

    Splitting a hot key over salts bounds the rows any one task aggregates in
    the first step; the second step combines at most `buckets` rows per key.
    """
    salted = df.withColumn("_salt", row_salt(df.columns, buckets))
    partial = salted.groupBy(by, "_salt").agg(
        F.count(F.lit(1)).alias("_n"), exact_sum_decimal(value).alias("_s"))
    return partial.groupBy(by).agg(
        F.sum("_n").alias(count_name), F.sum("_s").cast("double").alias(sum_name))


def rollup_totals(joined: DataFrame, inner: list[str], outer: list[str], value: str = "amount") -> DataFrame:
    """Totals per `inner` group, then rolled up per `outer` group.

    Returns outer columns, customers (inner groups), n_tx and the exact total.
    """
    first = joined.groupBy(*inner).agg(F.count(F.lit(1)).alias("_n"), exact_sum_decimal(value).alias("_s"))
    return first.groupBy(*outer).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_n").alias("n_tx"),
        F.sum("_s").cast("double").alias("total_amount"),
    )


def province_revenue(joined: DataFrame, min_amount: float = 100_000.0) -> DataFrame:
    """Revenue and row count per province for amounts above min_amount, largest first."""
    return (joined.filter(F.col("amount") > F.lit(min_amount))
            .groupBy("province")
            .agg(exact_sum("amount").alias("total_amount"), F.count(F.lit(1)).alias("n_tx"))
            .orderBy(F.col("total_amount").desc(), F.col("province").asc_nulls_last()))


def monthly_province_revenue(mapped: DataFrame) -> DataFrame:
    """Per (yyyy-MM month of order_date, province): rows, exact amount, SUCCESS count."""
    return (mapped.withColumn("month", F.substring("order_date", 1, 7))
            .groupBy("month", "province")
            .agg(F.count(F.lit(1)).alias("n_tx"),
                 exact_sum("amount").alias("total_amount"),
                 F.count_if(F.col("status") == F.lit("SUCCESS")).alias("success_count")))


def daily_status_totals(latest: DataFrame) -> DataFrame:
    """Per (order_date, status) as stored: rows and exact amount."""
    return latest.groupBy("order_date", "status").agg(
        F.count(F.lit(1)).alias("n_tx"), exact_sum("amount").alias("total_amount"))


def totals_by_reference(facts: DataFrame) -> DataFrame:
    """Per customer reference that facts carry: rows, amount, first and last time."""
    return facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_tx"),
        exact_sum("amount").alias("total_amount"),
        F.min("transaction_time").alias("first_time"),
        F.max("transaction_time").alias("last_time"),
    )


def duplicate_keys(dim: DataFrame, key: str = "customer_id") -> DataFrame:
    """Keys listed more than once: their row count and count of distinct rows."""
    others = [c for c in dim.columns if c != key]
    return (dim.groupBy(key)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_distinct(F.struct(*others)).alias("distinct_rows"))
            .filter(F.col("rows") > 1))


def reason_counts(rejected: DataFrame, source: str) -> DataFrame:
    """Rejected rows per full error_reason, tagged with a source label."""
    return rejected.groupBy("error_reason").agg(F.count(F.lit(1)).alias("rows")).select(
        F.lit(source).alias("source"), "error_reason", "rows")


def status_totals(valid: DataFrame) -> DataFrame:
    """Per status: transactions with an id, exact total and average rounded half up to cents.

    Works as a streaming aggregate too: the state per status is a count, a
    row count and a decimal sum.
    """
    agg = valid.groupBy("status").agg(
        F.count("transaction_id").alias("transaction_count"),
        exact_sum_decimal("amount").alias("_sum"),
        F.count(F.lit(1)).alias("_rows"),
    )
    return agg.select(
        "status", "transaction_count",
        round_half_up(F.col("_sum")).alias("total_amount"),
        exact_average(F.col("_sum"), F.col("_rows")).alias("avg_amount"),
    )
