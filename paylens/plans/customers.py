"""Jobs about paying customers: monthly statements, cohorts by registration, segments.

A payment is a transaction whose newest valid version succeeded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.money import exact_sum_decimal, money
from paylens.functions.times import utc_month
from paylens.operators.joins import enrich
from paylens.operators.layout import spread_for_files
from paylens.operators.ordering import running_totals
from paylens.plans import common
from paylens.plans.history import customer_master
from paylens.session import materialize, output_dir
from paylens.sources import files

SCORES = 5


def payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return common.latest_transactions(spark, data_dir).where(F.col("status") == "SUCCESS")


def customer_statements(spark: SparkSession, data_dir: str, out_dir: str | None = None, rows_per_file: int = 1_000_000) -> DataFrame:
    """Every customer's payments by month, with the total before the month and after each payment.

    Payments without a time come first, in a statement without a month. out_dir,
    or customer-statements in the work folder, gets one folder per month and
    loses what an earlier run left there. A customer with very many payments is
    spread over several tasks.
    """
    # stored, so that the join meets no aggregate and Spark can split a frequent customer
    names = materialize(customer_master(spark, data_dir).select("customer_id", "customer_name"))
    rows = enrich(payments(spark, data_dir), names).select(
        "customer_id", "customer_name", utc_month("transaction_time").alias("month"), "transaction_id", "transaction_time", "amount")
    totals = running_totals(
        rows, {"so_far": ["customer_id"], "in_month": ["customer_id", "month"]},
        [F.col("transaction_time").asc_nulls_first(), F.col("transaction_id").asc_nulls_first()],
        {"lines": F.lit(1).cast("long"), "amount": money("amount")})
    lines = materialize(totals.select(
        "customer_id", "customer_name", "month", F.col("in_month.lines").alias("line"), "transaction_id", "transaction_time", "amount",
        (F.col("so_far.amount") - F.col("in_month.amount")).cast("double").alias("opening_total"),
        F.col("so_far.amount").cast("double").alias("running_total")))
    path = (out_dir or output_dir(spark, "customer-statements")).rstrip("/")
    files.write_parquet(spread_for_files(lines, ["month"], rows_per_file), path, partition_by=["month"])
    return files.read_parquet(spark, path, lines.schema).select(*lines.columns)


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of the customers registered in a month still pay in each later month, and how much.

    A customer's earliest registration counts; customers without a date belong to no cohort.
    """
    cohorts = (common.raw_customers(spark, data_dir).groupBy("customer_id")
               .agg(utc_month(F.min("created_at")).alias("cohort")).where("cohort IS NOT NULL"))
    # one row per customer and month before the join, so no customer weighs more than another
    paid = (payments(spark, data_dir).where("transaction_time IS NOT NULL")
            .groupBy("customer_id", utc_month("transaction_time").alias("month")).agg(exact_sum_decimal("amount").alias("amount")))
    active = paid.join(cohorts, "customer_id").where("month >= cohort").groupBy("cohort", "month").agg(
        F.count("*").alias("active_customers"), F.sum("amount").cast("double").alias("total_amount"))
    sizes = cohorts.groupBy("cohort").agg(F.count("*").alias("cohort_customers"))

    def months(c: str) -> Column:
        return F.substring(c, 1, 4).cast("int") * 12 + F.substring(c, 6, 2).cast("int")

    return active.join(sizes, "cohort").select(
        "cohort", "month", (months("month") - months("cohort")).alias("months_since"), "cohort_customers", "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retained"), "total_amount")


def score_bounds(rows: DataFrame, value: str, scores: int = SCORES) -> Column:
    """The least value of each score above 1, as a scalar subquery; a score that no row reaches has none.

    A row scores 1 + floor(scores * smaller / all), where smaller counts the rows
    with a smaller value. That never falls as values rise, so the bounds decide
    it, and equal values never have to meet.
    """
    counted = rows.groupBy(value).agg(F.count("*").alias("n"))
    ranked = running_totals(counted, {"up_to": []}, [F.col(value).asc()], {"n": F.col("n")})
    smaller, everyone = F.col("up_to.n") - F.col("n"), rows.select(F.count("*")).scalar()
    return ranked.select(value, (scores * smaller).alias("scaled"), everyone.alias("all")).agg(F.array_compact(F.array(*[
        F.min(F.when(F.col("scaled") >= s * F.col("all"), F.col(value))) for s in range(1, scores)]))).scalar()


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each paying customer from 1 to 5 by how recently, how often and how much they paid."""
    paid = payments(spark, data_dir).where("transaction_time IS NOT NULL").groupBy("customer_id").agg(
        F.max("transaction_time").alias("last_payment"), F.count("*").alias("payments"),
        exact_sum_decimal("amount").cast("double").alias("total_amount"))
    known = customer_master(spark, data_dir).select("customer_id", "province")
    rows = materialize(paid.join(known, "customer_id").select("customer_id", "province", "last_payment", "payments", "total_amount"))

    def score(value: str) -> Column:
        return 1 + F.size(F.filter(F.col(f"{value}_bounds"), lambda bound: bound <= F.col(value)))

    measures = {"last_payment": "recency_score", "payments": "frequency_score", "total_amount": "amount_score"}
    bounded = rows.withColumns({f"{value}_bounds": score_bounds(rows, value) for value in measures})
    return bounded.select(*rows.columns, *[score(value).alias(name) for value, name in measures.items()])
