"""Jobs for looking back and following up: past states, one row per customer, charges made twice."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paylens.functions.money import money
from paylens.operators.joins import enrich
from paylens.operators.ordering import number_rows
from paylens.operators.versions import keep_latest
from paylens.plans import common
from paylens.sources.messages import parse_event_time
from paylens.sources.schemas import TRANSACTION_COLUMNS

DOUBLE_CHARGE_HOURS = 24


def transaction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid version of each transaction with the period [valid_from, valid_to) in which it held.

    Rows that share an id and its updated_at are one version: the greatest by
    time, amount, status, customer and date. Null ids count as one id. An id
    with very many versions is spread over several tasks.
    """
    versions = keep_latest(common.valid_transactions(spark, data_dir), ["transaction_id", "updated_at"],
                           ["transaction_time", "amount", "status", "customer_id", "order_date"])
    # an update time follows in every row but an id's last: only the first may lack one
    numbered = number_rows(versions, "transaction_id", [F.col("updated_at").asc_nulls_first()], "version",
                           following={"updated_at": "valid_to"})
    return numbered.select(*TRANSACTION_COLUMNS, F.col("version").cast("long").alias("version"),
                           F.col("updated_at").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def month_end_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's revenue per province as known when the month closed, next to today's figures.

    A version counts in the closed view if it held at the end of the month that
    it is dated in, and in the current view if it holds now. Both are told from
    the period in which it held, so one pass over the history gives all months.
    Dates that are null or no date belong to no month.
    """
    held = transaction_history(spark, data_dir).where(F.try_to_date("order_date", "yyyy-MM-dd").isNotNull())
    month = F.substring("order_date", 1, 7)
    close = F.date_format(F.add_months(F.to_date(F.concat(month, F.lit("-01"))), 1), "yyyy-MM-dd 00:00:00")
    close = parse_event_time(close)
    facts = held.select("customer_id", "amount", "status", month.alias("month"), F.col("is_current").alias("current"), (
        (F.col("valid_from").isNull() | (F.col("valid_from") < close)) & (F.col("valid_to").isNull() | (F.col("valid_to") >= close))
    ).alias("closed")).where("closed OR current")

    def figures(view: str) -> list[Column]:
        counts = F.col(view)
        return [F.count_if(counts).alias(f"{view}_tx"), F.coalesce(F.sum(F.when(counts, money("amount"))), F.lit(0)).alias(f"{view}_amount"),
                F.count_if(counts & (F.col("status") == "SUCCESS")).alias(f"{view}_success")]

    totals = enrich(facts, common.customer_dimension(spark, data_dir)).groupBy("month", "province").agg(
        *figures("closed"), *figures("current"))
    change = (F.col("current_amount") - F.col("closed_amount")).cast("double").alias("amount_change")
    return totals.select("month", "province", *[F.col(f"{view}_{x}").cast("double" if x == "amount" else "long").alias(f"{view}_{x}")
                                                for view in ("closed", "current") for x in ("tx", "amount", "success")], change)


def suspected_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Successful transactions that charge a customer the same amount as one at most 24 hours before.

    Each is compared with its predecessor among the customer's charges of that
    amount, however many these are: they are spread over several tasks.
    """
    charges = common.latest_transactions(spark, data_dir).where(
        (F.col("status") == "SUCCESS") & F.col("transaction_id").isNotNull() & F.col("transaction_time").isNotNull()
    ).select("transaction_id", "customer_id", "amount", "transaction_time", F.struct("customer_id", "amount").alias("series"))
    # numbered from the latest charge back, so the row that follows is the one before it in time
    paired = number_rows(charges, "series", [F.col("transaction_time").desc(), F.col("transaction_id").desc()],
                         following={"transaction_id": "previous_transaction_id", "transaction_time": "previous_time"})
    return paired.drop("series", "rn").where(
        F.col("transaction_time") <= F.col("previous_time") + F.expr(f"INTERVAL {DOUBLE_CHARGE_HOURS} HOURS"))


@F.pandas_udf(StringType())
def composed(text: pd.Series) -> pd.Series:
    """Text in Unicode NFC, for which Spark has no function."""
    return text.map(lambda x: unicodedata.normalize("NFC", x), na_action="ignore")


def customer_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per customer id, so that joining transactions to it counts none of them twice.

    An id's newest registration counts. Names and provinces are in NFC without
    surrounding spaces; a province has its place's most frequent spelling.
    """
    def clean(column: str):
        return F.nullif(F.trim(composed(column)), F.lit(""))

    stored = common.customer_dimension(spark, data_dir)
    counted = stored.groupBy("province").agg(F.count("*").alias("rows")).select(clean("province").alias("spelling"), "rows")
    spellings = (counted.where("spelling IS NOT NULL").groupBy("spelling").agg(F.sum("rows").alias("rows"))
                 .withColumn("place", F.lower("spelling")))
    places = spellings.groupBy("place").agg(F.min_by("spelling", F.struct(-F.col("rows"), "spelling")).alias("name"))
    newest = F.max(F.struct("created_at", "province", "customer_name")).alias("record")
    records = stored.groupBy("customer_id").agg(newest, F.count("*").alias("registrations")).select(
        "customer_id", "record.*", "registrations")
    return (records.select("customer_id", clean("customer_name").alias("customer_name"),
                           F.lower(clean("province")).alias("place"), "created_at", "registrations")
            .join(places, "place", "left")
            .select("customer_id", "customer_name", F.col("name").alias("province"), "created_at", "registrations"))
