"""Batch jobs over the landed message log, and reconciliation with the export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators import aggregates, quality, reconcile
from paylens.operators.versions import MESSAGE_VERSION_ORDER, TRANSACTION_VERSION_ORDER, keep_latest
from paylens.plans import common
from paylens.sources import tables
from paylens.sources.messages import decode_messages
from paylens.sources.schemas import TRANSACTION_COLUMNS
from paylens.streaming.jobs import rejected_events, valid_events


def decoded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed message decoded in batch: typed fields, key text and broker lineage."""
    return decode_messages(tables.messages(spark, data_dir))


def message_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest valid version of each transaction in the message log, with its lineage.

    Ties on updated_at go to the latest arrival (broker time, partition,
    offset), so producer retries and rows landed twice collapse to one row.
    """
    return keep_latest(valid_events(decoded_messages(spark, data_dir)), order_by=MESSAGE_VERSION_ORDER)


def message_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer summary computed from the message log's latest valid versions."""
    facts = message_latest_versions(spark, data_dir)
    return aggregates.customer_report(
        aggregates.measures_per_customer(facts, common.customer_dimension(spark, data_dir)))


def keyed_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose latest-version totals differ between the export and the message log."""
    return reconcile.diff_totals(common.latest_transactions(spark, data_dir),
                                 message_latest_versions(spark, data_dir))


def error_reason_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected rows per full reason, for the export ('batch') and the message log ('stream')."""
    batch = quality.rejected_rows(common.raw_transactions(spark, data_dir))
    stream = rejected_events(decoded_messages(spark, data_dir))
    return aggregates.reason_counts(batch, "batch").unionByName(aggregates.reason_counts(stream, "stream"))


def unified_customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer summary over the export and the message log together.

    The latest valid versions of both sources are combined, and a
    transaction present in both keeps its newer version (the export wins an
    exact tie). Per (customer_id, customer_name, province) of the matched
    rows: the customer_summary columns plus latest_source, the source of the
    latest transaction ('export' or 'messages').
    """
    export = common.latest_transactions(spark, data_dir).withColumn("source", F.lit("export"))
    log = (message_latest_versions(spark, data_dir).select(*TRANSACTION_COLUMNS)
           .withColumn("source", F.lit("messages")))
    order = [*TRANSACTION_VERSION_ORDER, "_export_first"]
    facts = keep_latest(export.unionByName(log).withColumn("_export_first", F.col("source") == F.lit("export")),
                        order_by=order).drop("_export_first")
    latest = F.max(F.struct(
        F.col("transaction_time").alias("t"), F.col("transaction_id").alias("id"),
        F.col("amount").alias("a"), F.col("status").alias("s"), F.col("source").alias("src"))).alias("_latest")
    measures = aggregates.measures_per_customer(facts, common.customer_dimension(spark, data_dir), latest)
    return aggregates.customer_report(measures.withColumn("latest_source", F.col("_latest.src"))).select(
        *aggregates.CUSTOMER_GROUP, "total_transactions", "total_amount", "success_count", "latest_transaction_id",
        "latest_amount", "latest_status", "latest_transaction_time", "latest_source")
