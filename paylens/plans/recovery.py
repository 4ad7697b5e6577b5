"""Second chances: rows that were set aside for one repairable fault are repaired, matched or judged again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.plans import common
from paylens.plans.streams import message_stream
from paylens.session import run_dir
from paylens.sources.messages import decode_messages
from paylens.sources.schemas import LINEAGE_COLUMNS, TRANSACTION_COLUMNS
from paylens.streaming import jobs
from paylens.streaming.sources import landed_stream


def recover_dead_letters(spark: SparkSession, folder: str) -> None:
    """Judge the dead letters in a stream's folder again and add those that pass to its valid events.

    Run it as often as wanted: its checkpoint remembers which dead letters were
    judged, so each is added once. The others are in still_rejected.
    """
    jobs.start_stream(landed_stream(spark, f"{folder}/dead_letters"), sink="batches", checkpoint=f"{folder}/checkpoints/recovery",
                      batch_writer=jobs.recovery_writer(f"{folder}/valid_events/source=recovered", f"{folder}/still_rejected")
                      ).awaitTermination()


def dead_letter_recovery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The events of the topic that were rejected only because their amount was sent as text.

    out_dir, or a new folder under the work folder, gets the valid events, those
    recovered among them, the dead letters, and what of these stays rejected.
    """
    folder = (out_dir or run_dir(spark, "dead-letter-recovery")).rstrip("/")
    topic = message_stream(spark, data_dir)
    queries = [
        jobs.start_stream(jobs.valid_events(decode_messages(topic)), sink="batches", checkpoint=f"{folder}/checkpoints/valid",
                          batch_writer=jobs.history_writer(f"{folder}/valid_events/source=stream")),
        jobs.start_stream(jobs.dead_letters(topic), sink="parquet", path=f"{folder}/dead_letters",
                          checkpoint=f"{folder}/checkpoints/dead_letters")]
    for query in queries:
        query.awaitTermination()
    recover_dead_letters(spark, folder)
    return spark.read.parquet(f"{folder}/valid_events").where("source = 'recovered'").select(*TRANSACTION_COLUMNS, *LINEAGE_COLUMNS)


def repaired_reference(reference: str) -> Column:
    """A customer reference in upper case, without white space of any kind around it."""
    return F.upper(F.regexp_replace(reference, r"(?U)^\s+|\s+\z", ""))


def unmapped_recovery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Unmatched transactions whose customer is found once padding and lower case are repaired.

    out_dir, or a new folder under the work folder, gets them and, in still_unmapped,
    the transactions of customers that are truly unknown. A customer listed
    twice recovers a transaction once.
    """
    folder = (out_dir or run_dir(spark, "unmapped-recovery")).rstrip("/")
    facts = common.unmapped(spark, data_dir).select(*TRANSACTION_COLUMNS)
    facts.withColumn("repaired", repaired_reference("customer_id")).write.mode("overwrite").parquet(f"{folder}/unmapped")
    candidates = spark.read.parquet(f"{folder}/unmapped")
    customers = common.raw_customers(spark, data_dir).select(F.col("customer_id").alias("repaired"))
    found, unknown = (candidates.join(customers, "repaired", how) for how in ("left_semi", "left_anti"))
    found.select("transaction_id", F.col("customer_id").alias("stored_customer_id"), F.col("repaired").alias("customer_id"),
                 *[c for c in TRANSACTION_COLUMNS if c not in ("transaction_id", "customer_id")]
                 ).write.mode("overwrite").parquet(f"{folder}/recovered")
    unknown.select(*TRANSACTION_COLUMNS).write.mode("overwrite").parquet(f"{folder}/still_unmapped")
    return spark.read.parquet(f"{folder}/recovered")
