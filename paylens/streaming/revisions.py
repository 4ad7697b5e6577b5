"""Running totals that count each transaction once, with its newest version, however late it arrives.

Every micro-batch stores the newest version that it brought of each transaction and
compares it with those of the batches before. A newer one gives two changes, the old
figures taken out and the new ones put in; a re-sent or older message gives none.
The changes are applied to the totals that the batch before stored, so a batch
repeated after a failure gives the same totals again. There is no watermark: no event
is too late. Each batch reads the versions stored so far, so few large batches cost
less than many small ones.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens.functions.hashing import row_salt
from paylens.functions.money import money
from paylens.operators.joins import DEFAULT_BROADCAST_LIMIT, measured_bytes, replicate
from paylens.operators.versions import keep_latest
from paylens.streaming.jobs import start_stream, valid_events

# Orders the versions of a transaction: its update, then the broker's time, partition and offset.
VERSION = ["updated_us", "arrived_us", "kafka_partition", "kafka_offset"]
FACTS = ["transaction_id", "customer_id", "amount", "status", "order_date", "province", "known"]
FACT_TYPES = "transaction_id string, customer_id string, amount double, status string, order_date string, province string, known boolean"
CHANGE_TYPES = f"{FACT_TYPES}, change int"
VERSION_TYPES = f"updated_us long, arrived_us long, kafka_partition long, kafka_offset long, {FACT_TYPES}"
SALTS = 16
FEW_BYTES = 10 << 20  # of transaction ids in a batch, up to which they are sent to the stored versions
GROUP = ["order_date", "province"]
TOTALS = ["n_tx", "amount", "success_count"]


def with_province(events: DataFrame, customers: DataFrame, broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Events with their customer's province, and whether the customer is known.

    customers has one row per customer_id. A table too large to broadcast is
    joined by a shuffle in which each customer's events are spread over several
    tasks, since a running stream cannot split a frequent customer by itself.
    """
    known = customers.select("customer_id", "province", F.lit(True).alias("known"))
    if measured_bytes(known) <= broadcast_limit:
        joined = events.join(F.broadcast(known), "customer_id", "left")
    else:
        salted = events.withColumn("salt", row_salt(["transaction_id", "kafka_offset"], SALTS))
        joined = salted.join(replicate(known, SALTS), ["customer_id", "salt"], "left").drop("salt")
    return joined.withColumn("known", F.coalesce("known", F.lit(False)))


def versions(decoded: DataFrame, customers: DataFrame) -> DataFrame:
    """The valid events of a stream with what orders them and what counts of them (VERSION, FACTS)."""
    least = F.lit(-(1 << 63))  # a version without an update time is older than any other
    return with_province(valid_events(decoded), customers).select(
        F.coalesce(F.unix_micros("updated_at"), least).alias("updated_us"), F.unix_micros("kafka_timestamp").alias("arrived_us"),
        F.col("kafka_partition").cast("long").alias("kafka_partition"), "kafka_offset", *FACTS)


def counted_changes(stored: DataFrame, batch_id: int) -> DataFrame:
    """What a batch changes (FACTS, change): 1 for a version that now counts, -1 for one that no longer does.

    stored holds the versions of this batch and of those before it, with their batch_id.
    """
    arrived, earlier = stored.where(F.col("batch_id") == batch_id), stored.where(F.col("batch_id") < batch_id)
    touched = arrived.select(F.col("transaction_id").alias("touched"))
    if batch_id and measured_bytes(touched) <= FEW_BYTES:
        earlier = earlier.join(F.broadcast(touched), F.col("transaction_id").eqNullSafe(F.col("touched")), "left_semi")
    # of equal versions, the one that was there first counts
    version = F.struct(F.struct(*VERSION, -F.col("batch_id")).alias("place"), F.struct(*FACTS).alias("facts"))
    is_new = F.col("batch_id") == batch_id
    newest = arrived.unionByName(earlier).groupBy(F.xxhash64("transaction_id"), "transaction_id").agg(
        F.max(F.when(is_new, version)).alias("new"), F.max(F.when(~is_new, version)).alias("old"))
    revised = newest.where("new IS NOT NULL AND (old IS NULL OR new.place > old.place) AND NOT new.facts <=> old.facts")
    both = F.array(*[F.struct(F.col(f"{side}.facts").alias("facts"), F.lit(change).alias("change")) for side, change in (("old", -1), ("new", 1))])
    return revised.select(F.inline(both)).where("facts IS NOT NULL").select("facts.*", "change")


def totals_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer of versions: totals after each batch, and changes among transactions of unknown customers."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, here = batch.sparkSession, f"batch_id={batch_id}"
        keep_latest(batch, "transaction_id", VERSION).write.mode("overwrite").parquet(f"{folder}/versions/{here}")
        stored = spark.read.schema(f"{VERSION_TYPES}, batch_id long").parquet(f"{folder}/versions")
        counted_changes(stored, batch_id).write.mode("overwrite").parquet(f"{folder}/changes/{here}")
        changes = spark.read.schema(CHANGE_TYPES).parquet(f"{folder}/changes/{here}")
        changes.where("NOT known").write.mode("overwrite").parquet(f"{folder}/unknown_customers/{here}")
        parts = changes.where("known").select(
            *GROUP, F.col("change").cast("long").alias("n_tx"), (F.col("change") * money("amount")).cast("decimal(38,2)").alias("amount"),
            F.when(F.col("status") == "SUCCESS", F.col("change")).otherwise(0).cast("long").alias("success_count"))
        if batch_id:
            parts = parts.unionByName(spark.read.schema(parts.schema).parquet(f"{folder}/totals/batch_id={batch_id - 1}"))
        totals = parts.groupBy(*GROUP).agg(*[F.sum(c).cast(parts.schema[c].dataType).alias(c) for c in TOTALS])
        totals.where("n_tx > 0").write.mode("overwrite").parquet(f"{folder}/totals/{here}")

    return write


def keep_province_totals(decoded: DataFrame, customers: DataFrame, folder: str, checkpoint: str,
                         trigger: str | None = "available_now") -> StreamingQuery:
    """Maintain daily totals per province in a folder; a restart with the same folder and checkpoint goes on from there.

    customers (customer_id, province) is read anew in every micro-batch, so it
    should be a stored table. A version counts for its customer's province at
    the time that it arrived.
    """
    return start_stream(versions(decoded, customers), sink="batches", checkpoint=checkpoint, trigger=trigger,
                        batch_writer=totals_writer(folder))


def province_totals(spark: SparkSession, folder: str) -> DataFrame:
    """The totals after the last batch: order_date, province, n_tx, total_amount, success_count."""
    batches = spark.read.parquet(f"{folder}/totals")
    return batches.where(F.col("batch_id") == batches.select(F.max("batch_id")).scalar()).select(
        *GROUP, "n_tx", F.col("amount").cast("double").alias("total_amount"), "success_count")


def unknown_customers(spark: SparkSession, folder: str) -> DataFrame:
    """The transactions that count nowhere now, because no customer has their customer_id."""
    changes = spark.read.parquet(f"{folder}/unknown_customers")
    facts = [c for c in FACTS if c not in ("province", "known")]
    return changes.groupBy(*facts).agg(F.sum("change").alias("now")).where("now > 0").drop("now")
