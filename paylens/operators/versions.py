"""Version reduction: keep the newest row per key.

``dropDuplicates`` would keep an arbitrary row, so a window with row_number
is used. Filtering on ``row_number() <= 1`` lets Spark insert a partial
WindowGroupLimit before the shuffle: each task forwards at most one row per
key, so a key repeated across a third of the table still moves little data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRANSACTION_VERSION_ORDER = ["updated_at", "transaction_time", "amount", "status", "customer_id", "order_date"]
MESSAGE_VERSION_ORDER = ["updated_at", "kafka_timestamp", "kafka_partition", "kafka_offset"]


def newest_first(columns: list[str]) -> list[Column]:
    """Descending on every column, nulls counting as older than any value."""
    return [F.col(c).desc_nulls_last() for c in columns]


def keep_latest(df: DataFrame, key: str | list[str] = "transaction_id",
                order_by: list[str] | None = None) -> DataFrame:
    """One row per key: the greatest by order_by (nulls lowest); all null keys form one key."""
    keys = [key] if isinstance(key, str) else list(key)
    order = order_by if order_by is not None else TRANSACTION_VERSION_ORDER
    # A hash of the key leads the partitioning, so the sort gets a distinctive
    # 8-byte prefix: ids sharing a long common prefix ('T0000000...') would
    # otherwise fall back to full comparisons. Groups are unchanged.
    w = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*newest_first(order))
    return (df.withColumn("_version_rank", F.row_number().over(w))
            .filter(F.col("_version_rank") <= 1)
            .drop("_version_rank"))


def latest_transaction(mapped: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Newest row per customer by transaction_time (nulls lowest), ties to the larger id.

    Returned per (customer_id, customer_name, province) with latest_transaction_id,
    latest_amount, latest_status and latest_transaction_time. It is an
    aggregate, not a window, so a hot customer is reduced map-side.
    """
    group = group or ["customer_id", "customer_name", "province"]
    return expand_latest(mapped.groupBy(*group).agg(latest_struct()))


def latest_struct() -> Column:
    """Aggregate: the row with the greatest (transaction_time, transaction_id), as a struct."""
    return F.max(F.struct(
        F.col("transaction_time").alias("t"),
        F.col("transaction_id").alias("id"),
        F.col("amount").alias("a"),
        F.col("status").alias("s"),
    )).alias("_latest")


def expand_latest(df: DataFrame) -> DataFrame:
    """Turn the struct from latest_struct into the four latest_* columns."""
    return (df.withColumn("latest_transaction_id", F.col("_latest.id"))
            .withColumn("latest_amount", F.col("_latest.a"))
            .withColumn("latest_status", F.col("_latest.s"))
            .withColumn("latest_transaction_time", F.col("_latest.t"))
            .drop("_latest"))
