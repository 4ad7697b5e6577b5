"""Skew diagnosis: hot keys, hash-bucket loads, their summary, and salt sweeps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.hashing import bucket_of, row_salt


def hot_keys(df: DataFrame, key: str = "customer_id", k: int = 5) -> DataFrame:
    """The k most frequent key values (null is a value) with rows and share of all rows.

    Ties at the boundary go to the smaller key, null first. The total comes
    from a scalar subquery and the top k from a distributed top-k.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col(key).asc_nulls_first()).limit(k)
    return top.select(key, "rows", (F.col("rows") / total).alias("share"))


def bucket_sizes(df: DataFrame, key: str = "customer_id", buckets: int = 8) -> DataFrame:
    """Rows per hash bucket of the key: the partition sizes repartition(buckets, key) would give."""
    return (df.groupBy(bucket_of(key, buckets=buckets).alias("partition"))
            .agg(F.count(F.lit(1)).alias("rows")))


def skew_summary(sizes: DataFrame, size: str = "rows") -> DataFrame:
    """Total, bucket count, largest, its share, upper median, and largest over max(median, 1).

    The input has one row per bucket, so collecting its sizes into one
    sorted array is bounded by the bucket count.
    """
    stats = sizes.agg(
        F.sum(size).cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("int").alias("partitions"),
        F.max(size).cast("long").alias("largest"),
        F.sort_array(F.collect_list(F.col(size).cast("long"))).alias("_sizes"),
    )
    median = F.element_at("_sizes", (F.floor(F.col("partitions") / 2) + 1).cast("int"))
    return stats.select(
        "total_rows", "partitions", "largest",
        (F.col("largest") / F.col("total_rows")).alias("largest_share"),
        median.alias("median"),
    ).withColumn("largest_over_median",
                 F.col("largest") / F.greatest(F.col("median"), F.lit(1)).cast("double"))


def salt_sweep(fact: DataFrame, dim: DataFrame, key: str = "customer_id",
               buckets: tuple[int, ...] = (8, 16, 32), partitions: int = 8) -> DataFrame:
    """Effect of each salt count on the largest join partition, and its replication cost.

    One pass over the facts: every row is placed for each salt count at once
    (bucket of (key, salt) among `partitions`), so the cost is a few integers
    per row, not one scan per setting. The dimension side is replicated once
    per salt value, which the replication columns report.
    """
    counts = F.array(*[F.lit(b) for b in buckets])
    placed = (fact.select(key, row_salt(fact.columns, 1 << 30).alias("_h"))
              .withColumn("buckets", F.explode(counts))
              .withColumn("partition", bucket_of(F.col(key), F.pmod(F.col("_h"), F.col("buckets")),
                                                 buckets=partitions)))
    loads = placed.groupBy("buckets", "partition").agg(F.count(F.lit(1)).alias("rows"))
    per_setting = loads.groupBy("buckets").agg(
        F.sum("rows").cast("long").alias("total_rows"),
        F.max("rows").cast("long").alias("largest"),
    )
    dim_rows = dim.select(F.count(F.lit(1))).scalar()
    return per_setting.select(
        F.col("buckets").cast("int").alias("buckets"),
        F.lit(partitions).alias("partitions"),
        "total_rows", "largest",
        (F.col("largest") / F.col("total_rows")).alias("largest_share"),
        dim_rows.alias("dimension_rows"),
        (dim_rows * F.col("buckets")).cast("long").alias("replicated_rows"),
    ).orderBy("buckets")
