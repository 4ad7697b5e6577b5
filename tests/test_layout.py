import math
import os

from pyspark.sql import functions as F

from paylens.functions.hashing import bucket_of
from paylens.operators import layout
from paylens.operators.reconcile import partition_inventory
from paylens.session import scoped_conf
from paylens.operators.skew import bucket_sizes, hot_keys, salt_sweep, skew_summary
from paylens.sources.files import write_parquet
from tests.plans import count_of, plan_text


def keyed(spark, n=5000):
    """Made-up keyed rows: half on one key, some nulls."""
    return spark.range(n).select(
        F.when(F.col("id") % 2 == 0, F.lit("HOT"))
         .when(F.col("id") % 9 == 0, F.lit(None))
         .otherwise(F.concat(F.lit("K"), (F.col("id") % 50).cast("string"))).alias("key"),
        F.col("id"),
    )


def test_round_robin_is_even_whatever_the_skew(spark):
    df = keyed(spark)
    out = layout.redistribute(df, n=8)
    sizes = [r.rows for r in layout.partition_sizes(out).collect()]
    assert len(sizes) == 8 and max(sizes) <= math.ceil(df.count() / 8) + df.rdd.getNumPartitions()


def test_hash_partition_puts_equal_keys_together(spark):
    out = layout.with_partition_id(layout.redistribute(keyed(spark), n=8, by=["key"]))
    assert out.groupBy("key").agg(F.count_distinct("partition").alias("p")).filter("p > 1").count() == 0
    # the hash bucket expression predicts the partition exactly
    assert out.filter(bucket_of("key", buckets=8) != F.col("partition")).count() == 0


def test_coalesce_merges_without_a_shuffle(spark):
    df = keyed(spark).repartition(6)
    out = layout.redistribute(df, n=2, shuffle=False)
    assert out.rdd.getNumPartitions() <= 2 and out.count() == df.count()
    assert count_of(plan_text(out, executed=False), "Exchange") == 1  # only the repartition(6) above


def test_skew_summary_upper_median(spark):
    sizes = spark.createDataFrame([(0, 1), (1, 2), (2, 3), (3, 10)], "partition int, rows long")
    row = skew_summary(sizes).first()
    assert (row.total_rows, row.partitions, row.largest, row.median) == (16, 4, 10, 3)
    assert row.largest_share == 10 / 16 and row.largest_over_median == 10 / 3


def test_bucket_sizes_and_hot_keys(spark):
    df = keyed(spark)
    assert sum(r.rows for r in bucket_sizes(df, key="key", buckets=8).collect()) == df.count()
    top = hot_keys(df, key="key", k=2).collect()
    assert top[0].key == "HOT" and top[0].share == 0.5


def test_salt_sweep_lowers_the_largest_share(spark):
    df = keyed(spark)
    dim = spark.createDataFrame([("HOT",), ("K1",)], "key string")
    sweep = {r.buckets: r for r in salt_sweep(df, dim, key="key").collect()}
    plain = skew_summary(bucket_sizes(df, key="key", buckets=8)).first().largest_share
    assert set(sweep) == {8, 16, 32} and sweep[32].largest_share < plain
    assert sweep[16].replicated_rows == 32


def _files_per_folder(path):
    out = {}
    for root, _, names in os.walk(path):
        n = len([x for x in names if x.endswith(".parquet")])
        if n:
            out[os.path.basename(root)] = n
    return out


def test_balanced_layout_makes_the_fewest_files(spark, scratch):
    df = keyed(spark, 20000).withColumn("folder", F.when(F.col("key") == "HOT", F.lit("hot"))
                                        .when(F.col("id") % 7 == 0, F.lit(""))
                                        .otherwise(F.lit("cold"))).repartition(5)
    path = f"{scratch}/compact"
    write_parquet(layout.balanced_for_files(df, ["folder"], 1500), path, partition_by=["folder"],
                  max_rows_per_file=1500)
    inv = {r.folder: r for r in partition_inventory(spark, path, "folder").collect()}
    assert set(inv) == {"hot", "cold", None}  # the empty folder value reads back as null
    for r in inv.values():
        assert r.files == math.ceil(r.rows / 1500)
    assert spark.read.parquet(path).count() == df.count()


def test_spread_layout_keeps_every_row(spark, scratch):
    df = keyed(spark, 20000).withColumn("folder", F.col("key"))
    path = f"{scratch}/spread"
    # without coalescing, so that these few rows still show the hot folder's spread
    with scoped_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        write_parquet(layout.spread_for_files(df, ["folder"], 2000), path, partition_by=["folder"])
    back = spark.read.parquet(path)
    assert back.count() == df.count()
    assert _files_per_folder(path)["folder=HOT"] > 1  # written by several tasks


def test_sort_within_partitions_orders_each_partition_in_place(spark):
    from paylens.operators.ordering import sort_rows
    df = keyed(spark, 3000).withColumn("v", (F.col("id") * 7919) % 101).repartition(4, "key")
    before = sorted((r.p, r.id) for r in df.select(F.spark_partition_id().alias("p"), "id").collect())
    out = sort_rows(df, [F.col("key").asc_nulls_first(), F.col("v").asc()], within_partitions=True)
    rows = out.select(F.spark_partition_id().alias("p"), "key", "v", "id").collect()
    assert sorted((r.p, r.id) for r in rows) == before  # no row moved
    for p in {r.p for r in rows}:
        keys = [((r.key is not None, r.key or ""), r.v) for r in rows if r.p == p]
        assert keys == sorted(keys)
    assert count_of(plan_text(out, executed=False), "Exchange") == 1  # only the repartition above
