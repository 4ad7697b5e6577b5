"""A topic kept as files: places and offsets of published messages, and a start at its latest position."""

from pyspark.sql import functions as F

from paylens.operators.ordering import number_in_place
from paylens.plans import common, streams
from paylens.operators.quality import tag_errors
from paylens.sources.topic import publish_to_folder
from tests.rows import multiset


def test_offsets_have_no_gaps_and_go_on(spark, scratch):
    rows = spark.range(0, 4000, 1, 7).select(
        F.when(F.col("id") % 5 > 0, F.concat(F.lit("k"), F.col("id") % 40)).cast("binary").alias("key"),
        F.col("id").cast("string").cast("binary").alias("value"))
    for times in (1, 2):
        publish_to_folder(rows, f"{scratch}/topic", "made-up", partitions=3)
        landed = spark.read.parquet(f"{scratch}/topic")
        for r in landed.groupBy("partition").agg(F.count("*").alias("n"), F.count_distinct("offset").alias("d"), F.min("offset").alias("low"),
                                                 F.max("offset").alias("high")).collect():
            assert (r.d, r.low, r.high) == (r.n, 0, r.n - 1) and r.n > 500 * times
        assert landed.count() == 4000 * times
    assert landed.where("key IS NOT NULL").groupBy("key").agg(F.count_distinct("partition").alias("n")).where("n > 1").isEmpty()


def test_numbering_in_place_moves_no_row(spark):
    frame = spark.range(0, 1000, 1, 6).select((F.col("id") % 3).alias("g"), "id", F.spark_partition_id().alias("task"))
    got = number_in_place(frame, "g").withColumn("now", F.spark_partition_id()).collect()
    assert sorted((r.g, r.position) for r in got) == sorted((g, i) for g in range(3) for i in range(334 - (g > 0)))
    assert len({(r.task, r.now) for r in got}) == 6


def test_published_export_streams_back(spark, tiny_dir):
    got = streams.publish_and_stream(spark, tiny_dir)
    columns = ["transaction_id", "customer_id", "amount", "status", "order_date", "error_reason"]
    sent = tag_errors(common.raw_transactions(spark, tiny_dir)).withColumn(
        "amount", F.when(~F.isnan("amount") & (F.abs("amount") < float("inf")), F.col("amount")))
    assert multiset(got.select(*columns)) == multiset(sent.select(*columns))
