"""A topic kept as files: messages with partitions and gapless offsets, landed where streams read them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.ordering import number_in_place
from paylens.sources.schemas import MESSAGE_SCHEMA


def publish_to_folder(messages: DataFrame, folder: str, topic: str, partitions: int = 3) -> None:
    """Add messages (key, value) to a topic's folder, as a broker would place them.

    Messages with the same key share a partition; those without one are spread.
    Offsets of a partition go on from its last one in the folder, or from 0. One
    publisher at a time may write to a folder.
    """
    spark = messages.sparkSession
    spread = F.when(F.col("key").isNull(), F.xxhash64("value")).otherwise(F.xxhash64("key"))
    placed = number_in_place(messages.select("key", "value", F.pmod(spread, F.lit(partitions)).cast("int").alias("partition")),
                             "partition", "offset")
    root = spark._jvm.org.apache.hadoop.fs.Path(folder)
    if root.getFileSystem(spark._jsc.hadoopConfiguration()).exists(root):
        ends = (spark.read.schema(MESSAGE_SCHEMA).parquet(folder).where(F.col("topic") == topic)
                .groupBy("partition").agg((F.max("offset") + 1).alias("end")))
        placed = placed.join(F.broadcast(ends), "partition", "left").withColumn("offset", F.col("offset") + F.coalesce("end", F.lit(0)))
    placed.withColumns({"topic": F.lit(topic), "timestamp": F.current_timestamp()}).select(
        *[F.col(f.name).cast(f.dataType) for f in MESSAGE_SCHEMA]).write.mode("append").parquet(folder)
