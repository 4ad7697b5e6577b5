"""Streaming sources with Kafka's message columns (key, value, topic, partition, offset, timestamp)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.sources.schemas import MESSAGE_SCHEMA

# Spark's file stream skips files much older than the newest it has read; no landed file may be skipped.
OLDEST_FILE = "36500d"


def kafka_stream(spark: SparkSession, brokers: str, topic: str, starting_offsets: str = "earliest",
                 fail_on_data_loss: bool = False, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Subscribe to a topic from the earliest or latest offset.

    A checkpoint, once it exists, overrides starting_offsets. Needs the
    Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return reader.load().select(*MESSAGE_SCHEMA.fieldNames())


def landed_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                  max_files_per_trigger: int | None = None, latest_first: bool = False) -> DataFrame:
    """Messages landed from the broker as Parquet files, read as a stream.

    New files in the folder become new micro-batches; the checkpoint records
    which files were read, so a restart resumes after them, and a file is read
    however old its modification time is (a backfill keeps old times). All
    files waiting make up one micro-batch unless max_files_per_trigger is set.
    The first run reads every file present (the file source's equivalent of the earliest
    offset); latest_first=True processes the newest files first. file_glob
    limits the files considered.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA).option("maxFileAge", OLDEST_FILE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if latest_first:
        reader = reader.option("latestFirst", "true")
    return reader.parquet(folder)
