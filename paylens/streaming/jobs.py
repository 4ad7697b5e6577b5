"""Streaming jobs over decoded transaction messages.

The stream path validates but does no version reduction and no customer
lookup: older versions, producer retries, orphans and rows landed twice all
pass and are counted. There is no watermark, so a late event updates its
group like any other.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from paylens.functions.rules import error_reason, transaction_rules
from paylens.operators.aggregates import status_totals
from paylens.operators.quality import rejected_rows, tag_errors, valid_rows
from paylens.sources.messages import amount_sent_as_text, decode_messages
from paylens.sources.schemas import LINEAGE_COLUMNS, MESSAGE_SCHEMA, TRANSACTION_COLUMNS

#: The folders that a table filled batch by batch is kept in, for each start with a new checkpoint.
RUN_FOLDERS = [StructField("run", StringType()), StructField("batch_id", LongType())]


def valid_events(decoded: DataFrame) -> DataFrame:
    """Valid messages: the seven transaction fields and the four lineage columns."""
    return valid_rows(decoded).select(*TRANSACTION_COLUMNS, *LINEAGE_COLUMNS)


def rejected_events(decoded: DataFrame) -> DataFrame:
    """Invalid messages with every decoded column and error_reason (the dead-letter table)."""
    return rejected_rows(decoded)


def dead_letters(messages: DataFrame) -> DataFrame:
    """Invalid messages as they were sent, with error_reason, so that they can be judged again later."""
    columns = tuple(MESSAGE_SCHEMA.fieldNames())
    return rejected_rows(decode_messages(messages, keep=columns)).select(*columns, "error_reason")


def running_status_totals(messages: DataFrame) -> DataFrame:
    """Running per-status totals over the valid events of a message stream."""
    return status_totals(valid_events(decode_messages(messages)))


def _trigger(writer, trigger: str | None):
    if trigger is None or trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "once":
        return writer.trigger(once=True)
    return writer.trigger(processingTime=trigger)


def _exists(spark: SparkSession, folder: str) -> bool:
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path)


def start_stream(df: DataFrame, sink: str, checkpoint: str, path: str | None = None,
                 mode: str = "append", trigger: str | None = "available_now",
                 num_rows: int = 20, query_name: str | None = None,
                 batch_writer: Callable[[DataFrame, int], None] | None = None, starting: str = "earliest") -> StreamingQuery:
    """Start a streaming query with its own checkpoint.

    sink is 'parquet' (append only), 'console' (untruncated, num_rows per
    batch) or 'batches' (batch_writer is called with each micro-batch and its
    id). trigger is 'available_now' (drain the input, then stop), 'once', or
    a processing-time interval such as '5 seconds'. Restarting with the same
    checkpoint resumes the input position and any aggregate state.

    starting='latest' leaves out all messages that are there at the very first
    start; it means nothing once the checkpoint exists. It is for landed files (a
    Kafka stream has its own option) and for streams without an aggregate.
    """
    if starting == "latest" and not _exists(df.sparkSession, f"{checkpoint}/commits"):
        # a first batch that counts everything present as read and gives the sink no row
        start_stream(df.where(F.lit(False)), sink, checkpoint, path, mode, num_rows=num_rows, batch_writer=batch_writer).awaitTermination()
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
    if query_name:
        writer = writer.queryName(query_name)
    if sink == "parquet":
        writer = writer.format("parquet").option("path", path)
    elif sink == "console":
        writer = writer.foreachBatch(console_writer(num_rows))
    elif sink == "batches":
        writer = writer.foreachBatch(batch_writer)
    else:
        raise ValueError(f"unknown sink {sink!r}")
    return _trigger(writer, trigger).start()


def console_writer(num_rows: int = 20) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that prints each micro-batch's first rows, untruncated.

    Spark's own console sink brings the whole batch to the driver. Here every row
    is computed too, as running totals need, but each task keeps only its first ones.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        first = batch.withColumn("_at", F.monotonically_increasing_id()).orderBy("_at").limit(num_rows + 1).drop("_at")
        print(f"Batch: {batch_id}")
        first.show(num_rows, truncate=False)
    return write


def history_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer storing each micro-batch under batch_id=<id>.

    Each batch replaces only its own folder, so a batch replayed after a
    failure is written once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}"))
    return write


def once_writer(table: str, run: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that adds messages to a table unless it holds their position in the topic already.

    It makes a stream repeatable from the start under a new checkpoint. Each start
    with a new checkpoint needs a `run` of its own: a batch replaces only its own
    folder, and is compared with all others. Only the stored positions between a
    batch's first and last are read for that.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        position = ["kafka_topic", "kafka_partition", "kafka_offset"]
        new = batch.dropDuplicates(position)
        if _exists(batch.sparkSession, table):
            first, last = batch.agg(F.min("kafka_offset"), F.max("kafka_offset")).first()
            stored = batch.sparkSession.read.schema(StructType([*batch.schema.fields, *RUN_FOLDERS])).parquet(table)
            others = stored.where((F.col("run") != run) | (F.col("batch_id") != batch_id))
            new = new.join(others.where(F.col("kafka_offset").between(first, last)).select(*position), position, "left_anti")
        new.select(*batch.columns).write.mode("overwrite").parquet(f"{table}/run={run}/batch_id={batch_id}")
    return write


def recovery_writer(valid: str, remaining: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer that judges dead letters again, with an amount sent as text taken for its number.

    Events that pass go to `valid`, the others, as they were, to `remaining`.
    Each batch has its own folder in both, so a replayed one counts once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        rows = decode_messages(batch, keep=("value",)).withColumn("_mended", F.coalesce("amount", amount_sent_as_text())).drop("value")
        passes = error_reason(transaction_rules(amount="_mended")).isNull()
        recovered = rows.where(passes).withColumn("amount", F.col("_mended"))
        history_writer(valid)(recovered.select(*TRANSACTION_COLUMNS, *LINEAGE_COLUMNS), batch_id)
        history_writer(remaining)(rejected_events(rows.where(~passes).drop("_mended")), batch_id)
    return write


def batch_stats_writer(path: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer recording, per micro-batch, input, valid and invalid message counts."""
    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = tag_errors(decode_messages(batch))
        stats = tagged.agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(F.col("is_valid")).alias("valid_rows"),
            F.count_if(~F.col("is_valid")).alias("invalid_rows"),
        ).withColumn("batch_id", F.lit(batch_id).cast("long"))
        stats.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def run_report(stats: DataFrame) -> DataFrame:
    """Messages read, valid and invalid counts, and micro-batches that carried rows."""
    return stats.agg(
        F.coalesce(F.sum("input_rows"), F.lit(0)).cast("long").alias("input_rows"),
        F.coalesce(F.sum("valid_rows"), F.lit(0)).cast("long").alias("valid_rows"),
        F.coalesce(F.sum("invalid_rows"), F.lit(0)).cast("long").alias("invalid_rows"),
        F.count_if(F.col("input_rows") > 0).cast("long").alias("batches"),
    )


def replay_updates(history: DataFrame, key: str = "status") -> DataFrame:
    """The table left by applying emitted rows in batch order, each replacing its key's row."""
    w = Window.partitionBy(key).orderBy(F.col("batch_id").desc())
    return (history.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
            .drop("_r", "batch_id"))


def append_valid_events(messages: DataFrame, table: str, checkpoint: str, trigger: str | None = "available_now",
                        starting: str = "earliest") -> StreamingQuery:
    """Decode and validate a message stream and append valid events to a Parquet table."""
    return start_stream(valid_events(decode_messages(messages)), sink="parquet", path=table,
                        checkpoint=checkpoint, trigger=trigger, starting=starting)


def keep_status_totals(messages: DataFrame, history: str, checkpoint: str, mode: str = "complete",
                       trigger: str | None = "available_now") -> StreamingQuery:
    """Maintain running status totals, storing each trigger's emission under its batch id."""
    return start_stream(running_status_totals(messages), sink="batches", mode=mode, checkpoint=checkpoint,
                        trigger=trigger, batch_writer=history_writer(history))
