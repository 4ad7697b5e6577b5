"""Streaming jobs over the landed transaction topic.

Each job subscribes to the landed message files, runs until the input is
drained (the available-now trigger), and returns what its sink holds. Every
job gets its own sink and checkpoint folder under the shared work root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.money import exact_average, exact_sum_decimal, round_half_up
from paylens.operators.aggregates import status_totals
from paylens.operators.quality import valid_rows
from paylens.plans import common
from paylens.plans.history import customer_master
from paylens.session import run_dir
from paylens.sources import tables
from paylens.sources.messages import decode_messages, encode_messages, parse_event_time
from paylens.sources.topic import publish_to_folder
from paylens.streaming import jobs, revisions
from paylens.streaming.sources import landed_stream

MID_YEAR, AUTUMN = "2025-07-01 00:00:00", "2025-10-01 00:00:00"
PUBLISHED_TOPIC = "transactions"
TOTALS_COLUMNS = ["status", "transaction_count", "total_amount", "avg_amount"]


def message_stream(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landed topic as a stream: a folder of message files, or one file in the data folder."""
    path = tables.table_path(data_dir, tables.MESSAGES)
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(hadoop_path).isFile():
        return landed_stream(spark, data_dir, file_glob=os.path.basename(path),
                             max_files_per_trigger=max_files_per_trigger)
    return landed_stream(spark, path, max_files_per_trigger=max_files_per_trigger)


def _drain(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def land_arrivals(spark: SparkSession, data_dir: str, folder: str, since: str | None = None, until: str | None = None) -> None:
    """Add the topic's messages with a broker time from `since` to before `until` (UTC) to a landing folder."""
    arrived = tables.messages(spark, data_dir)
    if since:
        arrived = arrived.where(F.col("timestamp") >= parse_event_time(F.lit(since)))
    if until:
        arrived = arrived.where(F.col("timestamp") < parse_event_time(F.lit(until)))
    arrived.write.mode("append").parquet(folder)


def run_to_parquet(spark: SparkSession, df: DataFrame, label: str) -> str:
    """Append a stream to a new Parquet sink until the input is drained; return the sink path."""
    base = run_dir(spark, label)
    _drain(jobs.start_stream(df, sink="parquet", path=f"{base}/table", checkpoint=f"{base}/checkpoint"))
    return f"{base}/table"


def run_to_history(spark: SparkSession, df: DataFrame, label: str, mode: str) -> str:
    """Run a stream whose every micro-batch is stored under its batch id; return the history path."""
    base = run_dir(spark, label)
    _drain(jobs.start_stream(df, sink="batches", mode=mode, checkpoint=f"{base}/checkpoint",
                             batch_writer=jobs.history_writer(f"{base}/history")))
    return f"{base}/history"


def stream_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed message decoded into typed fields, its key text and broker lineage."""
    path = run_to_parquet(spark, decode_messages(message_stream(spark, data_dir)), "stream-decoded")
    return spark.read.parquet(path)


def stream_valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events with broker lineage, appended to a Parquet table by a stream."""
    valid = jobs.valid_events(decode_messages(message_stream(spark, data_dir)))
    return spark.read.parquet(run_to_parquet(spark, valid, "stream-valid-events"))


def stream_rejected_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid events with reason and lineage, in a dead-letter table with its own checkpoint."""
    rejected = jobs.rejected_events(decode_messages(message_stream(spark, data_dir)))
    return spark.read.parquet(run_to_parquet(spark, rejected, "stream-rejected-events"))


def _status_totals_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.running_status_totals(message_stream(spark, data_dir))


def stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per status, emitting every group each trigger; the last emission."""
    history = spark.read.parquet(run_to_history(spark, _status_totals_stream(spark, data_dir),
                                                "stream-totals-complete", mode="complete"))
    last = history.select(F.max("batch_id")).scalar()
    return history.filter(F.col("batch_id") == last).select(*TOTALS_COLUMNS)


def stream_totals_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running totals per status emitted only for changed groups, replayed into the final table."""
    history = spark.read.parquet(run_to_history(spark, _status_totals_stream(spark, data_dir),
                                                "stream-totals-update", mode="update"))
    return jobs.replay_updates(history).select(*TOTALS_COLUMNS)


def stream_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages read, valid and invalid counts, and micro-batches of one stream run."""
    base = run_dir(spark, "stream-run-report")
    _drain(jobs.start_stream(message_stream(spark, data_dir), sink="batches",
                             checkpoint=f"{base}/checkpoint",
                             batch_writer=jobs.batch_stats_writer(f"{base}/stats")))
    return jobs.run_report(spark.read.parquet(f"{base}/stats"))


def stream_batch_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each micro-batch emitted: valid events per status, and both modes of the totals.

    Rows with output 'valid_events' summarise that batch's own events per
    status; rows with output 'totals_update' or 'totals_complete' are the
    cumulative totals the aggregate emitted in that batch.
    """
    valid = jobs.valid_events(decode_messages(message_stream(spark, data_dir)))
    events = spark.read.parquet(run_to_history(spark, valid, "stream-history-events", mode="append"))
    summarized = (events.groupBy("batch_id", "status")
                  .agg(F.count("transaction_id").alias("transaction_count"),
                       exact_sum_decimal("amount").alias("_s"),
                       F.count(F.lit(1)).alias("_n"))
                  .select(F.lit("valid_events").alias("output"), "batch_id", "status", "transaction_count",
                          round_half_up(F.col("_s")).alias("total_amount"),
                          exact_average(F.col("_s"), F.col("_n")).alias("avg_amount")))
    outputs = [summarized]
    for mode in ("update", "complete"):
        hist = spark.read.parquet(run_to_history(spark, _status_totals_stream(spark, data_dir),
                                                 f"stream-history-{mode}", mode=mode))
        outputs.append(hist.select(F.lit(f"totals_{mode}").alias("output"), "batch_id", *TOTALS_COLUMNS))
    result = outputs[0]
    for df in outputs[1:]:
        result = result.unionByName(df)
    return result


def stream_console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each micro-batch on the console (untruncated, 20 rows): valid events, then running totals.

    Returns the valid events computed in batch from the same messages, since
    the console keeps nothing to read back.
    """
    base = run_dir(spark, "stream-console")
    valid = jobs.valid_events(decode_messages(message_stream(spark, data_dir)))
    _drain(jobs.start_stream(valid, sink="console", checkpoint=f"{base}/events", num_rows=20))
    _drain(jobs.start_stream(_status_totals_stream(spark, data_dir), sink="console", mode="complete",
                             checkpoint=f"{base}/totals", num_rows=20))
    return jobs.valid_events(decode_messages(tables.messages(spark, data_dir)))


def stream_province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals per province over the newest versions so far, kept through a stop and a restart.

    The topic arrives in two portions. The stream stops after the first and goes
    on from its checkpoint with the second, whose newer versions revise the totals.
    """
    base = run_dir(spark, "stream-province-totals")
    customer_master(spark, data_dir).select("customer_id", "province").write.parquet(f"{base}/customers")
    for since, until in ((None, MID_YEAR), (MID_YEAR, None)):
        land_arrivals(spark, data_dir, f"{base}/landing", since, until)
        _drain(revisions.keep_province_totals(
            decode_messages(landed_stream(spark, f"{base}/landing")), spark.read.parquet(f"{base}/customers"),
            f"{base}/revenue", f"{base}/checkpoint"))
    return revisions.province_totals(spark, f"{base}/revenue")


def stream_restart_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid events of a topic whose stream stopped half way and went on from its checkpoint.

    Running totals per status are kept alongside; both streams stop and start
    again together, and the totals must equal those of the whole topic.
    """
    base = run_dir(spark, "stream-restart")
    for since, until in ((None, MID_YEAR), (MID_YEAR, None)):
        land_arrivals(spark, data_dir, f"{base}/landing", since, until)
        _drain(jobs.append_valid_events(landed_stream(spark, f"{base}/landing"), f"{base}/valid_events", f"{base}/checkpoints/valid"))
        _drain(jobs.keep_status_totals(landed_stream(spark, f"{base}/landing"), f"{base}/totals", f"{base}/checkpoints/totals"))
    history = spark.read.parquet(f"{base}/totals")
    last = history.where(F.col("batch_id") == history.select(F.max("batch_id")).scalar()).select(*TOTALS_COLUMNS)
    batch = status_totals(jobs.valid_events(decode_messages(tables.messages(spark, data_dir)))).select(*TOTALS_COLUMNS)
    if not last.exceptAll(batch).isEmpty() or not batch.exceptAll(last).isEmpty():
        raise RuntimeError("restarted running totals differ from totals over the whole topic")
    return spark.read.parquet(f"{base}/valid_events")


def stream_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid events of a stream that first starts at the topic's latest position.

    The first portion of the topic is there before that start, the second
    arrives while the stream runs, and the third while it is stopped.
    """
    base = run_dir(spark, "stream-from-latest")
    land_arrivals(spark, data_dir, f"{base}/landing", until=MID_YEAR)

    def start(trigger: str):
        return jobs.append_valid_events(landed_stream(spark, f"{base}/landing"), f"{base}/valid_events", f"{base}/checkpoint",
                                        trigger=trigger, starting="latest")

    running = start("1 second")
    try:
        land_arrivals(spark, data_dir, f"{base}/landing", MID_YEAR, AUTUMN)
        running.processAllAvailable()
    finally:
        running.stop()
    land_arrivals(spark, data_dir, f"{base}/landing", since=AUTUMN)
    _drain(start("available_now"))
    return spark.read.parquet(f"{base}/valid_events")


def publish_and_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the export to a topic and sort its events into valid and rejected ones, each in a table of its own."""
    base = run_dir(spark, "publish-and-stream")
    publish_to_folder(encode_messages(common.raw_transactions(spark, data_dir)), f"{base}/topic", PUBLISHED_TOPIC)
    decoded = decode_messages(landed_stream(spark, f"{base}/topic"))
    outputs = {"valid_events": valid_rows(decoded), "dead_letters": jobs.rejected_events(decoded)}
    queries = [jobs.start_stream(rows, sink="parquet", path=f"{base}/{name}", checkpoint=f"{base}/checkpoints/{name}")
               for name, rows in outputs.items()]
    for query in queries:
        _drain(query)
    valid, rejected = (spark.read.parquet(f"{base}/{name}") for name in outputs)
    return valid.withColumn("error_reason", F.lit(None).cast("string")).unionByName(rejected)


def stream_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid events of a topic that was read again from its start after the checkpoint was lost.

    The first portion of the topic fills the table. With a new checkpoint the
    stream meets it again, together with the second, and stores nothing twice.
    """
    base = run_dir(spark, "stream-replay")
    for run, since, until in (("first", None, MID_YEAR), ("replay", MID_YEAR, None)):
        land_arrivals(spark, data_dir, f"{base}/landing", since, until)
        events = jobs.valid_events(decode_messages(landed_stream(spark, f"{base}/landing")))
        _drain(jobs.start_stream(events, sink="batches", checkpoint=f"{base}/checkpoints/{run}",
                                 batch_writer=jobs.once_writer(f"{base}/valid_events", run)))
    return spark.read.parquet(f"{base}/valid_events").select(*events.columns)
