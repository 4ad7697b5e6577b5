import json

from pyspark.sql import functions as F

from paylens.operators.aggregates import status_totals
from paylens.sources.messages import decode_messages
from paylens.streaming import jobs
from paylens.streaming.sources import landed_stream
from tests.rows import messages

TOTALS = ["status", "transaction_count", "total_amount", "avg_amount"]


def event(tid, cid, amount, status, t="2025-02-01 10:00:00"):
    """A made-up transaction event as the producer would publish it."""
    return json.dumps({"transaction_id": tid, "customer_id": cid, "amount": amount, "status": status,
                       "transaction_time": t, "updated_at": t, "order_date": t[:10]})


# Three made-up arrivals; the second carries no PENDING row, the third has a deliberately
# truncated message and a null one.
BATCHES = [
    [("T1", event("T1", "C1", 10.0, "SUCCESS")), ("T2", event("T2", "C2", 0.33, "PENDING")),
     ("T3", event("T3", "", 4.0, "FAILED"))],
    [("T4", event("T4", "C1", 2.0, "SUCCESS")), ("T1", event("T1", "C1", 10.0, "SUCCESS"))],
    [("T5", event("T5", "C9", 1.02, "PENDING")), ("T6", '{"transaction_id": "T6", "amount": 3'),
     (None, None)],
]


def land(spark, folder, batch_index):
    rows = [(k, v, batch_index % 3, 100 * batch_index + i, f"2025-02-01 10:0{batch_index}:0{i}")
            for i, (k, v) in enumerate(BATCHES[batch_index])]
    messages(spark, rows).coalesce(1).write.mode("append").parquet(folder)


def all_messages(spark):
    rows = [(k, v, b % 3, 100 * b + i, f"2025-02-01 10:0{b}:0{i}")
            for b, batch in enumerate(BATCHES) for i, (k, v) in enumerate(batch)]
    return messages(spark, rows)


def drain(query):
    query.awaitTermination()
    assert query.exception() is None


def stream(spark, folder):
    return landed_stream(spark, folder, max_files_per_trigger=1)


def test_valid_events_and_dead_letters_split_every_message(spark, scratch):
    landing = f"{scratch}/landing"
    for b in range(3):
        land(spark, landing, b)
    drain(jobs.append_valid_events(stream(spark, landing), f"{scratch}/valid", f"{scratch}/ck/valid"))
    rejected = jobs.rejected_events(decode_messages(stream(spark, landing)))
    drain(jobs.start_stream(rejected, sink="parquet", path=f"{scratch}/dead", checkpoint=f"{scratch}/ck/dead"))
    valid = spark.read.parquet(f"{scratch}/valid")
    dead = spark.read.parquet(f"{scratch}/dead")
    assert valid.count() == 5  # T1 twice (a producer retry passes), T2, T4, T5
    assert valid.filter("transaction_id = 'T1'").count() == 2
    assert {r.error_reason for r in dead.collect()} == {"MISSING_CUSTOMER_ID", "MISSING_CUSTOMER_ID;INVALID_AMOUNT"}
    assert dead.count() == 3 and valid.count() + dead.count() == sum(len(b) for b in BATCHES)
    assert valid.columns[-4:] == ["kafka_topic", "kafka_partition", "kafka_offset", "kafka_timestamp"]


def _history(spark, scratch, landing, mode):
    drain(jobs.keep_status_totals(stream(spark, landing), f"{scratch}/{mode}", f"{scratch}/ck/{mode}", mode=mode))
    return spark.read.parquet(f"{scratch}/{mode}")


def test_update_mode_omits_unchanged_groups_and_complete_repeats_them(spark, scratch):
    landing = f"{scratch}/landing"
    for b in range(3):
        land(spark, landing, b)
    update = _history(spark, scratch, landing, "update")
    complete = _history(spark, scratch, landing, "complete")
    batches = sorted(r.batch_id for r in complete.select("batch_id").distinct().collect())
    assert len(batches) == 3
    second = batches[1]
    assert update.filter((F.col("batch_id") == second) & (F.col("status") == "PENDING")).count() == 0
    assert complete.filter((F.col("batch_id") == second) & (F.col("status") == "PENDING")).count() == 1
    final_update = jobs.replay_updates(update).select(*TOTALS)
    final_complete = complete.filter(F.col("batch_id") == batches[-1]).select(*TOTALS)
    batch = status_totals(jobs.valid_events(decode_messages(all_messages(spark))))
    for got in (final_update, final_complete):
        assert sorted(map(tuple, got.collect())) == sorted(map(tuple, batch.collect()))
    pending = {r.status: r for r in batch.collect()}["PENDING"]
    assert pending.total_amount == 1.35 and pending.avg_amount == 0.68  # 0.675 rounds half up


def test_restart_appends_only_new_rows_and_totals_continue(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, 0)
    land(spark, landing, 1)
    drain(jobs.append_valid_events(stream(spark, landing), f"{scratch}/valid", f"{scratch}/ck/valid"))
    drain(jobs.keep_status_totals(stream(spark, landing), f"{scratch}/tot", f"{scratch}/ck/tot"))
    first = spark.read.parquet(f"{scratch}/valid").count()
    land(spark, landing, 2)
    drain(jobs.append_valid_events(stream(spark, landing), f"{scratch}/valid", f"{scratch}/ck/valid"))
    drain(jobs.keep_status_totals(stream(spark, landing), f"{scratch}/tot", f"{scratch}/ck/tot"))
    valid = spark.read.parquet(f"{scratch}/valid")
    assert first == 4 and valid.count() == 5  # only T5 is new
    assert valid.groupBy("kafka_partition", "kafka_offset").count().filter("count > 1").count() == 0
    hist = spark.read.parquet(f"{scratch}/tot")
    last = hist.filter(F.col("batch_id") == hist.agg(F.max("batch_id")).first()[0]).select(*TOTALS)
    batch = status_totals(jobs.valid_events(decode_messages(all_messages(spark))))
    assert sorted(map(tuple, last.collect())) == sorted(map(tuple, batch.collect()))


def test_run_report_counts_messages_and_batches(spark, scratch):
    landing = f"{scratch}/landing"
    for b in range(3):
        land(spark, landing, b)
    drain(jobs.start_stream(stream(spark, landing), sink="batches", checkpoint=f"{scratch}/ck/report",
                            batch_writer=jobs.batch_stats_writer(f"{scratch}/stats")))
    row = jobs.run_report(spark.read.parquet(f"{scratch}/stats")).first()
    assert row.input_rows == 8 and row.valid_rows + row.invalid_rows == 8 and row.batches == 3


def test_console_sink_runs_to_the_end(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, 0)
    valid = jobs.valid_events(decode_messages(stream(spark, landing)))
    drain(jobs.start_stream(valid, sink="console", checkpoint=f"{scratch}/ck/console", num_rows=20))


def test_console_shows_the_first_rows_of_each_batch(spark, scratch, capsys):
    rows = [(f"T{i}", event(f"T{i}", "C1", 1.0, f"S{i % 40}"), 0, i, "2025-02-01 10:00:00") for i in range(200)]
    for batch_id in range(2):  # the second batch arrives after a stop
        messages(spark, rows).repartition(4).write.mode("append").parquet(f"{scratch}/landing")
        landed = landed_stream(spark, f"{scratch}/landing")
        for name, rows_shown, mode in (("events", jobs.valid_events(decode_messages(landed)), "append"),
                                       ("totals", jobs.running_status_totals(landed), "update")):
            drain(jobs.start_stream(rows_shown, sink="console", mode=mode, checkpoint=f"{scratch}/ck/{name}", num_rows=20))
            shown = capsys.readouterr().out
            assert f"Batch: {batch_id}" in shown and "only showing top 20 rows" in shown
            cells = [[c.strip() for c in line.split("|")[1:-1]] for line in shown.splitlines() if line.startswith("|")][1:]
            assert len(cells) == 20
            if name == "totals":  # groups that were not shown before must have been kept as well
                assert {c[1] for c in cells} == {str(5 * (batch_id + 1))}


def test_empty_input_gives_empty_outputs_with_schemas(spark):
    decoded = decode_messages(messages(spark, []))
    assert jobs.valid_events(decoded).count() == 0
    assert "error_reason" in jobs.rejected_events(decoded).columns
    assert status_totals(jobs.valid_events(decoded)).columns == TOTALS


def test_processing_time_trigger_runs_until_stopped(spark, scratch):
    landing = f"{scratch}/landing"
    land(spark, landing, 0)
    query = jobs.append_valid_events(stream(spark, landing), f"{scratch}/valid", f"{scratch}/ck/valid",
                                     trigger="1 second")
    try:
        query.processAllAvailable()
        land(spark, landing, 1)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert spark.read.parquet(f"{scratch}/valid").count() == 4  # T1, T2 then T4 and T1's retry
