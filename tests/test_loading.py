"""The standing table of latest transactions, delivery by delivery. All rows here are made up."""

from paylens.plans import common, loading
from paylens.sources.schemas import TRANSACTION_SCHEMA
from paylens.sources.standing import StandingTable
from tests.rows import multiset, transactions, tx_row


def table_in(spark, folder):
    return StandingTable(spark, f"{folder}/latest_transactions", TRANSACTION_SCHEMA)


def test_the_last_state_is_that_of_the_whole_export(spark, tiny_dir, scratch):
    report = loading.incremental_load(spark, tiny_dir, scratch).collect()
    current = table_in(spark, scratch).current()
    assert multiset(current) == multiset(common.latest_transactions(spark, tiny_dir).select(*current.columns))
    assert sum(r.arrived_rows for r in report) == common.raw_transactions(spark, tiny_dir).count()
    assert sum(r.inserted for r in report) == report[-1].standing_rows == current.count()
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert rejected.count() == sum(r.rejected_rows for r in report) and rejected.where("error_reason IS NULL").isEmpty()


def test_merging_again_changes_nothing(spark, scratch):
    table = table_in(spark, scratch)
    first = transactions(spark, [tx_row("T1", "C1", 10.0), tx_row("T1", "C1", 10.0), tx_row(None, "C1", 1.0), tx_row("T2", "", 5.0)])
    second = transactions(spark, [tx_row("T1", "C1", 12.0, u="2025-03-02 00:00:00"), tx_row("T3", "C3", 3.0),
                                  tx_row(None, "C2", 2.0, u="2025-01-01 00:00:00"), tx_row("T1", "C1", -1.0, u="2025-04-01 00:00:00")])
    merge = [tuple(loading.merge_delivery(table, d, f"{scratch}/rejected")) for d in (first, second, second, first)]
    assert merge == [(4, 1, 2, 0, 2, 11.0), (4, 1, 1, 1, 3, 16.0), (4, 1, 0, 0, 3, 16.0), (4, 1, 0, 0, 3, 16.0)]
    assert {(r.transaction_id, r.amount) for r in table.current().collect()} == {("T1", 12.0), (None, 1.0), ("T3", 3.0)}


def test_an_unfinished_version_is_passed_over(spark, scratch):
    table = table_in(spark, scratch)
    assert table.current().isEmpty()
    assert table.replace(transactions(spark, [tx_row("T1", "C1", 10.0)])) == 1
    # as a writer leaves it that was stopped: files, but no mark that they are complete
    transactions(spark, [tx_row("T2", "C2", 1.0)]).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{scratch}/latest_transactions/version=000002")
    assert [r.transaction_id for r in table.current().collect()] == ["T1"]
    assert table.replace(table.current()) == 3


def test_an_empty_export(spark, scratch):
    transactions(spark, []).write.parquet(f"{scratch}/transaction_records.parquet")
    assert loading.incremental_load(spark, scratch, f"{scratch}/out").isEmpty()
