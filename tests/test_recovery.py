"""Dead letters and unmatched transactions that get a second chance. All rows here are made up."""

import json

import pytest

from paylens.plans import cleaning, recovery, streams
from tests.rows import customers, messages, multiset, transactions, tx_row
from tests.test_audits import write_tables

AMOUNTS = {"12.50": 12.5, " 7 ": 7.0, "-3": None, "0": None, "1e3": None, "1,000": None, "": None, "5.": None, "\t5": None, "9\n": None}


def body(amount, customer="C1"):
    return json.dumps({"transaction_id": "T", "customer_id": customer, "amount": amount, "status": "SUCCESS",
                       "transaction_time": "2025-03-01 00:00:00", "updated_at": "2025-03-01 00:00:00", "order_date": "2025-03-01"})


@pytest.fixture()
def topic(spark, scratch):
    values = [*map(body, AMOUNTS), body("5", " "), body(5.0), body(-5.0), body({"x": "5"}), body(None), None, "{", body("12.50") + "x"]
    rows = [("k", v, 0, i, "2025-03-01 00:00:00") for i, v in enumerate(values)]
    return write_tables(spark, f"{scratch}/tables", msgs=messages(spark, [*rows, rows[0]]).coalesce(1))  # the first landed twice


def test_amounts_sent_as_text_are_recovered_once(spark, topic, scratch):
    out = f"{scratch}/out"
    recovered = recovery.dead_letter_recovery(spark, topic, out)
    assert sorted((r.kafka_offset, r.amount) for r in recovered.collect()) == [(0, 12.5), (0, 12.5), (1, 7.0)]
    for _ in range(2):
        recovery.recover_dead_letters(spark, out)
        valid = spark.read.parquet(f"{out}/valid_events")
        assert sorted(r.kafka_offset for r in valid.collect()) == [0, 0, 1, len(AMOUNTS) + 1]
        rejected = streams.stream_rejected_events(spark, topic)
        rest = spark.read.parquet(f"{out}/still_rejected").select(*rejected.columns)
        assert multiset(rest) == multiset(rejected.where("kafka_offset > 1"))


def test_references_are_repaired(spark, scratch):
    found = ["c1", " C1 ", "\tc1", "C1 ", " c1\n"]
    facts = [tx_row(f"T{i}", c, 1.0) for i, c in enumerate([*found, "C1", "c 1", "C7", "\t", "C1x"])]
    tables = write_tables(spark, f"{scratch}/tables", tx=transactions(spark, facts),
                          cust=customers(spark, [("C1", "a", "p", None), ("C1", "b", "q", None), ("c7", "c", "q", None)]))
    got = recovery.unmapped_recovery(spark, tables, f"{scratch}/out")
    assert sorted((r.transaction_id, r.stored_customer_id, r.customer_id) for r in got.collect()) == [
        (f"T{i}", c, "C1") for i, c in enumerate(found)]
    rest = spark.read.parquet(f"{scratch}/out/still_unmapped")
    assert {r.transaction_id for r in rest.collect()} == {"T6", "T7", "T8", "T9"}
    assert got.count() + rest.count() == cleaning.unmapped_rows(spark, tables).count()
