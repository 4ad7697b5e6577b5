"""Running totals that count each transaction once, over made-up messages."""

import json
import re

import pytest

from paylens.sources.messages import decode_messages
from paylens.streaming import revisions
from paylens.streaming.sources import landed_stream
from tests.plans import plan_text
from tests.rows import messages


def event(tid, cid, amount, status="SUCCESS", updated="2025-02-01 10:00:00", day="2025-02-01"):
    return tid, json.dumps({"transaction_id": tid, "customer_id": cid, "amount": amount, "status": status,
                            "transaction_time": f"{day} 09:00:00", "updated_at": updated, "order_date": day})


# The second portion raises T1, moves T2 to another day, repeats T3 and brings an old version of T4.
PORTIONS = [
    [event("T1", "C1", 10.0, "PENDING"), event("T2", "C1", 5.0), event("T3", "C2", 1.5), event("T4", "C2", 7.0, updated="2025-02-03 00:00:00"),
     event("T5", "C9", 3.0), event("T6", "C9", 4.0), event(None, "C1", 1.0)],
    [event("T1", "C1", 12.0, updated="2025-02-02 00:00:00"), event("T2", "C1", 5.0, updated="2025-02-02 00:00:00", day="2025-02-02"),
     event("T3", "C2", 1.5), event("T4", "C2", 6.0), event("T5", "C1", 3.0, updated="2025-02-02 00:00:00"), ("x", "{"),
     event(None, "C2", 2.0, updated="2025-02-02 00:00:00"), event("T7", "", 9.0)],
]


def test_totals_follow_revisions_through_a_restart(spark, scratch):
    customers = spark.createDataFrame([("C1", "Huế"), ("C2", None), ("C3", "Huế")], "customer_id string, province string")
    customers.write.parquet(f"{scratch}/customers")
    seen = []
    for number, portion in enumerate([*PORTIONS, PORTIONS[1]]):  # the last portion is landed twice
        rows = [(key, value, 0, 100 * number + i, f"2025-02-0{number + 1} 12:00:00") for i, (key, value) in enumerate(portion)]
        messages(spark, rows).write.mode("append").parquet(f"{scratch}/landing")
        revisions.keep_province_totals(decode_messages(landed_stream(spark, f"{scratch}/landing")),
                                       spark.read.parquet(f"{scratch}/customers"), f"{scratch}/revenue", f"{scratch}/checkpoint",
                                       ).awaitTermination()
        seen.append({(r.order_date, r.province): (r.n_tx, r.total_amount, r.success_count)
                     for r in revisions.province_totals(spark, f"{scratch}/revenue").collect()})
        unknown = {r.transaction_id for r in revisions.unknown_customers(spark, f"{scratch}/revenue").collect()}
        assert unknown == ({"T5", "T6"} if number == 0 else {"T6"})
    assert seen[0] == {("2025-02-01", "Huế"): (3, 16.0, 2), ("2025-02-01", None): (2, 8.5, 2)}
    assert seen[1] == seen[2] == {("2025-02-01", "Huế"): (2, 15.0, 2), ("2025-02-02", "Huế"): (1, 5.0, 1),
                                  ("2025-02-01", None): (3, 10.5, 3)}


def test_customers_too_many_to_broadcast_give_the_same_provinces(spark):
    events = spark.createDataFrame([(f"T{i}", f"C{i % 3}", i) for i in range(60)], "transaction_id string, customer_id string, kafka_offset long")
    customers = spark.createDataFrame([("C0", "Huế"), ("C1", None)], "customer_id string, province string")
    both = [sorted(map(repr, revisions.with_province(events, customers, limit).select("transaction_id", "province", "known").collect()))
            for limit in (1 << 20, 1)]
    assert both[0] == both[1] and len(both[0]) == 60


@pytest.mark.parametrize("few_bytes", [-1, 1 << 20])
def test_changes_of_a_batch_come_from_its_newer_versions_without_python_steps(spark, monkeypatch, few_bytes):
    def version(tid, updated, amount, batch_id):
        return updated, 1, 0, 1, tid, "C1", amount, "SUCCESS", "2025-02-01", "Huế", True, batch_id

    monkeypatch.setattr(revisions, "FEW_BYTES", few_bytes)
    stored = spark.createDataFrame([
        version("T1", 1, 1.0, 0), version("T1", 3, 3.0, 1), version("T1", 4, 4.0, 2),  # newer
        version("T2", 5, 5.0, 0), version("T2", 4, 4.0, 2),  # late
        version("T3", 1, 1.0, 1), version("T3", 1, 9.0, 2),  # the same message again, with other facts
        version("T4", 1, 1.0, 1), version("T4", 2, 1.0, 2),  # newer, with the same facts
        version(None, 1, 1.0, 0), version(None, 2, 2.0, 2), version("T5", 1, 7.0, 2), version("T6", 1, 1.0, 1),
    ], f"{revisions.VERSION_TYPES}, batch_id long")
    changes = revisions.counted_changes(stored, 2)
    assert {(r.transaction_id, r.amount, r.change) for r in changes.collect()} == {
        ("T1", 3.0, -1), ("T1", 4.0, 1), (None, 1.0, -1), (None, 2.0, 1), ("T5", 7.0, 1)}
    assert not re.search("InPandas|InArrow|TransformWithState", plan_text(changes))
