import json
import os
import unicodedata
from paylens.sources.schemas import CUSTOMER_SCHEMA, MESSAGE_SCHEMA, TRANSACTION_SCHEMA
from tests.rows import customers, messages, tx_row


def write_tables(spark, folder, tx=None, cust=None, msgs=None):
    """Store made-up tables under the names the jobs read."""
    os.makedirs(folder, exist_ok=True)
    (tx if tx is not None else spark.createDataFrame([], TRANSACTION_SCHEMA)).write.parquet(
        f"{folder}/transaction_records.parquet")
    (cust if cust is not None else spark.createDataFrame([], CUSTOMER_SCHEMA)).write.parquet(
        f"{folder}/customer_records.parquet")
    (msgs if msgs is not None else spark.createDataFrame([], MESSAGE_SCHEMA)).write.parquet(
        f"{folder}/transaction_messages.parquet")
    return folder


def _event(tid):
    return json.dumps({"transaction_id": tid, "customer_id": "C1", "amount": 1.0, "status": "SUCCESS",
                       "transaction_time": "2025-03-01 00:00:00", "updated_at": "2025-03-01 00:00:00",
                       "order_date": "2025-03-01"})


def test_province_revenue_by_place_merges_spellings(spark, scratch):
    from paylens.plans.reporting import province_revenue_by_place
    name = "Đà Nẵng"
    cust = customers(spark, [("C1", "a", name, None), ("C2", "b", unicodedata.normalize("NFD", name), None),
                             ("C3", "c", name.upper() + " ", None), ("C4", "d", "Huế", None), ("C5", "e", "", None),
                             ("C6", "f", None, None)])
    tx = spark.createDataFrame([tx_row("T1", "C1", 200000.0), tx_row("T2", "C1", 300000.0),
                                tx_row("T3", "C2", 150000.0), tx_row("T4", "C3", 100001.0),
                                tx_row("T5", "C4", 500000.0), tx_row("T6", "C5", 200000.0),
                                tx_row("T7", "C6", 300000.0), tx_row("T8", "C1", 99999.0)], TRANSACTION_SCHEMA)
    folder = write_tables(spark, f"{scratch}/t", tx=tx, cust=cust)
    got = [(r.place, r.spellings, r.total_amount, r.n_tx) for r in province_revenue_by_place(spark, folder).collect()]
    assert got == [(name, 3, 750001.0, 4), ("Huế", 1, 500000.0, 1), (None, 2, 500000.0, 2)]
