from pyspark.sql import functions as F

from paylens.sources.generate import generate_customers, generate_transactions, inject_defects
from paylens.sources.schemas import CUSTOMER_SCHEMA, TRANSACTION_COLUMNS
from tests.rows import transactions, tx_row


def test_inject_defects_rules(spark):
    ids = [1, 2, 3, 4, 5, 6, 7, 27, 10]
    clean = transactions(spark, [tx_row(f"T{k:012d}", "C1", 100.0) for k in ids])
    out = inject_defects(clean).collect()
    by = {}
    for r in out:
        by.setdefault(int(r.transaction_id[1:]), []).append(r)
    assert by[1][0].customer_id is None and by[2][0].customer_id == "  " and by[5][0].customer_id == "XC1"
    assert by[3][0].amount == 0.0 and by[4][0].amount == -100.0 and by[4][0].customer_id is None
    assert by[6][0].amount is None
    assert sorted((r.amount, r.status) for r in by[7]) == [(100.0, "SUCCESS"), (110.0, "SUCCESS")]
    assert sorted(r.amount for r in by[27]) == [-1.0, 100.0, 110.0]
    assert len(by[10]) == 1 and by[10][0].amount == 100.0
    assert len(out) == len(ids) + 3


def test_generated_tables(spark):
    c = generate_customers(spark, 100)
    assert c.schema.names == CUSTOMER_SCHEMA.names and c.select("customer_id").distinct().count() == 100
    t = generate_transactions(spark, 20000, 100, partitions=4, hot_share=0.6)
    assert t.schema.names == TRANSACTION_COLUMNS
    share = t.filter(F.col("customer_id") == "C000000000").count() / 20000
    assert 0.55 < share < 0.65 and t.filter("amount < 10000 OR amount > 5000000").count() == 0
