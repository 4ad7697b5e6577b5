"""Jobs about paying customers, on made-up rows."""

import os

from pyspark.sql import functions as F

from paylens.operators.ordering import running_totals
from paylens.plans import customers as jobs
from paylens.plans import history, sharing
from paylens.plans.common import latest_transactions
from paylens.session import scoped_conf
from tests.rows import customers, multiset, transactions, tx_row
from tests.test_audits import write_tables


def test_running_totals_cross_partitions(spark):
    """One group holds most rows, others sit between, and one key is null."""
    rows = [("hot" if i % 4 else (None, "a", "b")[i % 3], i // 100 if i % 7 else None, i, i % 11) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, part int, id int, v int").repartition(6)
    order = [F.col("part").asc_nulls_first(), F.col("id").asc()]
    with scoped_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        got = running_totals(df, {"whole": ["g"], "fine": ["g", "part"]}, order, {"v": F.col("v"), "n": F.lit(1)})
        assert got.withColumn("p", F.spark_partition_id()).where("g = 'hot'").select("p").distinct().count() > 1
    sums, expected = {}, []
    for g, part, i, v in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        for key in ((g,), (g, part)):
            total, n = sums.get(key, (0, 0))
            sums[key] = (total + v, n + 1)
        expected.append((g, part, i, v, sums[(g,)], sums[(g, part)]))
    found = [(r.g, r.part, r.id, r.v, tuple(r.whole), tuple(r.fine)) for r in got.collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_scores_follow_the_share_of_smaller_values(spark):
    for values in ([1], [1, 1, 1], [1, 2, 3, 4, 5], [1, 1, 1, 1, 9], [3, 1, 4, 1, 5, 9, 2, 6, 5, 3, 5]):
        df = spark.createDataFrame([(v,) for v in values], "v int")
        bounds = df.select(jobs.score_bounds(df, "v").alias("b")).first().b
        assert {v: 1 + sum(b <= v for b in bounds) for v in values} == {
            v: 1 + 5 * sum(x < v for x in values) // len(values) for v in values}


def test_statements_are_replaced_and_readable_by_month(spark, scratch):
    rows = [tx_row("T1", "C1", 10.0, t="2025-01-31 23:59:59"), tx_row("T2", "C1", 0.1, t="2025-02-01 00:00:00"),
            tx_row("T3", "C1", 0.2, t="2025-02-01 00:00:00"), tx_row("T4", "C1", 5.0, t=None), tx_row("T5", "C2", 5.0),
            tx_row("T6", "C1", 7.0, "FAILED")]
    known = customers(spark, [("C1", "An", "p", "2024-01-01 00:00:00"), ("C1", "Old", "q", "2023-01-01 00:00:00")])
    folder = write_tables(spark, f"{scratch}/t", tx=transactions(spark, rows), cust=known)
    for _ in range(2):
        got = jobs.customer_statements(spark, folder, f"{scratch}/out")
        assert sorted((r.transaction_id, r.month, r.line, r.opening_total, r.running_total) for r in got.collect()) == [
            ("T1", "2025-01", 1, 5.0, 15.0), ("T2", "2025-02", 1, 15.0, 15.1), ("T3", "2025-02", 2, 15.0, 15.3), ("T4", None, 1, 0.0, 5.0)]
    assert spark.read.parquet(f"{scratch}/out/month=2025-02").count() == 2
    assert {name for name in os.listdir(f"{scratch}/out") if name.startswith("month=")} == {
        "month=2025-01", "month=2025-02", "month=__HIVE_DEFAULT_PARTITION__"}


def test_pseudonyms_join_like_the_ids_and_hide_them(spark, tiny_dir, scratch):
    first = sharing.pseudonymised_export(spark, tiny_dir, f"{scratch}/one", secret="made up for this test")
    same = sharing.pseudonymised_export(spark, tiny_dir, f"{scratch}/two", secret="made up for this test")
    other = sharing.pseudonymised_export(spark, tiny_dir, f"{scratch}/three")
    assert multiset(first) == multiset(same)
    assert first.join(other, "customer_ref").isEmpty()
    latest, master = latest_transactions(spark, tiny_dir), history.customer_master(spark, tiny_dir)
    people = spark.read.parquet(f"{scratch}/one/customers")
    assert people.columns == ["customer_ref", "province", "created_at"] and people.count() == master.count()
    facts = ["amount", "status", "updated_at", "province", "created_at"]
    assert multiset(first.join(people, "customer_ref").select(facts)) == multiset(latest.join(master, "customer_id").select(facts))
    assert first.where("customer_ref IS NULL").count() == latest.where("customer_id IS NULL").count()
    assert first.where("transaction_ref IS NULL").count() == latest.where("transaction_id IS NULL").count()
    ids = {r[0] for r in latest.select("customer_id").union(latest.select("transaction_id")).collect()} - {None}
    assert not ids & {value for row in [*first.collect(), *people.collect()] for value in row}
