from paylens.operators.quality import valid_rows
from paylens.operators.versions import MESSAGE_VERSION_ORDER, keep_latest
from tests.plans import plan_text
from tests.rows import transactions, tx_row


# All rows here are made up (see tests.rows).


def latest_of(spark, rows, partitions=1):
    df = transactions(spark, rows).repartition(partitions)
    return {r.transaction_id: r for r in keep_latest(valid_rows(df)).collect()}


def test_invalid_newest_version_leaves_older_valid_one(spark):
    got = latest_of(spark, [tx_row("T1", "C1", 10.0, "PENDING", u="2025-03-01 10:05:00"),
                            tx_row("T1", "C1", -1.0, "FAILED", u="2025-03-01 12:05:00")])
    assert got["T1"].amount == 10.0


def test_out_of_order_versions_and_null_update_time(spark):
    rows = [tx_row("T1", "C1", 3.0, u="2025-03-03 00:00:00"), tx_row("T1", "C1", 1.0, u="2025-03-01 00:00:00"),
            tx_row("T1", "C1", 9.0, u=None), tx_row("T1", "C1", 2.0, u="2025-03-02 00:00:00")]
    for parts in (1, 3, 8):
        assert latest_of(spark, rows, parts)["T1"].amount == 3.0


def test_equal_update_times_pick_the_same_row_under_any_partitioning(spark):
    rows = [tx_row("T1", "C1", 5.0, "PENDING", t="2025-03-01 09:00:00", u="2025-03-01 11:00:00"),
            tx_row("T1", "C1", 5.0, "SUCCESS", t="2025-03-01 09:00:00", u="2025-03-01 11:00:00"),
            tx_row("T1", "C1", 4.0, "SUCCESS", t="2025-03-01 10:00:00", u="2025-03-01 11:00:00")]
    picks = {tuple(latest_of(spark, rows, p)["T1"]) for p in (1, 2, 5)}
    assert len(picks) == 1
    assert picks.pop()[2] == 4.0  # the later transaction_time wins the tie


def test_null_ids_form_one_key(spark):
    got = latest_of(spark, [tx_row(None, "C1", 1.0, u="2025-03-01 00:00:00"),
                            tx_row(None, "C2", 2.0, u="2025-03-02 00:00:00")])
    assert list(got) == [None] and got[None].amount == 2.0


def test_exact_repeats_count_once(spark):
    row = tx_row("T1", "C1", 1.0)
    assert len(latest_of(spark, [row] * 5, 4)) == 1


def test_message_order_collapses_retries(spark):
    from paylens.sources.schemas import LINEAGE_COLUMNS, TRANSACTION_COLUMNS
    base = tx_row("T1", "C1", 1.0)
    rows = [(*base, "topic", 0, 5, base[5]), (*base, "topic", 1, 2, base[5]), (*base, "topic", 1, 7, base[5])]
    df = spark.createDataFrame(rows, ", ".join(
        f"{c} {t}" for c, t in zip(TRANSACTION_COLUMNS + LINEAGE_COLUMNS,
                                   ["string", "string", "double", "string", "timestamp", "timestamp", "string",
                                    "string", "int", "bigint", "timestamp"])))
    kept = keep_latest(df, order_by=MESSAGE_VERSION_ORDER).collect()
    assert len(kept) == 1 and (kept[0].kafka_partition, kept[0].kafka_offset) == (1, 7)


def test_dedup_plan_limits_rows_before_the_shuffle(spark):
    df = keep_latest(transactions(spark, [tx_row("T1", "C1", 1.0)]))
    plan = plan_text(df, executed=False)
    assert "WindowGroupLimit" in plan and "Partial" in plan
