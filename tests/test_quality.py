import math

from paylens.operators.quality import blank_to_null, rejected_rows, tag_errors, valid_rows
from tests.rows import multiset, transactions, tx_row

BOTH = "MISSING_CUSTOMER_ID;INVALID_AMOUNT"


def reasons(spark, rows):
    out = tag_errors(transactions(spark, rows)).select("transaction_id", "is_valid", "error_reason").collect()
    return {r.transaction_id: (r.is_valid, r.error_reason) for r in out}


def test_missing_customer_forms(spark):
    got = reasons(spark, [tx_row("T1", None, 5.0), tx_row("T2", "", 5.0), tx_row("T3", "   ", 5.0)])
    assert set(got.values()) == {(False, "MISSING_CUSTOMER_ID")}


def test_tab_and_padded_ids_are_present(spark):
    got = reasons(spark, [tx_row("T1", "\t", 5.0), tx_row("T2", " C1 ", 5.0), tx_row("T3", "c1", 5.0)])
    assert set(got.values()) == {(True, None)}


def test_invalid_amount_forms(spark):
    rows = [tx_row("T1", "C1", None), tx_row("T2", "C1", 0.0), tx_row("T3", "C1", -3.5),
            tx_row("T4", "C1", math.nan), tx_row("T5", "C1", math.inf), tx_row("T6", "C1", -math.inf)]
    assert set(reasons(spark, rows).values()) == {(False, "INVALID_AMOUNT")}


def test_both_rules_in_order(spark):
    got = reasons(spark, [tx_row("T1", " ", math.nan), tx_row("T2", None, None)])
    assert set(got.values()) == {(False, BOTH)}


def test_status_and_times_are_not_checked(spark):
    got = reasons(spark, [tx_row("T1", "C1", 1.0, status=None, t=None, u=None),
                          tx_row("T2", "C1", 1.0, status="success ")])
    assert set(got.values()) == {(True, None)}


def test_valid_and_rejected_split_the_input_exactly(spark):
    rows = [tx_row("T1", "C1", 1.0), tx_row("T1", "C1", 1.0), tx_row("T2", "", 1.0),
            tx_row("T3", "C2", None), tx_row(None, None, -1.0)]
    df = transactions(spark, rows)
    valid, rejected = valid_rows(df), rejected_rows(df)
    assert rejected.columns == df.columns + ["error_reason"]
    assert valid.count() + rejected.count() == df.count()
    assert multiset(valid.unionByName(rejected.drop("error_reason"))) == multiset(df)
    assert valid.count() == 2  # exact repeats stay


def test_blank_to_null_keeps_other_values(spark):
    df = blank_to_null(transactions(spark, [tx_row("T1", "  ", 1.0), tx_row("T2", "\t", 1.0),
                                            tx_row("T3", " C9 ", 1.0), tx_row("T4", "", 1.0)]))
    got = {r.transaction_id: r.customer_id for r in df.collect()}
    assert got == {"T1": None, "T2": "\t", "T3": " C9 ", "T4": None}


def test_empty_input_gives_empty_outputs(spark):
    df = transactions(spark, [])
    assert valid_rows(df).count() == 0 and rejected_rows(df).count() == 0
    assert "error_reason" in rejected_rows(df).columns


def test_filter_project_keeps_infinity_and_drops_nan(spark):
    from pyspark.sql import functions as F

    from paylens.operators.projection import filter_project
    df = transactions(spark, [tx_row("T1", "C1", 5000.0), tx_row("T2", "C1", math.nan),
                              tx_row("T3", "C1", math.inf), tx_row("T4", "C1", None), tx_row("T5", "C1", 10.0)])
    out = filter_project(df, where=(F.col("amount") > 1000) & ~F.isnan("amount"),
                         columns=["customer_id", "amount"], derived={"amount_k": F.col("amount") / 1000})
    assert out.columns == ["customer_id", "amount", "amount_k"]
    assert sorted(r.amount for r in out.collect()) == [5000.0, math.inf]
