from paylens.operators import reconcile
from paylens.operators.joins import enrich
from paylens.sources.files import write_parquet
from tests.rows import customers, transactions, tx_row

# Made-up transactions and customers covering versions, repeats, rejects, orphans and a re-registration.
TX = [
    tx_row("T1", "C1", 10.0, u="2025-03-01 10:00:00"), tx_row("T1", "C1", 20.0, u="2025-03-01 11:00:00"),
    tx_row("T1", "C1", 20.0, u="2025-03-01 11:00:00"), tx_row("T2", "C2", 5.0), tx_row("T3", "", 5.0),
    tx_row("T4", "C9", 7.0), tx_row("T5", "C1", -1.0), tx_row("T6", "C5", 3.0),
]
DIM = [("C1", "A", "Hue", None), ("C2", "B", "Vinh", None), ("C5", "E", "Hue", None), ("C5", "E", "Hanoi", None)]


def test_row_funnel_laws(spark):
    row = reconcile.row_funnel(spark, transactions(spark, TX), customers(spark, DIM)).first()
    assert (row.raw_rows, row.rejected_rows, row.valid_rows) == (8, 2, 6)
    assert (row.latest_rows, row.duplicates_removed, row.mapped_facts, row.unmapped_facts) == (4, 2, 3, 1)
    assert row.raw_rows == row.rejected_rows + row.duplicates_removed + row.mapped_facts + row.unmapped_facts


def test_row_funnel_on_empty_input(spark):
    row = reconcile.row_funnel(spark, transactions(spark, []), customers(spark, [])).first()
    assert tuple(row) == (0, 0, 0, 0, 0, 0, 0)


def test_compare_totals_agrees_for_equal_results(spark):
    a = enrich(transactions(spark, TX), customers(spark, DIM), strategy="merge")
    b = enrich(transactions(spark, TX), customers(spark, DIM), strategy="broadcast")
    row = reconcile.compare_totals(spark, a, b).first()
    assert row.match and row.rows_a == row.rows_b == 7  # T6 matches both C5 registrations
    off = reconcile.compare_totals(spark, a, b.limit(2)).first()
    assert not off.match


def test_diff_totals_reports_one_sided_and_differing_keys(spark):
    a = transactions(spark, [tx_row("T1", "C1", 10.0), tx_row("T2", "C2", 5.0), tx_row("T3", None, 1.0)])
    b = transactions(spark, [tx_row("T1", "C1", 10.004), tx_row("T2", "C2", 6.0), tx_row("T4", "C4", 1.0),
                             tx_row("T5", None, 1.0)])
    got = {r.customer_id: r for r in reconcile.diff_totals(a, b).collect()}
    assert set(got) == {"C2", "C4"}
    assert got["C4"].n_a is None and got["C4"].n_b == 1


def test_verify_write_counts_both_sides(spark, scratch):
    df = transactions(spark, TX)
    write_parquet(df, f"{scratch}/w")
    row = reconcile.verify_write(spark, df, f"{scratch}/w").first()
    assert (row.written, row.read_back, row.match) == (8, 8, True)
