from paylens.operators.aggregates import customer_report, customer_summary, measures_per_customer
from paylens.operators.joins import enrich
from paylens.operators.ordering import top_n_per_group
from tests.plans import plan_text
from tests.rows import customers, multiset, transactions, tx_row


def test_measures_equal_those_of_the_joined_rows(spark):
    facts = transactions(spark, [tx_row("T1", "C1", 1.1), tx_row("T2", "C1", 2.2, "FAILED"), tx_row(None, "C2", 3.0),
                                 tx_row("T4", "C9", 4.0), tx_row("T5", None, 5.0)])
    # C1 is registered twice under one name and province, and once under another
    dim = customers(spark, [("C1", "An", "Hue", None), ("C1", "An", "Hue", "2024-01-01 00:00:00"),
                            ("C1", "An", "Vinh", None), ("C2", None, None, None)])
    assert multiset(customer_report(measures_per_customer(facts, dim))) == multiset(customer_summary(enrich(facts, dim)))


def test_facts_are_reduced_below_the_join(spark):
    facts, dim = transactions(spark, [tx_row("T1", "C1", 1.0)]), customers(spark, [("C1", "An", "Hue", None)])
    text = plan_text(measures_per_customer(facts, dim.hint("merge")))
    assert "Join" in text and text.index("Join") < text.rindex("partial_count")


def test_totals_a_cent_apart_rank_apart(spark):
    facts = transactions(spark, [tx_row("T1", "C1", 99_999_999_999_999.0), tx_row("T2", "C1", 1.01),
                                 tx_row("T3", "C2", 99_999_999_999_999.0), tx_row("T4", "C2", 1.02)])
    dim = customers(spark, [("C1", "An", "Hue", None), ("C2", "Ba", "Hue", None)])
    ranked = top_n_per_group(measures_per_customer(facts, dim)).collect()
    assert {r.customer_id: r.rank_in_province for r in ranked} == {"C2": 1, "C1": 2}
