"""Plan assertions: the strategies the jobs promise are the ones Spark runs."""

from pyspark.sql import functions as F

from paylens.operators import joins
from paylens.operators.aggregates import totals
from paylens.operators.layout import redistribute
from paylens.session import reused, skew_session
from paylens.sources.generate import generate_customers, generate_transactions
from tests.plans import count_of, plan_text


def test_prepartitioned_totals_shuffle_once(spark):
    tx = generate_transactions(spark, 20_000, 500, partitions=4)
    text = plan_text(totals(redistribute(tx, n=8, by=["customer_id"]), by=["customer_id"]))
    assert count_of(text, "Exchange") == 1


def test_runtime_split_divides_the_hot_partition(spark):
    child = skew_session(spark, factor=2, threshold="16KB", advisory="16KB")
    facts = generate_transactions(child, 100_000, 2_000, partitions=8, hot_share=0.6)
    dim = generate_customers(child, 2_000)
    joined = joins.enrich(facts, dim, strategy="merge")
    text = plan_text(joined)
    assert "SortMergeJoin" in text and "skew=true" in text
    assert joined.count() == 100_000


def test_reused_reads_the_cached_copy(spark):
    df = generate_transactions(spark, 10_000, 100, partitions=2).groupBy("customer_id").agg(F.sum("amount"))
    with reused(df) as kept:
        assert kept.is_cached
        assert "InMemoryTableScan" in plan_text(kept.filter("customer_id <> 'x'"))
    assert not df.is_cached
