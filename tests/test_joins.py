from pyspark.sql import functions as F

from paylens.operators import joins
from paylens.operators.reconcile import join_audit
from paylens.plans.joining import adaptive_join
from paylens.session import scoped_conf
from tests.plans import count_of, plan_text
from tests.rows import customers, multiset, transactions, tx_row

# Made-up facts and customers: a hot id, null, blank, case, padding, orphan and tab references,
# a customer with no name, one with no province, and one registered twice.
FACT_ROWS = [tx_row(f"T{i}", "C1" if i % 3 else f"C{i % 7}", float(i + 1)) for i in range(60)] + [
    tx_row("T900", None, 1.0), tx_row("T901", "  ", 2.0), tx_row("T902", "c1", 3.0), tx_row("T903", " C1", 4.0),
    tx_row("T904", "X9", 5.0), tx_row("T905", "\t", 6.0)]
DIM_ROWS = [("C1", "Hoa", "Hue", "2024-01-01 00:00:00"), ("C2", None, "Vinh", "2024-01-02 00:00:00"),
            ("C3", "Lan", None, None), ("C4", "Mai", "", "2024-01-03 00:00:00"),
            ("C5", "Son", "Hue", "2024-01-04 00:00:00"), ("C5", "Son", "Da Lat", "2024-05-04 00:00:00"),
            ("C6", "Tam", "Hue", "2024-01-05 00:00:00")]


def facts(spark):
    return transactions(spark, FACT_ROWS)


def dim(spark):
    return customers(spark, DIM_ROWS)


def brute_inner(spark):
    """The inner join's rows by a loop over all pairs."""
    people = dim(spark).collect()
    return sorted(((f.customer_id, f.transaction_id, *f[2:], *d[1:]) for f in facts(spark).collect() for d in people
                   if f.customer_id is not None and f.customer_id == d.customer_id), key=repr)


def test_key_first_then_fact_then_dimension_columns(spark):
    out = joins.enrich(facts(spark), dim(spark))
    assert out.columns == ["customer_id", "transaction_id", "amount", "status", "transaction_time", "updated_at",
                           "order_date", "customer_name", "province", "created_at"]


def test_inner_join_matches_exact_ids_only(spark):
    ids = {r.customer_id for r in joins.enrich(facts(spark), dim(spark)).collect()}
    assert ids <= {"C1", "C2", "C3", "C4", "C5", "C6"}
    # a re-registered customer yields one row per registration
    assert joins.enrich(facts(spark).filter("customer_id = 'C5'"), dim(spark)).count() == 2 * len(
        [r for r in FACT_ROWS if r[1] == "C5"])


def test_strategies_give_the_inner_join_rows(spark):
    expected = brute_inner(spark)
    assert multiset(joins.enrich(facts(spark), dim(spark))) == expected
    for strategy in ("merge", "broadcast", "shuffle_hash"):
        assert multiset(joins.enrich(facts(spark), dim(spark), strategy=strategy)) == expected
    assert multiset(joins.salted_join(facts(spark), dim(spark), buckets=8)) == expected
    hot = spark.createDataFrame([("C1",)], "customer_id string")
    assert multiset(joins.salted_join(facts(spark), dim(spark), buckets=4, hot_keys=hot)) == expected
    assert multiset(joins.split_hot_join(facts(spark), dim(spark), hot)) == expected


def test_merge_strategy_shuffles_both_sides(spark):
    text = plan_text(joins.enrich(facts(spark), dim(spark), strategy="merge"))
    assert "SortMergeJoin" in text and count_of(text, "Exchange") >= 2


def test_broadcast_strategy_does_not_move_facts(spark):
    text = plan_text(joins.enrich(facts(spark), dim(spark), strategy="broadcast"))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert count_of(text, "ShuffleExchange") + count_of(text, "Exchange hashpartitioning") <= 1


def test_broadcast_over_the_limit_sends_slices(spark):
    sliced = joins.enrich(facts(spark), dim(spark), strategy="broadcast", broadcast_limit=10)
    text = plan_text(sliced)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
    assert multiset(sliced) == multiset(joins.enrich(facts(spark), dim(spark), strategy="merge"))


def test_hot_rows_spread_over_salts(spark):
    salted = facts(spark).withColumn("salt", joins.row_salt(facts(spark).columns, 8))
    assert salted.filter("customer_id = 'C1'").select("salt").distinct().count() > 1


def test_replicate_copies_each_row_once_per_salt(spark):
    rep = joins.replicate(dim(spark), 8)
    assert rep.count() == 8 * dim(spark).count()
    assert sorted(r.salt for r in rep.filter("customer_id = 'C1'").collect()) == list(range(8))


def test_hot_key_split_uses_broadcast_for_hot_rows(spark):
    hot = joins.hot_key_values(facts(spark), min_share=0.3)
    assert [r.customer_id for r in hot.collect()] == ["C1"]
    text = plan_text(joins.split_hot_join(facts(spark), dim(spark), hot))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" in text


def test_left_join_and_bypass_keep_every_fact(spark):
    left = joins.enrich(facts(spark), dim(spark), how="left")
    bypass = joins.bypass_blank_keys_join(facts(spark), dim(spark))
    assert multiset(left) == multiset(bypass)
    assert left.select("transaction_id").distinct().count() == len(FACT_ROWS)


def test_split_matches_counts_null_named_customer_as_mapped(spark):
    split = joins.split_matches(facts(spark), dim(spark))
    mapped_ids = {r.customer_id for r in split.mapped.collect()}
    assert "C2" in mapped_ids or not [r for r in FACT_ROWS if r[1] == "C2"]
    unmapped = {r.customer_id for r in split.unmapped.collect()}
    assert unmapped == {None, "  ", "c1", " C1", "X9", "\t", "C0"}
    assert split.unmapped.filter(F.col("customer_name").isNotNull()).count() == 0
    assert split.unmapped.columns == split.mapped.columns


def test_join_audit_reports_duplicate_dimension_ids(spark):
    row = join_audit(spark, facts(spark), dim(spark)).first()
    assert row.left_rows > row.fact_rows and not row.left_matches_facts
    assert row.inner_rows + row.unmapped_rows > row.fact_rows and not row.counts_add_up
    clean = join_audit(spark, facts(spark), dim(spark).filter("province <> 'Da Lat' OR province IS NULL")).first()
    assert clean.left_matches_facts and clean.inner_matches_mapped and clean.counts_add_up


def test_adaptive_join_settings_do_not_leak(spark, small_dir):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    before = spark.conf.get(key)
    joined = adaptive_join(spark, small_dir)
    assert joined.count() > 0
    assert spark.conf.get(key) == before == "false"
    assert joined.sparkSession.conf.get(key) == "true"


def test_skew_study_strategies_agree(spark, small_dir):
    from paylens.plans import common
    from paylens.plans.joining import study_skewed_join
    fact, d = common.valid_transactions(spark, small_dir), common.customer_dimension(spark, small_dir)
    study = study_skewed_join(fact, d, adaptive_join(spark, small_dir))
    rows = study.agreement.collect()
    assert {r.strategy for r in rows} == {"plain", "salted", "adaptive"}
    assert len({(r.rows, r.total_amount) for r in rows}) == 1
    assert study.hot_key.first().customer_id == "C000000042"
    assert study.partition_loads.first().largest_share > 1 / 8


def test_skip_blank_keys_for_inner_and_left(spark):
    inner = joins.enrich(facts(spark), dim(spark), skip_blank_keys=True)
    assert multiset(inner) == brute_inner(spark)
    left = joins.enrich(facts(spark), dim(spark), how="left", skip_blank_keys=True)
    assert multiset(left) == multiset(joins.enrich(facts(spark), dim(spark), how="left"))


def test_marked_join_audit_equals_key_count_audit(spark):
    from paylens.operators.reconcile import audit_marked_join
    marked = joins.left_join_marked(facts(spark), dim(spark))
    a = audit_marked_join(spark, facts(spark), dim(spark), marked).first()
    b = join_audit(spark, facts(spark), dim(spark)).first()
    assert tuple(a) == tuple(b)
    halves = joins.split_marked(marked)
    assert multiset(halves.mapped) == brute_inner(spark)


NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


def test_hot_facts_stay_where_they_are(spark):
    """Only the other facts and the customers are shuffled, also where Spark would broadcast nothing by itself."""
    fact = spark.range(2000).select(F.when(F.col("id") % 2 == 0, "hot").otherwise(F.concat(F.lit("c"), F.col("id") % 900)).alias("customer_id"), "id")
    dim = spark.createDataFrame([("hot", "a"), ("hot", "b"), *((f"c{i}", "x") for i in range(800))], "customer_id string, name string")
    with scoped_conf(spark, NO_AUTOMATIC_BROADCAST):
        for limit in (1 << 20, 30):  # the second sends the hot customer's two rows one by one
            joined = joins.split_hot_join(fact, dim, joins.hot_key_values(fact), broadcast_limit=limit)
            plan = plan_text(joined)
            assert count_of(plan, "SortMergeJoin") == 1
            assert count_of(plan, "Exchange") - count_of(plan, "BroadcastExchange") - count_of(plan, "ReusedExchange") == 2
            assert multiset(joined) == multiset(fact.join(dim, "customer_id"))


def test_unmatched_facts_need_no_aggregate(spark):
    """Spark splits a frequent key only where neither side of a join is an aggregate on it."""
    fact = spark.range(100).select(F.concat(F.lit("c"), F.col("id") % 9).alias("customer_id"), "id")
    dim = spark.createDataFrame([("c1", "a"), ("c1", "b"), ("c2", None)], "customer_id string, name string")
    with scoped_conf(spark, NO_AUTOMATIC_BROADCAST):
        unmapped = joins.split_matches(fact, dim).unmapped
        assert count_of(plan_text(unmapped), "Aggregate") == 0 and unmapped.count() == 78
