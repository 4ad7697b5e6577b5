from pyspark.sql import Window
from pyspark.sql import functions as F

from paylens.operators.ordering import _range_sorted, number_rows, top_k, with_global_position
from paylens.operators.ordering import top_n_per_group
from paylens.session import scoped_conf
from tests.plans import plan_text


def skewed_rows(spark, n=3000):
    """Made-up rows: a third on one group, many exact copies, null groups and null values."""
    base = spark.range(n).select(
        F.when(F.col("id") % 3 == 0, F.lit("HOT"))
         .when(F.col("id") % 11 == 0, F.lit(None))
         .otherwise(F.concat(F.lit("G"), (F.col("id") % 17).cast("string"))).alias("g"),
        F.when(F.col("id") % 5 == 0, F.lit(7.0)).when(F.col("id") % 13 == 0, F.lit(None))
         .otherwise((F.col("id") % 97).cast("double")).alias("v"),
        F.when(F.col("id") % 4 == 0, F.lit("same")).otherwise(F.col("id").cast("string")).alias("s"),
    )
    return base.repartition(7)


def test_number_rows_equals_window_row_number(spark):
    df = skewed_rows(spark)
    order = [F.col("v").desc_nulls_last(), F.col("s").asc_nulls_last()]
    got = number_rows(df, "g", order, name="rn")
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    # rows tied on every key may take their numbers in any order: compare (keys, rn) multisets
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_number_rows_gives_each_group_one_to_n(spark):
    df = skewed_rows(spark)
    got = number_rows(df, "g", [F.col("v").desc_nulls_last()], name="rn")
    per_group = got.groupBy("g").agg(F.count("*").alias("n"), F.min("rn").alias("lo"), F.max("rn").alias("hi"),
                                     F.count_distinct("rn").alias("d"))
    assert per_group.filter("lo <> 1 OR hi <> n OR d <> n").count() == 0


def test_number_rows_spreads_the_hot_group(spark):
    df = skewed_rows(spark)
    # without coalescing, so that these few rows keep the range partitioner's split
    with scoped_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        layout = _range_sorted(df, [F.col("g").asc_nulls_first(), F.col("v").desc_nulls_last()])
    # a third of the rows share one group, and copies share every key, yet they span several partitions
    assert layout.filter("g = 'HOT'").select("_part").distinct().count() > 1


def test_global_positions_follow_the_order(spark):
    df = skewed_rows(spark)
    order = [F.col("v").desc_nulls_last(), F.col("s").asc_nulls_last()]
    got = with_global_position(df, order)
    rows = got.collect()
    assert sorted(r.position for r in rows) == list(range(1, df.count() + 1))
    want = df.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("long"))
    # rows tied on the order may swap places, so the group that they belong to is left out
    assert sorted(map(tuple, got.select("position", "v", "s").collect()), key=repr) == \
        sorted(map(tuple, want.select("position", "v", "s").collect()), key=repr)
    by_pos = sorted(rows, key=lambda r: r.position)
    keys = [(-(r.v if r.v is not None else float("-inf")), r.s) for r in by_pos]
    assert keys == sorted(keys)


def test_top_k_numbers_and_breaks_ties(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 9.0), ("d", 1.0)], "k string, t double")
    got = top_k(df, [F.col("t").desc(), F.col("k").asc()], k=3).collect()
    assert [(r.position, r.k) for r in got] == [(1, "c"), (2, "a"), (3, "b")]
    assert top_k(df, [F.col("t").desc()], k=10).count() == 4


def test_top_n_per_group_keeps_ties_for_third(spark):
    df = spark.createDataFrame([("p", "a", 9.0), ("p", "b", 8.0), ("p", "c", 7.0), ("p", "d", 7.0), ("p", "e", 1.0),
                                (None, "f", 2.0)], "province string, customer_id string, total_amount double")
    got = top_n_per_group(df).collect()
    assert sorted(r.customer_id for r in got if r.province == "p") == ["a", "b", "c", "d"]
    assert [r.rank_in_province for r in got if r.province is None] == [1]
    assert "WindowGroupLimit" in plan_text(top_n_per_group(df), executed=False)


def test_numbering_across_many_partitions(spark):
    """With coalescing off, groups span several range partitions and the carried offsets are exercised."""
    df = skewed_rows(spark, 6000)
    order = [F.col("v").desc_nulls_last(), F.col("s").asc_nulls_last()]
    with scoped_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                             "spark.sql.shuffle.partitions": "16"}):
        got = number_rows(df, "g", order, name="rn").collect()
        positioned = with_global_position(df, order).collect()
    want = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, want), key=repr)
    assert sorted(r.position for r in positioned) == list(range(1, 6001))
    by_pos = sorted(positioned, key=lambda r: r.position)
    keys = [(-(r.v if r.v is not None else float("-inf")), r.s) for r in by_pos]
    assert keys == sorted(keys)
