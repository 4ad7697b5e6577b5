"""Property test: distributed numbering equals the plain window on random rows."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from paylens.operators.ordering import number_rows, with_global_position
from paylens.session import scoped_conf

# made-up rows: few groups (so groups span partitions), small value range (so ties and copies occur)
ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.one_of(st.none(), st.integers(0, 5))),
                min_size=1, max_size=120)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=ROWS, partitions=st.integers(2, 12))
def test_number_rows_matches_window(spark, rows, partitions):
    df = spark.createDataFrame(rows, "g string, v int").repartition(3)
    order = [F.col("v").desc_nulls_last()]
    with scoped_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                             "spark.sql.shuffle.partitions": str(partitions)}):
        got = sorted(map(tuple, number_rows(df, "g", order).collect()), key=repr)
        positions = sorted(r.position for r in with_global_position(df, order).collect())
    want = sorted(map(tuple, df.withColumn("rn", F.row_number().over(
        Window.partitionBy("g").orderBy(*order))).collect()), key=repr)
    assert got == want
    assert positions == list(range(1, len(rows) + 1))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(sizes=st.lists(st.integers(1, 400), min_size=1, max_size=4), cap=st.integers(7, 150),
       parts=st.integers(1, 6))
def test_balanced_layout_gives_exact_file_counts(spark, sizes, cap, parts):
    import math
    import tempfile

    from paylens.operators.layout import balanced_for_files
    from paylens.operators.reconcile import partition_inventory
    from paylens.sources.files import write_parquet

    # made-up folders: folder i holds sizes[i] rows
    rows = [(f"f{i}", j) for i, n in enumerate(sizes) for j in range(n)]
    df = spark.createDataFrame(rows, "folder string, j int").repartition(parts)
    path = tempfile.mkdtemp(prefix="paylens-layout-") + "/out"
    write_parquet(balanced_for_files(df, ["folder"], cap), path, partition_by=["folder"], max_rows_per_file=cap)
    got = {r.folder: (r.rows, r.files) for r in partition_inventory(spark, path, "folder").collect()}
    assert got == {f"f{i}": (n, math.ceil(n / cap)) for i, n in enumerate(sizes)}


TEXT = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs", "Cc"),
                                                             whitelist_characters="\t\n\r"), max_size=30))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=30))
def test_csv_round_trip_keeps_any_text(spark, values):
    import tempfile

    from pyspark.sql.types import StringType, StructField, StructType

    from paylens.sources.files import read_csv, write_csv

    schema = StructType([StructField("a", StringType()), StructField("b", StringType())])
    df = spark.createDataFrame(values, schema)
    path = tempfile.mkdtemp(prefix="paylens-csv-") + "/out"
    write_csv(df, path)
    back = read_csv(spark, path, schema, multi_line=True)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


AMOUNTS = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64),
                    st.integers(-10**9, 10**9).map(lambda c: c / 100))
ANY_TEXT = st.one_of(st.none(), st.text(max_size=20).filter(lambda t: "\x00" not in t))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=st.lists(st.tuples(ANY_TEXT, ANY_TEXT, AMOUNTS, ANY_TEXT), min_size=1, max_size=25))
def test_encoded_messages_decode_to_the_row(spark, values):
    import datetime as dt
    import math

    from paylens.sources.messages import decode_messages, encode_messages
    from paylens.sources.schemas import MESSAGE_SCHEMA, TRANSACTION_SCHEMA

    when = dt.datetime(2025, 5, 6, 7, 8, 9, tzinfo=dt.timezone.utc)
    # made-up transactions with arbitrary text; times fixed, one row without times
    rows = [(tid, cid, amt, status, when if i % 2 else None, when, "2025-05-06") for i, (tid, cid, amt, status)
            in enumerate(values)]
    df = spark.createDataFrame(rows, TRANSACTION_SCHEMA)
    landed = [(r.key, r.value, "t", 0, i, when) for i, r in enumerate(encode_messages(df).collect())]
    decoded = decode_messages(spark.createDataFrame(landed, MESSAGE_SCHEMA)).collect()
    back = sorted((tuple(r[c] for c in TRANSACTION_SCHEMA.fieldNames()) for r in decoded), key=repr)

    def finite(x):
        return x if x is not None and math.isfinite(x) else None

    def naive(x):  # collected times are naive UTC wall-clock (the session zone is UTC)
        return x.replace(tzinfo=None) if x is not None else None

    want = sorted(((t, c, finite(a), s, naive(tt), naive(u), d) for t, c, a, s, tt, u, d in rows), key=repr)
    assert back == want


def test_the_next_row_is_found_across_partitions(spark):
    """One id holds most rows and so spans several partitions of the layout."""
    frame = spark.range(0, 5000, 1, 8).select(F.when(F.col("id") % 10 == 0, F.concat(F.lit("g"), F.col("id") % 70)).alias("g"), "id")
    with scoped_conf(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        got = number_rows(frame, "g", [F.col("id").asc()], following={"id": "next"}).withColumn("part", F.spark_partition_id()).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.g, []).append((r.rn, r.id, r.next))
    for rows in groups.values():
        rows.sort()
        assert [r[0] for r in rows] == list(range(1, len(rows) + 1))
        assert [r[2] for r in rows] == [r[1] for r in rows[1:]] + [None]
    assert len({r.part for r in got if r.g is None}) > 1
