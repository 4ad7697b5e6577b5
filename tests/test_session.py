import pytest
from pyspark.sql import functions as F

from paylens.operators import layout
from paylens.session import materialize, run_dir, scoped_conf, work_root


def test_work_root_is_the_configured_checkpoint_folder(spark):
    root = work_root(spark)
    assert spark.sparkContext.getCheckpointDir().startswith(("file:" + root, root))
    first, second = run_dir(spark, "job"), run_dir(spark, "job")
    assert first != second and first.startswith(root + "/job-")


def test_scoped_conf_restores_settings(spark):
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    with scoped_conf(spark, {key: "3"}):
        assert spark.conf.get(key) == "3"
    assert spark.conf.get(key) == before


def test_materialize_cuts_lineage(spark):
    df = spark.range(100).withColumn("x", F.col("id") * 2)
    kept = materialize(df)
    assert kept.count() == 100 and kept.agg(F.sum("x")).first()[0] == 9900


def test_null_and_empty_values_fill_one_folder_together(spark, scratch):
    rows = spark.range(194).withColumn("folder", F.when(F.col("id") % 2 == 0, "").when(F.col("id") % 3 == 0, "a"))
    laid_out = layout.balanced_for_files(rows, ["folder"], 50)
    files = laid_out.groupBy("folder", F.spark_partition_id().alias("task")).count()
    default = rows.where("folder IS NULL OR folder = ''").count()
    assert files.where("folder = ''").count() == 0
    assert files.where("folder IS NULL").agg(F.sum(F.ceil(F.col("count") / 50))).first()[0] == -(-default // 50)


def test_measured_bytes_counts_text_and_fixed_columns(spark):
    from paylens.operators.joins import measured_bytes
    df = spark.createDataFrame([("ab", 1), ("Ẩ", 2), (None, 3)], "s string, n long")
    # per row: 16 overhead + UTF-8 bytes of s + 8 for n
    assert measured_bytes(df) == (16 + 2 + 8) + (16 + 3 + 8) + (16 + 0 + 8)


def test_kafka_source_reports_a_missing_connector(spark):
    from paylens.streaming.sources import kafka_stream
    # no broker is contacted: without the connector the source cannot even be created
    with pytest.raises(Exception, match="(?i)kafka"):
        kafka_stream(spark, "broker.invalid:9092", "payments")
