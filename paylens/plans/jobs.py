"""The two end-to-end batch jobs: the cleaning pipeline and the raw join audit."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from paylens.operators import aggregates, joins, layout, quality, reconcile
from paylens.operators.versions import keep_latest
from paylens.plans import common
from paylens.operators.ordering import top_n_per_group
from paylens.plans.storage import PARTITION_COLUMN, mapped_read_schema
from paylens.session import materialize, output_dir
from paylens.sources import files

VERIFICATION_SCHEMA = StructType([
    StructField("dataset", StringType(), False),
    StructField("rows", LongType(), False),
    StructField("read_back", LongType(), False),
    StructField("match", BooleanType(), False),
])


def run_batch(spark: SparkSession, tx: DataFrame, customers: DataFrame, out_dir: str,
              rows_per_file: int = 1_000_000) -> DataFrame:
    """Validate, keep latest versions, enrich, summarise, rank; write five datasets and verify.

    Writes under out_dir (replacing earlier output): valid_transactions (one
    folder per province), error_records, unmapped_records, customer_summary
    and province_top_three. Returns one row per dataset with the rows
    written, the rows read back from the files, and whether they match.

    One left join with a match marker is stored in the checkpoint folder and split
    into mapped and unmapped rows, so the scan, the version shuffle and the join
    run once for all outputs, whichever executors are lost. The province folders get about rows_per_file rows per
    file, however skewed the provinces are. The writes run concurrently, and
    the ten verification counts run as one job of concurrent scalar subqueries.
    """
    out = out_dir.rstrip("/")
    latest = keep_latest(quality.valid_rows(tx))
    split = joins.split_marked(materialize(joins.left_join_marked(latest, joins.distinct_rows(customers))))
    exact = materialize(aggregates.measures_of_mapped(split.mapped))
    summary = aggregates.customer_report(exact)
    top_three = top_n_per_group(exact.drop("_rows", "_latest")).withColumn(
        "total_amount", F.col("total_amount").cast("double"))
    by_province = layout.spread_for_files(split.mapped, [PARTITION_COLUMN], rows_per_file)
    # name, rows as laid out for writing, partition columns, read-back schema, rows to count
    # (the layout for writing only moves rows, so the mapped rows are counted instead)
    outputs = [
        ("valid_transactions", by_province, [PARTITION_COLUMN], mapped_read_schema(), split.mapped),
        ("error_records", quality.rejected_rows(tx), None, None, None),
        ("unmapped_records", split.unmapped, None, None, None),
        ("customer_summary", summary, None, None, None),
        ("province_top_three", top_three, None, None, None),
    ]
    with ThreadPoolExecutor(max_workers=len(outputs)) as pool:
        list(pool.map(lambda o: files.write_parquet(o[1], f"{out}/{o[0]}", partition_by=o[2]), outputs))
    counts = [F.struct((rows if rows is not None else df).select(F.count(F.lit(1))).scalar().alias("rows"),
                       files.read_parquet(spark, f"{out}/{name}", schema)
                       .select(F.count(F.lit(1))).scalar().alias("read_back")).alias(name)
              for name, df, _, schema, rows in outputs]
    row = spark.range(1).select(*counts).first()
    report = [(name, row[name]["rows"], row[name]["read_back"], row[name]["rows"] == row[name]["read_back"])
              for name, *_ in outputs]
    return spark.createDataFrame(report, VERIFICATION_SCHEMA)


def batch_etl(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cleaning pipeline over the source tables; out_dir, or batch-etl in the work folder, gets the datasets."""
    return run_batch(spark, common.raw_transactions(spark, data_dir), common.raw_customers(spark, data_dir),
                     out_dir or output_dir(spark, "batch-etl"))


UNMAPPED_ORDER_COLUMNS = ["order_id", "customer_id", "amount", "status", "order_time"]


def run_join_audit(spark: SparkSession, orders: DataFrame, customers: DataFrame, out_dir: str) -> DataFrame:
    """Audit a join of raw orders to customers; write mapped and unmapped orders.

    Orders are taken as they are (no validation or version reduction) with
    blank customer references turned into null. Mapped orders are written
    with all order and customer columns; unmapped orders as order_id,
    customer_id, amount, status and order_time. One marked left join,
    stored once, feeds both writes and the audit counts. Returns the audit row.
    """
    out = out_dir.rstrip("/")
    orders = quality.blank_to_null(orders)
    marked = materialize(joins.left_join_marked(orders, customers))
    split = joins.split_marked(marked)
    writes = [(split.mapped, f"{out}/mapped_orders"), (split.unmapped.select(*UNMAPPED_ORDER_COLUMNS), f"{out}/unmapped_orders")]
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        list(pool.map(lambda w: files.write_parquet(*w), writes))
    return reconcile.audit_marked_join(spark, orders, customers, marked)


def join_audit_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The raw join audit over the source tables; out_dir, or join-audit in the work folder, gets the orders."""
    orders = (common.raw_transactions(spark, data_dir)
              .withColumnRenamed("transaction_id", "order_id")
              .withColumnRenamed("transaction_time", "order_time"))
    return run_join_audit(spark, orders, common.raw_customers(spark, data_dir), 
                          out_dir or output_dir(spark, "join-audit"))
