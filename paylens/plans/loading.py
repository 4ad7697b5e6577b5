"""Loading the transaction export delivery by delivery into a standing table of latest valid versions."""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from paylens.functions.money import exact_sum_decimal
from paylens.functions.rules import error_reason, transaction_rules
from paylens.operators.quality import valid_rows
from paylens.operators.versions import TRANSACTION_VERSION_ORDER
from paylens.plans import common
from paylens.session import run_dir
from paylens.sources.schemas import TRANSACTION_SCHEMA
from paylens.sources.standing import StandingTable

REPORT = ("delivery string, arrived_rows long, rejected_rows long, inserted long, replaced long, standing_rows long, "
          "standing_amount double")


class Merged(NamedTuple):
    """What one delivery brought, what of it changed the table, and what the table holds since."""

    arrived_rows: int
    rejected_rows: int
    inserted: int
    replaced: int
    standing_rows: int
    standing_amount: float


def newest_with_delivery(standing: DataFrame, delivery: DataFrame) -> DataFrame:
    """One row per transaction id (null being one): its newest version, and whether the table had the id and this row.

    Rows are reduced before they move, so an id with many versions is no burden.
    Of equal versions the standing one counts, so a repeated delivery changes nothing.
    """
    rows = standing.withColumn("held", F.lit(True)).unionByName(valid_rows(delivery).withColumn("held", F.lit(False)))
    newest = F.max(F.struct(*TRANSACTION_VERSION_ORDER, "held")).alias("newest")
    return rows.groupBy("transaction_id").agg(newest, F.max("held").alias("known")).select("transaction_id", "newest.*", "known")


def merge_delivery(table: StandingTable, delivery: DataFrame, rejected_path: str) -> Merged:
    """Validate a delivery, keep its rejected rows with their reason, and merge the rest into the table.

    The merge is safe to repeat: after a failure, or with a delivery that was
    merged before, the table ends up with the same rows.
    """
    arrived, merged = Observation(), Observation()
    rows, one = delivery.withColumn("error_reason", error_reason(transaction_rules())), F.lit(1)
    (rows.observe(arrived, F.count(one).alias("all"), F.count("error_reason").alias("rejected"))
     .where("error_reason IS NOT NULL").write.mode("overwrite").parquet(rejected_path))
    table.replace(newest_with_delivery(table.current(), delivery).observe(
        merged, F.count(one).alias("rows"), exact_sum_decimal("amount").alias("amount"),
        F.count_if(~F.col("known")).alias("inserted"), F.count_if(F.col("known") & ~F.col("held")).alias("replaced")))
    came, now = arrived.get, merged.get
    return Merged(came["all"], came["rejected"], now["inserted"], now["replaced"], now["rows"], float(now["amount"] or 0))


def _month_of(micros: int | None) -> str | None:
    return None if micros is None else (dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=micros)).strftime("%Y-%m")


def _within(month: str | None) -> Column:
    """Rows whose updated_at lies in a UTC month, as a range that Parquet files can be skipped by."""
    if month is None:
        return F.col("updated_at").isNull()
    first = dt.datetime.strptime(month, "%Y-%m").replace(tzinfo=dt.timezone.utc)
    return (F.col("updated_at") >= F.lit(first)) & (F.col("updated_at") < F.lit((first + dt.timedelta(days=31)).replace(day=1)))


def incremental_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the export month by month of updated_at, rows without one first; what each delivery changed.

    out_dir, or a new folder under the work folder, gets the standing table (one
    version per delivery) and each delivery's rejected rows.
    """
    export, out = common.raw_transactions(spark, data_dir), (out_dir or run_dir(spark, "incremental-load")).rstrip("/")
    table = StandingTable(spark, f"{out}/latest_transactions", TRANSACTION_SCHEMA)
    # days since 1970 are the same in every session time zone, and few enough to list
    days = export.select(F.floor(F.unix_micros("updated_at") / 86_400_000_000).alias("day")).distinct().collect()
    months = {_month_of(None if row["day"] is None else row["day"] * 86_400_000_000) for row in days}
    report = []
    for month in sorted(months, key=lambda m: m or ""):
        merged = merge_delivery(table, export.where(_within(month)), f"{out}/rejected/delivery={month or 'undated'}")
        report.append((month, *merged))
    return spark.createDataFrame(report, REPORT)
