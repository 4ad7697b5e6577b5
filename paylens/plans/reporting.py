"""Customer and province reporting over the cleaned transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.money import exact_sum_decimal
from paylens.operators import aggregates, ordering
from paylens.operators.joins import enrich
from paylens.operators.layout import redistribute
from paylens.operators.versions import expand_latest
from paylens.plans import common
from paylens.session import ensure_checkpoint_dir, reused

TOP_N_PER_PROVINCE = 3
TOP_CUSTOMERS = 10


def global_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and exact amount of all valid rows."""
    return aggregates.totals(common.valid_transactions(spark, data_dir),
                             count_name="rows", sum_name="total_amount")


def group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and exact amount per customer reference, as stored."""
    return aggregates.totals(common.valid_transactions(spark, data_dir), by=["customer_id"])


def prepartitioned_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """group_totals over rows first hashed by customer id into 8 partitions.

    The aggregation reuses that layout, so the job shuffles once.
    """
    valid = redistribute(common.valid_transactions(spark, data_dir), n=8, by=["customer_id"])
    return aggregates.totals(valid, by=["customer_id"])


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct customer reference in the export, null included."""
    return aggregates.distinct_keys(common.raw_transactions(spark, data_dir), "customer_id")


def _customer_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.measures_per_customer(common.latest_transactions(spark, data_dir),
                                            common.customer_dimension(spark, data_dir))


def customer_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer of the mapped latest facts: transactions with an id, exact amount, SUCCESS count."""
    return aggregates.customer_report(_customer_measures(spark, data_dir), latest=False)


def customer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """customer_totals plus each customer's latest transaction (by time, ties to the larger id)."""
    return aggregates.customer_report(_customer_measures(spark, data_dir))


def latest_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mapped customer's latest transaction by time, ties to the larger id."""
    latest = expand_latest(_customer_measures(spark, data_dir))
    return latest.drop("total_transactions", "total_amount", "success_count", "_rows")


def top_customers_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three largest customers by total amount in each province, ties sharing a rank."""
    exact = _customer_measures(spark, data_dir).drop("_rows", "_latest")
    ranked = ordering.top_n_per_group(exact, n=TOP_N_PER_PROVINCE)
    return ranked.withColumn("total_amount", F.col("total_amount").cast("double"))


def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten customers with the largest total amount."""
    order = [F.col("total_amount").desc_nulls_last(), F.col("customer_id").asc_nulls_first(),
             F.col("customer_name").asc_nulls_first(), F.col("province").asc_nulls_first()]
    top = ordering.top_k(_customer_measures(spark, data_dir).drop("_rows", "_latest"), order, k=TOP_CUSTOMERS)
    return top.withColumns({"position": F.col("position").cast("int"), "total_amount": F.col("total_amount").cast("double")})


def _customer_province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and exact amount of valid facts per (customer_id, province), reduced before the join."""
    measures = aggregates.measures_per_customer(common.valid_transactions(spark, data_dir),
                                                common.customer_dimension(spark, data_dir))
    return measures.groupBy("customer_id", "province").agg(
        F.sum("_rows").alias("n_tx"), F.sum("total_amount").alias("_total"))


def _valid_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(common.valid_transactions(spark, data_dir), common.customer_dimension(spark, data_dir))


def province_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid facts joined to customers, totalled per (customer, province), then per province."""
    return _customer_province_totals(spark, data_dir).groupBy("province").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("n_tx").alias("n_tx"),
        F.sum("_total").cast("double").alias("total_amount"))


def province_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and row count per province from valid amounts above 100,000."""
    return aggregates.province_revenue(_valid_joined(spark, data_dir), min_amount=100_000.0)


def monthly_province_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (yyyy-MM month of order_date, province) of mapped rows: rows, exact amount, SUCCESS count."""
    return aggregates.monthly_province_revenue(common.mapped(spark, data_dir))


def unmapped_customer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer reference of the unmatched latest facts: rows, exact amount, first and last time."""
    # totalled first, so that a frequent reference is one row when customers are looked up
    totals = aggregates.totals_by_reference(common.latest_transactions(spark, data_dir))
    return totals.join(common.raw_customers(spark, data_dir).select("customer_id"), "customer_id", "left_anti")


def daily_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (order_date, status) of the latest valid versions: rows and exact amount."""
    return aggregates.daily_status_totals(common.latest_transactions(spark, data_dir))


def _remaining_tie_breakers():
    """The other columns, so rows tied on the business keys still get a repeatable order."""
    return [F.col(c).asc_nulls_last() for c in ("status", "transaction_time", "order_date")]


def number_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each customer's valid rows numbered by amount descending, then id, then newest update."""
    order = [F.col("amount").desc_nulls_last(), F.col("transaction_id").asc_nulls_last(),
             F.col("updated_at").desc_nulls_last(), *_remaining_tie_breakers()]
    return ordering.number_rows(common.valid_transactions(spark, data_dir), "customer_id", order, name="rn")


def global_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows by amount descending (NaN, then +Infinity, first; null last), with positions."""
    order = [F.col("amount").desc_nulls_last(), F.col("transaction_id").asc_nulls_last(),
             F.col("updated_at").desc_nulls_last(), F.col("customer_id").asc_nulls_last(),
             *_remaining_tie_breakers()]
    return ordering.with_global_position(common.raw_transactions(spark, data_dir), order)


def cache_reuse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three answers from one computation of the joined per-customer totals.

    The per-(customer, province) totals are persisted once and read by all
    three results: the group count, totals per province and the ten largest
    customers. The small combined answer is checkpointed to the shared work
    folder, after which the cached totals are released.
    """
    ensure_checkpoint_dir(spark)
    totals = _customer_province_totals(spark, data_dir)
    with reused(totals) as per_customer:
        group_count = per_customer.agg(
            F.lit("group_count").alias("result"),
            F.lit(None).cast("string").alias("customer_id"),
            F.lit(None).cast("string").alias("province"),
            F.count(F.lit(1)).alias("n_tx"),
            F.sum("_total").alias("_total"))
        province = per_customer.groupBy("province").agg(
            F.sum("n_tx").alias("n_tx"), F.sum("_total").alias("_total")).select(
            F.lit("province_total").alias("result"), F.lit(None).cast("string").alias("customer_id"),
            "province", "n_tx", "_total")
        top = per_customer.orderBy(F.col("_total").desc(), F.col("customer_id").asc(),
                                   F.col("province").asc_nulls_first()).limit(TOP_CUSTOMERS).select(
            F.lit("top_customer").alias("result"), "customer_id", "province", "n_tx", "_total")
        answer = (group_count.unionByName(province).unionByName(top)
                  .select("result", "customer_id", "province", F.col("n_tx").cast("long").alias("n_tx"),
                          F.col("_total").cast("double").alias("total_amount")))
        return answer.checkpoint(eager=True)


# Province spellings that differ only in case, Unicode composition or
# surrounding spaces compare equal under this collation.
PLACE_COLLATION = "UNICODE_CI"


def province_revenue_by_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """province_revenue with the spellings of one place merged, largest revenue first.

    Valid facts above 100,000 joined to customers are totalled per stored
    province, then per place: the trimmed province under a case- and
    Unicode-form-insensitive collation (null and blank provinces form the
    null place). place is the spelling with the most transactions; spellings
    counts the stored spellings merged.
    """
    joined = _valid_joined(spark, data_dir).filter(F.col("amount") > F.lit(100_000.0))
    per_spelling = joined.groupBy("province").agg(
        F.count(F.lit(1)).alias("n_tx"), exact_sum_decimal("amount").alias("_total"))
    key = F.when(F.trim("province") != F.lit(""), F.collate(F.trim("province"), PLACE_COLLATION))
    per_place = per_spelling.groupBy(key.alias("_place")).agg(
        F.max_by("province", F.struct("n_tx", "province")).alias("place"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_total").cast("double").alias("total_amount"),
        F.sum("n_tx").alias("n_tx"),
    )
    return (per_place.withColumn("place", F.when(F.col("_place").isNotNull(), F.col("place")))
            .orderBy(F.col("total_amount").desc(), F.col("place").asc_nulls_last())
            .select("place", "spellings", "total_amount", "n_tx"))
