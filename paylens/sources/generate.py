"""Generated tables for benchmarks and drills, and defect injection.

Every value is a function of the row id, so a recomputed partition gives the
same rows and other engines can reproduce the tables exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.sources.schemas import TRANSACTION_COLUMNS

# The first place takes half of the customers, the next half of the rest, and so on.
PLACES = ("Ha Noi", "Da Nang", "Hue", "Can Tho", "Vinh", "Da Lat", "Hai Phong", "Quy Nhon")
YEAR_START, YEAR_SECONDS = "2025-01-01 00:00:00", 365 * 86_400


def _uniform(*parts: Column) -> Column:
    """A repeatable number in [0, 1) drawn from the given values."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 40)) / float(1 << 40)


def _customer_key(number: Column) -> Column:
    return F.concat(F.lit("C"), F.lpad(number.cast("string"), 9, "0"))


def generate_customers(spark: SparkSession, n: int = 20_000, partitions: int | None = None) -> DataFrame:
    """Customers with the columns of the customer export, ids C000000000 and up, places skewed."""
    number = F.col("number")
    halvings = F.floor(-F.log2(1 - _uniform(number, F.lit("place"))))
    place = F.get(F.array(*map(F.lit, PLACES)), F.least(halvings, F.lit(len(PLACES) - 1)).cast("int"))
    registered = F.date_sub(F.lit("2025-01-01").cast("date"), (1 + 1_000 * _uniform(number, F.lit("day"))).cast("int"))
    return spark.range(0, n, numPartitions=partitions).withColumnRenamed("id", "number").select(
        _customer_key(number).alias("customer_id"), F.concat_ws(" ", F.lit("Customer"), number).alias("customer_name"),
        place.alias("province"), registered.cast("timestamp").alias("created_at"))


def generate_transactions(spark: SparkSession, n: int = 1_000_000, n_customers: int = 20_000,
                          partitions: int = 8, hot_share: float = 0.0) -> DataFrame:
    """Transactions with the columns of the transaction export.

    Busy customers come first: customer numbers follow the square of a uniform
    draw. A share of hot_share of the rows goes to customer 0 instead. Amounts
    spread over the orders of magnitude from 10,000 to 5,000,000.
    """
    number = F.col("number")
    pick = _uniform(number, F.lit("customer"))
    customer = F.floor(pick * pick * n_customers)
    if hot_share:
        customer = F.when(_uniform(number, F.lit("hot")) < hot_share, 0).otherwise(customer)
    luck = _uniform(number, F.lit("status"))
    when = F.timestamp_seconds(F.unix_timestamp(F.lit(YEAR_START)) + F.floor(_uniform(number, F.lit("time")) * YEAR_SECONDS))
    return spark.range(0, n, numPartitions=partitions).withColumnRenamed("id", "number").select(
        F.concat(F.lit("T"), F.lpad(number.cast("string"), 12, "0")).alias("transaction_id"),
        _customer_key(customer).alias("customer_id"),
        F.round(10_000 * F.pow(F.lit(500.0), _uniform(number, F.lit("amount"))), 2).alias("amount"),
        F.when(luck < 0.85, "SUCCESS").when(luck < 0.95, "FAILED").otherwise("PENDING").alias("status"),
        when.alias("transaction_time"), (when + F.expr("INTERVAL 5 MINUTES")).alias("updated_at"),
        F.date_format(when, "yyyy-MM-dd").alias("order_date"))


def _id_number(transaction_id: Column) -> Column:
    """The integer after the leading 'T' of an id, or null."""
    return F.substring(transaction_id, 2, 1_000_000).try_cast("long")


def inject_defects(df: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Add dirt to clean transactions by fixed arithmetic on the id number k.

    Each row is kept once, changed by k mod 100: customer null if 1 or 4, two
    spaces if 2, prefixed with 'X' (an orphan) if 5; amount 0 if 3, negated
    if 4, null if 6. Later versions of the changed row are added: where
    k mod 20 = 7, amount + 10, status SUCCESS, updated an hour later; where
    k mod 100 = 27, amount -1, status FAILED, updated two hours later.
    Rows whose id is null or not of the form T<digits> pass unchanged.
    """
    k = _id_number(F.col(key))
    r = F.pmod(k, F.lit(100))
    customer = (
        F.when(r.isin(1, 4), F.lit(None).cast("string"))
        .when(r == 2, F.lit("  "))
        .when(r == 5, F.concat(F.lit("X"), F.col("customer_id")))
        .otherwise(F.col("customer_id"))
    )
    amount = (
        F.when(r == 3, F.lit(0.0))
        .when(r == 4, -F.col("amount"))
        .when(r == 6, F.lit(None).cast("double"))
        .otherwise(F.col("amount"))
    )
    changed = df.withColumn("customer_id", customer).withColumn("amount", amount)

    def version(amount_expr: Column, status: str, hours: int) -> Column:
        return F.struct(
            amount_expr.alias("amount"),
            F.lit(status).alias("status"),
            (F.col("updated_at") + F.make_dt_interval(F.lit(0), F.lit(hours))).alias("updated_at"),
        )

    original = F.struct(F.col("amount"), F.col("status"), F.col("updated_at"))
    versions = F.array_compact(F.array(
        original,
        F.when(F.pmod(k, F.lit(20)) == 7, version(F.col("amount") + F.lit(10.0), "SUCCESS", 1)),
        F.when(r == 27, version(F.lit(-1.0), "FAILED", 2)),
    ))
    exploded = changed.select(*[c for c in df.columns if c not in ("amount", "status", "updated_at")],
                              F.explode(versions).alias("_v"))
    return exploded.select(
        *[F.col(f"_v.{c}").alias(c) if c in ("amount", "status", "updated_at") else F.col(c)
          for c in TRANSACTION_COLUMNS]
    )
