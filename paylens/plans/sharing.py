"""Copies of the data for people who must not learn who the customers are."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.pseudonyms import pseudonym
from paylens.plans import common
from paylens.plans.history import customer_master
from paylens.session import output_dir
from paylens.sources import files

#: The setting that holds the secret; Spark blanks out settings of such a name in its logs.
SECRET_KEY = "spark.paylens.pseudonym.secret"


def pseudonymised_export(spark: SparkSession, data_dir: str, out_dir: str | None = None, secret: str | None = None) -> DataFrame:
    """The latest valid transactions and the customers, with pseudonyms for their ids and without names.

    Exports made with one secret fit together. It is `secret`, else the session's
    spark.paylens.pseudonym.secret, else a new one that nobody keeps. out_dir, or
    pseudonymised-export in the work folder, gets the tables transactions and customers.
    """
    key = (secret or spark.conf.get(SECRET_KEY, None) or secrets.token_hex(32)).encode()
    out = (out_dir or output_dir(spark, "pseudonymised-export")).rstrip("/")
    customer = pseudonym("customer_id", key, "customer").alias("customer_ref")
    files.write_parquet(customer_master(spark, data_dir).select(customer, "province", "created_at"), f"{out}/customers")
    files.write_parquet(common.latest_transactions(spark, data_dir).select(
        pseudonym("transaction_id", key, "transaction").alias("transaction_ref"), customer, "amount", "status", "transaction_time",
        "updated_at", "order_date"), f"{out}/transactions")
    return files.read_parquet(spark, f"{out}/transactions")
