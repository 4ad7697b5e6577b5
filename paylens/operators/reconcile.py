"""Reconciliation checks, each returned as a small DataFrame rather than printed.

One-row results are assembled from scalar subqueries over aggregates, so no
intermediate count passes through Python and nothing is cross-joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.money import exact_sum_decimal
from paylens.operators.quality import tag_errors, valid_rows
from paylens.operators.versions import keep_latest


def _one_row(spark: SparkSession, *columns: Column) -> DataFrame:
    return spark.range(1).select(*columns)


def _struct_scalar(df: DataFrame, **named: Column) -> Column:
    """A one-row aggregate of df as a single struct-valued scalar subquery."""
    return df.agg(F.struct(*[c.alias(n) for n, c in named.items()])).scalar()


def verify_write(spark: SparkSession, written: DataFrame, path: str) -> DataFrame:
    """written (rows of the DataFrame), read_back (rows in the files at path), match."""
    n_written = written.select(F.count(F.lit(1))).scalar()
    n_read = spark.read.parquet(path).select(F.count(F.lit(1))).scalar()
    return _one_row(spark, n_written.alias("written"), n_read.alias("read_back"),
                    (n_written == n_read).alias("match"))


def key_match_counts(dim: DataFrame, on: str) -> DataFrame:
    """Per dimension key: how many dimension rows carry it (bounded by distinct keys)."""
    return dim.groupBy(on).agg(F.count(F.lit(1)).alias("_dim_rows"))


def join_audit(spark: SparkSession, fact: DataFrame, dim: DataFrame, on: str = "customer_id") -> DataFrame:
    """What an inner and a left join of fact to dim keep and lose, with conservation checks.

    Both sides are counted per key before they meet, so the counts of both joins
    come out of one left join of one row per key, with no fan-out and no
    frequent key. A key listed twice in the dimension makes left_rows exceed
    fact_rows.
    """
    matched = fact.groupBy(on).agg(F.count(F.lit(1)).alias("_n")).join(key_match_counts(dim, on), on=on, how="left")
    n, m = F.col("_n"), F.coalesce(F.col("_dim_rows"), F.lit(0))
    facts = _struct_scalar(
        matched,
        fact_rows=F.coalesce(F.sum(n), F.lit(0)),
        null_key_rows=F.sum(F.when(F.col(on).isNull(), n)),
        inner_rows=F.sum(n * m),
        left_rows=F.sum(n * F.greatest(m, F.lit(1))),
        mapped_rows=F.sum(F.when(m > 0, n * m)),
        unmapped_rows=F.sum(F.when(m == 0, n)),
    )
    dim_rows = dim.select(F.count(F.lit(1))).scalar()
    row = _one_row(spark, facts.alias("f"), dim_rows.alias("dimension_rows"))
    return row.select(
        F.col("f.fact_rows").alias("fact_rows"),
        "dimension_rows",
        F.coalesce(F.col("f.null_key_rows"), F.lit(0)).cast("long").alias("null_key_rows"),
        F.coalesce(F.col("f.inner_rows"), F.lit(0)).alias("inner_rows"),
        F.coalesce(F.col("f.left_rows"), F.lit(0)).alias("left_rows"),
        F.coalesce(F.col("f.mapped_rows"), F.lit(0)).alias("mapped_rows"),
        F.coalesce(F.col("f.unmapped_rows"), F.lit(0)).cast("long").alias("unmapped_rows"),
    ).select(
        "*",
        (F.col("left_rows") == F.col("fact_rows")).alias("left_matches_facts"),
        (F.col("inner_rows") == F.col("mapped_rows")).alias("inner_matches_mapped"),
        ((F.col("inner_rows") + F.col("unmapped_rows")) == F.col("fact_rows")).alias("counts_add_up"),
    )


def audit_marked_join(spark: SparkSession, fact: DataFrame, dim: DataFrame, marked: DataFrame,
                      on: str = "customer_id") -> DataFrame:
    """join_audit's row, counted from an existing marked left join (see joins.left_join_marked).

    The joined rows are counted as they are: left_rows all of them,
    inner_rows and mapped_rows those that found a dimension row, and
    unmapped_rows those that did not (one per unmatched fact).
    """
    from paylens.operators.joins import MATCHED

    facts = _struct_scalar(fact, fact_rows=F.count(F.lit(1)), null_key_rows=F.count_if(F.col(on).isNull()))
    joined = _struct_scalar(marked, left_rows=F.count(F.lit(1)), mapped_rows=F.count_if(F.col(MATCHED)),
                            unmapped_rows=F.count_if(~F.col(MATCHED)))
    dim_rows = dim.select(F.count(F.lit(1))).scalar()
    row = _one_row(spark, facts.alias("f"), joined.alias("j"), dim_rows.alias("dimension_rows"))
    return row.select(
        F.col("f.fact_rows").alias("fact_rows"),
        "dimension_rows",
        F.col("f.null_key_rows").alias("null_key_rows"),
        F.col("j.mapped_rows").alias("inner_rows"),
        F.col("j.left_rows").alias("left_rows"),
        F.col("j.mapped_rows").alias("mapped_rows"),
        F.col("j.unmapped_rows").alias("unmapped_rows"),
    ).select(
        "*",
        (F.col("left_rows") == F.col("fact_rows")).alias("left_matches_facts"),
        (F.col("inner_rows") == F.col("mapped_rows")).alias("inner_matches_mapped"),
        ((F.col("inner_rows") + F.col("unmapped_rows")) == F.col("fact_rows")).alias("counts_add_up"),
    )


def row_funnel(spark: SparkSession, tx: DataFrame, dim: DataFrame, on: str = "customer_id") -> DataFrame:
    """Rows at each cleaning stage: raw, rejected, valid, duplicates removed, latest, mapped, unmapped.

    Laws: raw = rejected + duplicates_removed + mapped_facts + unmapped_facts
    and valid = raw - rejected. A fact counts as mapped once, however many
    dimension rows share its key.
    """
    tagged = tag_errors(tx)
    stages = _struct_scalar(
        tagged,
        raw=F.count(F.lit(1)),
        rejected=F.count_if(~F.col("is_valid")),
        valid=F.count_if(F.col("is_valid")),
    )
    latest = keep_latest(valid_rows(tx))
    keys = dim.select(on).distinct().withColumn("_known", F.lit(True))
    flagged = latest.groupBy(on).agg(F.count(F.lit(1)).alias("_n")).join(keys, on=on, how="left")
    facts = _struct_scalar(
        flagged,
        latest=F.coalesce(F.sum("_n"), F.lit(0)),
        mapped=F.coalesce(F.sum(F.when(F.col("_known"), F.col("_n"))), F.lit(0)),
        unmapped=F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0)),
    )
    row = _one_row(spark, stages.alias("s"), facts.alias("f"))
    return row.select(
        F.col("s.raw").alias("raw_rows"),
        F.col("s.rejected").alias("rejected_rows"),
        F.col("s.valid").alias("valid_rows"),
        (F.col("s.valid") - F.col("f.latest")).alias("duplicates_removed"),
        F.col("f.latest").alias("latest_rows"),
        F.col("f.mapped").alias("mapped_facts"),
        F.col("f.unmapped").alias("unmapped_facts"),
    )


def compare_totals(spark: SparkSession, a: DataFrame, b: DataFrame, value: str = "amount",
                   rel: float = 1e-9) -> DataFrame:
    """Row counts and exact sums (finite values only) of two results, and whether they agree.

    Sums agree when |sum_a - sum_b| <= rel * max(|sum_a|, |sum_b|, 1).
    """
    sa = _struct_scalar(a, n=F.count(F.lit(1)), s=exact_sum_decimal(value).cast("double"))
    sb = _struct_scalar(b, n=F.count(F.lit(1)), s=exact_sum_decimal(value).cast("double"))
    row = _one_row(spark, sa.alias("a"), sb.alias("b")).select(
        F.col("a.n").alias("rows_a"), F.col("b.n").alias("rows_b"),
        F.col("a.s").alias("sum_a"), F.col("b.s").alias("sum_b"))
    scale = F.greatest(F.abs(F.coalesce("sum_a", F.lit(0.0))), F.abs(F.coalesce("sum_b", F.lit(0.0))), F.lit(1.0))
    close = F.abs(F.coalesce("sum_a", F.lit(0.0)) - F.coalesce("sum_b", F.lit(0.0))) <= F.lit(rel) * scale
    return row.withColumn("match", (F.col("rows_a") == F.col("rows_b")) & close)


def diff_totals(a: DataFrame, b: DataFrame, key: str = "customer_id", value: str = "amount",
                per_row_tol: float = 0.01) -> DataFrame:
    """Keys whose per-side row count or exact total disagree, or that one side lacks.

    A full outer join on null-safe key equality compares every key of either
    side (null is a key). Totals differ when |total_a - total_b| > tol * n_a.
    """
    ta = a.groupBy(key).agg(F.count(F.lit(1)).alias("n_a"), exact_sum_decimal(value).alias("_ta"))
    tb = (b.groupBy(key).agg(F.count(F.lit(1)).alias("n_b"), exact_sum_decimal(value).alias("_tb"))
          .withColumnRenamed(key, "_key_b"))
    joined = ta.join(tb, ta[key].eqNullSafe(tb["_key_b"]), "full_outer")
    absent = F.col("n_a").isNull() | F.col("n_b").isNull()
    differs = (F.col("n_a") != F.col("n_b")) | (
        F.abs(F.col("_ta") - F.col("_tb")) > F.lit(per_row_tol) * F.col("n_a"))
    return joined.filter(absent | differs).select(
        F.when(F.col("n_a").isNotNull(), F.col(key)).otherwise(F.col("_key_b")).alias(key),
        "n_a", F.col("_ta").cast("double").alias("total_a"),
        "n_b", F.col("_tb").cast("double").alias("total_b"),
    )


def partition_inventory(spark: SparkSession, path: str, by: list[str] | str = "province",
                        schema=None) -> DataFrame:
    """Per folder of a partitioned dataset: rows stored and data files holding them."""
    cols = [by] if isinstance(by, str) else list(by)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    data = reader.parquet(path)
    return data.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.col("_metadata.file_path")).alias("files"),
    )
