"""Physical layout: redistribution, partition inspection and balanced file layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paylens.session import materialize


def redistribute(df: DataFrame, n: int = 8, by: list[str] | None = None, shuffle: bool = True) -> DataFrame:
    """Change the number of partitions.

    by=None, shuffle=True: round-robin into exactly n partitions.
    by=[keys]: hash-partition so that equal keys (nulls equal) share a partition.
    shuffle=False: merge into at most n partitions without moving rows (coalesce).
    """
    if not shuffle:
        return df.coalesce(n)
    if by:
        return df.repartition(n, *by)
    return df.repartition(n)


def with_partition_id(df: DataFrame, name: str = "partition") -> DataFrame:
    """Each row with the 0-based index of the partition holding it."""
    return df.withColumn(name, F.spark_partition_id())


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows per (non-empty) partition of a DataFrame as it is laid out."""
    return df.groupBy(F.spark_partition_id().alias("partition")).agg(F.count(F.lit(1)).alias("rows"))


def _one_default_folder(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Empty partition values as null: a partitioned write puts both into its default folder."""
    texts = [f.name for f in df.schema.fields if f.name in partition_by and f.dataType == StringType()]
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in texts}) if texts else df


def balanced_for_files(df: DataFrame, partition_by: list[str], max_rows_per_file: int) -> DataFrame:
    """Lay rows out so a partitioned write makes the fewest files the row cap allows.

    Rows of each output folder are numbered 0..n-1 without moving them (a
    local sort by folder and per-partition offsets), cut into chunks of
    max_rows_per_file, and each chunk is sent whole to one task. A folder
    with a third of all rows is therefore written by many tasks in parallel,
    yet every file but the folder's last is full; write with
    maxRecordsPerFile = max_rows_per_file. The locally numbered rows are
    checkpointed first (an eager job), as the offsets and the rows are two
    branches that must see one layout.
    """
    df = _one_default_folder(df, partition_by)
    keys = [F.col(c) for c in partition_by]
    # checkpointed: the offsets and the rows must see the same partitions
    local = materialize(df.sortWithinPartitions(*partition_by)
                        .withColumn("_part", F.spark_partition_id())
                        .withColumn("_idx", F.monotonically_increasing_id()))
    stats = local.groupBy("_part", *partition_by).agg(
        F.min("_idx").alias("_first_idx"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy(*partition_by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    renamed = {c: f"_o{i}" for i, c in enumerate(partition_by)}
    offsets = stats.select(
        F.col("_part").alias("_o_part"),
        *[F.col(c).alias(alias) for c, alias in renamed.items()],
        "_first_idx",
        F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"),
    )
    cond = [F.col("_part") == F.col("_o_part")] + [F.col(c).eqNullSafe(F.col(a)) for c, a in renamed.items()]
    numbered = local.join(offsets, on=cond, how="inner").select(
        *df.columns, (F.col("_offset") + F.col("_idx") - F.col("_first_idx")).alias("_n"))
    chunk = F.floor(F.col("_n") / F.lit(max_rows_per_file))
    return numbered.repartition(*keys, chunk).drop("_n")


def spread_for_files(df: DataFrame, partition_by: list[str], target_rows_per_file: int) -> DataFrame:
    """Lay rows out so each output folder is written as about rows/target files.

    Folder sizes come from one aggregate (one row per folder). A folder of n rows is split
    over ceil(n / (0.9 * target)) hash buckets of its rows, and each bucket
    goes to one task: a hot folder is written by many tasks, a small one by
    one task, and no task writes a file for every folder. Cheaper than
    balanced_for_files (no sort, no per-row index), at the price of file
    sizes that vary by a few percent. Evaluate df once (persist it) if it is
    expensive, since the sizes read it too.
    """
    df = _one_default_folder(df, partition_by)
    sizes = df.groupBy(*partition_by).agg(F.count(F.lit(1)).alias("_folder_rows"))
    renamed = {c: f"_f{i}" for i, c in enumerate(partition_by)}
    buckets = sizes.select(
        *[F.col(c).alias(a) for c, a in renamed.items()],
        F.greatest(F.ceil(F.col("_folder_rows") / F.lit(0.9 * target_rows_per_file)), F.lit(1))
        .cast("long").alias("_buckets"),
    )
    cond = [F.col(c).eqNullSafe(F.col(a)) for c, a in renamed.items()]
    placed = df.join(buckets, on=cond, how="inner")
    bucket = F.pmod(F.xxhash64(*df.columns), F.col("_buckets"))
    return placed.repartition(*[F.col(c) for c in partition_by], bucket).select(*df.columns)
