"""Sorting, top-k and skew-safe numbering.

A Window without a partition key, or partitioned by a hot key, sends every
row of the group to one task. The numbering operators here avoid that: they
range-partition on the full sort key plus a row id (so even a group of
identical rows spreads over many tasks), number rows inside each range
partition, and add per-partition offsets from a table with one row per
partition. Those offset tables are small by construction and broadcast.
The sorted rows are checkpointed once, so both uses see one layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.session import materialize

_RID, _PID, _IDX = "_row_id", "_part", "_part_index"


def sort_rows(df: DataFrame, by: list[Column | str], within_partitions: bool = False) -> DataFrame:
    """Total order on the given keys, or only within each partition (no shuffle)."""
    return df.sortWithinPartitions(*by) if within_partitions else df.orderBy(*by)


def top_k(df: DataFrame, by: list[Column], k: int = 10, position: str | None = "position") -> DataFrame:
    """The first k rows in the given order, numbered 1..k.

    orderBy + limit plans as TakeOrderedAndProject: each task keeps k rows,
    so there is no full sort. The numbering runs over those k rows only.
    """
    top = df.orderBy(*by).limit(k)
    if position is None:
        return top
    numbered = top.withColumn(position, F.row_number().over(Window.orderBy(*by)))
    return numbered.select(position, *df.columns).orderBy(position)


def top_n_per_group(df: DataFrame, group: str = "province", by: str = "total_amount", n: int = 3,
                    rank_name: str = "rank_in_province") -> DataFrame:
    """Rows ranked within their group by `by` descending, ties sharing a rank, rank <= n.

    The filter is a plain comparison with a literal, so Spark keeps only the
    top n per group in each task before the shuffle (partial WindowGroupLimit):
    a group holding a third of all rows sends at most n rows per task.
    """
    w = Window.partitionBy(group).orderBy(F.col(by).desc_nulls_last())
    return df.withColumn(rank_name, F.rank().over(w)).filter(F.col(rank_name) <= n)


def _range_sorted(df: DataFrame, order: list[Column]) -> DataFrame:
    """Globally sorted rows with their partition and an increasing index in it.

    The row id is the last sort key, so every key is unique and the range
    partitioner can split any run of equal rows. The result is checkpointed:
    the offsets and the rows are two branches of one plan, and a range
    partitioning sampled twice could place rows differently in each.
    """
    tagged = df.withColumn(_RID, F.monotonically_increasing_id())
    ordered = tagged.orderBy(*order, F.col(_RID).asc())
    indexed = (ordered.withColumn(_PID, F.spark_partition_id())
               .withColumn(_IDX, F.monotonically_increasing_id()))
    return materialize(indexed)


def _local_index() -> Column:
    # monotonically_increasing_id is (partition << 33) + record number in the partition
    return F.col(_IDX) - F.shiftleft(F.col(_PID).cast("long"), 33)


def with_global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Every row with its 1-based position in the total order (ties in any order).

    The offsets table has one row per partition and is broadcast.
    """
    s = _range_sorted(df, order)
    counts = s.groupBy(_PID).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    positioned = s.join(F.broadcast(offsets), on=_PID, how="inner")
    return positioned.select(
        (F.col("_offset") + _local_index() + F.lit(1)).alias(name), *df.columns
    )


def number_rows(df: DataFrame, group: str, order: list[Column], name: str = "rn",
                following: dict[str, str] | None = None) -> DataFrame:
    """Number the rows of each group 1, 2, 3 ... in the given order, keeping every row.

    following adds columns with values of the group's next row: it maps a column
    to the new one's name, which is null in the group's last row.

    Equivalent to row_number() over (partition by group order by ...), but a
    group holding a third of the table is spread over many tasks instead of
    one: rows are range-partitioned on (group, order, row id), numbered within
    (partition, group), and a group that began in earlier partitions gets the
    count of its rows there added. Rows tied on every key get consecutive
    numbers in any order.
    """
    g, following = F.col(group), following or {}
    # groups only need to be contiguous: a leading hash gives the sort a distinctive prefix
    s = _range_sorted(df, [F.xxhash64(g).asc(), g.asc_nulls_first(), *order])
    # Per partition: its first and last group (from its first and last row,
    # found by a hash aggregate of index extremes and a broadcast semi-join)
    # and how many rows its last group has there. All read the checkpointed
    # rows directly; nothing here shuffles more than one row per partition,
    # and the two per-partition tables are stored once for the branches that
    # read them.
    ends = materialize(s.groupBy(_PID).agg(F.min(_IDX).alias("_lo"), F.max(_IDX).alias("_hi")))
    edge_index = ends.select(F.col("_lo").alias(_IDX)).union(ends.select(F.col("_hi").alias(_IDX)))
    edges = (s.join(F.broadcast(edge_index), on=_IDX, how="left_semi")
             .select(_PID, _IDX, F.struct(g.alias("v")).alias("_g"), F.struct(F.lit(0), *following).alias("_row"))
             .join(ends, on=_PID, how="inner"))
    bounds = materialize(edges.groupBy(_PID).agg(
        F.max(F.when(F.col(_IDX) == F.col("_lo"), F.col("_g"))).getField("v").alias("_first"),
        F.max(F.when(F.col(_IDX) == F.col("_hi"), F.col("_g"))).getField("v").alias("_last"),
        F.max(F.when(F.col(_IDX) == F.col("_lo"), F.col("_row"))).alias("_head"),
    ))
    last_runs = (s.select(_PID, g.alias("_grp"))
                 .join(F.broadcast(bounds.select(_PID, "_last")), on=_PID, how="inner")
                 .filter(F.col("_grp").eqNullSafe(F.col("_last")))
                 .groupBy(_PID).agg(F.count(F.lit(1)).alias("_last_run")))
    per_part = bounds.join(last_runs, on=_PID, how="inner")
    run = Window.partitionBy("_last").orderBy(_PID).rowsBetween(Window.unboundedPreceding, 0)
    prior = Window.orderBy(_PID)
    chained = per_part.withColumn("_carried", F.sum("_last_run").over(run))
    offsets = chained.select(
        _PID, "_first",
        F.when(F.lag("_last").over(prior).eqNullSafe(F.col("_first"))
               & F.lag(_PID).over(prior).isNotNull(),
               F.lag("_carried").over(prior)).otherwise(F.lit(0)).alias("_offset"),
        # the first row of the next partition follows this one's last, if its group goes on there
        F.struct("_last").alias("_end"),
        F.when(F.lead("_first").over(prior).eqNullSafe(F.col("_last")), F.lead("_head").over(prior)).alias("_beyond"),
    )
    here = Window.partitionBy(_PID, group).orderBy(_IDX)
    local = s.withColumn("_local_rn", F.row_number().over(here))
    if following:
        local = local.withColumn("_next", F.lead(F.struct(F.lit(0), *following)).over(here))
    joined = local.join(F.broadcast(offsets), on=_PID, how="inner")
    rn = F.col("_local_rn") + F.when(g.eqNullSafe(F.col("_first")), F.col("_offset")).otherwise(F.lit(0))
    after = F.coalesce("_next", F.when(g.eqNullSafe(F.col("_end._last")), F.col("_beyond"))) if following else None
    return joined.select(*df.columns, rn.cast("int").alias(name), *[after[c].alias(new) for c, new in following.items()])


def number_in_place(df: DataFrame, group: str, name: str = "position") -> DataFrame:
    """Number the rows of each group 0, 1, 2 ... without gaps and without moving a row.

    Every task numbers its own rows of a group from where the tasks before it
    end. The rows are stored once, so that counting and numbering see the same
    tasks; only one row per task and group is shuffled.
    """
    s = materialize(df.sortWithinPartitions(group).withColumns(
        {_PID: F.spark_partition_id(), _IDX: F.monotonically_increasing_id()}))
    before = Window.partitionBy(group).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    starts = s.groupBy(_PID, group).agg(F.count(F.lit(1)).alias("_rows"), F.min(_IDX).alias("_first")).select(
        F.col(_PID).alias("_of"), F.col(group).alias("_group"), (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    here = (F.col(_PID) == F.col("_of")) & F.col(group).eqNullSafe(F.col("_group"))
    return s.join(F.broadcast(starts), here).select(*df.columns, (F.col(_IDX) + F.col("_shift")).alias(name))


def running_totals(df: DataFrame, groups: dict[str, list[str]], order: list[Column], values: dict[str, Column]) -> DataFrame:
    """Sums of values over each row and those before it, for several groupings at once.

    groups maps a new struct column to its grouping, whose running sums it holds
    under the names in values. Groupings are nested and go from coarse to fine, an
    empty one being the whole table, and `order` keeps the rows of a finer group
    together. Rows tied on every key come in any order.

    A group of any size is spread over many tasks: each sums its own range of
    rows, and gets what the ranges before it hold of the group it begins with.
    """
    coarse = next(iter(groups.values()))
    s = _range_sorted(df.withColumn("_values", F.struct(*[value.alias(name) for name, value in values.items()])),
                      [*([F.xxhash64(*coarse).asc()] if coarse else []), *[F.col(c).asc_nulls_first() for c in coarse], *order])
    rows = s
    for column, keys in groups.items():
        earlier = Window.partitionBy(*keys).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
        parts = s.groupBy(_PID, *keys).agg(*[F.sum(f"_values.{name}").alias(name) for name in values])
        # only the group that a range begins with has rows before it: at most one row per range
        carried = parts.select(F.col(_PID).alias("_of"), F.struct(F.lit(0), *keys).alias("_group"), F.struct(
            *[F.sum(name).over(earlier).alias(name) for name in values]).alias("_carried"), F.count("*").over(earlier).alias("_parts"))
        carried = carried.where("_parts > 0").drop("_parts")
        here = Window.partitionBy(_PID, *keys).orderBy(_IDX).rowsBetween(Window.unboundedPreceding, 0)
        local = rows.withColumns({f"_{name}": F.sum(f"_values.{name}").over(here) for name in values})
        same = (F.col(_PID) == F.col("_of")) & F.struct(F.lit(0), *keys).eqNullSafe(F.col("_group"))
        rows = local.join(F.broadcast(carried), same, "left").withColumn(column, F.struct(*[
            (F.col(f"_{name}") + F.coalesce(F.col(f"_carried.{name}"), F.lit(0))).alias(name) for name in values])).drop(
            "_of", "_group", "_carried", *[f"_{name}" for name in values])
    return rows.select(*df.columns, *groups)
