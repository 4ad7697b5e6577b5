"""Enrichment joins of facts to a dimension, with explicit strategies for skew.

All joins are equi-joins on same-named key columns: the key appears once and
first, then the fact's other columns, then the dimension's. Keys match
exactly (case, padding and Unicode form count; null never matches).

Strategy guide at scale:
  auto       let Catalyst and adaptive execution choose. A dimension under
             spark.sql.autoBroadcastJoinThreshold (measured at run time) is
             broadcast; otherwise both sides shuffle and adaptive skew
             splitting divides oversized partitions.
  merge      force a sort-merge join (both sides shuffled and sorted).
  broadcast  ship the dimension to every task after measuring its size; for an
             inner join, one over the limit is sent in slices under it.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paylens.functions.hashing import row_salt
from paylens.functions.rules import blank
from paylens.session import materialize

# Largest dimension, in measured bytes, that broadcast joins ship to tasks.
DEFAULT_BROADCAST_LIMIT = 256 * 1024 * 1024


def _stored_keys(hot_keys: DataFrame, on: str) -> DataFrame:
    """The distinct hot keys, computed once for the branches that read them."""
    return materialize(hot_keys.select(F.col(hot_keys.columns[0]).alias(on)).distinct())


def distinct_rows(dim: DataFrame) -> DataFrame:
    """The dimension without exact repeats (differing rows of one id are both kept)."""
    return dim.dropDuplicates()


def measured_bytes(df: DataFrame) -> int:
    """Upper estimate of a DataFrame's in-memory size, measured with one aggregate.

    Strings count their UTF-8 bytes, every other column 8 bytes, plus 16
    bytes of row overhead.
    """
    parts = [F.lit(16)]
    for field in df.schema.fields:
        if isinstance(field.dataType, StringType):
            parts.append(F.coalesce(F.octet_length(F.col(field.name)), F.lit(0)))
        else:
            parts.append(F.lit(8))
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    value = df.agg(F.sum(total.cast("long"))).first()[0]
    return int(value or 0)


def _ordered(joined: DataFrame, fact: DataFrame, dim: DataFrame, keys: list[str]) -> DataFrame:
    rest_fact = [c for c in fact.columns if c not in keys]
    rest_dim = [c for c in dim.columns if c not in keys and c not in rest_fact]
    return joined.select(*keys, *rest_fact, *rest_dim)


def enrich(fact: DataFrame, dim: DataFrame, on: str | list[str] = "customer_id", how: str = "inner",
           strategy: str = "auto", broadcast_limit: int = DEFAULT_BROADCAST_LIMIT,
           skip_blank_keys: bool = False) -> DataFrame:
    """Join a dimension's attributes onto facts.

    how is 'inner' or 'left'. strategy is 'auto', 'merge', 'shuffle_hash' or
    'broadcast' (see the module notes). skip_blank_keys keeps facts whose key
    is null or blank out of the join's shuffle: dropped for an inner join,
    returned unmatched for a left join.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if skip_blank_keys:
        if len(keys) != 1:
            raise ValueError("skip_blank_keys needs a single key column")
        junk = blank(keys[0])
        joined = enrich(fact.filter(~junk), dim, keys, how, strategy, broadcast_limit)
        if how == "inner":
            return joined
        return joined.unionByName(fact.filter(junk), allowMissingColumns=True)
    if strategy == "broadcast":
        slices = math.ceil(measured_bytes(dim) / broadcast_limit) or 1
        if slices > 1 and how == "inner":  # a slice at a time, so that facts still never move
            slice_of = F.pmod(F.xxhash64(*dim.columns), F.lit(slices))
            parts = [_ordered(fact.join(F.broadcast(dim.where(slice_of == i)), on=keys), fact, dim, keys)
                     for i in range(slices)]
            return reduce(DataFrame.unionByName, parts)
        right = F.broadcast(dim) if slices == 1 else dim.hint("merge")
    elif strategy in ("merge", "shuffle_hash"):
        right = dim.hint(strategy)
    elif strategy == "auto":
        right = dim
    else:
        raise ValueError(f"unknown join strategy {strategy!r}")
    return _ordered(fact.join(right, on=keys, how=how), fact, dim, keys)


class Split(NamedTuple):
    mapped: DataFrame
    unmapped: DataFrame


def split_matches(fact: DataFrame, dim: DataFrame, on: str | list[str] = "customer_id") -> Split:
    """The left join's rows that found a dimension row, and the facts that found none.

    Matching is decided by the key alone, so a matched customer whose
    attributes are all null still counts as mapped. The mapped half is the
    inner join (the left join's matched rows); the unmatched half is an
    anti-join against the dimension's keys with the attribute columns set to
    null, so dimension attributes never travel for it. Neither side of either
    join is an aggregate on the key, so Spark can split a frequent one.
    """
    keys = [on] if isinstance(on, str) else list(on)
    mapped = _ordered(fact.join(dim, on=keys, how="inner"), fact, dim, keys)
    attributes = [F.lit(None).cast(f.dataType).alias(f.name) for f in dim.schema.fields
                  if f.name not in keys and f.name not in fact.columns]
    unmapped = fact.join(dim.select(*keys), on=keys, how="left_anti").select(
        *keys, *[c for c in fact.columns if c not in keys], *attributes)
    return Split(mapped, unmapped)


MATCHED = "_matched"


def left_join_marked(fact: DataFrame, dim: DataFrame, on: str | list[str] = "customer_id") -> DataFrame:
    """The left join with a never-null boolean column `_matched`.

    One join (one shuffle of the facts, or none if the dimension is
    broadcast) yields both halves; split it with split_marked. The marker
    comes from the dimension side, so a matched customer whose attributes
    are all null is still matched.
    """
    keys = [on] if isinstance(on, str) else list(on)
    marked = dim.withColumn(MATCHED, F.lit(True))
    joined = fact.join(marked, on=keys, how="left").withColumn(MATCHED, F.coalesce(F.col(MATCHED), F.lit(False)))
    return _ordered(joined, fact, marked, keys)


def split_marked(marked: DataFrame) -> Split:
    """The matched and unmatched halves of left_join_marked's result, without the marker."""
    return Split(marked.filter(F.col(MATCHED)).drop(MATCHED), marked.filter(~F.col(MATCHED)).drop(MATCHED))


def replicate(dim: DataFrame, buckets: int = 8, salt: str = "salt") -> DataFrame:
    """One copy of each dimension row per salt value 0 .. buckets-1 (no cross join)."""
    return dim.withColumn(salt, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))


def salted_join(fact: DataFrame, dim: DataFrame, on: str = "customer_id", buckets: int = 8,
                hot_keys: DataFrame | None = None, salt: str = "salt") -> DataFrame:
    """Inner join with each key's facts spread over `buckets` salt values.

    The fact's salt is a hash of the row's values, so it is stable under
    recomputation. With hot_keys (a one-column DataFrame of key values, small
    by construction) only those keys are salted and replicated; other keys
    keep salt 0 and a single dimension copy. The salt is dropped again, so
    the result has the plain inner join's rows.
    """
    if hot_keys is None:
        salted_fact = fact.withColumn(salt, row_salt(fact.columns, buckets))
        salted_dim = replicate(dim, buckets, salt)
    else:
        flag = "_hot"
        hot = _stored_keys(hot_keys, on).withColumn(flag, F.lit(True))
        salted_fact = (fact.join(hot, on=on, how="left")
                       .withColumn(salt, F.when(F.col(flag), row_salt(fact.columns, buckets))
                                   .otherwise(F.lit(0)))
                       .drop(flag))
        copies = F.when(F.col(flag), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
        salted_dim = (dim.join(hot, on=on, how="left")
                      .withColumn(salt, F.explode(copies)).drop(flag))
    joined = salted_fact.join(salted_dim.hint("merge"), on=[on, salt], how="inner").drop(salt)
    return _ordered(joined, fact, dim, [on])


def split_hot_join(fact: DataFrame, dim: DataFrame, hot_keys: DataFrame, on: str = "customer_id",
                   broadcast_limit: int = DEFAULT_BROADCAST_LIMIT) -> DataFrame:
    """Inner join that keeps hot keys out of the shuffle.

    Facts whose key is in hot_keys join the few dimension rows of those keys
    without moving; the rest join by a shuffled sort-merge join; the two results
    are combined. hot_keys must be small by construction (for example keys
    holding at least 1% of rows, hence at most 100). Its dimension rows are
    measured, and sent to the tasks in parts if a key has very many of them.
    """
    # computed once, and read by both branches
    hot = F.broadcast(_stored_keys(hot_keys, on))
    hot_dim = materialize(dim.join(hot, on=on, how="left_semi"))
    hot_part = enrich(fact.join(hot, on=on, how="left_semi"), hot_dim, on, strategy="broadcast", broadcast_limit=broadcast_limit)
    cold_part = fact.join(hot, on=on, how="left_anti").join(dim.hint("merge"), on=on, how="inner")
    return hot_part.unionByName(_ordered(cold_part, fact, dim, [on]))


def bypass_blank_keys_join(fact: DataFrame, dim: DataFrame, on: str = "customer_id") -> DataFrame:
    """Left join that keeps null and blank keys out of the join's shuffle.

    Rows whose key is null or blank cannot match, so they are returned as
    unmatched directly (key as stored, null dimension columns); without this,
    all of them would hash to one join partition.
    """
    return enrich(fact, dim, on=on, how="left", skip_blank_keys=True)


def hot_key_values(fact: DataFrame, on: str = "customer_id", min_share: float = 0.01) -> DataFrame:
    """Keys holding at least min_share of all rows: at most 1/min_share of them.

    The total is a scalar subquery, so no row count passes through Python.
    """
    total = fact.select(F.count(F.lit(1))).scalar()
    counts = fact.groupBy(on).agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") >= F.lit(min_share) * total).select(on)
