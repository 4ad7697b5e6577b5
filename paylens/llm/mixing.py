"""Mixing sources to target weights by pivotal dependent rounding.

Each document gets an expected number of copies, its source's target divided by
its source's size. The whole part is certain; the fraction is decided by pairing
and moving word mass at random from one side to the other until one of the two
has no fraction left. A pair keeps its sum, so a source's words stay on target.

The few documents that hold a large part of their source are settled first, each
against all others of the source together; these then take up what the large ones
leave of the target, with up to `most_copies` copies each. The rest is dealt into
blocks. Inside a block of a source, each document is paired with all smaller ones
together, the largest first, so that what is left over is a small document. The
leftovers, one a block, are paired with each other in a reduction tree until one
document a source remains.

Defined results: a null source is a source of its own (the last in order); null
texts and texts without a word have size 0, count nothing towards any target and
are taken once; rows that repeat are rounded like any others; an empty table
gives an empty mix.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from paylens.llm.tables import numbered, stored

BLOCK_ROWS = 20_000
MOST_COPIES = 3.0
LARGE = 1 / 500  # of a source's words; a source has at most 500 such documents
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str | Column) -> Column:
    """The number of blank-parted words of a text; null counts as 0."""
    text = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: float = MOST_COPIES) -> DataFrame:
    """One row per source of (source, size): its size and its share of all words by weight.

    Sources in code point order take the weights in turn, from the first again
    after the last. No target exceeds `most_copies` times its source; what is
    above goes to the others by weight. That is one common level, target =
    min(most_copies * size, level * weight), and of the levels that follow from
    filling up the sources in the order of their limit per weight the right one
    is the highest.
    """
    ranked = Window.orderBy(F.col("source").asc_nulls_last())
    filled = Window.orderBy("limit", F.col("source").asc_nulls_last())
    upto, everywhere = filled.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy(F.lit(0))
    turn = F.pmod(F.row_number().over(ranked) - 1, F.lit(len(weights)))
    return (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*[F.lit(float(w)) for w in weights]), turn))
        .withColumn("limit", most_copies * F.col("source_size") / F.col("weight"))
        .withColumn("all_words", F.sum("source_size").over(everywhere))
        .withColumn("level", (F.col("all_words") - most_copies * F.coalesce(F.sum("source_size").over(upto), F.lit(0)))
                    / (F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(upto), F.lit(0.0))))
        .withColumn("level", F.max("level").over(everywhere))
        .select("source", "source_size",
                F.least(most_copies * F.col("source_size"), F.col("level") * F.col("weight")).alias("target"))
    )


def _transfer(mass_a: float, part_a: float, mass_b: float, part_b: float, draw: float) -> tuple[float, float]:
    """Move mass between two sides at random until one part is 0 or 1; both expectations stay as they are."""
    gain = min((1 - part_a) * mass_a, part_b * mass_b)
    loss = min(part_a * mass_a, (1 - part_b) * mass_b)
    moved = gain if draw * (gain + loss) < loss else -loss
    pair = part_a + moved / mass_a, part_b - moved / mass_b
    return tuple(float(round(p)) if min(abs(p), abs(1 - p)) < 1e-9 else p for p in pair)


def settle_block(size: np.ndarray, part: float, draw: np.ndarray) -> np.ndarray:
    """Round documents that all have the fraction `part`, largest first, each against all that follow."""
    parts, rest = np.full(len(size), part), size[::-1].cumsum()[::-1]
    for i in range(len(size) - 1):
        parts[i], part = _transfer(size[i], part, rest[i + 1], part, draw[i])
        if part in (0.0, 1.0):
            parts[i + 1:] = part
            return parts
    parts[-1] = part
    return parts


def settle_leftovers(size: np.ndarray, parts: np.ndarray, draw: np.ndarray) -> np.ndarray:
    """Round documents of any fractions one pair after another; at most one stays between 0 and 1."""
    parts, waiting = parts.copy(), None
    for i in np.flatnonzero((parts > 0) & (parts < 1)):
        if waiting is not None:
            parts[i], parts[waiting] = _transfer(size[i], parts[i], size[waiting], parts[waiting], draw[i])
        waiting = next((k for k in (i, waiting) if k is not None and 0 < parts[k] < 1), None)
    return parts


def settle_large(size: np.ndarray, target: float, whole: float, most_copies: float, draw: np.ndarray) -> np.ndarray:
    """Copies of a source's large documents, in falling order of size, of `whole` words of which `target` are wanted.

    Each is taken as often as its expectation says, rounded up or down at random,
    if the documents after it can then still meet the target, and else as often
    as lets them come nearest to it.
    """
    copies = np.zeros(len(size))
    for i in range(len(size)):
        expected, after = min(target / whole, most_copies), max(0.0, whole - size[i])
        wanted = np.floor(expected) + (draw[i] < expected % 1)
        choices = np.arange(np.floor(most_copies) + 1)
        left = target - choices * size[i]
        missed = np.maximum(-left, np.maximum(left - most_copies * after, 0))
        copies[i] = min(zip(np.round(missed, 6), np.abs(choices - wanted), choices))[2]
        target, whole = max(0.0, target - copies[i] * size[i]), after
    return copies


def mix_sources(docs: DataFrame, weights: Sequence[float], doc_id: str = "doc_id", text: str = "text",
                source: str = "source", most_copies: float = MOST_COPIES, seed: int = 0,
                block_rows: int = BLOCK_ROWS) -> DataFrame:
    """One row per document: doc_id, source, size, source_size, target, copies (how often the mix takes it).

    The same rows and seed give the same copies on any cluster.
    """
    return row_copies(docs.withColumn("_row", F.monotonically_increasing_id()), weights, doc_id, text, source, most_copies,
                      seed, block_rows).drop("row")


def row_copies(docs: DataFrame, weights: Sequence[float], doc_id: str = "doc_id", text: str = "text",
               source: str = "source", most_copies: float = MOST_COPIES, seed: int = 0,
               block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Like `mix_sources`, with the key `_row` of each document as `row`; where the id is null, the text gives the draw."""
    sizes = stored(docs.select(F.col("_row").alias("row"), F.col(doc_id).alias("doc_id"), F.col(source).alias("source"),
                               F.when(F.col(doc_id).isNull(), F.hash(text)).alias("unnamed"),
                               word_count(text).alias("size")), "mix-sizes")
    targets = source_targets(sizes, weights, most_copies)
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed), "unnamed"), F.lit(1 << 52)) / float(1 << 52)
    sized = (sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("of")
             .withColumn("draw", draw))

    def settled(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "doc_id", "unnamed"], ascending=[False, True, True], kind="stable")
        return rows.assign(copies=settle_large(rows["size"].to_numpy(float), rows["target"].iloc[0], rows["source_size"].iloc[0],
                                               most_copies, rows["draw"].to_numpy()).astype(np.int32))

    is_large = F.col("size") > LARGE * F.col("source_size")
    large = sized.where(is_large)
    large = stored(large.groupBy("source").applyInPandas(settled, StructType([*large.schema, StructField("copies", IntegerType())])),
                   "mix-large")
    taken = large.groupBy(F.col("source").alias("of")).agg(F.sum("size").alias("large_size"), F.sum(F.col("copies") * F.col("size")).alias("taken"))
    rest = (F.col("target") - F.coalesce("taken", F.lit(0))) / (F.col("source_size") - F.coalesce("large_size", F.lit(0)))
    expected = F.greatest(F.lit(0.0), F.least(F.lit(most_copies), rest))
    rows = (
        sized.where(~is_large).join(taken, F.col("source").eqNullSafe(F.col("of")), "left")
        .withColumn("expected", F.when(F.col("size") == 0, 1.0).otherwise(expected)).drop("of", "taken", "large_size")
        .withColumn("whole", F.floor(F.col("expected") + 1e-12))
        .withColumn("part", F.greatest(F.lit(0.0), F.col("expected") - F.col("whole")))
        .drop("expected")
    )
    count = sizes.count()
    blocks = max(1, math.ceil(count / block_rows))
    decided = []
    while True:
        place = F.pmod(F.xxhash64("doc_id", F.lit(seed + len(decided) + 1), "unnamed"), F.lit(blocks))
        last = blocks == 1

        first = not decided

        def rounded(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["size", "doc_id", "unnamed"], ascending=[False, True, True], kind="stable")
            size, parts, draw = (rows[c].to_numpy(float) for c in ("size", "part", "draw"))
            open_ = (parts > 0) & (parts < 1)
            if first and open_.any():
                parts[open_] = settle_block(size[open_], parts[open_][0], draw[open_])
            elif not first:
                parts = settle_leftovers(size, parts, draw)
            if last:  # the one document left of a source
                parts = np.where((parts > 0) & (parts < 1), draw < parts, parts)
            return rows.assign(part=parts.astype(float))

        rows = stored(rows.withColumn("block", place).groupBy("source", "block")
                      .applyInPandas(rounded, rows.withColumn("block", place).schema).drop("block"), "mix-rounds")
        if last:
            decided.append(rows)
            break
        open_ = (F.col("part") > 0) & (F.col("part") < 1)
        decided.append(rows.where(~open_))
        rows, blocks = rows.where(open_), blocks // block_rows + 1 if blocks > block_rows else 1
    out = decided[0]
    for more in decided[1:]:
        out = out.unionByName(more)
    columns = ["row", "doc_id", "source", "size", "source_size", "target"]
    return out.select(*columns, (F.col("whole") + F.col("part")).cast("int").alias("copies")).union(large.select(*columns, "copies"))


def mixed_documents(docs: DataFrame, weights: Sequence[float], doc_id: str = "doc_id", **options) -> DataFrame:
    """The mix itself: every document as often as it is taken, `copy` counting from 1."""
    rows = numbered(docs, "mix-documents")
    needed = {doc_id, options.get("text", "text"), options.get("source", "source")}
    taken = (row_copies(rows.select(*[F.col("doc")[c].alias(c) for c in needed], F.col("row").alias("_row")), weights, doc_id,
                        **options).where("copies > 0")
             .select("row", F.sequence(F.lit(1), "copies").alias("_taken_copies")))
    columns = [F.col(f"doc.{c}") for c in docs.columns if c != "copy"]
    return rows.join(taken.hint("merge"), "row").select(*columns, F.explode("_taken_copies").alias("copy"))
