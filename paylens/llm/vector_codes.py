"""Vectors as a few bytes each: every part of a vector is replaced by the nearest entry of a small codebook.

The codebooks are fitted by Lloyd's rounds in whole numbers, so results do not
depend on the order of rows. A part keeps its exact distance to its entry. While
that entry stays where it was, no other unmoved entry can have become nearer, so
the part is compared only with the entries that moved; a part whose entry moved
is compared with all. Ties always go to the lower entry.

Each round reads the table that the last one stored and writes its own; only the
sums per entry, a few thousand numbers, meet on the driver.

Defined results: a vector that is null, or holds null or a non-finite component,
is left out, and so is one of another length than the vector with the smallest
id. With fewer vectors than entries, there is an entry for each. Components
beyond what lets a squared distance fit 64 bits count as that limit.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from paylens.llm.tables import discard, stored, temporaries

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
STATE = ("codes", "distances")


class Compressed(NamedTuple):
    """Rows (id, kept columns, codes, distances), and per part its final entries, one a row."""

    codes: DataFrame
    codebooks: list[np.ndarray]


def whole_numbers(vectors: pa.Array, length: int, scale: int) -> np.ndarray:
    """floor(scale * component) of vectors of one length, a row each."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale
    limit = float(1 << (61 - length.bit_length()) // 2)
    return np.floor(np.clip(flat, -limit, limit)).astype(np.int64).reshape(-1, length)


def squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of all parts to all entries."""
    largest = max(int(np.abs(x).max(initial=0)) for x in (parts, entries))
    if parts.shape[1] * (2 * largest) ** 2 < 1 << 52:  # every step is exact in floating point
        a, b = parts.astype(np.float64), entries.astype(np.float64)
        return ((a * a).sum(1)[:, None] - 2 * (a @ b.T) + (b * b).sum(1)).astype(np.int64)
    return np.stack([((parts - entry) ** 2).sum(1) for entry in entries], axis=1)


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the lowest of equal ones, and its squared distance."""
    distance = squared_distances(parts, entries)
    best = distance.argmin(1)
    return best, distance[np.arange(len(parts)), best]


def reassigned(parts: np.ndarray, entries: np.ndarray, moved: np.ndarray, code: np.ndarray, distance: np.ndarray
               ) -> tuple[np.ndarray, np.ndarray]:
    """Codes and distances after some entries moved, from those before."""
    code, distance = code.copy(), distance.copy()
    again = moved[code]
    code[again], distance[again] = nearest(parts[again], entries)
    still, active = np.flatnonzero(~again), np.flatnonzero(moved)
    if len(still) and len(active):
        best, reached = nearest(parts[still], entries[active])
        nearer = (reached < distance[still]) | ((reached == distance[still]) & (active[best] < code[still]))
        code[still[nearer]], distance[still[nearer]] = active[best[nearer]], reached[nearer]
    return code, distance


def _cuts(length: int, parts: int) -> list[slice]:
    edges = [length * i // parts for i in range(parts + 1)]
    return [slice(a, b) for a, b in zip(edges, edges[1:])]


def _assigned(vectors: DataFrame, vector: str, length: int, scale: int, books: list[np.ndarray],
              moved: list[np.ndarray]) -> DataFrame:
    """The rows with new codes and distances; rows without codes get their first ones."""
    names = [c for c in vectors.columns if c not in STATE]
    schema = StructType([*(vectors.schema[c] for c in names), StructField(STATE[0], ArrayType(IntegerType())),
                         StructField(STATE[1], ArrayType(LongType()))])
    shared = vectors.sparkSession.sparkContext.broadcast((books, moved))
    first, cuts = STATE[0] not in vectors.columns, _cuts(length, len(books))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books, moved = shared.value
        for batch in batches:
            numbers, found = whole_numbers(batch.column(vector), length, scale), []
            if not first:
                before = [batch.column(c).flatten().to_numpy().reshape(-1, len(books)) for c in STATE]
            for i, cut in enumerate(cuts):
                found.append(nearest(numbers[:, cut], books[i]) if first else
                             reassigned(numbers[:, cut], books[i], moved[i], before[0][:, i], before[1][:, i]))
            ends = pa.array(np.arange(len(batch) + 1) * len(books), pa.int32())
            state = [pa.ListArray.from_arrays(ends, pa.array(np.stack(x, axis=1).ravel(), kind))
                     for x, kind in zip(zip(*found), (pa.int32(), pa.int64()))]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *state], names=[*names, *STATE])

    return vectors.mapInArrow(assign, schema)


def _updated(assigned: DataFrame, vector: str, length: int, scale: int, books: list[np.ndarray]) -> list[np.ndarray]:
    """Each entry moved to the floor of its parts' mean; unused ones stay."""
    cuts = _cuts(length, len(books))

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
        for batch in batches:
            numbers = whole_numbers(batch.column("vector"), length, scale)
            codes = batch.column("codes").flatten().to_numpy().reshape(-1, len(books))
            for i, cut in enumerate(cuts):
                order = np.argsort(codes[:, i], kind="stable")
                code = codes[order, i]
                begin = np.flatnonzero(np.diff(code, prepend=-1))
                sums[i][code[begin], :-1] += np.add.reduceat(numbers[order, cut], begin, axis=0) if len(begin) else 0
                sums[i][code[begin], -1] += np.diff(np.append(begin, len(code)))
        for i, total in enumerate(sums):
            entry, place = np.nonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(entry), i), pa.int32()), pa.array(entry, pa.int32()), pa.array(place, pa.int32()),
                 pa.array(total[entry, place])], names=["part", "entry", "place", "total"])

    totals = [np.zeros((len(book), book.shape[1] + 1), np.int64) for book in books]
    sums = assigned.select(F.col(vector).alias("vector"), "codes").mapInArrow(added, "part int, entry int, place int, total long")
    for row in sums.groupBy("part", "entry", "place").agg(F.sum("total").alias("total")).collect():
        totals[row["part"]][row["entry"], row["place"]] = row["total"]
    return [np.where(total[:, -1:] > 0, total[:, :-1] // np.maximum(total[:, -1:], 1), book)
            for total, book in zip(totals, books)]


def compress_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", keep: tuple[str, ...] = (),
                     parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> Compressed:
    """Fit the codebooks to all vectors and give every one its codes.

    The entries start as the parts of the vectors with the smallest ids. Only the
    id and the columns in `keep` stay with the codes.
    """
    spark, names = vectors.sparkSession, [vec_id, *keep]
    usable = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.struct(*names).alias("row"), F.col(vector).alias("v")).where(F.col("v").isNotNull() & usable)
    start = rows.orderBy(F.col("row")[vec_id].asc_nulls_last(), "v").limit(entries).collect()
    length = len(start[0]["v"]) if start else 0
    start = [row["v"] for row in start if len(row["v"]) == length]
    numbers = whole_numbers(pa.array(start, pa.list_(pa.float64())), length, scale) if length else np.zeros((1, 0), np.int64)
    books = [numbers[:, cut] for cut in _cuts(length, parts)]
    moved, state, old = [], rows.where(F.size("v") == length), []
    for _ in range(rounds):
        with temporaries() as made:
            state = stored(_assigned(state, "v", length, scale, books, moved), "vector-codes")
        discard(spark, old)
        old, before = made, books
        books = _updated(state, "v", length, scale, books)
        moved = [(a != b).any(axis=1) for a, b in zip(books, before)]
    codes = stored(_assigned(state, "v", length, scale, books, moved).drop("v"), "vector-codes")
    discard(spark, old)
    return Compressed(codes.select("row.*", *STATE), books)
