"""Lines that repeat others up to a few edits, by a segment-partition join.

A line is cut into one segment more than the edits allowed. Of two lines within
that distance, at least one segment of the one stands unharmed in the other, at
a place that the lengths and the segment's number narrow down to a few. Each
line therefore posts the hashes of its own segments and of the substrings where
a slightly shorter line's segment could stand; lines that share a posting are
candidates, and a banded bit-parallel edit distance decides. Where very many
lines share a segment, they are cut into more segments, of which similar lines
share all but a few.

A line repeats another if one within the edits stands before it: likeness alone
does not make a chain of lines repeats of its first one.

Distances count characters. Lines shorter than `min_chars` only repeat exact
copies. Defined results: blank lines are no lines; null texts have none; every
row is a document of its own, also where ids are null or repeat.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from paylens.llm.linking import BLOCK, groups, id_filter, link_groups, passes
from paylens.llm.tables import numbered, stored
from paylens.llm.words import mixed, position_powers, slices

EDITS = 2
MIN_CHARS = 30
SEEN_LINES = 500_000
RUN, ORDERS = 4, 3


def within_edits(a: str, b: str, edits: int) -> bool:
    """Whether two strings are at most `edits` insertions, deletions or replacements apart.

    After common ends are cut off, only places of `a` within `edits` of the place
    in `b` can matter. For each number of edits, one bit per such offset says
    whether it can be reached; a character of `b` moves all of them at once.
    """
    if abs(len(a) - len(b)) > edits:
        return False
    for _ in range(2):  # the common start, then the common end
        low, high = 0, min(len(a), len(b))
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
        a, b = a[low:][::-1], b[low:][::-1]
    places: dict[str, int] = {}
    for i, char in enumerate(a):
        places[char] = places.get(char, 0) | 1 << (i + edits)
    band = (1 << (2 * edits + 1)) - 1
    reached = [1 << edits]
    for _ in range(edits):
        reached.append((reached[-1] | reached[-1] << 1) & band)
    for i, char in enumerate(b):
        equal, before, moved = places.get(char, 0) >> i & band, 0, 0
        for e, old in enumerate(reached):
            moved = (old & equal | before | before >> 1 | (moved << 1 if e else 0)) & band
            before, reached[e] = old, moved
        if not moved:
            return False
    return bool(reached[-1] >> (len(a) - len(b) + edits) & 1)


class Sums(NamedTuple):
    """The characters of lines as running sums, from which the hash of any run of them follows."""

    start: np.ndarray
    length: np.ndarray
    total: np.ndarray
    inverse: np.ndarray

    def hash(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.total[end] - self.total[begin]) * self.inverse[begin])


def running_sums(lines: list[str]) -> Sums:
    length = np.array([len(x) for x in lines], np.int64)
    chars = mixed(np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1))
    power, inverse = position_powers(len(chars) + 1)
    total = np.append(np.uint64(0), np.cumsum(chars * power[:len(chars)], dtype=np.uint64))
    return Sums(np.cumsum(length) - length, length, total, inverse)


def postings(lines: list[str], edits: int) -> np.ndarray:
    """For each line, a row of hashes such that lines within `edits` share at least one."""
    sums, found, parts = running_sums(lines), [], edits + 1
    for shorter in range(edits + 1):
        size = sums.length - shorter
        base, longer = size // parts, parts - size % parts
        for i in range(parts):
            place, count = i * base + np.maximum(0, i - longer), base + (i >= longer)
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                a = sums.start + np.clip(place + shift, 0, sums.length)
                b = np.minimum(a + count, sums.start + sums.length)
                found.append(mixed(sums.hash(a, b) + (size * parts + i).astype(np.uint64)))
    return np.stack(found, axis=1)


def narrow_postings(lines: list[str], edits: int) -> np.ndarray:
    """Like `postings`, of hashes that stand for all of edits + 3 segments but the `edits` that may be harmed."""
    sums, found, parts = running_sums(lines), [], edits + 3
    moves = [m for m in product(range(-edits, edits + 1), repeat=edits) if sum(map(abs, m)) <= edits and sum(m) >= 0]
    for number, harmed in enumerate(combinations(range(parts), edits)):
        for move in moves:
            size = sums.length - sum(move)
            base, longer = size // parts, parts - size % parts
            key = mixed((size * 1000 + number).astype(np.uint64))
            for i in sorted(set(range(parts)) - set(harmed)):
                shift = sum(m for h, m in zip(harmed, move) if h < i)
                a = sums.start + np.clip(i * base + np.maximum(0, i - longer) + shift, 0, sums.length)
                key = mixed(key + sums.hash(a, np.minimum(a + base + (i >= longer), sums.start + sums.length)))
            found.append(key)
    return np.stack(found, axis=1)


def similar_lines(column: pa.Array, edits: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function from one line's place and candidate places to those within `edits` of it.

    An edit changes at most four of a line's pairs of neighbouring characters,
    so a bitmap of these rules out most candidates.
    """
    lines = column.to_pylist()
    sums = running_sums(lines)
    begin = np.arange(len(sums.total) - 1)
    pair = sums.hash(begin, np.minimum(begin + 2, np.repeat(sums.start + sums.length, sums.length)))
    bits = np.zeros((len(lines), 256), bool)
    bits[np.repeat(np.arange(len(lines)), sums.length), (pair >> np.uint64(20) & np.uint64(255)).astype(np.int64)] = True
    bits = np.packbits(bits, axis=1).view(np.uint64)

    def matches(i: int, others: np.ndarray) -> np.ndarray:
        others = others[np.abs(sums.length[others] - sums.length[i]) <= edits]
        others = others[np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1) <= 4 * edits]
        return others[[within_edits(lines[i], lines[j], edits) for j in others]] if len(others) else others

    return matches


def sketches(lines: list[str], orders: int = ORDERS) -> np.ndarray:
    """For each non-empty line, a row of sketches in which lines a few edits apart mostly agree.

    Each is made of the smallest hashes of the line's character runs under two orders.
    """
    sums = running_sums(lines)
    begin = np.arange(len(sums.total) - 1)
    run = sums.hash(begin, np.minimum(begin + RUN, np.repeat(sums.start + sums.length, sums.length)))
    least = [np.minimum.reduceat(run * np.uint64(2 * k + 1), sums.start) >> np.uint64(16) & np.uint64(0xFFFF)
             for k in range(orders + 1)]
    return np.stack([a << np.uint64(16) | b for a, b in zip(least, least[1:])], axis=1).astype(np.uint32).view(np.int32)


def new_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[dict[int, str]]:
    """The long enough lines of text batches by id, Spark's xxhash64 of the line; most repeats are left out."""
    seen: set[int] = set()
    for batch in batches:
        for part in slices(batch, "text", 1 << 20):
            lines = {xxhash.xxh64_intdigest(line.encode(), 42): line for text in part.column("text").to_pylist()
                     if text for line in text.split("\n") if len(line) >= min_chars}
            new = {x: line for x, line in lines.items() if x not in seen}
            if len(seen) > SEEN_LINES:
                seen.clear()
            seen.update(new)
            if new:
                yield new


def line_texts(docs: DataFrame, wanted: DataFrame, min_chars: int) -> DataFrame:
    """(id, line) of the wanted lines and a few others, each once."""
    shared = docs.sparkSession.sparkContext.broadcast(id_filter(wanted))

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in new_lines(batches, min_chars):
            ids = np.array(list(lines), np.uint64)
            ids = ids[passes(shared.value, ids.view(np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array([lines[int(x)] for x in ids], pa.string())],
                                             names=["id", "line"])

    return docs.select("text").mapInArrow(found, "id long, line string").dropDuplicates(["id"])


def line_postings(docs: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """(key, finer, id) of all lines long enough; a line's id is Spark's xxhash64 of it."""

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lines in new_lines(batches, min_chars):
            keys = postings(list(lines.values()), edits)
            finer = np.take_along_axis(sketches(list(lines.values())), (keys % np.uint64(ORDERS)).astype(np.int64), axis=1)
            ids = np.repeat(np.array(list(lines), np.uint64), keys.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(finer.ravel()),
                                              pa.array(ids.view(np.int64))], names=["key", "finer", "id"])

    return docs.select("text").mapInArrow(posted, "key long, finer int, id long")


def line_table(docs: DataFrame) -> DataFrame:
    """(row, doc_id, number, id) for every line with a word, numbered from 0; a document without one has a row without id."""
    worded = F.col("line").rlike(r"[^\x20\x09-\x0D]")
    return docs.select("row", "doc_id", F.posexplode_outer(F.split("text", "\n")).alias("number", "line")).where(
        worded | (F.coalesce("number", F.lit(0)) == 0)).select(
        "row", "doc_id", "number", F.when(worded, F.xxhash64("line")).alias("id"))


def line_classes(docs: DataFrame, edits: int = EDITS, min_chars: int = MIN_CHARS) -> DataFrame:
    """(id, class): the lines that have others within `edits`, and the smallest line id of their class."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(batch.column("of_a").to_pylist(), batch.column("of_b").to_pylist())
            keep = pa.array([within_edits(a, b, edits) for a, b in rows], pa.bool_())
            yield batch.select(["a", "b"]).filter(keep)

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "thing", 1 << 20):
                keys = narrow_postings(part.column("thing").to_pylist(), edits)
                ids = np.repeat(part.column("id").to_numpy(), keys.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(ids)], names=["key", "id"])

    _, whole = link_groups(
        line_postings(docs, edits, min_chars),
        contents=lambda ids: line_texts(docs, ids, min_chars).withColumnRenamed("line", "thing"),
        alike=lambda pairs: pairs.select("a", "b", "of_a", "of_b").mapInArrow(near, "a long, b long"),
        similar=lambda lines: similar_lines(lines, edits),
        narrower=lambda things: things.select("id", "thing").mapInArrow(posted, "key long, id long").distinct())
    return whole.withColumnRenamed("component", "class")


def lines_with_earlier(members: DataFrame, edits: int) -> DataFrame:
    """The ids of those members (class, id, place, line) that have a line within `edits` before them in their class.

    `place` orders lines by where they first stand. Most are near the first line of
    their class. Each of the others is compared with all lines of its class, in
    blocks of bounded size.
    """
    heads = stored(members.groupBy("class").agg(F.min_by(F.struct("id", "line"), "place").alias("head")), "line-heads")

    def near_head(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = zip(batch.column("line").to_pylist(), batch.column("head").to_pylist())
            yield batch.append_column("near", pa.array([within_edits(a, b, edits) for a, b in lines], pa.bool_()))

    schema = StructType([*members.schema, StructField("head", StringType()), StructField("near", BooleanType())])
    compared = stored(members.join(heads, "class").where("id != head.id").select(*members.columns, F.col("head.line").alias("head"))
                      .mapInArrow(near_head, schema), "lines-by-head")
    asking = compared.where("NOT near").select(*members.columns)
    sizes = members.groupBy("class").agg(F.ceil(F.count("*") / BLOCK).alias("parts")).join(
        asking.groupBy("class").agg(F.ceil(F.count("*") / BLOCK).alias("asking_parts")), "class")

    def dealt(rows: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
        mine, others = F.pmod(F.xxhash64("id"), F.col(own)), F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        rows = rows.join(sizes, "class").withColumn("mine", mine).withColumn("of", others)
        pair = ("of", "mine") if asks else ("mine", "of")
        return rows.select(F.xxhash64("class", *pair).alias("work"), F.lit(asks).alias("asks"), "id", "place.*", "line")

    def answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in groups(batches):
            asks, ids = group.column("asks").to_numpy(), group.column("id").to_numpy()
            places = [pc.fill_null(group.column(c), -(1 << 63)).to_numpy() for c in ("number", "row", "doc_id")]
            rank = np.argsort(np.lexsort(places))
            matches = similar_lines(group.column("line").combine_chunks(), edits)
            found = [i for i in np.flatnonzero(asks)
                     if len(others := np.flatnonzero(~asks & (rank < rank[i]) & (ids != ids[i]))) and len(matches(i, others))]
            yield pa.RecordBatch.from_arrays([pa.array(ids[found])], names=["id"])

    work = dealt(asking, "asking_parts", "parts", True).union(dealt(members, "parts", "asking_parts", False))
    return compared.where("near").select("id").union(
        work.repartition("work").sortWithinPartitions("work").mapInArrow(answered, "id long")).distinct()


def row_repeats(docs: DataFrame, edits: int, min_chars: int) -> DataFrame:
    """(row, doc_id, n_lines, found) of documents (row, doc_id, text); `found` has the (number, class) of repeats."""
    classes = stored(line_classes(docs, edits, min_chars), "line-classes")
    lines = stored(line_table(docs), "lines")
    place = F.struct(F.col("doc_id").cast("long").alias("doc_id"), "row", F.col("number").cast("long").alias("number"))
    # stored, so that Spark can split a very common line when its occurrences look up the first
    firsts = stored(lines.where("id IS NOT NULL").groupBy("id").agg(F.min(place).alias("place"), F.count("*").alias("n"))
                    .join(classes, "id", "left").where("n > 1 OR class IS NOT NULL"), "first-lines")
    texts = line_texts(docs, classes.select("id"), min_chars)
    members = stored(firsts.where("class IS NOT NULL").join(texts, "id").select("class", "id", "place", "line"), "classed-lines")
    known = stored(firsts.join(lines_with_earlier(members, edits).withColumn("near", F.lit(True)), "id", "left").select(
        "id", F.coalesce("class", "id").alias("class"), F.when(F.col("near").isNull(), F.col("place")).alias("first")), "repeated-lines")
    repeats = (lines.join(known, "id").where(~place.eqNullSafe(F.col("first"))).groupBy("row")
               .agg(F.array_sort(F.collect_list(F.struct("number", "class"))).alias("found")))
    none = F.array().cast("array<struct<number:int,class:long>>")
    return lines.groupBy("row", "doc_id").agg(F.count("id").alias("n_lines")).join(repeats, "row", "left").select(
        "row", "doc_id", "n_lines", F.coalesce("found", none).alias("found"))


def repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int = EDITS,
                   min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, n_lines, repeats, class_ids) per document.

    `repeats` has the numbers of the lines that repeat one before them, in order
    of document id and line number; `class_ids` the classes of these lines. Lines
    shorter than `min_chars` repeat only lines equal to them.
    """
    docs = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return row_repeats(docs, edits, min_chars).select(
        "doc_id", "n_lines", F.transform("found", lambda x: x["number"]).alias("repeats"),
        F.transform("found", lambda x: x["class"]).alias("class_ids"))


def without_repeated_lines(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int = EDITS,
                           min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents with repeated lines cut out of their texts; those left without a word go."""
    rows = numbered(docs, "documents")
    found = row_repeats(rows.select("row", F.col(f"doc.{doc_id}").alias("doc_id"), F.col(f"doc.{text}").alias("text")),
                        edits, min_chars).where(F.size("found") > 0).select(
        "row", F.transform("found", lambda x: x["number"]).alias("_repeats"))
    kept = F.filter(F.split(F.col(f"doc.{text}"), "\n"), lambda _, i: ~F.array_contains("_repeats", i))
    clean = F.when(F.col("_repeats").isNull(), F.col(f"doc.{text}")).otherwise(F.array_join(kept, "\n"))
    return (rows.join(found.hint("merge"), "row", "left")
            .where(F.col("_repeats").isNull() | clean.rlike(r"[^\x20\x09-\x0D]"))
            .select(*[(clean if c == text else F.col(f"doc.{c}")).alias(c) for c in docs.columns]))
