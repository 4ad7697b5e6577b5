"""Near-duplicate documents by ProbMinHash over weighted word shingles.

Each distinct shingle of a text sends arrivals at random times, the more often
the higher its weight; every arrival picks one register, and a register keeps
its first. Two texts agree in a register with their probability Jaccard
similarity. A shingle stops as soon as its next arrival comes later than every
register's first, so nearly all need a single draw. Bands of registers give the
candidates, and the exact Jaccard similarity of the shingle sets decides.

Defined results: case and blanks do not count; texts with the same words are one
from the start; a text of fewer words than a shingle is one shingle; null texts
and texts without a word are nobody's duplicate; rows with one id share a class.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.linking import finer_key, id_filter, link_groups, passes
from paylens.llm.tables import stored
from paylens.llm.words import mixed, slices, words

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 16, 4


def shingles(column: pa.Array, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, shingle hash, occurrences) in a column, and a 64-bit digest of each text's words (0: none)."""
    found = words(column)
    counts = np.bincount(found.text, minlength=len(column)).astype(np.int64)
    begin = np.cumsum(counts) - counts
    place = np.arange(len(found.hash)) - begin[found.text]
    digest = np.zeros(len(column), np.uint64)
    used = counts > 0
    if used.any():
        placed = mixed(found.hash ^ mixed(place.astype(np.uint64) + np.uint64(1)))
        digest[used] = mixed(np.add.reduceat(placed, begin[used]) + counts[used].astype(np.uint64)) | np.uint64(1)
    size_here = np.minimum(counts, size)[found.text]
    starts = np.flatnonzero(place + size_here <= counts[found.text])
    hashed = np.zeros(len(starts), np.uint64)
    for k in range(size):
        there = k < size_here[starts]
        word = found.hash[np.minimum(starts + k, len(found.hash) - 1)]
        hashed = np.where(there, mixed(hashed + word + np.uint64(k)), hashed)
    text = found.text[starts]
    order = np.lexsort((hashed, text))
    text, hashed = text[order], hashed[order]
    first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (hashed[1:] != hashed[:-1]))) if len(text) else order
    return text[first], hashed[first], np.diff(np.append(first, len(text))), digest


def signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash labels, one row of `registers` per text; rows without an element are 0."""
    first, label = np.full(texts * registers, np.inf), np.zeros(texts * registers, np.uint64)
    time, turn = np.zeros(len(text)), 0
    while len(text):
        turn += 1
        draw = mixed(element + np.uint64(turn * 0x9E3779B97F4A7C15 % (1 << 64)))
        time = time - np.log(((draw >> np.uint64(11)).astype(float) + 1) / (1 << 53)) / weight
        at = text * registers + (mixed(draw) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        label[at[won]] = element[won]
        going = time < first.reshape(texts, registers).max(axis=1)[text]
        text, element, weight, time = text[going], element[going], weight[going], time[going]
    return label.reshape(texts, registers)


def fingerprints(docs: DataFrame, bands: int = BANDS, rows: int = ROWS, size: int = SHINGLE) -> DataFrame:
    """(id, digest, bands) of documents (id, text); texts without a word have digest 0."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                text, element, count, digest = shingles(part.column("text"), size)
                label = signatures(text, element, np.log2(1.0 + count), len(part), bands * rows)
                key = np.zeros((len(part), bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
                for r in range(rows):
                    key = mixed(key + label.reshape(len(part), bands, rows)[:, :, r])
                keys = pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * bands, pa.int32()),
                                                pa.array(key.ravel().view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(digest.view(np.int64)), keys],
                                                 names=["id", "digest", "bands"])

    return docs.mapInArrow(signed, "id long, digest long, bands array<long>")


def shingle_sets(docs: DataFrame, wanted: DataFrame, size: int = SHINGLE) -> DataFrame:
    """(id, shingles) of the wanted documents and a few others: distinct shingles as 32-bit hashes."""
    shared = docs.sparkSession.sparkContext.broadcast(id_filter(wanted))

    def collected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(passes(shared.value, batch.column("id").to_numpy(zero_copy_only=False))))
            for part in slices(batch, "text"):
                text, element, _, _ = shingles(part.column("text"), size)
                ends = np.append(0, np.cumsum(np.bincount(text, minlength=len(part))))
                values = pa.array((element >> np.uint64(32)).astype(np.uint32).view(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                    names=["id", "shingles"])

    return docs.where("id IS NOT NULL").mapInArrow(collected, "id long, shingles array<int>")


def similar_sets(sets: pa.Array, similarity: float) -> Callable[[int, np.ndarray], np.ndarray]:
    """A function from one set's place and candidate places to those with at least this Jaccard similarity to it."""
    sizes = np.diff(sets.offsets.to_numpy())
    values, code = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    begin = np.append(0, np.cumsum(sizes))
    there = np.zeros(len(values), bool)

    def matches(i: int, others: np.ndarray) -> np.ndarray:
        mine = code[begin[i]:begin[i + 1]]
        there[mine] = True
        common = np.diff(np.append(0, np.cumsum(there[code]))[begin])[others]
        there[mine] = False
        return others[common >= similarity * (sizes[i] + sizes[others] - common)]

    return matches


def duplicate_classes(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY,
                      bands: int = BANDS, rows: int = ROWS, size: int = SHINGLE) -> DataFrame:
    """(doc_id, class_id, n_links) per row: the class's smallest id, and the texts that this one was found similar to.

    Ids are integers. Copies of one text share its links.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    marked = stored(fingerprints(docs, bands, rows, size), "fingerprints")
    texts = stored(marked.where("digest != 0 AND id IS NOT NULL").groupBy("digest").agg(
        F.min("id").alias("text_id"), F.min_by("bands", "id").alias("bands")), "texts")
    members = texts.select(F.posexplode("bands").alias("band", "key"), "bands", F.col("text_id").alias("id")).select(
        "key", finer_key(*[F.get("bands", (F.col("band") + i) % bands) for i in (1, 2)]).alias("finer"), "id")

    def alike(pairs: DataFrame) -> DataFrame:
        common = F.size(F.array_intersect("of_a", "of_b"))
        return pairs.where(common >= similarity * (F.size("of_a") + F.size("of_b") - common)).select("a", "b").distinct()

    links, whole = link_groups(
        members, contents=lambda ids: shingle_sets(docs, ids, size).withColumnRenamed("shingles", "thing"), alike=alike,
        similar=lambda sets: similar_sets(sets, similarity))
    degree = links.select(F.col("a").alias("text_id")).union(links.select("b")).groupBy("text_id").agg(
        F.count("*").alias("n_links"))
    classes = (texts.select("digest", "text_id").join(whole.withColumnRenamed("id", "text_id"), "text_id", "left")
               .join(degree, "text_id", "left"))
    return marked.select("id", "digest").join(classes, "digest", "left").select(
        F.col("id").alias("doc_id"), F.coalesce("component", "text_id", "id").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
