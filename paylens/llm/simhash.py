"""Fingerprints of 256 bits that differ in few bits where texts differ little.

Every distinct five-word shingle of a text votes for or against each bit, by its
hash, with a weight that grows with the logarithm of how often it occurs. A bit
is set where the votes for it prevail. The share of equal bits thus follows the
angle between two texts' shingle weights: 1 for the same words, about one half
for unrelated texts.

To find fingerprints within a Hamming radius, their bits are cut into more blocks
than bits may differ. Two that are near enough are equal in at least one block,
so it suffices to compare those that meet in one of the tables, one for each
block. Equal fingerprints are compared once.

Defined results: null and empty texts and those without a word have no bit set;
blanks and the case of A-Z do not count; a text of fewer words than a shingle is
one shingle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from paylens.llm.tables import stored
from paylens.llm.words import mixed, slices, words

BITS, SHINGLE, RADIUS = 256, 5, 7
VOTES = 1 << 14  # shingles that vote at a time
HASH_BITS = 44  # of a shingle's hash; those above tell its text, of which a batch has fewer than 2^20


def weighted_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, hash, weight) of the distinct shingles of each text.

    Weights are multiples of 1/16, so that sums are exact and equal texts get
    equal fingerprints wherever they stand.
    """
    found = words(column)
    counts = np.bincount(found.text, minlength=len(column))
    left = (np.cumsum(counts)[found.text] - np.arange(len(found.text))) if len(found.text) else found.text
    hashed = np.zeros(len(found.text), np.uint64)
    for k in range(min(SHINGLE, len(hashed))):
        inside = left[:len(left) - k] > k
        joined = mixed(hashed[:len(left) - k] + found.hash[k:] + np.uint64(k))
        hashed[:len(left) - k][inside] = joined[inside]
    starts = left >= np.minimum(counts, SHINGLE)[found.text]
    key = found.text[starts].astype(np.uint64) << np.uint64(HASH_BITS) | hashed[starts] >> np.uint64(64 - HASH_BITS)
    key.sort()
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    weight = np.round(np.log2(1.0 + np.diff(np.append(first, len(key)))) * 16) / 16
    key = key[first]
    return (key >> np.uint64(HASH_BITS)).astype(np.int64), key & np.uint64((1 << HASH_BITS) - 1), weight.astype(np.float32)


def votes(text: np.ndarray, element: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """The bits of each text as four 64-bit numbers, from its distinct elements (sorted by text) and their weights."""
    total = np.zeros((texts, BITS), np.float64)
    for begin in range(0, len(text), VOTES):
        here, hashed = text[begin:begin + VOTES], element[begin:begin + VOTES]
        drawn = np.stack([mixed(hashed + np.uint64(i)) for i in range(1, BITS // 64 + 1)], axis=1)
        ballot = np.unpackbits(drawn.view(np.uint8), axis=1).astype(np.float32) - np.float32(0.5)
        edges = np.flatnonzero(np.diff(here, prepend=-1, append=texts))
        for a, b in zip(edges, edges[1:]):
            total[here[a]] += weight[begin + a:begin + b] @ ballot[a:b]
    return np.packbits(total > 0, axis=1).view(np.int64)


def fingerprints(docs: DataFrame, *texts: str) -> DataFrame:
    """The rows with each of these text columns replaced by its texts' fingerprints (four longs each)."""
    schema = StructType([StructField(f.name, ArrayType(LongType())) if f.name in texts else f for f in docs.schema])

    def marked(column: pa.Array) -> pa.Array:
        found = []
        for part in slices(pa.RecordBatch.from_arrays([column], names=["text"]), "text"):
            found.append(votes(*weighted_shingles(part.column("text")), len(part)).ravel())
        return pa.ListArray.from_arrays(pa.array(np.arange(len(column) + 1) * (BITS // 64), pa.int32()),
                                        pa.array(np.concatenate(found) if found else np.zeros(0, np.int64)))

    def fingerprinted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([marked(c) if name in texts else c for name, c in zip(batch.schema.names, batch.columns)],
                                             names=batch.schema.names)

    return docs.mapInArrow(fingerprinted, schema)


def differing_bits(a: str | Column, b: str | Column) -> Column:
    """In how many bits two fingerprints differ."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    return reduce(Column.__add__, [F.bit_count(a[i].bitwiseXOR(b[i])) for i in range(BITS // 64)])


def likeness(a: str | Column, b: str | Column) -> Column:
    """The share of bits in which two fingerprints are equal."""
    return 1 - differing_bits(a, b) / BITS


def as_text(bits: str) -> Column:
    """A fingerprint in hexadecimal digits."""
    return F.lower(F.concat(*[F.lpad(F.hex(F.col(bits)[i]), 16, "0") for i in range(BITS // 64)]))


def near_fingerprints(marks: DataFrame, searched: DataFrame, radius: int = RADIUS) -> DataFrame:
    """(bits, n_near) for each different fingerprint of `searched`: how many rows of `marks` lie within the radius of it.

    Both have a column `bits`. The radius may be up to 31.
    """
    if not 0 <= radius < 32:
        raise ValueError("the radius must lie between 0 and 31")
    blocks = 1 << max(radius.bit_length(), 2)
    width = BITS // blocks

    def block(bits: Column, i: int) -> Column:
        return F.shiftrightunsigned(bits[i * width // 64], i * width % 64).bitwiseAND((1 << width) - 1 if width < 64 else -1)

    def tables(rows: DataFrame, name: str) -> DataFrame:
        keys = F.array(*[block(F.col("bits"), i) for i in range(blocks)])
        return rows.select(F.posexplode(keys).alias("block", "key"), F.col("bits").alias(name), *[c for c in rows.columns if c != "bits"])

    different = marks.groupBy("bits").agg(F.count("*").alias("rows"))
    a, b = F.col("bits"), F.col("other")
    # a pair that meets in several tables counts in the first
    earlier = [(F.col("block") <= i) | (block(a, i) != block(b, i)) for i in range(blocks - 1)]
    met = tables(searched.select("bits").distinct(), "bits").join(tables(different, "other"), ["block", "key"])
    return met.where(reduce(Column.__and__, earlier, differing_bits(a, b) <= radius)).groupBy("bits").agg(
        F.sum("rows").alias("n_near"))


def fingerprint_report(edits: DataFrame, searched_of: int = 50, radius: int = RADIUS) -> DataFrame:
    """Fingerprints of texts and of an edited version of each, and how alike they, and successive texts, are.

    `edits` has a text, its edited version and the id of the text that follows it
    (doc_id, next_id, text, edited). For ids divisible by `searched_of`, n_near
    counts the other documents within the radius; it is null for the rest.
    """
    marks = stored(fingerprints(edits.select("doc_id", "next_id", F.length("text").cast("long").alias("n_chars"),
                                             F.sha2("edited", 256).alias("edited_sha256"), "text", "edited"), "text", "edited")
                   .withColumnRenamed("text", "bits"), "fingerprints")
    following = marks.select(F.col("doc_id").alias("next_id"), F.col("bits").alias("next_bits")).dropDuplicates(["next_id"])
    searched = marks.where(F.col("doc_id") % searched_of == 0)
    near = searched.join(near_fingerprints(marks, searched, radius), "bits").select("doc_id", (F.col("n_near") - 1).alias("n_near"))
    return marks.join(following, "next_id", "left").join(near, "doc_id", "left").select(
        "doc_id", "n_chars", "edited_sha256", as_text("bits").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"),
        likeness("bits", "edited").alias("near_edited"), likeness("bits", "next_bits").alias("near_next"), "n_near")
