"""Vector codes against plain rounds of nearest entries and floored means. All vectors here are made up."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from paylens.llm import queries
from paylens.llm.vector_codes import compress_vectors, reassigned, squared_distances

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_codes(numbers, entries=256, rounds=4):
    """Codes, squared distances and final codebooks of whole-number vectors in the order of their ids."""
    cuts = np.split(np.arange(numbers.shape[1]), 4)
    books = [numbers[:entries, cut].copy() for cut in cuts]
    for turn in range(rounds + 1):
        far = [((numbers[:, None, cut] - book[None]) ** 2).sum(-1) for cut, book in zip(cuts, books)]
        if turn < rounds:
            for cut, book, distance in zip(cuts, books, far):
                for e in set(distance.argmin(1)):
                    book[e] = numbers[distance.argmin(1) == e][:, cut].sum(0) // (distance.argmin(1) == e).sum()
    return np.stack([d.argmin(1) for d in far], 1), np.stack([d.min(1) for d in far], 1), books


def test_codes_equal_plain_rounds(spark, scratch):
    draw = np.random.default_rng(4)
    values = np.round(draw.normal(size=(700, 8)), 1).astype(np.float32)  # coarse, so that ties occur
    values[300:320] = values[5]
    odd = [(900, None, 1), (901, [0.0] * 7 + [None], 1), (902, [float("nan")] * 8, 1), (903, [float("inf")] * 8, None), (904, [1.0], 2)]
    rows = [(i, v.tolist(), i % 3 or None) for i, v in enumerate(values)]
    frame = spark.createDataFrame(rows + odd, VECTORS).orderBy(F.hash("vec_id"))
    code, distance, books = plain_codes(np.floor(values.astype(float) * 1024).astype(np.int64))
    frame.write.parquet(f"{scratch}/embeddings.parquet")
    got = {r.vec_id: r for r in queries.vector_codes(spark, scratch).collect()}
    assert sorted(got) == list(range(700))
    digest = hashlib.sha256(",".join(str(x) for b in books for x in b.ravel()).encode()).hexdigest()
    label_error = {k: int(sum(distance[i].sum() for i in range(700) if (i % 3 or None) == k)) for k in (None, 1, 2)}
    for i in range(700):
        assert tuple(got[i])[1:] == (bytes(code[i].tolist()).hex(), int(distance[i].sum()), label_error[i % 3 or None], digest)


def test_moved_entries_suffice():
    draw = np.random.default_rng(5)
    parts, entries = draw.integers(-9, 9, (400, 3)), draw.integers(-9, 9, (40, 3))
    full = squared_distances(parts, entries)
    after = entries.copy()
    after[::7] += draw.integers(-3, 4, after[::7].shape)
    code, distance = reassigned(parts, after, (after != entries).any(1), full.argmin(1), full.min(1))
    again = squared_distances(parts, after)
    assert (code == again.argmin(1)).all() and (distance == again.min(1)).all()


@pytest.mark.parametrize("size", [3, 1 << 27])
def test_distances_are_exact_for_large_numbers(size):
    parts, entries = np.array([[size, -size], [size - 1, 0]]), np.array([[-size, size], [0, 1]])
    assert squared_distances(parts, entries).tolist() == [[sum((int(a) - int(b)) ** 2 for a, b in zip(p, e)) for e in entries] for p in parts]


def test_no_vectors_and_few(spark):
    empty = compress_vectors(spark.createDataFrame([], VECTORS))
    assert empty.codes.count() == 0 and empty.codes.columns == ["vec_id", "codes", "distances"]
    few = compress_vectors(spark.createDataFrame([(7, [1.0, 2.0, 3.0, 4.0], 1), (7, [1.0, 2.0, 3.0, 4.0], 1), (None, [0.0] * 4, 1)], VECTORS))
    assert [(r.vec_id, r.codes, r.distances) for r in few.codes.orderBy("vec_id").collect()] == [
        (None, [2] * 4, [0] * 4), (7, [0] * 4, [0] * 4), (7, [0] * 4, [0] * 4)]
