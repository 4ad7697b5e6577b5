"""Hash buckets checked against a plain-Python rendering of Spark's Murmur3 (seed 42).

Spark hashes the 4-byte words of a string's UTF-8 bytes as in Murmur3 x86
32-bit, then mixes each trailing byte (as a signed value) on its own; null
hashes to the seed. This is the placement repartition(n, key) uses.
"""

from collections import Counter

from pyspark.sql import functions as F

from paylens.operators.skew import bucket_sizes

MASK = 0xFFFFFFFF


def _rotl(x, r):
    return ((x << r) | (x >> (32 - r))) & MASK


def _mix_k(k):
    k = (k * 0xCC9E2D51) & MASK
    return (_rotl(k, 15) * 0x1B873593) & MASK


def _mix_h(h, k):
    h = _rotl(h ^ k, 13)
    return (h * 5 + 0xE6546B64) & MASK


def _finish(h, length):
    h ^= length
    h = ((h ^ (h >> 16)) * 0x85EBCA6B) & MASK
    h = ((h ^ (h >> 13)) * 0xC2B2AE35) & MASK
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def spark_string_hash(text, seed=42):
    if text is None:
        return seed
    data = text.encode("utf-8")
    h, words = seed, len(data) // 4
    for i in range(words):
        h = _mix_h(h, _mix_k(int.from_bytes(data[4 * i:4 * i + 4], "little")))
    for b in data[4 * words:]:
        h = _mix_h(h, _mix_k((b - 256 if b > 127 else b) & MASK))
    return _finish(h, len(data))


def test_bucket_sizes_match_the_python_rendering(spark):
    # made-up references of every length class, multibyte text and nulls
    values = ["C000000042"] * 7 + ["C000000001", "abc", "abcd", "Nguyễn Ẩn", "", "  ", "\t", None, None,
                                   "c000000042", " C000000042", "x" * 401]
    df = spark.createDataFrame([(v,) for v in values], "customer_id string")
    got = {r.partition: r.rows for r in bucket_sizes(df, buckets=8).collect()}
    want = Counter(spark_string_hash(v) % 8 for v in values)
    assert got == dict(want)


def test_buckets_are_the_partitions_of_repartition(spark):
    values = [f"C{i:09d}" for i in range(300)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "customer_id string").repartition(8, "customer_id")
    placed = df.select("customer_id", F.spark_partition_id().alias("p")).collect()
    assert all(spark_string_hash(r.customer_id) % 8 == r.p for r in placed)
