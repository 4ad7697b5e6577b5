"""Document fingerprints: equal texts, edits, and the search within a radius. All texts here are made up."""

import random

import pytest

from paylens.llm.simhash import as_text, differing_bits, fingerprint_report, fingerprints, likeness, near_fingerprints

TEXTS = "doc_id long, text string"


def prose(draw, n):
    return " ".join(draw.choice("abcdefghij") + str(draw.randint(0, 300)) for _ in range(n))


def test_likeness_follows_the_share_of_common_text(spark):
    draw = random.Random(1)
    rows = []
    for i in range(60):
        text = prose(draw, 400)
        half, other = " ".join(text.split()[:200] + prose(draw, 200).split()), prose(draw, 400)
        rows.append((i, text, text.upper().replace(" ", "\n "), text + " more", half, other))
    marks = fingerprints(spark.createDataFrame(rows, "doc_id long, a string, b string, c string, d string, e string"), *"abcde")
    for r in marks.select(*[likeness("a", x).alias(x) for x in "bcde"]).collect():
        assert r.b == 1 and r.c > 0.95 and 0.55 < r.d < 0.8 and 0.35 < r.e < 0.65


def test_equal_texts_have_equal_fingerprints_wherever_they_stand(spark):
    draw = random.Random(2)
    texts = [prose(draw, n) for n in (1, 4, 5, 6, 3000, 40_000)]
    rows = [(i, texts[i % 6] if i % 7 else None) for i in range(90)]
    marks = fingerprints(spark.createDataFrame(rows, TEXTS).repartition(5), "text").select("doc_id", as_text("text").alias("bits"))
    got = {r.doc_id: r.bits for r in marks.collect()}
    assert {got[i] for i in range(0, 90, 7)} == {"0" * 64}
    assert [len({got[i] for i in range(90) if i % 6 == k and i % 7}) for k in range(6)] == [1] * 6


@pytest.mark.parametrize("radius", [0, 3, 7, 12, 31])
def test_search_finds_all_within_the_radius(spark, radius):
    draw = random.Random(radius)
    base = [draw.getrandbits(256) for _ in range(5)]
    numbers = [x ^ sum(1 << b for b in draw.sample(range(256), draw.randint(0, radius + 2))) for x in base * 30] + base
    longs = [[(n >> 64 * i & (1 << 64) - 1) - (1 << 64) * (n >> 64 * i + 63 & 1) for i in range(4)] for n in numbers]
    marks = spark.createDataFrame([(x,) for x in longs], "bits array<long>")
    got = {tuple(r.bits): r.n_near for r in near_fingerprints(marks, spark.createDataFrame([(x,) for x in longs[:70]], marks.schema), radius).collect()}
    assert got == {tuple(x): sum((n ^ m).bit_count() <= radius for m in numbers) for x, n in list(zip(longs, numbers))[:70]}


def test_report(spark):
    draw = random.Random(3)
    text = prose(draw, 100)
    rows = [(50, 51, text, text + " x"), (51, 52, text, ""), (52, 50, "", "")]
    got = {r.doc_id: r for r in fingerprint_report(spark.createDataFrame(rows, "doc_id long, next_id long, text string, edited string")).collect()}
    assert got[50].n_near == 1 and got[51].n_near is None and got[50].near_next == 1 and got[52].near_edited == 1
    assert got[50].near_edited > 0.9 and got[50].n_chars == len(text) and got[52].fingerprint == "0" * 64
    marks = fingerprints(spark.createDataFrame([], TEXTS), "text")
    assert marks.select(differing_bits("text", "text")).count() == 0
