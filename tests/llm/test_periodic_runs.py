"""Periodic runs against a search through every lag and place. All texts here are made up."""

import random

import pyarrow as pa
import pytest

from paylens.llm.periodic_runs import EXACT, periodic_runs, runs, runs_digest
from paylens.llm.words import words


def plain_runs(line, times=3, shortest=24):
    found = {}
    for period in range(1, len(line) // times + 1):
        at = 0
        while at + period < len(line):
            end = at
            while end + period < len(line) and line[end] == line[end + period]:
                end += 1
            if end > at and end + period - at >= max(shortest, times * period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted((start, end - start, period) for (start, end), period in found.items())


def repeating(draw, alphabet):
    line = []
    for _ in range(draw.randint(1, 6)):
        passage = [draw.choice(alphabet) for _ in range(draw.choice([1, 2, 7, 8, 9, 15, 16, 17, 18, 24, 25, 36, 37, 60, 100]))]
        line += passage * draw.randint(1, 5) + passage[:draw.randint(0, len(passage))]
    return line


@pytest.mark.parametrize("letters", [1, 2, 3, 200])
def test_runs_equal_a_plain_search(letters):
    draw = random.Random(letters)
    lines = [repeating(draw, [f"w{i}" for i in range(letters)]) for _ in range(150)] + [[], ["a"]]
    found = runs(words(pa.array([" ".join(line) for line in lines]), EXACT), len(lines)).tolist()
    assert found == [[i, *run] for i, line in enumerate(lines) for run in plain_runs(line)]


def test_repeats_are_cut_back_to_one_period(spark):
    verse = [f"v{i}" for i in range(30)]
    texts = [None, "", " \n", "one  two\tthree", "intro\n" + "  ".join(verse * 4) + "\nend", "é " * 24, "A a " * 20]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs(rows).collect()}
    assert [got[i].collapsed for i in range(7)] == ["", "", "", "one two three", " ".join(["intro", *verse, "end"]), "é", "A a"]
    assert [tuple(r) for r in got[4].runs] == [(1, 120, 30)] and got[3].runs == []
    report = {r.doc_id: r for r in runs_digest(periodic_runs(rows)).collect()}
    assert tuple(report[5])[1:6] == (1, 0, 24, 1, 24_000) and report[0].n_runs == 0 and report[0].start is None


def test_the_run_repeated_most_often_is_told_exactly(spark):
    found = spark.createDataFrame([(1, [(5, 70, 7), (90, 31, 3), (9, 62, 6), (200, 31, 3)], "")],
                                  "doc_id int, runs array<struct<start:long,length:long,period:long>>, collapsed string")
    assert tuple(runs_digest(found).first())[2:6] == (9 if 62 * 3 > 31 * 6 else 90, 31, 3, 10_333)


def test_no_rows(spark):
    assert runs_digest(periodic_runs(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
