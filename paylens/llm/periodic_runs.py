"""Passages that repeat themselves: stretches of words with a period, found and cut back to one period.

A run is a stretch in which words one period apart are equal, at least three
periods and 24 words long, and as long as it can be. Periods up to 16 words are
found by comparing the text with itself at each such lag. Longer ones come in
scales: each scale hashes all word sequences of its largest period's length and
keeps the smallest hash of every short window. Inside a run these minima come
again one period later and not before, so a minimum and its next equal give the
period, from which the passage is extended word by word in both directions.

Defined results: a null text has no words; words equal only in their exact
characters; where one stretch has several periods, the smallest counts; runs may
overlap; a run of more than one period's texts never crosses documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.llm.words import Words, byte_codes, mixed, position_powers, slices, text_bytes, words

TIMES, SHORTEST = 3, 24
SCANNED = 16  # periods up to this are tried one by one
EXACT = byte_codes(b"\x20\x09\x0a\x0b\x0c\x0d", fold_case=False)
RUN = "struct<start:long,length:long,period:long>"


def lag_stretches(line: np.ndarray, lag: int, shortest: int) -> np.ndarray:
    """(start, end, lag) of all stretches with this period and at least this length, a row each."""
    differs = np.flatnonzero(line[lag:] != line[:-lag])
    start, end = differs[:-1] + 1, differs[1:] + lag
    long = end - start >= shortest
    return np.stack([start[long], end[long], np.full(long.sum(), lag)], axis=1)


def window_minima(line: np.ndarray, size: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the word sequences of `size` that are the smallest in some window of consecutive ones."""
    power, inverse = position_powers(len(line) + 1)
    total = np.append(np.uint64(0), np.cumsum(line * power[:len(line)], dtype=np.uint64))
    bits = np.uint64((1 << (2 * window).bit_length()) - 1)
    place = np.arange(len(line) - size + 1, dtype=np.uint64)
    # the low bits hold the place within a few windows, so that the minimum tells where it stands
    low = mixed((total[size:] - total[:-size]) * inverse[:len(place)]) & ~bits | place & bits
    reach = 1
    while reach < window:
        step = min(reach, window - reach)
        low, reach = np.minimum(low[:-step], low[step:]), reach + step
    first = np.flatnonzero(np.append(True, low[1:] != low[:-1]))
    low, start = low[first], first.astype(np.uint64)
    return (start + ((low - start) & bits)).astype(np.int64), low & ~bits


def extended(line: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """The stretch around a place that keeps this period; the line has a word equal to no other at both ends."""
    ends = []
    for direction in (1, -1):
        here, size = at, 64
        while True:
            stop = min(here + size, len(line) - lag) if direction == 1 else max(here - size, 0)
            a, b = sorted((here, stop))
            differs = np.flatnonzero(line[a:b] != line[a + lag:b + lag])
            if len(differs):
                ends.append(a + int(differs[0]) if direction == 1 else a + int(differs[-1]) + 1)
                break
            here, size = stop, size * 4
    return ends[1], ends[0] + lag


def seeded_stretches(line: np.ndarray, place: np.ndarray, whole: np.ndarray, above: int, size: int, times: int) -> list[tuple]:
    """Stretches (start, end, period) with periods from above `above` to `size`, found in the part `line` of `whole`."""
    at, value = window_minima(line, size, 2 * (above + 1) - size + 1)
    order = np.argsort(value, kind="stable")
    at, value = at[order], value[order]
    lag = np.diff(at)
    seed = np.flatnonzero((value[1:] == value[:-1]) & (lag > above) & (lag <= size))
    start, lag = place[at[seed]], lag[seed]
    order, found, done = np.lexsort((start, lag)), [], (0, 0)
    for at, period in zip(start[order].tolist(), lag[order].tolist()):
        if done[0] == period and at < done[1]:
            continue
        begin, end = extended(whole, at, period)
        done = (period, end - period)
        if end - begin >= times * period:
            found.append((begin, end, period))
    return found


def runs(found: Words, texts: int, times: int = TIMES, shortest: int = SHORTEST) -> np.ndarray:
    """(text, start, length, period) of all runs in a column's words, by text, start and period."""
    counts = np.bincount(found.text, minlength=texts)
    # one line of all words, in which a word equal to no other stands before, between and after the texts
    line = mixed(np.arange(len(found.hash) + texts + 1, dtype=np.uint64) + np.uint64(1 << 40))
    line[np.arange(len(found.hash)) + found.text + 1] = found.hash
    borders = np.cumsum(np.append(0, counts + 1))
    stretches = [lag_stretches(line, q, max(shortest, times * q)) for q in range(1, min(SCANNED, len(line) - 1) + 1)]
    above, part, place, lengths = SCANNED, line, np.arange(len(line)), counts
    while len(lengths := lengths[lengths >= times * (above + 1)]):
        size = above * 3 // 2
        text = np.searchsorted(borders, place, "right") - 1
        keep = np.append(counts, 0)[text] >= times * (above + 1)  # with the border before each text
        part, place = part[keep], place[keep]
        closed = np.append(part, mixed(np.array([len(line)], np.uint64)))
        seeded = seeded_stretches(closed, np.append(place, len(line) - 1), line, above, size, times)
        stretches.append(np.array([s for s in seeded if s[1] - s[0] >= shortest], np.int64).reshape(-1, 3))
        above = size
    start, end, period = np.concatenate(stretches).T if stretches else np.zeros((3, 0), np.int64)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    first = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1])) if len(start) else np.zeros(0, bool)
    start, end, period = start[first], end[first], period[first]
    text = np.searchsorted(borders, start, "right") - 1
    order = np.lexsort((period, start))
    return np.stack([text, start - borders[text] - 1, end - start, period], axis=1)[order]


def collapsed_texts(column: pa.Array, found: Words, kept: np.ndarray) -> pa.Array:
    """Each text's kept words, joined by one space."""
    data, offsets = text_bytes(column)
    text, start, end = found.text[kept], found.start[kept], found.end[kept]
    more = np.append(text[1:] == text[:-1], False)[:len(text)]
    data = data.copy()
    data[end[more]] = 32  # the character after a word becomes the space before the next
    edge = np.zeros(len(data) + 1, np.int8)
    edge[start] += 1
    edge[end + more] -= 1
    inside = np.cumsum(edge[:-1], dtype=np.int8).astype(bool)
    ends = np.append(0, np.cumsum(inside))[offsets]
    return pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data[inside])
                                            ).cast(pa.string())


def periodic_runs(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", times: int = TIMES,
                  shortest: int = SHORTEST) -> DataFrame:
    """(id, runs, collapsed) per row: its runs by start and period, and its words without a run's repeats.

    A word is dropped if it stands in a run after that run's first period.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = words(part.column("text"), EXACT)
                owner, start, length, period = runs(found, len(part), times, shortest).T
                first = np.searchsorted(found.text, owner) + start
                edge = np.zeros(len(found.text) + 1, np.int64)
                np.add.at(edge, first + period, 1)
                np.add.at(edge, first + length, -1)
                listed = pa.ListArray.from_arrays(
                    pa.array(np.searchsorted(owner, np.arange(len(part) + 1)), pa.int32()),
                    pa.StructArray.from_arrays([pa.array(x) for x in (start, length, period)], ["start", "length", "period"]))
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), listed, collapsed_texts(part.column("text"), found, np.cumsum(edge[:-1]) == 0)],
                    names=["id", "runs", "collapsed"])

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    schema = StructType([rows.schema["id"], *StructType.fromDDL(f"runs array<{RUN}>, collapsed string")])
    return rows.mapInArrow(find, schema).withColumnRenamed("id", doc_id)


def runs_digest(found: DataFrame, doc_id: str = "doc_id") -> DataFrame:
    """One row per text: the number of its runs, the one repeated most often, and digests of all runs and of the rest."""
    # equal length / period is told exactly: a / b > c / d where a * d > c * b
    most = F.aggregate("runs", F.lit(None).cast(RUN), lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(doc_id, F.size("runs").cast("long").alias("n_runs"), most.alias("run"), "runs",
                        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                        F.sha2("collapsed", 256).alias("collapsed_sha256")).select(
        doc_id, "n_runs", "run.*", F.floor(F.lit(1000) * F.col("run.length") / F.col("run.period")).alias("exponent_milli"),
        "runs_sha256", "collapsed_sha256")
