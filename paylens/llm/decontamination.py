"""Benchmark decontamination with suffix arrays over the training texts.

Each task joins its texts into shards and sorts the places where a benchmark
match can begin: a suffix array. Every benchmark suffix is then looked up by
binary search, all of them at once, which finds each verbatim match with its
place and full length. Words that no benchmark item has end any match, so
suffixes that begin too close to one are left out of the array.

The benchmark is taken in blocks of bounded size; each block passes over the
texts once, and no text ever leaves its task.

A match is a window of `window` consecutive words of an item, or a whole item
that has fewer. Defined results: null texts and texts without a word match
nothing; null and wordless items occur nowhere; items that repeat are reported
under each of their ids; columns of the input named like a result are replaced.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.words import ALPHANUMERIC, slices, words

WINDOW = 13
BLOCK_CHARS = 64_000_000
MATCH = "array<struct<item_id:string,start:int,length:int>>"


class Benchmark(NamedTuple):
    """Test items as word numbers: one array of all words, each item followed by -2."""

    vocabulary: np.ndarray
    words: np.ndarray
    items: np.ndarray
    at: np.ndarray
    needs: np.ndarray
    names: list


def number_words(names: list, texts: list, window: int) -> Benchmark:
    found = words(pa.array(texts, pa.string()), ALPHANUMERIC)
    vocabulary, codes = np.unique(found.hash, return_inverse=True)
    counts = np.bincount(found.text, minlength=len(texts)).astype(np.int64)
    begins = np.cumsum(counts + 1) - counts - 1
    joined = np.full(int((counts + 1).sum()), -2, np.int64)
    within = np.arange(len(codes)) - np.repeat(np.cumsum(counts) - counts, counts)
    joined[begins[found.text] + within] = codes
    needs = np.minimum(counts, window)
    starts = (within + needs[found.text] <= counts[found.text])
    return Benchmark(vocabulary, joined, found.text[starts], (begins[found.text] + within)[starts],
                     needs[found.text][starts], names)


def suffix_array(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """`starts` sorted by the `depth` words that follow each, by doubling the sorted length."""
    rank, length = np.append(text + 1, 0), 1
    while True:
        ahead = np.minimum(np.arange(len(text)) + length, len(text))
        key = rank[:-1] * (rank.max() + 1) + rank[ahead]
        rank[:-1] = np.unique(key, return_inverse=True)[1] + 1
        length *= 2
        if length >= depth or rank[:-1].max() == len(text):
            return starts[np.argsort(rank[starts], kind="stable")]


def _bound(column, low: np.ndarray, high: np.ndarray, word: np.ndarray, right: bool) -> np.ndarray:
    """In each query's part [low, high) of the array, the first place past words below (or up to) its word."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) // 2
        value = column(np.minimum(middle, len(column.array) - 1))
        up = open_ & ((value <= word) if right else (value < word))
        low, high = np.where(up, middle + 1, low), np.where(open_ & ~up, middle, high)
    return low


class _Column:
    """The words at one depth of all sorted suffixes."""

    def __init__(self, text: np.ndarray, array: np.ndarray, depth: int):
        self.text, self.array, self.depth = text, array, depth

    def __call__(self, places: np.ndarray) -> np.ndarray:
        return self.text[self.array[places] + self.depth]


def occurrences(tests: Benchmark, text: np.ndarray, array: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (test start, place in the text) for every occurrence of every window."""
    query = np.arange(len(tests.at))
    low, high = np.zeros(len(query), np.int64), np.full(len(query), len(array), np.int64)
    pairs, depth = [], 0
    while len(query):
        column, word = _Column(text, array, depth), tests.words[tests.at[query] + depth]
        low, high = _bound(column, low, high, word, False), _bound(column, low, high, word, True)
        depth += 1
        done = (tests.needs[query] == depth) & (low < high)
        count = (high - low)[done]
        within = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        pairs.append((np.repeat(query[done], count), array[np.repeat(low[done], count) + within]))
        going = (low < high) & (tests.needs[query] > depth)
        query, low, high = query[going], low[going], high[going]
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def match_shard(column: pa.Array, tests: Benchmark) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """Words per text, and (text, item, start, length) of every longest verbatim match in a shard."""
    found = words(column, ALPHANUMERIC)
    counts = np.bincount(found.text, minlength=len(column))
    nothing = (np.zeros(0, np.int64),) * 4
    if not len(tests.at) or not len(found.hash):
        return counts, nothing
    code = np.searchsorted(tests.vocabulary, found.hash)
    code[tests.vocabulary[np.minimum(code, len(tests.vocabulary) - 1)] != found.hash] = -1
    # keep runs of known words inside one text that are long enough for the shortest window
    known = np.flatnonzero(code >= 0)
    breaks = (np.diff(known, prepend=-2) != 1) | (np.diff(found.text[known], prepend=-1) != 0)
    run = np.cumsum(breaks) - 1
    length = np.bincount(run)
    kept = length[run] >= tests.needs.min()
    known, run = known[kept], run[kept]
    if not len(known):
        return counts, nothing
    place = np.arange(len(known)) + np.unique(run, return_inverse=True)[1]  # one free place between runs
    longest = int(tests.needs.max())
    text = np.full(place[-1] + 1 + longest, -1, np.int64)
    text[place] = code[known]
    origin = np.zeros(len(text), np.int64)
    origin[place] = known
    which, where = occurrences(tests, text, suffix_array(text, place, longest))
    word, item, need = origin[where], tests.items[which], tests.needs[which]
    # windows that follow each other in text and item alike are one longer match
    diagonal = word - tests.at[which]
    order = np.lexsort((word, diagonal, item))
    word, item, need, diagonal = word[order], item[order], need[order], diagonal[order]
    text_of = found.text[word]
    first = np.ones(len(word), bool)
    first[1:] = ((np.diff(word) != 1) | (np.diff(item) != 0) | (np.diff(diagonal) != 0) | (np.diff(text_of) != 0))
    begin = np.flatnonzero(first)
    end = np.append(begin[1:], len(word)) - 1 if len(begin) else begin
    offset = np.cumsum(counts) - counts
    spans = text_of[begin], item[begin], word[begin] - offset[text_of[begin]], word[end] + need[end] - word[begin]
    order = np.lexsort((spans[1], spans[2], spans[0]))
    return counts, tuple(s[order] for s in spans)


def _blocks(items: DataFrame, item_id: str, text: str, block_chars: int) -> Iterator[tuple[list, list]]:
    """The test items, a bounded part at a time."""
    items = items.select(F.col(item_id).cast("string").alias("name"), F.col(text).alias("text"))
    size = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = math.ceil(size / block_chars) or 1
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect()
        yield [r["name"] for r in rows], [r["text"] for r in rows]


def find_matches(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                 item_text: str = "text", window: int = WINDOW, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The rows with `n_words` and `matches`: item, first word (from 0) and length of each verbatim match."""
    out = docs.withColumns({"n_words": F.lit(0).cast("long"), "matches": F.array().cast(MATCH)})
    for names, texts in _blocks(items, item_id, item_text, block_chars):
        shared = docs.sparkSession.sparkContext.broadcast(number_words(names, texts, window))

        def matched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices(batch, text, 16 << 20):
                    counts, (row, item, start, length) = match_shard(part.column(text), shared.value)
                    kind = part.schema.field("matches").type
                    old = part.column("matches")
                    new = pa.StructArray.from_arrays(
                        [pa.array([shared.value.names[i] for i in item], kind.value_type.field(0).type),
                         pa.array(start, pa.int32()), pa.array(length, pa.int32())],
                        fields=[kind.value_type.field(i) for i in range(3)])
                    if len(old.flatten()):
                        before = old.value_lengths().to_numpy(zero_copy_only=False)
                        row = np.concatenate([np.repeat(np.arange(len(part)), before), row])
                        order = np.argsort(row, kind="stable")
                        new = pa.concat_arrays([old.flatten(), new]).take(pa.array(order))
                    ends = np.cumsum(np.bincount(row, minlength=len(part)))
                    lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), new, type=kind)
                    at = {n: part.schema.get_field_index(n) for n in ("n_words", "matches")}
                    part = part.set_column(at["n_words"], part.schema.field("n_words"), pa.array(counts, pa.int64()))
                    yield part.set_column(at["matches"], part.schema.field("matches"), lists)

        out = out.mapInArrow(matched, out.schema)
    return out


def words_hit(matches: Column) -> Column:
    """How many words lie inside at least one match."""
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).alias("end"))

    def add(so_far: Column, m: Column) -> Column:
        end = m["start"] + m["length"]
        new = F.greatest(F.lit(0), end - F.greatest(m["start"], so_far["end"]))
        return F.struct((so_far["total"] + new).alias("total"), F.greatest(end, so_far["end"]).alias("end"))

    by_start = F.array_sort(matches, lambda a, b: a["start"] - b["start"])
    return F.aggregate(by_start, start, add, lambda x: x["total"])


def contaminated(share: float = 0.05) -> Column:
    """Whether benchmark matches cover at least this share of a document's words; over find_matches' columns."""
    hit = words_hit(F.col("matches"))
    return (hit > 0) & (hit >= F.col("n_words") * F.lit(share))
