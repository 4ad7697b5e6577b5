"""A word-pair language model with Katz backoff.

A word after another has its pair count over the first word's count, discounted
by Good and Turing's estimate; a pair never seen falls back to the single word's
probability times a weight that makes each history's probabilities sum to one.
Single words are discounted alike, and what that frees is the probability of
any unknown word.

Tokens are dealt once, by word, in compressed blocks. The task that has all of a
word's occurrences knows its count and those of its pairs, and writes three
tables: sums per document, counts per history, and the tokens that must fall
back. Discounts depend on how many words and pairs occur once, twice and so on,
which is known only afterwards; so the tables keep counts apart by occurrences
up to five, and a few global constants complete every score at the end.

Defined results: null texts are empty and consist of their end alone; rows that
share an id count as parts of one document, but each row without an id is one of
its own; without training rows every word is unknown and has probability one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.tables import stored
from paylens.llm.words import slices, words

CLASSES = 6  # occurrences 1 to 5, and more
OFTEN_DISCOUNT = 0.99  # leaves every history something for new words
BLOCK_TOKENS = 1_500_000
OUT_ROWS = 50_000
BUCKET_CHARS = 6_000_000
START, END = 1, 2
WITHOUT_ID = -(1 << 63)  # rows without an id are numbered from here; ids are assumed to lie above half of it
HASH_BITS = np.uint64((1 << 48) - 1)

TOKEN = ("word", "history", "doc", "train")
PAIRS = [f"pairs_{r}" for r in range(1, CLASSES + 1)]
SINGLES = [f"singles_{r}" for r in range(1, CLASSES + 1)]
SUMS = ["log_pairs", "log_words", "log_base"]
PARTS = ("kind string, id long, history long, n long, known long, word_count long, often_pairs long, often_singles long, "
         + ", ".join(f"{c} long" for c in PAIRS + SINGLES) + ", " + ", ".join(f"{c} double" for c in SUMS))


class Constants(NamedTuple):
    """What completes the scores: training tokens, distinct tokens, and discounts by number of occurrences."""

    tokens: int
    types: int
    pair_discounts: list[float]
    single_discounts: list[float]


def good_turing(counts: list[int]) -> list[float]:
    """Discount factors by class of occurrences, from how many things each class has; 1 to 4 are estimated.

    Counts too thin for the estimate take half an occurrence off instead.
    """
    top = CLASSES - 2
    found = []
    for r in range(1, top + 1):
        factor = -1.0
        if all(counts[:top + 1]):
            common = (top + 1) * counts[top] / counts[0]
            if common < 1:
                factor = ((r + 1) * counts[r] / (r * counts[r - 1]) - common) / (1 - common)
        found.append(factor if 0 < factor < 1 else (r - 0.5) / r)
    return found + [OFTEN_DISCOUNT] * (CLASSES - top)


def _encode(columns: dict[str, np.ndarray]) -> bytes:
    out = pa.BufferOutputStream()
    pq.write_table(pa.table(columns), out, compression="zstd", use_dictionary=["word", "doc"], write_statistics=False)
    return out.getvalue().to_pybytes()


def token_blocks(docs: DataFrame, buckets: int) -> DataFrame:
    """(bucket, block) with the (word, history, doc, train) of tokens, bucketed by word."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0

        def flush() -> pa.RecordBatch:
            word, history, doc, train = (np.concatenate(x) for x in zip(*held))
            bucket = (word % np.uint64(buckets)).astype(np.int64)
            order = np.lexsort((doc, word, bucket))
            edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(b, _encode({"word": word[part].view(np.int64), "history": history[part].view(np.int64),
                                 "doc": doc[part], "train": train[part]}))
                    for b in range(buckets) if len(part := order[edges[b]:edges[b + 1]])]
            return pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                               pa.array([r[1] for r in rows], pa.binary())], names=["bucket", "block"])

        for batch in batches:
            for part in slices(batch, "text"):
                found = words(part.column("text"))
                sizes = np.bincount(found.text, minlength=len(part)) + 1  # and the end
                ends = np.cumsum(sizes) - 1
                word = np.full(int(sizes.sum()), END, np.uint64)
                inner = np.ones(len(word), bool)
                inner[ends] = False
                word[inner] = (found.hash & HASH_BITS) + np.uint64(END + 1)
                history = np.append(np.uint64(START), word[:-1])
                history[np.append(0, ends[:-1] + 1) if len(ends) else []] = START
                held.append((word, history, *(np.repeat(part.column(c).to_numpy(zero_copy_only=False), sizes)
                                              for c in ("id", "train"))))
                count += len(word)
                if count >= BLOCK_TOKENS:
                    yield flush()
                    held, count = [], 0
        if count:
            yield flush()

    return docs.mapInArrow(packed, "bucket long, block binary")


def _runs(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination begins in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    return np.flatnonzero(new)


def _by_class(count: np.ndarray, weight: np.ndarray, group: np.ndarray, groups: int) -> list[np.ndarray]:
    """Sums of weight per group for each class of occurrences."""
    kind = np.minimum(count, CLASSES)
    return [np.bincount(group[kind == r], weight[kind == r], groups).astype(np.int64) for r in range(1, CLASSES + 1)]


def count_bucket(word: np.ndarray, history: np.ndarray, doc: np.ndarray, train: np.ndarray) -> Iterator[pd.DataFrame]:
    """The tables of one bucket, which has all occurrences of its words."""
    order = np.lexsort((history, word))
    word, history, doc, train = word[order], history[order], doc[order], train[order]
    del order  # a frequent word makes these columns long, so none stays longer than needed
    first_word, first_pair = _runs(word), _runs(word, history)
    word_count, pair_count = (np.add.reduceat(train, first, dtype=np.int64) for first in (first_word, first_pair))
    single, pair = (np.repeat(count, np.diff(np.append(first, len(word))))
                    for count, first in ((word_count, first_word), (pair_count, first_pair)))
    del train
    ones = np.ones(len(word))

    docs, at = np.unique(doc, return_inverse=True)
    total = lambda values: np.bincount(at, values, len(docs))
    yield pd.DataFrame({"kind": "document", "id": docs, "n": total(ones).astype(int), "known": total(single > 0).astype(int)}
                       | dict(zip(PAIRS, _by_class(pair, ones, at, len(docs))))
                       | {"log_pairs": total(np.log10(np.maximum(pair, 1))), "log_base": total(np.log10(single + 0.1)),
                          "log_words": total(np.where(word != END, np.log10(np.maximum(single, 1)), 0.0))})

    del at, ones, total
    seen = pair_count > 0
    histories, at = np.unique(history[first_pair][seen], return_inverse=True)
    counts, singles = pair_count[seen], single[first_pair][seen]
    often = lambda c: np.bincount(at, np.where(c >= CLASSES, c, 0), len(histories)).astype(np.int64)
    one = np.ones(len(counts))
    yield pd.DataFrame({"kind": "history", "id": histories, "often_pairs": often(counts), "often_singles": often(singles)}
                       | dict(zip(PAIRS, _by_class(counts, one, at, len(histories))))
                       | dict(zip(SINGLES, _by_class(singles, one, at, len(histories)))))

    unseen = pair == 0
    yield pd.DataFrame({"kind": "fallback", "id": doc[unseen], "history": history[unseen], "word_count": single[unseen]})
    known = word_count[word_count > 0]
    yield pd.DataFrame([{"kind": "words", "n": int(known.sum()), "known": len(known)}
                        | {c: int((known == r).sum()) for r, c in enumerate(SINGLES, 1)}])


def _share(classes: list[str], often: str, discounts: list[float]) -> Column:
    """Discounted occurrences of a group from its counts by class."""
    kept = F.lit(discounts[-1]) * F.col(often)
    for r, name in enumerate(classes[:-1], 1):
        kept = kept + F.lit(r * discounts[r - 1]) * F.col(name)
    return kept


def model_scores(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_tokens, n_known, train_tokens, base_score, score), learned from the rows where `train` holds.

    `score` is the log10 probability of the text under the model, `base_score`
    that under single words with a tenth added to each count. Rows for which
    `train` is null are not learned from.
    """
    number = F.coalesce(F.col(doc_id).cast("long"), F.monotonically_increasing_id() + F.lit(WITHOUT_ID))
    docs = docs.select(number.alias("id"), F.col(text).alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    buckets = math.ceil(chars / BUCKET_CHARS) or 1

    def counted(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [tuple(pq.read_table(pa.BufferReader(block.as_buffer())).column(c).to_numpy() for c in TOKEN)
                 for batch in blocks for block in batch.column("block")]
        columns = [np.concatenate(c) for c in zip(*parts)]
        del parts
        tables = (t.iloc[i:i + OUT_ROWS] for t in count_bucket(*columns) for i in range(0, len(t), OUT_ROWS))
        del columns
        for table in tables:
            yield pa.RecordBatch.from_arrays([
                pa.array(table[c], kind) if c in table else pa.nulls(len(table), kind) for c, kind in kinds.items()],
                names=list(kinds))

    kinds = {name: {"string": pa.string(), "long": pa.int64(), "double": pa.float64()}[kind]
             for name, kind in (part.split() for part in PARTS.split(", "))}
    parts = stored(token_blocks(docs, buckets).groupBy("bucket").applyInArrow(counted, PARTS),
                   "language-model")
    histories = parts.where("kind = 'history'").groupBy("id").agg(
        *[F.sum(c).alias(c) for c in ("often_pairs", "often_singles", *PAIRS, *SINGLES)])
    word_row = parts.where("kind = 'words'").agg(*[F.sum(c) for c in ("n", "known", *SINGLES)]).first()
    often = parts.where("kind = 'history'").agg(*[F.sum(c) for c in PAIRS]).first()
    sums = [x or 0 for x in word_row]
    found = Constants(sums[0], sums[1], good_turing([x or 0 for x in often]), good_turing(sums[2:]))
    scores = _completed(parts, histories, found)
    return scores.select(F.when(F.col("id") >= WITHOUT_ID // 2, F.col("id")).alias("doc_id"), *scores.columns[1:])


def _completed(parts: DataFrame, histories: DataFrame, found: Constants) -> DataFrame:
    tokens = max(found.tokens, 1)
    # single words: the freed probability is that of one unknown word
    all_words = parts.where("kind = 'words'").agg(*[F.sum(c).alias(c) for c in SINGLES], F.sum("n").alias("n"))
    often = F.col("n") - sum((F.lit(r) * F.col(c) for r, c in enumerate(SINGLES[:-1], 1)), F.lit(0))
    kept = all_words.withColumn("often_singles", often).select(_share(SINGLES, "often_singles", found.single_discounts))
    unknown = 1 - (kept.first()[0] or 0) / tokens
    weights = histories.withColumn("count", F.col("often_pairs") + sum(
        (F.lit(r) * F.col(c) for r, c in enumerate(PAIRS[:-1], 1)), F.lit(0))).select(
        F.col("id").alias("history"), "count",
        ((1 - _share(PAIRS, "often_pairs", found.pair_discounts) / F.col("count"))
         / (1 - _share(SINGLES, "often_singles", found.single_discounts) / tokens)).alias("weight"))
    factor = F.get(F.array(*[F.lit(d) for d in found.single_discounts]),
                   (F.least("word_count", F.lit(CLASSES)) - 1).cast("int"))
    single = F.when(F.col("word_count") == 0, F.lit(unknown)).otherwise(factor * F.col("word_count") / tokens)
    fallback = (parts.where("kind = 'fallback'").select("id", "history", "word_count").join(weights, "history", "left")
                .groupBy("id").agg(F.sum(F.log10(single) + F.coalesce(F.log10(F.col("count") * F.col("weight")), F.lit(0.0)))
                                   .alias("fallback")))
    starts = weights.where(F.col("history") == START).select("count").first()
    begun = math.log10(starts[0]) if starts else 0.0
    seen = F.col("log_pairs") - F.col("log_words") - F.lit(begun)
    for name, discount in zip(PAIRS, found.pair_discounts):
        seen = seen + F.col(name) * math.log10(discount)
    scored = parts.where("kind = 'document'").groupBy("id").agg(
        *[F.sum(c).alias(c) for c in ("n", "known", *PAIRS, *SUMS)]).join(fallback, "id", "left")
    base = F.col("log_base") - F.col("n") * math.log10(found.tokens + 0.1 * (found.types + 1))
    return scored.select("id", F.col("n").alias("n_tokens"), F.col("known").alias("n_known"),
                         F.lit(found.tokens).cast("long").alias("train_tokens"), base.alias("base_score"),
                         (seen + F.coalesce("fallback", F.lit(0.0))).alias("score"))
