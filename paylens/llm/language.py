"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit a binary classifier over
hashed byte n-grams tells the languages with a 1 from those with a 0; decoding
takes the language whose codeword costs the least over all bits, a confident
wrong bit costing more than a doubtful one. Codewords differ in about half of
their bits, so some wrong classifiers do no harm.

The classifiers are fitted in one pass that counts n-grams per language over all
labelled texts; only these counts, of fixed size per language, reach the driver.

Defined results: a null text or one without a letter is `und` with score 0 and
not ambiguous; unlabelled rows teach nothing; without any labelled text every
text is `und`; columns of the input named like a result are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.llm.words import slices, text_bytes

BLOCK = 1 << 20
BUCKETS = 1 << 13
SIZES = (2, 3, 4)
BITS = 15
UNKNOWN = "und"
LEAST_MARGIN = 0.05


class LanguageModel(NamedTuple):
    languages: list
    codes: np.ndarray  # languages x bits, 1 or -1
    weights: np.ndarray  # buckets x bits: log-odds of the bit per n-gram


def codewords(languages: int, bits: int = BITS, seed: int = 7) -> np.ndarray:
    """Codewords far apart from each other, each bit parting the languages: the best of many draws."""
    random, best, distance = np.random.default_rng(seed), None, -1
    bits = max(bits, 2 * int(np.ceil(np.log2(max(languages, 2)))) + 1)
    for _ in range(200):
        codes = random.choice([-1, 1], (languages, bits))
        fixed = np.abs(codes.sum(axis=0)) == languages
        codes[random.integers(0, languages, fixed.sum()), np.flatnonzero(fixed)] *= -1
        apart = bits - codes @ codes.T
        np.fill_diagonal(apart, 2 * bits + 1)
        if apart.min() > distance:
            best, distance = codes, apart.min()
    return best


def _letters() -> np.ndarray:
    table = np.full(256, 32, np.uint8)
    for b in range(256):
        if b >= 128 or chr(b).isalpha():
            table[b] = b | 32 if b < 128 else b
    return table


_FOLDED = _letters()


def gram_counts(column: pa.Array, groups: np.ndarray, n_groups: int) -> np.ndarray:
    """N-grams by group of texts and hash bucket; runs of other characters than letters count as one blank."""
    data, offsets = text_bytes(column)
    counts = np.zeros(n_groups * BUCKETS, np.float32)
    for begin in range(0, len(data), BLOCK):
        piece = _FOLDED[data[begin:begin + BLOCK + max(SIZES)]]
        at = np.arange(begin, begin + len(piece))
        kept = (piece != 32) | (np.append(np.uint8(32), piece[:-1]) != 32)
        piece, at = piece[kept].astype(np.uint32), at[kept]
        text = np.searchsorted(offsets, at, "right") - 1
        for size in SIZES:
            n = len(piece) - size + 1
            if n <= 0:
                continue
            gram = np.full(n, size, np.uint32)
            for k in range(size):
                gram = gram * np.uint32(0x01000193) ^ piece[k:k + n]
            bucket = (gram * np.uint32(2654435761)) >> np.uint32(32 - 13)
            whole = (text[:n] == text[size - 1:]) & (at[:n] < begin + BLOCK)
            counts += np.bincount((groups[text[:n]] * BUCKETS + bucket)[whole], minlength=len(counts))
    return counts.reshape(n_groups, BUCKETS)


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang", bits: int = BITS) -> LanguageModel:
    """Learn from every row with a language and a text."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict = {}
        for batch in batches:
            for part in slices(batch, "text"):
                codes = part.column("lang").dictionary_encode()
                groups = codes.indices.to_numpy(zero_copy_only=False).astype(np.int64)
                for name, row in zip(codes.dictionary.to_pylist(), gram_counts(part.column("text"), groups,
                                                                                len(codes.dictionary))):
                    totals[name] = totals.get(name, 0) + row.astype(np.float64)
        for name, row in totals.items():
            used = np.flatnonzero(row)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(used), pa.string()), pa.array(used, pa.int64()),
                                              pa.array(row[used])], names=["lang", "bucket", "n"])

    rows = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = (rows.mapInArrow(counted, "lang string, bucket long, n double")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), BUCKETS))
    table[np.searchsorted(languages, counts["lang"]) if len(languages) else [], counts["bucket"].astype(int)] = counts["n"]
    shares = (table + 0.5) / (table + 0.5).sum(axis=1, keepdims=True) if len(languages) else table
    codes = codewords(max(len(languages), 1), bits)[:len(languages)]
    one, zero = ((codes == side).T.astype(float) @ shares / np.maximum((codes == side).sum(axis=0), 1)[:, None]
                 for side in (1, -1))
    weights = np.log(np.maximum(one, 1e-9)) - np.log(np.maximum(zero, 1e-9))
    return LanguageModel(list(languages), codes, weights.T.astype(np.float32))


def decode(model: LanguageModel, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best language of each row of n-gram counts, its probability and its lead over the next one."""
    total = np.maximum(grams.sum(axis=1, keepdims=True), 1)
    sureness = np.sqrt(np.minimum(total, 64))  # longer texts give surer bits, up to a point
    odds = grams @ model.weights / total * sureness
    loss = np.stack([np.logaddexp(0, -odds * code).sum(axis=1) for code in model.codes], axis=1)
    chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
    chance /= chance.sum(axis=1, keepdims=True)
    ordered = np.sort(chance, axis=1)
    lead = ordered[:, -1] - (ordered[:, -2] if chance.shape[1] > 1 else 0)
    return chance.argmax(axis=1), chance.max(axis=1), lead


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", least_margin: float = LEAST_MARGIN) -> DataFrame:
    """The rows with `lang_pred`, `score` (0 to 1) and `ambiguous` (two languages almost alike).

    They take the place of columns with these names; all others stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    # until a row is labelled, `ambiguous` tells whether it has a letter
    out = docs.withColumns({"lang_pred": F.lit(None).cast("string"), "score": F.lit(0.0),
                            "ambiguous": F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))})

    def labelled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in slices(batch, text):
                for begin in range(0, len(part), 256):
                    rows = part.slice(begin, 256)
                    lettered = rows.column("ambiguous").to_numpy(zero_copy_only=False)
                    names, score, lead = np.full(len(rows), UNKNOWN, object), np.zeros(len(rows)), np.ones(len(rows))
                    if model.languages:
                        best, score, lead = decode(model, gram_counts(rows.column(text), np.arange(len(rows)), len(rows)))
                        names = np.where(lettered, np.array(model.languages, object)[best], UNKNOWN)
                    new = {"lang_pred": pd.Series(names), "score": np.where(names != UNKNOWN, score, 0.0),
                           "ambiguous": (names != UNKNOWN) & (lead < least_margin)}
                    for name, values in new.items():
                        at = rows.schema.get_field_index(name)
                        rows = rows.set_column(at, rows.schema.field(name), pa.array(values, rows.schema.field(name).type))
                    yield rows

    return out.mapInArrow(labelled, out.schema)
