"""From raw documents to a training mix: language, repeated lines, near copies, benchmarks, source weights.

Each stage is a function of (spark, docs, data_dir). Its result is written as
Parquet and read back as the next stage's documents, so a lost executor costs no
more than the stage at work. All but the last return the columns they were given,
whatever their names.

While a stage works, it keeps tables of its own in the work folder. The next one
deletes them when it starts, since their stage's result is stored by then.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.decontamination import contaminated, find_matches
from paylens.llm.language import UNKNOWN, fit_languages, identify
from paylens.llm.line_duplicates import without_repeated_lines
from paylens.llm.mixing import mixed_documents
from paylens.llm.near_duplicates import duplicate_classes
from paylens.llm.tables import discard, numbered, stored, table, temporaries

SOURCE_WEIGHTS = (1, 2, 3)
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_left_behind: list[str] = []


def tidy(stage: Stage) -> Stage:
    """The stage, started by deleting what the one before it left in the work folder, unless its documents are read from there."""

    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
        if not any(f"{folder.rsplit('/', 1)[1]}/" in file for folder in _left_behind for file in docs.inputFiles()):
            discard(spark, _left_behind)
        with temporaries() as made:
            result = stage(spark, docs, data_dir)
        _left_behind.extend(made)
        return result

    return run_stage


def packed(docs: DataFrame) -> DataFrame:
    """(doc, text): the text on its own and all other columns in one, so that no operator's columns clash with them."""
    return docs.select(F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c != "text"]).alias("doc"), "text")


def unpacked(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col("text") if c == "text" else F.col("doc")[c].alias(c) for c in columns])


@tidy
def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter and those that no one language fits.

    The model learns from the documents that say their language; where none
    does, no text can be rejected and all stay.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs
    known = identify(packed(docs), model).where((F.col("lang_pred") != UNKNOWN) & ~F.col("ambiguous"))
    return unpacked(known, docs.columns)


@tidy
def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut lines that repeat an earlier document's line; documents left without a word go."""
    return without_repeated_lines(docs)


@tidy
def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each class of near copies: that with the smallest id, one without an id only if none has any."""
    rows = numbered(docs, "documents")
    classes = duplicate_classes(rows.select("row", "doc.text"), "row").withColumnRenamed("doc_id", "row")
    place = F.struct(F.col("doc_id").isNull(), "doc_id", "row")
    first = (classes.join(rows.select("row", "doc.doc_id"), "row").groupBy("class_id").agg(F.min(place).alias("first"))
             .select("first.row"))
    return rows.join(first.hint("merge"), "row", "left_semi").select("doc.*")


@tidy
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages cover a twentieth of the words or more."""
    return unpacked(find_matches(packed(docs), table(spark, data_dir, "benchmark")).where(~contaminated()), docs.columns)


@tidy
def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take documents so that the sources' words stand in the ratio of their weights; `copy` counts repeats."""
    return mixed_documents(docs, SOURCE_WEIGHTS)


STAGES: list[tuple[str, Stage]] = [
    ("language", keep_known_languages),
    ("repeated_lines", drop_repeated_lines),
    ("near_copies", drop_near_copies),
    ("benchmarks", drop_contaminated),
    ("source_mix", mix_to_weights),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    discard(spark, _left_behind)
    return docs
