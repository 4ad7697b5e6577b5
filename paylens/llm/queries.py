"""Each operator applied to the standard corpus tables of a folder, with its production settings."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.decontamination import find_matches, words_hit
from paylens.llm.language import fit_languages, identify
from paylens.llm.language_model import model_scores
from paylens.llm.line_duplicates import repeated_lines
from paylens.llm.mixing import mix_sources
from paylens.llm.near_duplicates import duplicate_classes
from paylens.llm.quality_model import fit_rules, text_statistics
from paylens.llm.quality_rules import clean_lines
from paylens.llm.tables import id_remainder, stored, table
from paylens.llm.vector_codes import compress_vectors
from paylens.llm.warc import archive_pages
from paylens.session import run_dir

SOURCE_WEIGHTS = (1, 2, 3)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives the sources weights 1, 2, 3 in turn."""
    mix = mix_sources(table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    return mix.select("doc_id", "source", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).alias("taken"), "copies")


def line_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base measures, lines lost to the line rules, and the verdict for each document."""
    cleaned = clean_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", *[f"cleaning.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "lost", "faults")])


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with rules learned from the labelled three quarters."""
    docs = table(spark, data_dir, "documents").select("doc_id", text_statistics("text").alias("s"))
    docs = stored(docs.select("doc_id", (id_remainder("doc_id", 4) == 2).alias("held_out"), "s.*"), "text-statistics")
    labels = table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    model = fit_rules(docs.where("NOT held_out").join(labels, "doc_id"))
    return docs.select("doc_id", "held_out", model.score().alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.7).cast("int"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items occur verbatim in each document, and how many of its words they cover."""
    docs = find_matches(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("matches", lambda m: m["item_id"])))
    return docs.select("doc_id", "n_words", words_hit(F.col("matches")).alias("n_hit"), items.alias("items"),
                       "matches").select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"), "matches")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs = table(spark, data_dir, "documents")
    held_out = id_remainder("doc_id", 3) == 1
    model = fit_languages(docs.where(~held_out))
    return identify(docs.select("doc_id", "text", held_out.alias("held_out")), model).drop("text")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's class of near copies, named after the class's smallest document id."""
    return duplicate_classes(table(spark, data_dir, "documents"))


def line_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of each document that repeat an earlier line of the corpus within two edits."""
    return repeated_lines(table(spark, data_dir, "documents"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, repeated payloads once, and report the records read back."""
    return archive_pages(table(spark, data_dir, "pages"), run_dir(spark, "warc"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every text under a word-pair model learned from nine tenths of them."""
    held_out = id_remainder("doc_id", 10) == 0
    scores = model_scores(table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding as four bytes, the squared error of that, and the error summed over its label."""
    codes, codebooks = compress_vectors(table(spark, data_dir, "embeddings"), keep=("label",))
    digest = hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
    digits = F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    error = F.aggregate("distances", F.lit(0).cast("long"), lambda total, x: total + x)
    coded = codes.select("vec_id", "label", F.array_join(digits, "").alias("code"), error.alias("error"))
    # stored, so that neither side of the join is an aggregate and Spark can split a frequent label
    of_label = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    return coded.join(of_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
