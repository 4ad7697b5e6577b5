"""Line-first cleaning: drop the lines that fail a rule, then the documents that lose too much.

All of it is Spark column expressions. A line fails as

* punctuation: symbols or piled-up marks in place of prose, or long text without any sentence mark;
* navigation: link bars, menus and tables, told by their separators;
* boilerplate: a short line with a stock phrase of web pages.

Blank lines are kept and count for nothing. Defined results: a null text or one
without a word has zeros throughout and is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.tables import let

WORD = r"[^\x20\x09-\x0D]+"
MOST_LOST = 0.3
LEAST_WORDS = 50
#: Phrases that mark a short line as furniture of a web page.
STOCK_PHRASES = (
    "all rights reserved", "accept cookies", "click here", "cookie policy", "enable javascript", "lorem ipsum",
    "privacy policy", "read more", "share this", "sign up for", "subscribe to our", "terms of service", "terms of use",
)


def count_of(text: Column, characters: str) -> Column:
    """How many characters of a regular-expression class a text has."""
    return (F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))).cast("long")


def repeated_words(words: Column) -> Column:
    """The number of words inside 3-word windows that occur twice or more among the words.

    Windows are sorted by hash, so equal ones are neighbours; their positions then
    tell which words they cover, a word under several windows counting once.
    """
    size = F.size(words)
    windows = F.transform(F.slice(words, 1, F.greatest(size - 2, F.lit(0))), lambda w, i: F.struct(
        F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))

    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n)

    def places(ordered: Column) -> Column:
        twin = F.filter(ordered, lambda w, k: F.coalesce(F.get(ordered, k + 1)["hash"] == w["hash"], F.lit(False))
                        | F.coalesce(F.get(ordered, k - 1)["hash"] == w["hash"], F.lit(False)))
        return F.sort_array(F.transform(twin, lambda w: w["at"]))

    return let(let(F.sort_array(windows), places), covered)


def word_measures(words: Column) -> Column:
    return F.struct(F.size(words).cast("long").alias("n_words"), repeated_words(words).alias("n_repeat_words"))


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    worded = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(worded, lambda lines: (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))


def line_fault(line: Column) -> Column:
    """The name of the rule that a line fails, or null."""
    length = F.length(line)
    symbols, bars = count_of(line, r"#*$%&=~^{}\\<>"), count_of(line, "|»›•·→")
    piled = F.length(line) - F.length(F.regexp_replace(line, r"[!?]{2,}", ""))
    return (
        F.when((bars >= 3) & (bars * 60 >= length), "navigation")
        .when(((symbols + piled) * 20 > length) & (length >= 20), "punctuation")
        .when((length >= 200) & ~line.rlike(r"[.!?;:…。！？]"), "punctuation")
        .when((length < 200) & line.rlike("(?i)" + "|".join(STOCK_PHRASES)), "boilerplate")
    )


def clean_lines(docs: DataFrame, text: str = "text", most_lost: float = MOST_LOST,
                least_words: int = LEAST_WORDS) -> DataFrame:
    """The rows with a column `cleaning`: base measures, lost share, clean text, faults and the verdict.

    Fields: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed
    (too short, or over half of it repeated), lost (share of characters in failed
    lines), faults (number of lines by rule), clean_text, kept.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    lines = F.transform(F.split(whole, "\n"), lambda line: F.struct(line.alias("line"), line_fault(line).alias("fault")))

    def judged(lines: Column) -> Column:
        kept = F.transform(F.filter(lines, lambda x: x["fault"].isNull()), lambda x: x["line"])
        failed = F.filter(lines, lambda x: x["fault"].isNotNull())
        names = F.transform(failed, lambda x: x["fault"])
        faults = F.struct(*[(F.size(names) - F.size(F.array_remove(names, rule))).alias(rule)
                            for rule in ("punctuation", "navigation", "boilerplate")])
        lost = F.aggregate(failed, F.lit(0).cast("long"), lambda total, x: total + F.length(x["line"]))
        return F.struct(F.array_join(kept, "\n").alias("clean_text"), faults.alias("faults"), lost.alias("lost"))

    words = F.regexp_extract_all(whole, F.lit(f"({WORD})"), F.lit(1))
    parts = F.struct(let(words, word_measures).alias("words"), let(lines, judged).alias("lines"),
                     (F.length(whole) - count_of(whole, r"\x20\x09-\x0D")).alias("word_chars"),
                     count_of(whole, "#*$%&|<>").alias("n_symbols"), repeated_lines(whole).alias("n_dup_lines"),
                     F.length(whole).alias("n_chars"))

    def verdict(x: Column) -> Column:
        n_words, repeats = x["words"]["n_words"], x["words"]["n_repeat_words"]
        failed = (n_words < least_words) | (100 * repeats > 50 * n_words)
        lost = x["lines"]["lost"] / F.greatest(x["n_chars"], F.lit(1))
        return F.struct(n_words.alias("n_words"), x["word_chars"].cast("long").alias("word_chars"),
                        x["n_symbols"].alias("n_symbols"), x["n_dup_lines"].alias("n_dup_lines"),
                        repeats.alias("n_repeat_words"), failed.alias("base_failed"), lost.alias("lost"),
                        x["lines"]["faults"].alias("faults"), x["lines"]["clean_text"].alias("clean_text"),
                        (~failed & (lost <= most_lost)).alias("kept"))

    return docs.select(*[c for c in docs.columns if c != "cleaning"], let(parts, verdict).alias("cleaning"))
