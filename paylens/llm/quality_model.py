"""A quality classifier of sparse rules over text statistics.

Trees fitted on text statistics are cut into their root-to-node paths, each a
conjunction of thresholds such as ``symbol_share > 0.02 AND n_words <= 80``. A
lasso logistic regression weighs the rules and drops most of them; what is left
is compiled into one Spark column expression, so scoring runs no Python.

Defined results: null and empty texts have every statistic 0 and get a score
like any other; labelled rows without a 0/1 label are left out of training; with
fewer than two classes to learn from, every score is the share of the one class.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.llm.quality_rules import WORD, count_of
from paylens.llm.tables import let

STATISTICS = ("n_words", "word_length", "distinct_share", "symbol_share", "bar_share", "mark_share", "upper_share",
              "digit_share", "line_length", "repeated_line_share")


class Rule(NamedTuple):
    """Conditions (statistic, operator, threshold) that all hold, and the weight they add to the log-odds."""

    conditions: tuple[tuple[str, str, float], ...]
    weight: float = 0.0

    def column(self) -> Column:
        holds = F.lit(True)
        for name, operator, threshold in self.conditions:
            holds = holds & ((F.col(name) <= threshold) if operator == "<=" else (F.col(name) > threshold))
        return holds


class RuleModel(NamedTuple):
    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """The probability of a good text, over a DataFrame that has the statistics as columns."""
        total = F.lit(self.intercept)
        for rule in self.rules:
            total = total + F.when(rule.column(), F.lit(rule.weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def text_statistics(text: str) -> Column:
    """A struct with the fields of STATISTICS for a text column, over the whole text."""
    whole = F.coalesce(F.col(text), F.lit(""))
    words = let(F.regexp_extract_all(whole, F.lit(f"({WORD})"), F.lit(1)), lambda w: F.struct(
        F.size(w).alias("n"), F.size(F.array_distinct(w)).alias("distinct")))
    lines = let(F.split(whole, "\n"), lambda x: F.struct(
        F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct")))
    counts = F.struct(words.alias("words"), lines.alias("lines"), F.length(whole).alias("chars"),
                      count_of(whole, r"\x20\x09-\x0D").alias("blanks"), count_of(whole, r"#*$%&=~^{}\\<>").alias("symbols"),
                      count_of(whole, "|»›•·→").alias("bars"), count_of(whole, "!?").alias("marks"),
                      count_of(whole, r"\p{Lu}").alias("upper"), count_of(whole, "0-9").alias("digits"))

    def shares(x: Column) -> Column:
        n_words, n_lines = F.greatest(x["words"]["n"], F.lit(1)), F.greatest(x["lines"]["n"], F.lit(1))
        letters = F.greatest(x["chars"] - x["blanks"], F.lit(1))
        values = (x["words"]["n"], (x["chars"] - x["blanks"]) / n_words, x["words"]["distinct"] / n_words,
                  x["symbols"] / letters, x["bars"] / n_words, x["marks"] / letters, x["upper"] / letters,
                  x["digits"] / letters, x["chars"] / n_lines, 1 - x["lines"]["distinct"] / n_lines)
        return F.struct(*[v.cast("double").alias(name) for name, v in zip(STATISTICS, values)])

    return let(counts, shares)


def tree_rules(description: str, names: tuple[str, ...] = STATISTICS) -> list[Rule]:
    """Every path from the root of the trees in a forest's printed form to an inner or end node."""
    found, path = {}, []
    for line in description.splitlines():
        step = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dE]+)\)", line)
        if step:
            depth = len(step[1])
            path = [p for p in path if p[0] < depth] + [(depth, (names[int(step[2])], step[3], float(step[4])))]
            found.setdefault(frozenset(c for _, c in path))
        elif "Tree " in line:
            path = []
    return [Rule(tuple(sorted(conditions))) for conditions in found]


def fit_rules(training: DataFrame, label: str = "label", trees: int = 12, depth: int = 3, penalty: float = 0.002,
              seed: int = 0) -> RuleModel:
    """Fit on rows with the statistics and a 0/1 label; the classes count alike, however frequent they are."""
    training = training.where(F.col(label).isin(0, 1)).select(*STATISTICS, F.col(label).cast("double").alias("label"))
    counts = {r["label"]: r["count"] for r in training.groupBy("label").count().collect()}
    if len(counts) < 2:
        share = min(max(next(iter(counts), 0.5), 0.01), 0.99)
        return RuleModel(math.log(share / (1 - share)), ())
    total = sum(counts.values())
    balance = F.when(F.col("label") == 1, total / (2 * counts[1.0])).otherwise(total / (2 * counts[0.0]))
    training = training.withColumn("balance", balance)
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, weightCol="balance", seed=seed,
                                    minInstancesPerNode=5, subsamplingRate=0.7)
    forest = forest.fit(VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(training))
    rules = tree_rules(forest.toDebugString)
    if not rules:
        return RuleModel(math.log(counts[1.0] / counts[0.0]), ())
    held = training.select("label", "balance", *[r.column().cast("double").alias(f"rule_{i}") for i, r in enumerate(rules)])
    held = VectorAssembler(inputCols=[f"rule_{i}" for i in range(len(rules))], outputCol="features").transform(held)
    lasso = LogisticRegression(elasticNetParam=1.0, regParam=penalty, weightCol="balance", maxIter=40).fit(held)
    weighted = [r._replace(weight=float(w)) for r, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6]
    return RuleModel(float(lasso.intercept), tuple(weighted))
