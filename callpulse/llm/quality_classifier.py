"""Quality classifier: a sparse ensemble of rules over text statistics.

A small forest is grown on labelled documents. Every path from a root to a node is a rule, a
conjunction of comparisons. A logistic regression with an L1 penalty gives most rules no weight;
the others become Spark column expressions, so that scoring is a projection.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm.labelled import held_out
from callpulse.llm.quality_rules import measure, share
from callpulse.llm.stored import stored
from callpulse.sources.tables import load_table

TREES, DEPTH, PENALTY = 16, 3, 0.002
THRESHOLD = 0.7
STATISTICS: dict[str, str] = {
    "words": "CAST(n_words AS DOUBLE)",
    "word_length": share("word_chars", "n_words"),
    "symbols": share("n_symbols", "word_chars"),
    "capitals": share("n_capitals", "word_chars"),
    "repeated_lines": share("n_dup_lines", "n_lines"),
    "repeated_words": share("n_repeat_words", "n_words"),
    "different_words": share("n_different_words", "n_words"),
    "line_words": share("n_words", "n_lines"),
}


def tree_rules(forest: RandomForestClassificationModel, names: list[str]) -> list[str]:
    """The paths to all nodes of a forest below the roots, as SQL conditions."""
    rules, path = {}, []
    for line in forest.toDebugString.splitlines():
        if "Tree " in line:
            path = []
        elif found := re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)", line):
            depth = len(found[1])
            path = [step for step in path if step[0] < depth] + [(depth, f"{names[int(found[2])]} {found[3]} {found[4]}D")]
            rules[" AND ".join(sorted({condition for _, condition in path}))] = None
    return list(rules)


def fit_rules(examples: DataFrame, seed: int = 3) -> tuple[float, dict[str, float]]:
    """Fit an intercept and rule weights on ``examples``, the statistics and a 0/1 ``label``.

    With labels of one kind only, or none, there are no rules and the intercept says how often
    label 1 occurs.
    """
    ones, rows = examples.agg(F.sum("label"), F.count("*")).first()
    if not ones or ones == rows:
        return (6.0 if ones else -6.0) if rows else 0.0, {}
    names = list(STATISTICS)
    vectors = VectorAssembler(inputCols=names, outputCol="statistics").transform(examples)
    forest = RandomForestClassifier(featuresCol="statistics", numTrees=TREES, maxDepth=DEPTH, seed=seed).fit(vectors)
    rules = tree_rules(forest, names)
    if not rules:
        return 0.0, {}
    held = examples.select("label", *[F.expr(rule).cast("double").alias(f"rule_{k}") for k, rule in enumerate(rules)])
    held = VectorAssembler(inputCols=held.columns[1:], outputCol="rules").transform(held)
    lasso = LogisticRegression(featuresCol="rules", elasticNetParam=1.0, regParam=PENALTY, standardization=False,
                               maxIter=60).fit(held)
    return lasso.intercept, {rule: float(w) for rule, w in zip(rules, lasso.coefficients.toArray()) if w}


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id`` and ``text`` are read) by how likely it is good.

    ``labels`` has ``doc_id`` and ``quality``; null labels are left out, and so are those kept back
    (``held_out``). Returns ``doc_id``, ``held_out``, ``score`` between 0 and 1 and ``predicted``,
    1 from a score of 0.7. Null and empty texts have no words and are scored like any other.
    """
    measured = stored(measure(docs).select("doc_id", *[F.expr(value).alias(name) for name, value in STATISTICS.items()]),
                      "statistics")
    known = labels.filter(F.col("quality").isNotNull() & ~held_out()) \
                  .select("doc_id", F.col("quality").cast("double").alias("label"))
    intercept, weights = fit_rules(stored(measured.join(known, "doc_id").drop("doc_id"), "examples"))
    total = F.lit(intercept)
    for rule, weight in weights.items():
        total = total + F.when(F.expr(rule), F.lit(weight)).otherwise(F.lit(0.0))
    return (measured.select("doc_id", held_out().alias("held_out"), (1 / (1 + F.exp(-total))).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of the whole ``documents`` table, learned from ``labels``."""
    return score_quality(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))
