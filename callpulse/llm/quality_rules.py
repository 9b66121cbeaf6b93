"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps what was measured and one bit for
each rule that failed, so that a policy, which is a set of rules with a version, is a mask over
the bits: trying another policy or counting what a single rule decides reads no text again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm.stored import stored
from callpulse.llm.text_rules import SPACE, WORD, whole_text
from callpulse.sources.tables import load_table

SYMBOLS = "#*$%&|<>"


def share(part: str, whole: str) -> str:
    return f"{part} / greatest({whole}, 1)"


#: Rules in the order of their bits, each an SQL condition that holds where a document fails. New
#: rules go to the end.
RULES: dict[str, str] = {
    "too_few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": share("n_dup_lines", "n_lines") + " > 0.5",
    "many_symbols": share("n_symbols", "word_chars") + " > 0.1",
    "odd_word_length": share("word_chars", "n_words") + " NOT BETWEEN 2.5 AND 12",
    "shouting": share("n_capitals", "word_chars") + " > 0.4",
    "few_different_words": "n_words >= 50 AND " + share("n_different_words", "n_words") + " < 0.1",
}
BIT = {rule: 1 << k for k, rule in enumerate(RULES)}
#: Versions of the policy, each the rules that must hold.
POLICIES: dict[str, tuple[str, ...]] = {
    "base": ("too_few_words", "repeated_phrases"),
    "1": tuple(RULES),
}


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(BIT[rule] for rule in rules)


def _window_hash(i: Column) -> Column:
    return F.xxhash64(F.get("words", i), F.get("words", i + 1), F.get("words", i + 2))


def _position(number: Column) -> Column:
    return number.bitwiseAND(F.lit(2 ** 31 - 1)).cast("int")


def _beside_equal(windows: str, equal: Callable[[Column, Column], Column]) -> Column:
    """The elements of a sorted array equal to their left or right neighbour."""
    return F.filter(windows, lambda x, j: equal(F.get(windows, j - 1), x) | equal(x, F.get(windows, j + 1)))


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and what the rules look at, over whole texts; a null text has no words.

    ``n_repeat_words`` counts the words that lie in a window of three words found more than once.
    Half a hash with the window's position, sorted as plain numbers, leaves the few windows that
    may have an equal; their whole hashes decide. Each start then covers the words up to the next
    one, three at most.
    """
    text = docs.select("doc_id", whole_text().alias("text"))
    count = lambda pattern: F.length(F.regexp_replace("text", pattern, "")).cast("long")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    sums = text.select("doc_id", F.array_remove(F.split("text", SPACE), "").alias("words"), lines.alias("lines"),
                       count(r"[^#*$%&|<>]+").alias("n_symbols"), count(r"[^\p{Lu}]+").alias("n_capitals"))
    numbers = F.transform(F.sequence(F.lit(0), F.size("words") - 3), lambda i: F.shiftleft(_window_hash(i), 32).bitwiseAND(2 ** 63 - 1) + i)
    sums = sums.withColumn("windows", F.when(F.size("words") > 3, F.sort_array(numbers)))
    sums = sums.withColumn("windows", F.sort_array(F.transform(
        _beside_equal("windows", lambda x, y: y - x < 2 ** 32),
        lambda x: F.struct(_window_hash(_position(x)).alias("hash"), _position(x).alias("start")))))
    sums = sums.withColumn("starts", F.sort_array(F.transform(_beside_equal("windows", lambda x, y: x["hash"] == y["hash"]),
                                                              lambda x: x["start"])))
    covered = F.aggregate(
        F.transform("starts", lambda x, j: F.least(F.lit(3), F.coalesce(F.get("starts", j + 1) - x, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, n: total + n)
    return sums.select("doc_id", F.size("words").cast("long").alias("n_words"),
                       F.length(F.array_join("words", "")).cast("long").alias("word_chars"), "n_symbols",
                       (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
                       F.coalesce(covered, F.lit(0)).alias("n_repeat_words"), F.size("lines").cast("long").alias("n_lines"),
                       "n_capitals", F.size(F.array_distinct("words")).cast("long").alias("n_different_words"))


def ledger(docs: DataFrame) -> DataFrame:
    """The measurements of each document and ``failed``, a long with a bit for each failed rule."""
    bits = reduce(lambda a, b: a.bitwiseOR(b),
                  [F.when(F.expr(fails), F.lit(BIT[rule])).otherwise(F.lit(0)).cast("long") for rule, fails in RULES.items()])
    return measure(docs).withColumn("failed", bits)


def passes(policy: str, failed: Column | None = None) -> Column:
    """Whether a document of the ledger meets a version of the policy."""
    return (F.col("failed") if failed is None else failed).bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy decides, from the ledger alone: documents that fail it, and
    documents that fail nothing else, which would stay without the rule."""
    held = F.col("failed").bitwiseAND(F.lit(mask(POLICIES[policy])))
    counts = [F.struct(F.lit(rule).alias("rule"),
                       F.count_if(held.bitwiseAND(F.lit(BIT[rule])) != 0).alias("fail"),
                       F.count_if(held == BIT[rule]).alias("fail_alone")) for rule in POLICIES[policy]]
    return entries.agg(F.array(*counts).alias("rules")).select(F.inline("rules"))


def verdicts(entries: DataFrame, policy: str = "1") -> DataFrame:
    """The entries of a ledger with ``base_failed`` and ``kept``, the verdict of a policy."""
    base = ~passes("base")
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return entries.select(*first, base.alias("base_failed"), (~base & passes(policy)).alias("kept"), "failed",
                          *[c for c in entries.columns if c not in (*first, "failed")])


def judge_quality(docs: DataFrame, policy: str = "1") -> DataFrame:
    """Store the ledger of ``docs`` and return the verdicts of a policy on it.

    A row for every row of ``docs``; only ``doc_id`` and ``text`` are read. Null and empty texts
    have no words and fail. To try several policies, store ``ledger(docs)`` once and give it to
    ``verdicts`` and ``ablation``.
    """
    return verdicts(stored(ledger(docs), "quality-ledger"), policy)


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality verdicts over the whole ``documents`` table."""
    return judge_quality(load_table(spark, data_dir, "documents"))
