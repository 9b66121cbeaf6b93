"""Topics that callers bring up, found as communities in a graph of phrases.

Phrases are linked when calls use them together more often than chance would have it. Phrases that
callers mostly close a call with are courtesies, whatever the topic, and are left out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callpulse.functions.lexicon import NEGATIVE_WORDS, POSITIVE_WORDS
from callpulse.functions.text import telling_tokens
from callpulse.operators.text import STOP_WORDS
from callpulse.session import new_work_path
from callpulse.sources.tables import store_table

#: Mean link that phrases of one topic have: 1 if they always come together, 0 if by chance alone.
LEAST_LINK = 0.25


def without_names(text: Column) -> Column:
    """Put a number in place of names: words with a capital letter that begin no sentence."""
    return F.regexp_replace(text, r"(?<=[^\s.!?:] )(?!I\b)\p{Lu}[\p{L}\p{N}']*", "0")


def _phrases(line: Column) -> Column:
    """Pairs of neighbouring words of a line and its single words, without stop words, words of
    feeling and numbers. ``line`` holds its tokens, empty where they are such words."""
    pairs = F.zip_with(line, F.slice(line, 2, 1 << 30), lambda a, b: F.when((a != "") & (b != ""), F.concat(a, F.lit(" "), b)))
    return F.concat(F.array_remove(line, ""), F.array_compact(pairs))


def call_phrases(calls: DataFrame, text: str) -> DataFrame:
    """For each call its distinct phrases ``before`` the last of its lines, or in a single one, and
    those found only in a ``closing`` line."""
    plain, number = {*STOP_WORDS, *POSITIVE_WORDS, *NEGATIVE_WORDS}, r"[\p{L}\p{N}']*[0-9][\p{L}\p{N}']*"
    words = F.transform(F.split(text, "\n"), lambda line: telling_tokens(line, plain, number))
    lines = calls.select(F.transform(words, _phrases).alias("lines"))
    parted = lines.select(F.array_distinct(F.flatten(F.slice("lines", 1, F.greatest(F.size("lines") - 1, F.lit(1))))).alias("before"),
                          F.when(F.size("lines") > 1, F.element_at("lines", -1)).otherwise(F.array().cast("array<string>")).alias("last"))
    return parted.select("before", F.array_except("last", "before").alias("closing"))


def topic_phrases(said: DataFrame, total: int, most: int, least_share: float, most_share: float) -> dict[str, int]:
    """The ``most`` phrases of most calls, with their numbers of calls.

    Their share of all calls lies between the two given, and no more than half of their calls have
    them in the closing line alone.
    """
    counted = (said.select(F.explode(F.concat(F.transform("before", lambda p: F.struct(p.alias("phrase"), F.lit(0).alias("closes"))),
                                              F.transform("closing", lambda p: F.struct(p.alias("phrase"), F.lit(1).alias("closes"))))).alias("_"))
               .groupBy("_.phrase").agg(F.count("*").alias("calls"), F.sum("_.closes").alias("closes"))
               .filter((F.col("calls") >= least_share * total) & (F.col("calls") <= most_share * total)
                       & (F.col("closes") * 2 <= F.col("calls"))))
    return {row["phrase"]: row["calls"] for row in counted.orderBy(F.desc("calls"), "phrase").limit(most).collect()}


def communities(weights: dict[tuple[str, str], float], least: float = LEAST_LINK) -> list[set[str]]:
    """Split a small weighted graph into parts that hold together.

    Every node starts alone; the two parts with the strongest mean link between their nodes are
    joined until that falls below ``least``.
    """
    parts = {node: {node} for pair in weights for node in pair}
    between = {frozenset(pair): weight for pair, weight in weights.items()}
    while between:
        mean, a, b = max((weight / (len(parts[min(pair)]) * len(parts[max(pair)])), *sorted(pair)) for pair, weight in between.items())
        if mean < least:
            break
        parts[a] |= parts.pop(b)
        del between[frozenset((a, b))]
        for pair in [pair for pair in between if b in pair]:
            joined = (pair - {b}) | {a}
            between[joined] = between.get(joined, 0.0) + between.pop(pair)
    return list(parts.values())


def discover_topics(calls: DataFrame, text: str, phrases: int = 200, least_share: float = 0.01,
                    most_share: float = 0.5) -> DataFrame:
    """Topics of calls, given one row per call with what the caller says in ``text``.

    Returns ``topic`` (its phrase of two words in most calls), ``phrases`` by falling number of
    calls, ``calls`` that have any of them and their ``share`` of all. The graph holds at most
    ``phrases`` nodes whatever the number of calls; only its links are brought together in one place.
    """
    spark = calls.sparkSession
    said = store_table(call_phrases(calls, text), new_work_path(spark, "phrases"))
    total = said.count()
    known = topic_phrases(said, total, phrases, least_share, most_share)
    nodes = F.array(*[F.lit(phrase) for phrase in known]).cast("array<string>")
    found = store_table(said.select(F.sort_array(F.array_intersect(F.concat("before", "closing"), nodes)).alias("found")),
                        new_work_path(spark, "call-phrases"))
    pairs = F.flatten(F.transform("found", lambda a: F.transform(F.filter("found", lambda b: b > a),
                                                                 lambda b: F.struct(a.alias("a"), b.alias("b")))))
    links = found.select(F.explode(pairs).alias("_")).groupBy("_.a", "_.b").agg(F.count("*").alias("both")).collect()
    excess = {(row["a"], row["b"]): (row["both"] - known[row["a"]] * known[row["b"]] / total)
              / (known[row["a"]] * known[row["b"]]) ** 0.5 for row in links}
    topics = []
    for part in filter(lambda part: len(part) > 1, communities(excess)):
        ranked = sorted(part, key=lambda phrase: (-known[phrase], phrase))
        topics.append((next((phrase for phrase in ranked if " " in phrase), ranked[0]), ranked))
    table = spark.createDataFrame(topics, "topic string, phrases array<string>")
    of_phrase = table.select("topic", F.explode("phrases").alias("phrase"))
    calls_with = (found.withColumn("call", F.monotonically_increasing_id()).select("call", F.explode("found").alias("phrase"))
                  .join(F.broadcast(of_phrase), "phrase").groupBy("call").agg(F.collect_set("topic").alias("topics"))
                  .select(F.explode("topics").alias("topic")).groupBy("topic").agg(F.count("*").alias("calls")))
    return table.join(calls_with, "topic").withColumn("share", F.col("calls") / total)
