"""Finding the catalog product a call names.

Tokens are maximal runs of Unicode letters, digits and apostrophes after
lower-casing, on both the transcript and the product names, so case and
punctuation never matter. A product occurs at a token position when its name's
token sequence equals the transcript's tokens from there. The chosen product is the
earliest occurrence, then the one with most tokens, then the smallest product id.

A text is searched inside its own row: at each token that begins some name, the
phrases as long as names are looked up among all names. The row then carries the one
phrase it found, which the catalog is joined by; no text is exploded or shuffled.
Catalogs of more names than a plan should hold are matched through a join of phrases,
of which each text sends those that begin like a name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callpulse.functions.text import tokens

#: Most names that are looked up inside the row.
NAMES_IN_PLAN = 5_000
PRODUCT = ["product_id", "product_name", "product_category"]


def catalog_names(catalog: DataFrame) -> DataFrame:
    """One row per distinct name: its ``tokens`` as a ``phrase`` and the product with the smallest id."""
    named = catalog.select(*PRODUCT, tokens(F.col("product_name")).alias("tokens")).where(F.size("tokens") > 0)
    return (named.groupBy("tokens").agg(F.min(F.struct(*PRODUCT)).alias("product"))
            .select(F.array_join("tokens", " ").alias("phrase"), "tokens", "product"))


def phrases(words: Column, lengths: list[int], begins: Column | None = None) -> Column:
    """The phrases of some lengths in an array of words, by position and then longest first, as
    ``(position, neg_length, phrase)``; only at words for which ``begins`` holds, if given."""
    places = F.when(F.size(words) > 0, F.sequence(F.lit(0), F.size(words) - 1))
    if begins is not None:
        places = F.filter(places, lambda i: begins(F.get(words, i)))
    return F.flatten(F.transform(places, lambda i: F.array(*[
        F.struct(i.alias("position"), F.lit(-n).alias("neg_length"),
                 F.array_join(F.slice(words, i + 1, n), " ").alias("phrase")) for n in sorted(lengths, reverse=True)])))


def attach_product(df: DataFrame, catalog: DataFrame, text_col: str = "transcript",
                   names_in_plan: int = NAMES_IN_PLAN) -> DataFrame:
    """``df`` with ``product_id``, ``product_name`` and ``product_category`` of the product
    that each row's text names, NULL when none. Rows stay as they are, repeated ones included."""
    names = catalog_names(catalog)
    lengths = [row[0] for row in names.select(F.size("tokens")).distinct().collect()]
    some = names.select("phrase", F.get("tokens", F.lit(0)).alias("first")).limit(names_in_plan + 1).collect()
    columns, product = df.columns, names.select("phrase", "product").withColumnRenamed("phrase", "_phrase")
    if not some:
        return df.select("*", *[F.lit(None).cast(catalog.schema[c].dataType).alias(c) for c in PRODUCT])
    # The words are a column of their own, so that they are split once per row.
    worded = df.withColumn("_words", tokens(F.col(text_col)))
    if len(some) <= names_in_plan:
        first, all_names = sorted({row["first"] for row in some}), sorted(row["phrase"] for row in some)
        named = F.filter(phrases(F.col("_words"), lengths, lambda word: word.isin(first)), lambda x: x["phrase"].isin(all_names))
        # Through a generator, so that a filter on the product is not pushed into the search and runs it again.
        phrase = F.inline(F.array(F.struct(F.get(named, F.lit(0))["phrase"].alias("_phrase"))))
        found = worded.select(*columns, phrase).join(F.broadcast(product), "_phrase", "left")
    else:
        text_id = F.sha2(text_col, 256)
        asked = worded.select(text_id.alias("_text"), F.inline(phrases(F.col("_words"), lengths)))
        best = (asked.join(product, F.col("phrase") == F.col("_phrase")).groupBy("_text")
                .agg(F.min(F.struct("position", "neg_length", "product")).alias("best"))
                .select("_text", F.col("best.product").alias("product")))
        found = worded.withColumn("_text", text_id).join(best, "_text", "left")
    return found.select(*columns, "product.*")
