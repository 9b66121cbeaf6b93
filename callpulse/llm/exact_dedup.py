"""Exact duplicates by deterministic block naming.

Each text is cut into blocks of a fixed length. Distinct blocks are sorted and numbered, so that
equal blocks get one integer name and different blocks different ones. Adjacent names are then
paired and the pairs named in the same way, level by level, until every text has a single name:
its identity. Two texts share an identity exactly if they are equal; no digest is trusted alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm.stored import stored
from callpulse.llm.text_rules import SPACE, whole_text
from callpulse.sources.tables import load_table

BLOCK_CHARS = 8192


def normalised(text: Column | str = "text") -> Column:
    """The text with every run of white space made one space; null counts as empty."""
    return F.regexp_replace(whole_text(text), SPACE, " ")


def name_values(rows: DataFrame, shelf_bits: int = 64) -> DataFrame:
    """Replace column ``value`` by ``name``, an integer equal for equal values only.

    Values are sorted onto shelves by a hash. The distinct values of a shelf, of which a 64-bit hash
    leaves one or two, tell whether it holds a single one; such shelves are numbered in order, and
    only their numbers go back to the rows. Values that share a shelf with others are sorted and numbered in full, from
    -1 downwards.
    """
    shelf = F.xxhash64("value")
    rows = rows.withColumn("shelf", shelf if shelf_bits == 64 else F.pmod(shelf, F.lit(2 ** shelf_bits)))
    shelves = stored(rows.groupBy("shelf").agg((F.size(F.collect_set("value")) == 1).alias("single"))
                     .sortWithinPartitions("shelf").withColumn("name", F.monotonically_increasing_id()), "shelves")
    named = rows.drop("value").join(shelves.filter("single").drop("single"), "shelf").drop("shelf")
    crowded = shelves.filter(~F.col("single")).select("shelf")
    if crowded.isEmpty():
        return named
    several = rows.join(crowded, "shelf", "left_semi").drop("shelf")
    numbers = stored(several.select("value").distinct().sortWithinPartitions("value")
                     .withColumn("name", -1 - F.monotonically_increasing_id()), "crowded-shelves")
    return named.unionByName(several.join(numbers, "value").drop("value"))


def identities(docs: DataFrame, block_chars: int = BLOCK_CHARS, shelf_bits: int = 64) -> DataFrame:
    """One row per distinct (``doc_id``, ``text_sha256``): its number of ``rows`` and its identity,
    the pair (``blocks``, ``name``)."""
    text = docs.select("doc_id", normalised().alias("text"))
    blocks = F.when(F.length("text") <= block_chars, F.array("text")).otherwise(
        F.regexp_extract_all("text", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)))
    cut = (text.select("doc_id", F.sha2("text", 256).alias("text_sha256"), blocks.alias("cut"))
           .select("doc_id", "text_sha256", F.size("cut").alias("blocks"), F.posexplode("cut").alias("place", "value")))
    level = stored(name_values(cut, shelf_bits), "block-names")
    longest = level.agg(F.max("blocks")).first()[0] or 1
    key = ["doc_id", "text_sha256", "blocks"]
    finished = [level.filter("blocks = 1").groupBy(*key, "name").agg(F.count("*").alias("rows"))]
    parts, rest = 1, level.filter("blocks > 1").groupBy(*key, "place").agg(F.max("name").alias("name"),
                                                                           F.count("*").alias("rows"))
    while parts < longest:
        parts *= 2
        side = [F.max(F.when(F.col("place") % 2 == k, F.col("name"))).alias(f"name_{k}") for k in (0, 1)]
        pairs = (rest.groupBy(*key, F.floor(F.col("place") / 2).cast("int").alias("place"))
                 .agg(*side, F.max("rows").alias("rows"))
                 .select(*key, "place", "rows", F.struct("name_0", "name_1").alias("value")))
        level = stored(name_values(stored(pairs, "pairs"), shelf_bits), "pair-names")
        finished.append(level.filter(F.col("blocks") <= parts).select(*key, "name", "rows"))
        rest = level.filter(F.col("blocks") > parts)
    result = finished[0]
    for part in finished[1:]:
        result = result.unionByName(part)
    return result


def exact_duplicates(docs: DataFrame, block_chars: int = BLOCK_CHARS, shelf_bits: int = 64) -> DataFrame:
    """Find texts equal but for white space and say which row of each group stays.

    Returns a row for every row of ``docs`` (only ``doc_id`` and ``text`` are read): ``doc_id``,
    ``keep_id`` (the group's smallest ``doc_id``), ``group_size``, ``kept`` and ``text_sha256`` of
    the normalised text. Null texts count as empty and equal each other. Of rows repeated with one
    ``doc_id`` a single one is kept; a null ``doc_id`` stays only if its group has no other.
    """
    named = stored(identities(docs, block_chars, shelf_bits), "identities")
    groups = stored(named.groupBy("blocks", "name").agg(F.min("doc_id").alias("keep_id"),
                                                        F.sum("rows").alias("group_size"),
                                                        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_sha256"))
                                                        .getField("text_sha256").alias("keep_sha256")), "groups")
    return (named.join(groups, ["blocks", "name"])
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"), "text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    key = "kept_key"
    while key in docs.columns:
        key += "_"
    kept = stored(exact_duplicates(docs).filter("kept").select(F.concat_ws(":", "doc_id", "text_sha256").alias(key)), "kept")
    marked = docs.withColumn(key, F.concat_ws(":", "doc_id", F.sha2(normalised(), 256)))
    return marked.join(kept.hint("merge"), key, "left_semi").dropDuplicates([key]).select(*docs.columns)


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates over the whole ``documents`` table."""
    return exact_duplicates(load_table(spark, data_dir, "documents"))
