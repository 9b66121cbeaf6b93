"""Mixing sources to target weights.

The words of each source form one stream, cut into blocks of a fixed length; the last may be
shorter. A source fills slots of the mix until they hold its target. Each slot falls into an output
shard of its own accord, so the counts of a source over the shards are a multinomial draw. A
pseudorandom permutation of the source's block indices, another one for each pass over the source,
tells which block fills a slot, and the text of the blocks joins the mix by index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callpulse.llm.ranks import running_start
from callpulse.llm.stored import stored
from callpulse.llm.text_rules import SPACE, WORD, whole_text
from callpulse.sources.tables import load_table

WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 128
SHARD_SLOTS = 8192
MOST_PASSES = 3
#: Multipliers of the index permutations: primes.
MULTIPLIERS = (469762049, 754974721, 998244353, 1000000007)
#: A word with the white space after it, and before it at the start of a text.
SPACED_WORD = f"(?:^{SPACE}+)?{WORD}+(?:{SPACE}+)?"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, passes: int = MOST_PASSES) -> DataFrame:
    """Share the size of the whole corpus among its sources.

    Sources, sorted by code point with null last, take the weights in turn. No target exceeds
    ``passes`` times the source's size; what is over goes to the others by weight. With the sources
    sorted by cap and weight, the first one that a common amount per weight does not lift over its
    cap gives that amount.
    """
    everything = Window.partitionBy().orderBy(F.col("source").asc_nulls_last())
    by_ratio = Window.partitionBy().orderBy("ratio", "source_no")
    before, whole = by_ratio.rowsBetween(Window.unboundedPreceding, -1), by_ratio.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(before), F.lit(0))
    weight_left = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("source_no", F.row_number().over(everything).cast("long") - 1)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                               (F.col("source_no") % len(weights) + 1).cast("int")))
            .withColumn("cap", F.col("source_size") * passes).withColumn("ratio", F.col("cap") / F.col("weight"))
            .withColumn("amount", left / weight_left)
            .withColumn("level", F.first(F.when(F.col("amount") <= F.col("ratio"), F.col("amount")), True).over(whole))
            .select("source", "source_no", "source_size",
                    F.least(F.col("cap").cast("double"), F.coalesce("level", F.lit(0.0)) * F.col("weight"))
                    .alias("target")))


def mix_slots(targets: DataFrame, seed: int = 17, block_words: int = BLOCK_WORDS) -> DataFrame:
    """The slots of the mix: ``shard``, ``source_no``, ``slot``, the ``block`` that fills it and the
    number of ``words`` it takes of that block.

    Every pass over a source but its last takes all blocks whole, and the last slot takes what is
    then missing, so the words of a source add up to its target, rounded.
    """
    sources = (targets.withColumn("wanted", F.round("target").cast("long"))
               .withColumn("shards", F.greatest(F.lit(1), F.ceil(F.sum("wanted").over(Window.partitionBy())
                                                                 / (block_words * SHARD_SLOTS))))
               .filter("wanted > 0")
               .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
               .withColumn("slots", F.expr(f"""wanted div source_size * blocks
                                               + least(blocks, (wanted % source_size + {block_words - 1}) div {block_words} + 1)""")))
    run = 4096
    spans = sources.withColumn("first", F.explode(F.expr(f"sequence(0L, slots - 1, {run}L)"))) \
                   .repartition("source_no", "first")
    slots = spans.withColumn("slot", F.explode(F.expr(f"sequence(first, least(first + {run} - 1, slots - 1))")))
    turn = F.floor(F.col("slot") / F.col("blocks"))
    chance = F.xxhash64(F.lit(seed), "source_no", turn)
    multiplier = F.element_at(F.array(*[F.lit(p).cast("long") for p in MULTIPLIERS]),
                              (F.pmod(chance, F.lit(len(MULTIPLIERS))) + 1).cast("int"))
    coprime = F.when(multiplier % F.col("blocks") == 0, F.lit(1)).when(F.col("blocks") % multiplier == 0, F.lit(1)) \
               .otherwise(multiplier)
    # The last block, which may be short, comes at ``short_at`` in its pass.
    place, short_at = F.col("slot") % F.col("blocks"), F.pmod(chance, F.col("blocks"))
    ahead = F.pmod(place - short_at, F.col("blocks")).cast("decimal(18,0)") * coprime.cast("decimal(12,0)")
    shifted = (ahead % F.col("blocks").cast("decimal(18,0)")).cast("long") + F.col("blocks") - 1
    missing = F.col("blocks") * block_words - F.col("source_size")
    before = turn * F.col("source_size") + place * block_words - F.when(place > short_at, missing).otherwise(0)
    length = block_words - F.when(place == short_at, missing).otherwise(0)
    return slots.select(
        F.pmod(F.xxhash64(F.lit(seed), "source_no", "slot"), F.col("shards")).alias("shard"), "source_no", "slot",
        (shifted % F.col("blocks")).alias("block"),
        F.least(length, F.col("wanted") - before).cast("long").alias("words")).filter("words > 0")


def _placed(sized: DataFrame, targets: DataFrame) -> DataFrame:
    """Add to each document what is known of its source and its ``start`` in the source's stream."""
    known = targets.withColumnRenamed("source", "target_source")
    return running_start(sized.join(known, sized["source"].eqNullSafe(known["target_source"])).drop("target_source"),
                         "source_no", ["doc_id", "size"], F.col("size"))


def _size() -> Column:
    return F.regexp_count(whole_text(), F.lit(WORD)).cast("long")


def _spaced_words() -> Column:
    return F.regexp_extract_all("text", F.lit(SPACED_WORD), F.lit(0))


def _fill_slots(placed: DataFrame, targets: DataFrame, seed: int, block_words: int) -> DataFrame:
    """Cut placed documents into blocks and bring each to the slots that it fills."""
    cuts = F.expr(f"""transform(sequence(start div {block_words}, (start + size - 1) div {block_words}), b -> struct(
        b as block, greatest(start - b * {block_words}, 0L) as at,
        least(start + size - b * {block_words}, {block_words}L) - greatest(start - b * {block_words}, 0L) as length,
        array_join(slice(spaced_words, cast(greatest(b * {block_words} - start, 0L) + 1 as int), {block_words}
                         - cast(greatest(start - b * {block_words}, 0L) as int)), '') as text))""")
    parts = (placed.filter("size > 0").withColumn("spaced_words", _spaced_words())
             .withColumn("part", F.explode(cuts)).drop("text", "spaced_words").select("*", "part.*").drop("part"))
    slots = mix_slots(targets, seed, block_words).withColumnRenamed("words", "slot_words")
    kept = F.least(F.col("length"), F.col("slot_words") - F.col("at"))
    return (parts.join(slots.hint("merge"), ["source_no", "block"]).withColumn("words", kept).filter("words > 0")
            .withColumn("text", F.when(F.col("words") == F.col("length"), F.col("text"))
                        .otherwise(F.array_join(F.slice(_spaced_words(), F.lit(1), F.col("words").cast("int")), "")))
            .drop("length", "slot_words"))


def mix_blocks(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17,
               block_words: int = BLOCK_WORDS, prefix: str = "") -> DataFrame:
    """The mix: the blocks of text that fill its slots.

    A block may span documents; there is a row for each document's part of each slot. It has the
    columns of ``docs`` (``doc_id``, ``text`` and ``source`` are needed) with ``text`` cut to the
    part, the ``shard`` and ``slot`` of its source that it belongs to, the ``block``, the words
    ``at`` which the part begins in it and its number of ``words``; ``prefix`` goes before those names.
    White space stays as it was.
    """
    read = ["doc_id", "text", "source"]
    others = [name for name in docs.columns if name not in read]
    # The other columns travel together, so that no name among them gets in the way.
    sized = docs.select(*read, F.struct(F.lit(0).alias("_"), *others).alias("others"), _size().alias("size"))
    targets = stored(source_targets(sized, weights), "source-targets")
    return _fill_slots(_placed(sized, targets), targets, seed, block_words).select(
        *[name if name in read else F.col("others")[name].alias(name) for name in docs.columns],
        *[F.col(name).alias(prefix + name) for name in ("shard", "slot", "block", "at", "words")])


def mix_documents(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17,
                  block_words: int = BLOCK_WORDS) -> DataFrame:
    """How much of each document the mix takes, counted in the stored mix.

    Returns a row for every row of ``docs`` (``doc_id``, ``text`` and ``source`` are read):
    ``doc_id``, ``source``, ``size`` in words, ``source_size``, ``target`` of its source, and
    ``taken``, the words that the mix takes of it with repeats, at most three times its size. Null
    or blank texts have size 0 and are taken 0 times; a null source is a source of its own. Equal
    rows are separate documents. The same input and seed give the same mix.
    """
    sizes = stored(docs.select("doc_id", "source", _size().alias("size")), "document-sizes")
    targets = stored(source_targets(sizes, weights), "source-targets")
    placed = _placed(docs.select("doc_id", "text", "source", _size().alias("size")), targets)
    blocks = stored(_fill_slots(placed, targets, seed, block_words)
                    .select("shard", "source_no", "slot", "block", "at", "source", "doc_id", "start", "size", "words", "text"),
                    "mixed-blocks")
    taken = blocks.groupBy("source_no", "start", "size").agg(F.sum(F.regexp_count("text", F.lit(WORD))).alias("taken"))
    return (_placed(sizes, targets).join(taken.hint("merge"), ["source_no", "start", "size"], "left")
            .select("doc_id", "source", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")))


def mixed(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, seed: int = 17) -> DataFrame:
    """``docs`` as the mix takes them: the parts of ``mix_blocks`` in the columns of ``docs``.

    Every source has its target of words. ``n_chars``, where there is one, is that of the part.
    """
    return mix_blocks(docs, weights, seed, prefix="mix_of_").select(
        *[F.char_length("text").cast(kind).alias(name) if name == "n_chars" else name for name, kind in docs.dtypes])


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the mix takes of the whole ``documents`` table."""
    return mix_documents(load_table(spark, data_dir, "documents"))
