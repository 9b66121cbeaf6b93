"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, and its result is written and read
again before the next begins.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from callpulse.llm.exact_dedup import drop_duplicates
from callpulse.llm.mixing import mixed
from callpulse.llm.ngram_join import drop_similar
from callpulse.llm.packing import pack_documents
from callpulse.llm.stored import stored
from callpulse.llm.toxicity import drop_toxic
from callpulse.sources.tables import load_table


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that score as toxic, learning from the ``labels`` table."""
    return drop_toxic(docs, load_table(spark, data_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_duplicates(docs)


def without_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of similar texts."""
    return drop_similar(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw blocks of the documents so that sources meet their target weights."""
    return mixed(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [("toxicity", without_toxic), ("exact dedup", without_copies), ("n-gram join", without_similar),
          ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole ``documents`` table."""
    docs = load_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
