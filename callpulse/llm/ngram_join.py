"""Jaccard join of documents on word n-grams by chosen paths.

Documents are sets of hashed n-grams. Each run puts a document on the path of one sampled n-gram:
the smallest under that run's hash, which two sets share with a chance equal to their similarity.
Documents that meet in a small bucket are compared with each other. A large bucket is split again
on further sampled n-grams until its parts are small, or hold together because their members are
alike; those are compared in blocks. Runs repeat until the target recall.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm.components import components
from callpulse.llm.stored import stored
from callpulse.llm.word_arrays import Words, mix, split_words
from callpulse.sources.tables import load_table

NGRAM = 5
SIMILARITY = 0.8
RECALL = 0.9999
SMALL_BUCKET = 200
BLOCK_SETS = 1000
BLOCK_NGRAMS = 2_000_000
#: Least number of sampled n-grams of a set; large buckets are split by those that runs do not use.
SAMPLES = 16


def runs_needed(similarity: float, recall: float) -> int:
    """Runs after which sets of this similarity have met with a chance of ``recall``."""
    return 1 if similarity >= 1 else math.ceil(math.log(1 - recall) / math.log(1 - similarity))


def sample_seeds(samples: int) -> np.ndarray:
    """Odd multipliers, one for each sampled n-gram; the first ones are the same for any number."""
    return np.random.default_rng(5).integers(1, 2 ** 63, samples, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def ngram_hashes(words: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the n-grams of each text and where each text's begin. A text with fewer than
    ``n`` words, but some, has a single n-gram of them all."""
    total, text = np.zeros(len(words.hash), np.uint64), words.text
    for k in range(n):
        part = mix(words.hash[k:] + np.uint64(k)) if k else mix(words.hash)
        total[:len(part)] += np.where(text[k:] == text[:len(part)], part, np.uint64(0))
    last = np.append(text[n - 1:], np.full(min(n - 1, len(text)), -1))[:len(text)]
    begins = np.append(True, text[1:] != text[:-1]) if len(text) else np.zeros(0, bool)
    whole = (last == text) | begins
    return mix(total[whole]), np.searchsorted(text[whole], np.arange(words.texts + 1))


def _lower(column: pa.Array) -> list[str | None]:
    return [text and text.lower() for text in column.to_pylist()]


def _sample(n: int, samples: int):
    seeds = sample_seeds(samples)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints, sizes, sampled = [], [], []
            for words in split_words(_lower(batch.column("text"))):
                at = words.bounds()
                prints += [hashlib.blake2b(words.hash[a:b].tobytes(), digest_size=16).digest() if b > a else None
                           for a, b in zip(at, at[1:])]
                grams, begin = ngram_hashes(words, n)
                full = np.flatnonzero(np.diff(begin))
                least = np.zeros((words.texts, samples), np.uint64)
                for k, seed in enumerate(seeds if len(grams) else ()):
                    scrambled = grams * seed
                    least[full, k] = np.minimum.reduceat(scrambled ^ (scrambled >> np.uint64(29)), begin[full])
                sizes.append(np.diff(begin))
                sampled.append(least.view(np.int64))
            flat = pa.array(np.concatenate(sampled).reshape(-1)) if sampled else pa.array([], pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(prints, pa.binary()),
                 pa.array(np.concatenate(sizes) if sizes else [], pa.int64()),
                 pa.ListArray.from_arrays(np.arange(0, len(flat) + 1, samples, dtype=np.int32), flat)],
                ["doc_id", "print", "ngrams", "sample"])
    return run


def _sets(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for words in split_words(_lower(batch.column("text"))):
                grams, begin = ngram_hashes(words, n)
                short = (grams >> np.uint64(32)).astype(np.uint32)
                out += [np.unique(short[a:b]).tobytes() for a, b in zip(begin, begin[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.binary())], ["rep", "set"])
    return run


def buckets(reps: DataFrame, similarity: float, recall: float, small: int = SMALL_BUCKET) -> DataFrame:
    """Split the sets ``rep``, ``ngrams``, ``sample`` into buckets ``bucket`` to compare within.

    Each split of a large bucket follows two sampled n-grams, so that similar sets stay together on
    one of them. Every part is at most half the size of what was split, or is a group held together
    by likeness and split no further; so splitting ends.
    """
    runs = runs_needed(similarity, recall)
    samples = max(SAMPLES, runs)
    size = lambda paths: paths.groupBy("bucket").agg(F.count("*").alias("members"), F.sum("ngrams").alias("total"))
    paths = reps.select("rep", "ngrams", "sample", F.lit(None).cast("long").alias("parent_members"),
                        F.posexplode(F.slice("sample", 1, runs)).alias("run", "token")) \
                .select("rep", "ngrams", "sample", "parent_members", F.xxhash64("run", "token").alias("bucket"))
    leaves = None
    while True:
        sizes = stored(size(paths).filter("members > 1"), "bucket-sizes")
        paths = stored(paths.join(sizes, "bucket"), "paths")
        done = (F.col("members") <= small) | F.coalesce(F.col("members") * 2 > F.col("parent_members"), F.lit(False))
        leaf = paths.filter(done).select("rep", "bucket", "members", "total")
        leaves = leaf if leaves is None else leaves.unionByName(leaf)
        large = paths.filter(~done)
        if large.isEmpty():
            return leaves
        pick = F.pmod(F.xxhash64("bucket", F.lit("split")), F.lit(samples * (samples - 1)))
        one, step = (pick % samples).cast("int"), (F.floor(pick / samples) + 1).cast("int")
        paths = large.select("rep", "ngrams", "sample", F.col("members").alias("parent_members"), "bucket",
                             F.explode(F.array(one, (one + step) % samples)).alias("at")) \
                     .select("rep", "ngrams", "sample", "parent_members",
                             F.xxhash64("bucket", "at", F.get("sample", F.col("at"))).alias("bucket"))


def _compare(similarity: float):
    """Compare the sets of each group of rows; rows of a group follow each other."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list] = {}
        for batch in batches:
            columns = {name: batch.column(name).to_pylist() for name in batch.schema.names}
            groups = list(zip(columns["bucket"], columns["low"], columns["high"]))
            cuts = [0, *[i for i in range(1, len(groups)) if groups[i] != groups[i - 1]], len(groups)]
            found = []
            for a, b in zip(cuts, cuts[1:]):
                if held and held["group"] != groups[a]:
                    found.append(_links(held, similarity))
                    held = {}
                if not held:
                    held = {"group": groups[a]} | {name: [] for name in columns}
                for name, values in columns.items():
                    held[name] += values[a:b]
            yield _linked(found)
        if held:
            yield _linked([_links(held, similarity)])
    return run


def _linked(found: list[tuple]) -> pa.RecordBatch:
    kinds = (np.int64, np.int64, np.int64)
    parts = [np.concatenate([f[k] for f in found]) if found else np.zeros(0, kind) for k, kind in enumerate(kinds)]
    return pa.RecordBatch.from_arrays([pa.array(p.astype(np.int64)) for p in parts], ["rep", "root", "links"])


def _links(group: dict[str, list], similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For the members of a group that are linked: a member of their component, and the number of
    documents they are linked to, leaving out pairs that also meet in a bucket of a lower number."""
    bucket, low, high = group["group"]
    rep, copies = np.array(group["rep"]), np.array(group["copies"], np.int64)
    sets = [np.frombuffer(s, np.uint32) for s in group["set"]]
    size, n = np.array([len(s) for s in sets]), len(sets)
    common = _shared(sets)
    alike = common >= similarity * (size[:, None] + size[None, :] - common) - 1e-6
    np.fill_diagonal(alike, False)
    if low != high:
        block = np.array(group["block"])
        alike &= block[:, None] != block[None, :]
    if not alike.any():
        return (np.zeros(0, np.int64),) * 3
    earlier = _shared([np.array([x for x in leaves if x < bucket], np.int64) for leaves in group["leaves"]])
    links = (alike & (earlier == 0)).astype(np.float64) @ copies
    root = np.arange(n)
    while True:
        near = np.minimum(root, np.where(alike, root[None, :], n).min(1))
        near = near[near]
        if (near == root).all():
            break
        root = near
    some = alike.any(1)
    return rep[some], rep[root[some]], np.rint(links[some]).astype(np.int64)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements each two sets share, from products of their incidence matrices."""
    n = len(sets)
    if n == 2:
        both = len(np.intersect1d(sets[0], sets[1], assume_unique=True))
        return np.array([[len(sets[0]), both], [both, len(sets[1])]], np.float32)
    values, place, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), [len(s) for s in sets])
    keep = times[place] > 1
    order = np.argsort(place[keep], kind="stable")
    place, owner = place[keep][order], owner[keep][order]
    number = np.cumsum(np.append(0, place[1:] != place[:-1])) if len(place) else place
    common, width = np.zeros((n, n), np.float32), 4096
    for a in range(0, int(number[-1]) + 1 if len(number) else 0, width):
        here = slice(*np.searchsorted(number, [a, a + width]))
        matrix = np.zeros((n, min(width, int(number[-1]) + 1 - a)), np.float32)
        matrix[owner[here], number[here] - a] = 1
        common += matrix @ matrix.T
    return common


def similar_documents(docs: DataFrame, similarity: float = SIMILARITY, ngram: int = NGRAM, recall: float = RECALL,
                      small: int = SMALL_BUCKET, block_sets: int = BLOCK_SETS) -> DataFrame:
    """Group the documents whose n-gram sets have a Jaccard similarity of at least ``similarity``.

    Returns a row for every row of ``docs`` (only ``doc_id``, which must not be null, and ``text``
    are read): ``doc_id``; ``class_id``, the smallest ``doc_id`` that links of similar documents
    lead to; and ``n_links``, the number of other documents similar to this one. Letter case and
    white space do not count. Rows of one ``doc_id`` must have one text. Documents with the same words are one set and link to each other.
    Texts without words, null ones among them, have no links and are classes of their own.
    """
    text = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    all_docs = stored(text.mapInArrow(_sample(ngram, max(SAMPLES, runs_needed(similarity, recall))), "doc_id long, print binary, ngrams long, sample array<long>"),
                      "ngram-samples")
    reps = stored(all_docs.filter("print is not null").groupBy("print")
                  .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("ngrams").alias("ngrams"),
                       F.first("sample").alias("sample")), "distinct-sets")
    leaves = stored(buckets(reps, similarity, recall, small), "buckets")
    members = stored(leaves.groupBy("rep").agg(F.sort_array(F.collect_set("bucket")).alias("leaves"))
                     .join(reps.select("rep", "copies"), "rep"), "bucket-members")
    sets = text.join(members.select(F.col("rep").alias("doc_id")).hint("merge"), "doc_id", "left_semi") \
               .dropDuplicates(["doc_id"]).mapInArrow(_sets(ngram), "rep long, set binary")
    blocks = F.ceil(F.greatest(F.col("members") / block_sets, F.col("total") / BLOCK_NGRAMS)).cast("int")
    block = F.pmod(F.xxhash64("rep", F.lit("block")), F.col("blocks")).cast("int")
    groups = (leaves.withColumn("blocks", blocks).withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("rep", "bucket", "block", F.least("block", "other").alias("low"),
                      F.greatest("block", "other").alias("high")))
    rows = groups.join(members.join(sets, "rep").hint("merge"), "rep")
    found = stored(rows.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
                   .mapInArrow(_compare(similarity), "rep long, root long, links long"), "links")
    classes = components(found.select(F.col("rep").alias("a"), F.col("root").alias("b")))
    result = stored(reps.select("print", "rep", "copies")
                    .join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left")
                    .join(classes.select(F.col("node").alias("rep"), "component"), "rep", "left")
                    .select("print", F.coalesce("component", "rep").alias("class_id"),
                            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "classes")
    return (all_docs.select("doc_id", "print").join(result, "print", "left")
            .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))


def drop_similar(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each class of similar ones, all columns as they were."""
    kept = stored(similar_documents(docs).filter("doc_id = class_id").select("doc_id"), "class-heads")
    return docs.join(kept.hint("merge"), "doc_id", "left_semi").select(*docs.columns)


def find_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of similar documents over the whole ``documents`` table."""
    return similar_documents(load_table(spark, data_dir, "documents"))
