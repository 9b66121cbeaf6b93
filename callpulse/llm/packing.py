"""Packing tokenized documents into sequences of a fixed length.

Documents are tokenized and cut where they exceed a sequence. The histogram of piece lengths, which
has as many bins as a sequence has tokens, is packed instead of the pieces: lengths are placed
longest first, each into the shortest packs that have room, and packs of equal content are kept as
one pattern with a count. Pieces then take their places in the patterns by their rank among the
pieces of their length.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections.abc import Collection, Iterator
from functools import lru_cache
from sys import getsizeof

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from callpulse.llm.ranks import running_start
from callpulse.llm.stored import stored
from callpulse.sources.tables import load_table

SEQUENCE_TOKENS = 2048
END_ID = 1
#: Memory for remembered chunks in each Python worker, with about 100 bytes of the dictionary for each.
KNOWN_BYTES = 96 << 20
#: Bytes of text that are cut into chunks at once, or one text if it is longer.
TEXT_BYTES = 4 << 20
#: Longer lines take more time for each word.
WORDS_PER_LINE = 30
#: Marks the cuts in a text; a text that holds it already is encoded whole.
CUT = "\0"
#: A space before a visible character (white space as Python's ``\s`` has it).
WORD_START = r" ([^\s\x0b\x1c-\x1f\x{85}\pZ])"
#: The last letter of a word before a mark that always begins another token.
WORD_END = r"([a-z])([,.;:!?\n])"
#: How tokens of bytes write a space.
BYTE_LEVEL_SPACE = "Ġ"
PIECE = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, ids binary"


def held_bytes(chunks: Collection[str], encoded: Collection[bytes]) -> int:
    """About the memory that a dictionary of these chunks takes."""
    return sum(map(getsizeof, chunks)) + sum(map(getsizeof, encoded)) + 100 * len(chunks)


class ChunkTokenizer:
    """Token ids of texts, remembered by chunk.

    A space before a visible character always begins a token, and so does a mark after a letter.
    Texts are cut there and each distinct chunk goes through the tokenizer once.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        vocabulary = self.tokenizer.get_vocab()
        self.after_space = np.zeros(max(vocabulary.values()) + 1, bool)
        self.after_space[[token_id for token, token_id in vocabulary.items() if token.startswith(BYTE_LEVEL_SPACE)]] = True
        self.known: dict[str, bytes] = {}
        self.known_bytes = 0

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """The ids of chunks whose only space is their first character.

        They are encoded as lines of many words, which costs half as much as one by one, and the
        ids are parted where a token begins with a space.
        """
        lines = ["".join(words[at:at + WORDS_PER_LINE]) for at in range(0, len(words), WORDS_PER_LINE)]
        joined = b"".join(self._encode(lines))
        starts = np.flatnonzero(self.after_space[np.frombuffer(joined, "<u4")])
        if len(starts) != len(words):
            return self._encode(words)
        ends = [*(4 * starts).tolist(), len(joined)]
        return [joined[start:end] for start, end in zip(ends, ends[1:])]

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids of all ``chunks``."""
        new = [chunk for chunk in chunks if chunk not in self.known]
        if new and self.known_bytes > KNOWN_BYTES:
            self.known = {chunk: self.known[chunk] for chunk in chunks if chunk in self.known}
            self.known_bytes = held_bytes(self.known, self.known.values())
        words, others = [], []
        for chunk in new:
            (words if chunk.rfind(" ") == 0 else others).append(chunk)
        for group, encode in ((words, self._encode_words), (others, self._encode)):
            encoded = encode(group)
            self.known_bytes += held_bytes(group, encoded)
            self.known.update(zip(group, encoded))

    def ids(self, texts: pa.Array) -> list[bytes]:
        """The ids of each text as little-endian 32-bit integers; a null text has none."""
        texts = texts.fill_null("")
        whole = pc.match_substring(texts, CUT)
        for token in self.special:
            whole = pc.or_(whole, pc.match_substring(texts, token))
        marked = pc.replace_substring_regex(pc.if_else(whole, "", texts), WORD_START, rf"{CUT} \1")
        chunks = pc.split_pattern(pc.replace_substring_regex(marked, WORD_END, rf"\1{CUT}\2"), CUT)
        coded = chunks.flatten().dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        self._learn(distinct)
        encoded = pa.array([*map(self.known.__getitem__, distinct)], pa.large_binary()).take(coded.indices)
        ends = np.append(0, np.cumsum(pc.binary_length(encoded)))[np.append(0, np.cumsum(pc.list_value_length(chunks)))]
        joined = memoryview(encoded.buffers()[2] or b"")
        ids = [bytes(joined[start:end]) for start, end in zip(ends, ends[1:])]
        for row in np.flatnonzero(whole):
            ids[row] = self._encode([texts[row].as_py()])[0]
        return ids


@lru_cache(1)
def chunk_tokenizer(definition: str) -> ChunkTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return ChunkTokenizer(definition)


def encoded_texts(tokens: ChunkTokenizer, texts: pa.Array) -> Iterator[bytes]:
    """The ids of each text, worked out for a few megabytes of text at a time."""
    part = np.cumsum(pc.binary_length(texts).fill_null(0), dtype="int64") // TEXT_BYTES
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
    for start, end in zip(cuts, cuts[1:]):
        yield from tokens.ids(texts.slice(start, end - start))


def cut_documents(docs: DataFrame, tokenizer_file: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize documents, end each with an end token and cut them into pieces of at most ``longest``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = chunk_tokenizer(definition.value)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded_texts(tokens, batch.column("text"))):
                ids += end
                for start in range(0, len(ids), 4 * longest):
                    piece = ids[start:start + 4 * longest]
                    rows.append((doc_id, start // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4, piece))
            kinds = [pa.int64()] * 5 + [pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [[]] * 6, kinds)], ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "ids"])
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECE)


def pack_lengths(histogram: dict[int, int], longest: int = SEQUENCE_TOKENS) -> list[tuple[int, tuple[int, ...]]]:
    """Patterns of piece lengths, each with the number of packs that have it."""
    packs: dict[int, list[list]] = {}
    sums: list[int] = []

    def add(total: int, count: int, lengths: tuple[int, ...]) -> None:
        if total not in packs:
            packs[total] = []
            heapq.heappush(sums, total)
        packs[total].append([count, lengths])

    for length in sorted(histogram, reverse=True):
        left, placed = histogram[length], []
        while left:
            if not sums or sums[0] + length > longest:
                fit = min(left, -(-left // max(1, longest // length)))
                copies, rest = divmod(left, fit)
                placed += [(fit - rest, (length,) * copies)] * (fit > rest) + [(rest, (length,) * (copies + 1))] * (rest > 0)
                break
            count, lengths = packs[sums[0]].pop()
            used = min(left, count)
            if used < count:
                packs[sums[0]].append([count - used, lengths])
            if not packs[sums[0]]:
                del packs[heapq.heappop(sums)]
            placed.append((used, (*lengths, length)))
            left -= used
        for count, lengths in placed:
            add(sum(lengths), count, lengths)
    return sorted((tuple(pack) for total in packs.values() for pack in total), key=lambda pack: pack[1], reverse=True)


def places(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """Runs of places for the pieces of each length: length, first rank, first sequence, offset."""
    rows, taken, sequence = [], {}, 0
    for count, lengths in patterns:
        offset = 0
        for length in lengths:
            rows.append((length, taken.get(length, 0), sequence, offset))
            taken[length] = taken.get(length, 0) + count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 4)


def pack_documents(docs: DataFrame, tokenizer_file: str, longest: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack documents into sequences of at most ``longest`` tokens.

    Returns a row for each piece of a document: ``doc_id``, ``start`` (the document's tokens before
    it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in the sequence and its ``ids`` as
    little-endian 32-bit integers. Null and empty texts are a lone end
    token. Equal rows are packed separately.
    """
    pieces = stored(cut_documents(docs, tokenizer_file, longest), "pieces")
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    table = docs.sparkSession.sparkContext.broadcast(places(pack_lengths(histogram, longest)))
    ranked = running_start(pieces.withColumnRenamed("start", "piece_start"), "length",
                           ["doc_id", "piece_start", "ids_crc32"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        runs, width = table.value, np.int64(1 << 48)
        at = np.searchsorted(runs[:, 0] * width + runs[:, 1], length.to_numpy() * width + rank.to_numpy(), "right") - 1
        return pd.DataFrame({"sequence_id": runs[at, 2] + rank.to_numpy() - runs[at, 1], "offset": runs[at, 3]})
    return ranked.withColumn("place", place("length", "start")).select(
        "doc_id", F.col("piece_start").alias("start"), "length", "doc_tokens", "place.sequence_id", "place.offset", "ids")


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The places of all pieces of the ``documents`` table, with the CRC-32 of the ids packed there.

    The tokenizer comes from ``TOKENIZER_DIR``.
    """
    packed = pack_documents(load_table(spark, data_dir, "documents"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
