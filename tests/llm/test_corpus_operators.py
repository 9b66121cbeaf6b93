"""Corpus operators against plain Python over small rows with nulls, ties and repeats."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from callpulse.llm import (conversations, exact_dedup, mixing, ngram_join, packing, quality_classifier,
                           quality_rules, secret_scan, toxicity)
from callpulse.llm.stored import stored

WORD = re.compile(r"[^\x20\x09-\x0D]+")
STORY = " ".join(f"word{k % 37} thing{k % 53}" for k in range(60))
TEXTS = [STORY, STORY + " more", STORY.replace("word5 ", "other "), "a  b\tc", "a b c", None, "", " \n", "é ü\nx\nx\ny",
         "x y z x y z x y z", STORY + "\n" + STORY, "one two", "one two", "long " * 5000, STORY]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, text, "en", None if k % 4 == 3 else f"s{k % 4}", "made up") for k, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, name string").repartition(3)


def rows_by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def test_exact_duplicates(docs):
    same = [re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in TEXTS]
    for shelf_bits, block in ((64, 8192), (1, 16)):
        found = rows_by_id(exact_dedup.exact_duplicates(docs, block, shelf_bits))
        for k, text in enumerate(same):
            assert found[k]["keep_id"] == same.index(text) and found[k]["kept"] == (same.index(text) == k)
            assert found[k]["group_size"] == same.count(text)
            assert found[k]["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact_dedup.drop_duplicates(docs.union(docs)).count() == len(set(same))


def test_similar_documents(docs):
    def grams(text):
        words = WORD.findall((text or "").lower())
        return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    sets = [grams(text) for text in TEXTS]
    links = [{j for j, b in enumerate(sets) if j != i and a and len(a & b) >= 0.8 * len(a | b)} for i, a in enumerate(sets)]
    for small, block in ((200, 1000), (2, 2)):
        found = rows_by_id(ngram_join.similar_documents(docs, small=small, block_sets=block))
        assert {k: row["n_links"] for k, row in found.items()} == {k: len(near) for k, near in enumerate(links)}
        assert all(found[i]["class_id"] == found[j]["class_id"] for i, near in enumerate(links) for j in near)
        assert all(found[i]["class_id"] == i for i, near in enumerate(links) if not near)


def test_quality_measurements(docs):
    found = rows_by_id(quality_rules.judge_quality(docs))
    for k, text in enumerate(TEXTS):
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        repeated = {i + j for i, w in enumerate(windows) if count[w] > 1 for j in range(3)}
        lines = [line for line in (text or "").split("\n") if WORD.search(line)]
        assert (found[k]["n_words"], found[k]["n_repeat_words"], found[k]["n_dup_lines"]) == \
            (len(words), len(repeated), len(lines) - len(set(lines)))
        assert found[k]["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
    rules = {row["rule"]: row["fail"] for row in quality_rules.ablation(quality_rules.ledger(docs), "1").collect()}
    assert rules["too_few_words"] == sum(len(WORD.findall(text or "")) < 50 for text in TEXTS)


def test_mix_keeps_to_targets(docs):
    found = mixing.mix_documents(docs, block_words=4).collect()
    assert sorted((row["doc_id"], row["size"]) for row in found) == [(k, len(WORD.findall(t or ""))) for k, t in enumerate(TEXTS)]
    assert all(row["taken"] <= 3 * row["size"] for row in found)
    for source in {row["source"] for row in found}:
        part = [row for row in found if row["source"] == source]
        assert abs(sum(row["taken"] for row in part) - part[0]["target"]) <= 13
    assert sum({row["source"]: row["target"] for row in found}.values()) == pytest.approx(sum(row["size"] for row in found))


def test_mix_holds_the_text_of_its_blocks(docs):
    slots = {}
    for row in mixing.mix_blocks(docs, block_words=4).collect():
        assert row["text"] in TEXTS[row["doc_id"]] and len(WORD.findall(row["text"])) == row["words"]
        slots.setdefault((row["source"], row["slot"]), []).append(row)
    for parts in slots.values():
        parts.sort(key=lambda row: row["at"])
        assert len({(row["shard"], row["block"]) for row in parts}) == 1
        assert [row["at"] for row in parts] == [sum(row["words"] for row in parts[:k]) for k in range(len(parts))]
        assert sum(row["words"] for row in parts) <= 4


def test_mix_meets_targets_of_short_sources(spark):
    # Invented sources: one large and two shorter than a block.
    sizes = [("a", 400)] * 20 + [("b", 10), ("c", 50)]
    docs = spark.createDataFrame([(k, "w " * n, source) for k, (source, n) in enumerate(sizes)],
                                 "doc_id long, text string, source string")
    taken, targets = Counter(), {}
    for row in mixing.mix_documents(docs).collect():
        taken[row["source"]] += row["taken"]
        targets[row["source"]] = row["target"]
    assert targets["b"] == 30 and targets["c"] == 150
    assert all(abs(taken[source] - target) <= 0.5 for source, target in targets.items())


def test_mixed_rows_meet_the_target_of_a_single_long_document(spark):
    # Invented sources: the second is one document.
    docs = spark.createDataFrame([*[(k, "w " * 400, "a") for k in range(20)], (20, "w " * 9000, "b")],
                                 "doc_id long, text string, source string")
    targets = {row["source"]: row["target"] for row in mixing.mix_documents(docs).collect()}
    taken = Counter()
    for row in mixing.mixed(docs).collect():
        taken[row["source"]] += len(row["text"].split())
    assert all(abs(taken[source] - target) <= 0.5 for source, target in targets.items())


def test_secrets_and_ledger(spark):
    # Invented strings in the shape of credentials.
    texts = ['password = "hunter2hunter2"', "key AKIA" + "Q" * 16, "b" * 30, "token: ab", None, "b" * 30]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = rows_by_id(secret_scan.find_secrets(docs))
    assert [found[k]["spans"] for k in range(6)] == ["assign:0:26", "access:4:24", "hex:0:30", "", "", "hex:0:30"]
    entries, _ = secret_scan.scan_history(docs)
    assert entries.count() == 5 and secret_scan.scan_history(docs, entries)[0].isEmpty()


def test_whole_keys_and_long_logins_are_spanned():
    # Invented strings in the shape of credentials.
    key = "-----BEGIN RSA PRIVATE KEY-----\nab-cd\nEF==\n-----END RSA PRIVATE KEY-----"
    for secret in (key, "-----BEGIN PRIVATE KEY-----", "://:" + "p" * 200 + "@", "://me:pass:word@"):
        found = [f for f in secret_scan.scan_text(f"see {secret} end") if f["kind"] in ("private_key", "url_login")]
        assert [(f["start"], f["stop"]) for f in found] == [(4, 4 + len(secret))]


def test_runs_follow_similarity_and_recall(spark):
    assert ngram_join.runs_needed(0.3, 0.9999) == 26 and ngram_join.runs_needed(1, 0.9999) == 1
    # Invented texts: 40 pairs that share about half of their n-grams.
    words = [[f"w{k}x{j}" for j in range(60)] for k in range(40)]
    rows = [(2 * k, " ".join(w)) for k, w in enumerate(words)] + [(2 * k + 1, " ".join(w[:45] + ["y"] * 15)) for k, w in enumerate(words)]
    found = rows_by_id(ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), similarity=0.3))
    assert all(found[2 * k + 1]["class_id"] == 2 * k for k in range(40))


def test_toxicity_is_learned_from_long_texts_alone(spark):
    # Invented texts; the word "vile" stands for toxic speech, which only long texts hold.
    rng = np.random.default_rng(0)
    rows = [(k, " ".join(["vile"] * (k % 4 == 0) + [f"w{n}" for n in rng.integers(0, 300, 1800 if k % 2 == 0 else 80)]), int(k % 4 == 0))
            for k in range(480)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    found = rows_by_id(toxicity.score_toxicity(table, table))
    assert np.mean([found[k]["predicted"] == label for k, _, label in rows]) > 0.9


def test_mixed_rows_keep_columns_of_any_name(docs):
    more = docs.selectExpr("*", *[f"doc_id AS {name}" for name in ("size", "start", "words", "target", "shard", "block", "length", "slot", "at")])
    found = mixing.mixed(more)
    assert found.columns == more.columns and all(row["size"] == row["at"] == row["doc_id"] for row in found.collect())


def test_packing_round_trip(docs):
    from tokenizers import Tokenizer
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, found = Tokenizer.from_file(file), packing.pack_documents(docs, file).collect()
    for k, text in enumerate(TEXTS):
        ids = b"".join(row["ids"] for row in sorted((r for r in found if r["doc_id"] == k), key=lambda r: r["start"]))
        assert np.frombuffer(ids, "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
    sequences = {}
    for row in sorted(found, key=lambda r: (r["sequence_id"], r["offset"])):
        assert row["offset"] == sequences.get(row["sequence_id"], 0) and 4 * row["length"] == len(row["ids"])
        sequences[row["sequence_id"]] = row["offset"] + row["length"]
    assert max(sequences.values()) <= 2048


def test_words_are_tokenized_once_whatever_mark_follows():
    import pyarrow as pa
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        tokens = packing.ChunkTokenizer(file.read())
    texts = ["One  two\n three\u00a0 it's, \x1c x", None, "", " a\0 b", "é, <|endoftext|> two", "One marmalade two"]
    expected = [tokens.tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in tokens.ids(pa.array(texts))] == expected
    known = set(tokens.known)
    tokens.ids(pa.array(["One marmalade, two marmalade. One two; marmalade!"]))
    assert set(tokens.known) - known == {",", ".", ";", "!", " One"} - known


def test_pipeline_ends_in_packed_token_ids(spark, docs):
    assert all(len(row["ids"]) == 4 * row["length"] for row in corpus_pipeline.pack(spark, docs, "").collect())


def test_reply_trees(spark):
    # An invented exchange: message 1 has two replies, of which the second scores higher.
    rows = [(1, 1, None, "user", "hi <|end|> <\\|", 0.0), (1, 2, 1, "assistant", "no", 0.1), (1, 3, 1, "assistant", "yes <|", 0.9),
            (1, 4, 3, "user", None, 0.0), (2, 1, None, None, "alone", None)]
    trees = spark.createDataFrame(rows, "tree long, message long, reply_to long, role string, text string, score double")
    read = {row["tree"]: row for row in conversations.read_back(conversations.format_trees(trees)).collect()}
    assert [tuple(turn) for turn in read[1]["turns"]] == [("user", "hi <|end|> <\\|"), ("assistant", "yes <|"), ("user", "")]
    assert read[1]["loss_texts"] == ["yes <|"] and [tuple(turn) for turn in read[2]["turns"]] == [("", "alone")]


def test_replies_in_circles_start_at_the_smallest_message(spark):
    # Made-up threads: a reply to itself, a circle of 2, 3 and 4 with a reply from outside, and a plain one.
    links = [(1, 1, 1), (2, 3, 2), (2, 2, 4), (2, 4, 3), (2, 1, 3), (3, 1, None), (3, 2, 1), (4, 2, 9)]
    rows = [(tree, message, above, "user", str(message), 1.0) for tree, message, above in links]
    trees = spark.createDataFrame(rows, "tree long, message long, reply_to long, role string, text string, score double")
    read = conversations.read_back(conversations.format_trees(trees, 9)).collect()
    assert {(row["tree"], row["leaf"], "".join(turn["text"] for turn in row["turns"])) for row in read} == \
        {(1, 1, "1"), (2, 1, "231"), (2, 4, "234"), (3, 2, "12"), (4, 2, "2")}


def test_conversation_digests(spark):
    # Made-up turns with control strings, nulls and an equal turn number.
    turns = {1: [("user", "a<|end|>"), ("assistant", "b <|turn|> é"), ("user", ""), ("assistant", "c")], 2: [("assistant", "")]}
    rows = [(1, 2, "assistant", "b <|turn|> é"), (1, 1, "user", "a<|end|>"), (1, 3, "user", None), (1, 4, "assistant", "c"),
            (2, 1, "assistant", "")]
    found = conversations.digest_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    for row in found.collect():
        said = "".join(text for role, text in turns[row["conv_id"]] if role == "assistant")
        lines = "".join(f"{role}\n{text}\n" for role, text in turns[row["conv_id"]])
        assert (row["n_turns"], row["loss_chars"]) == (len(turns[row["conv_id"]]), len(said))
        assert row["turns_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert row["loss_sha256"] == hashlib.sha256(said.encode()).hexdigest()


def test_policies_read_the_stored_ledger_alone(docs):
    entries = stored(quality_rules.ledger(docs), "ledger")
    for later in (quality_rules.verdicts(entries, "base"), quality_rules.ablation(entries, "1")):
        assert "text" not in later._jdf.queryExecution().optimizedPlan().toString()
    for row, (_, text) in zip(quality_rules.verdicts(entries).orderBy("doc_id").collect(), enumerate(TEXTS)):
        letters = "".join(WORD.findall(text or ""))
        assert (row["word_chars"], row["n_symbols"]) == (len(letters), sum(letters.count(sign) for sign in "#*$%&|<>"))


def test_classifiers_on_held_out_labels(spark):
    # Invented texts; the word "vile" stands for toxic speech, signs between words for poor quality.
    rng = np.random.default_rng(0)
    rows = []
    for k in range(400):
        words = [f"w{n}" for n in rng.integers(0, 300, 80)]
        toxic, good = int(k % 5 == 0), int(k % 3 != 0)
        words[40:40 + toxic] = ["vile"] * toxic
        rows.append((k, (" " if good else " ### ").join(words), good, toxic))
    table = spark.createDataFrame([*rows, (400, None, None, None)], "doc_id long, text string, quality int, toxic int")
    for found, column in ((quality_classifier.score_quality(table, table), 2), (toxicity.score_toxicity(table, table), 3)):
        found = rows_by_id(found)
        held = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 4 == 2]
        assert all(found[row[0]]["held_out"] for row in held) and 0 <= found[400]["score"] <= 1
        assert np.mean([found[row[0]]["predicted"] == row[column] for row in held]) > 0.9
