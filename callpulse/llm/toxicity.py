"""Toxicity classifier: a bidirectional gated recurrent network with attention pooling.

A text is read in overlapping windows of words. Each word enters by how typical of toxic texts the
word itself is and how typical its character sequences are, which words of like spelling share. The
network is trained here in numpy; a text scores as its most toxic window.
"""

from __future__ import annotations

import warnings
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callpulse.llm.labelled import held_out
from callpulse.llm.word_arrays import Words, split_words
from callpulse.sources.tables import load_table

WINDOW, STRIDE = 24, 16
ROWS, INPUTS, HIDDEN = 1 << 20, 4, 8
#: Bytes in a character sequence; a word's first one begins with the space before it.
CHARACTERS = 5
#: Most documents of each label to train on, and most characters of such a document. Where only longer
#: documents have one of the labels, whole ones of any length serve, in as many characters altogether.
SAMPLE, SAMPLE_CHARS = 2000, 8_000
#: Parts of the sample, each read with what the others say about its words.
FOLDS = 4
EPOCHS, BATCH, RATE = 12, 64, 0.01
THRESHOLD = 0.3


def codes(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of the words in a table of typical words, rows of all character sequences in another
    one, and where the sequences of each word begin and end."""
    data = np.append(words.data, np.full(CHARACTERS, 32, np.uint8)).astype(np.uint32)
    sequence = np.zeros(len(words.data), np.uint32)
    for k in range(CHARACTERS):
        sequence = (sequence ^ data[k:k + len(sequence)]) * np.uint32(0x01000193)
    sequence = (sequence ^ (sequence >> np.uint32(15))) % np.uint32(ROWS)
    bounds = np.stack([words.start - 1, np.maximum(words.start, words.end + 2 - CHARACTERS)], 1)
    return (words.hash % np.uint64(ROWS)).astype(np.int64), sequence.astype(np.int64), bounds


def word_inputs(words: Words, word_odds: np.ndarray, sequence_odds: np.ndarray) -> np.ndarray:
    """For each word its own odds, the highest and the mean odds of its character sequences, and 1."""
    own, sequences, bounds = codes(words)
    odds = sequence_odds[sequences]
    if not len(own):
        return np.zeros((1, INPUTS), np.float32)
    edges = bounds.reshape(-1)
    most, total = np.maximum.reduceat(odds, edges)[::2], np.add.reduceat(odds, edges)[::2]
    return np.stack([word_odds[own], most, total / (edges[1::2] - edges[::2]), np.ones(len(own), np.float32)], 1)


def log_odds(seen: np.ndarray, labels: np.ndarray, used: np.ndarray) -> np.ndarray:
    """How much more often each code occurs in toxic texts than in others, from the texts ``used``.

    ``seen`` has the distinct pairs of text and code as ``text * ROWS + code``. Codes that few texts
    hold stay near 0.
    """
    seen = seen[used[seen // ROWS]]
    toxic = labels[seen // ROWS] == 1
    with_it = [np.bincount(seen[toxic == k] % ROWS, minlength=ROWS) for k in (False, True)]
    texts = [max(1, (used & (labels == k)).sum()) for k in (0, 1)]
    part = [(n + 0.5) / (size + 1) for n, size in zip(with_it, texts)]
    count = with_it[0] + with_it[1]
    return (np.log(part[1] / part[0]) * count / (count + 8)).astype(np.float32)


def windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows over all words: the text of each, its word numbers, and which of them are in the text.

    Together the windows of a text hold all its words, and each begins within the one before.
    """
    at = words.bounds()
    sizes = np.diff(at)
    count = np.where(sizes > 0, np.maximum(1, -(-(sizes - WINDOW) // STRIDE) + 1), 0)
    text = np.repeat(np.arange(words.texts), count)
    begin = at[text] + STRIDE * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    places = begin[:, None] + np.arange(WINDOW)
    return text, np.minimum(places, max(0, len(words.hash) - 1)), places < at[text + 1][:, None]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def new_network(rng: np.random.Generator) -> dict[str, np.ndarray]:
    draw = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape).astype(np.float32)
    net = {"look": draw(2 * HIDDEN), "out": draw(2 * HIDDEN),
           "bias": np.zeros(1, np.float32)}
    for way in ("ahead", "back"):
        net |= {f"{way}_in": draw(INPUTS, 3 * HIDDEN), f"{way}_state": draw(HIDDEN, 3 * HIDDEN),
                f"{way}_bias": np.zeros(3 * HIDDEN, np.float32)}
    return net


def _read(net: dict, way: str, x: np.ndarray, inside: np.ndarray, trace: list | None) -> np.ndarray:
    """Run one direction over ``x`` (steps, windows, size); states of words outside stay as they were."""
    steps, n, _ = x.shape
    given = (x.reshape(steps * n, -1) @ net[f"{way}_in"] + net[f"{way}_bias"]).reshape(steps, n, -1)
    state, states = np.zeros((n, HIDDEN), np.float32), np.zeros((steps, n, HIDDEN), np.float32)
    for t in range(steps) if way == "ahead" else reversed(range(steps)):
        kept = state @ net[f"{way}_state"]
        gates = _sigmoid(given[t, :, :2 * HIDDEN] + kept[:, :2 * HIDDEN])
        update, reset = gates[:, :HIDDEN] * inside[t][:, None], gates[:, HIDDEN:]
        new = np.tanh(given[t, :, 2 * HIDDEN:] + reset * kept[:, 2 * HIDDEN:])
        if trace is not None:
            trace.append((t, state, kept, gates, update, reset, new))
        state = state + update * (new - state)
        states[t] = state
    return states


def forward(net: dict, inputs: np.ndarray, inside: np.ndarray, traces: dict | None = None):
    """Scores before the sigmoid for windows of inputs (windows, steps, size), and what training needs."""
    x = inputs.transpose(1, 0, 2)
    mask = inside.T.astype(np.float32)
    states = np.concatenate([_read(net, way, x, mask, None if traces is None else traces.setdefault(way, []))
                             for way in ("ahead", "back")], 2)
    look = np.where(mask > 0, states @ net["look"], -1e9)
    weight = np.exp(look - look.max(0))
    weight /= weight.sum(0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    return pooled @ net["out"] + net["bias"][0], x, mask, states, weight, pooled


def gradients(net: dict, inputs: np.ndarray, inside: np.ndarray, label: np.ndarray,
              importance: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the weighted mean logistic loss."""
    traces: dict = {}
    score, x, mask, states, weight, pooled = forward(net, inputs, inside, traces)
    error = ((_sigmoid(score) - label) * importance / len(label)).astype(np.float32)
    grads = {"out": pooled.T @ error, "bias": error.sum(keepdims=True)}
    d_pooled = error[:, None] * net["out"]
    d_weight = np.einsum("tnh,nh->tn", states, d_pooled)
    d_look = weight * (d_weight - (weight * d_weight).sum(0))
    grads["look"] = np.einsum("tn,tnh->h", d_look, states)
    d_states = weight[:, :, None] * d_pooled + d_look[:, :, None] * net["look"]
    for k, way in enumerate(("ahead", "back")):
        d_given, d_state = np.zeros((*mask.shape, 3 * HIDDEN), np.float32), 0
        grads[f"{way}_state"] = np.zeros_like(net[f"{way}_state"])
        for t, before, kept, gates, update, reset, new in reversed(traces[way]):
            d_state = d_state + d_states[t, :, k * HIDDEN:(k + 1) * HIDDEN]
            d_new = d_state * update * (1 - new ** 2)
            d_gates = np.concatenate([d_state * (new - before) * mask[t][:, None], d_new * kept[:, 2 * HIDDEN:]], 1)
            d_gates *= gates * (1 - gates)
            d_given[t] = np.concatenate([d_gates, d_new], 1)
            d_kept = np.concatenate([d_gates, d_new * reset], 1)
            grads[f"{way}_state"] += before.T @ d_kept
            d_state = d_state * (1 - update) + d_kept @ net[f"{way}_state"].T
        flat = d_given.reshape(-1, 3 * HIDDEN)
        grads[f"{way}_in"], grads[f"{way}_bias"] = x.reshape(len(flat), -1).T @ flat, flat.sum(0)
    return grads


def train(texts: list[str], labels: np.ndarray, share_toxic: float, seed: int = 1) -> dict[str, np.ndarray]:
    """Train on whole texts of which only the label is known.

    A text is taught by its most toxic window. At first that is the one with the most typical word;
    later the network picks it. The odds that a text is read with come from the other folds, so that
    the network learns how far to trust them. Weights make up for the sample's share of toxic texts.
    """
    rng, net = np.random.default_rng(seed), new_network(np.random.default_rng(seed))
    chunks = list(split_words([text.lower() for text in texts]))
    fold, seen = rng.integers(0, FOLDS, len(texts)), ([], [])
    for words in chunks:
        own, sequences, bounds = codes(words)
        sizes, text = bounds[:, 1] - bounds[:, 0], (words.text + words.first) * np.int64(ROWS)
        every = np.repeat(bounds[:, 0] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        seen[0].append(np.unique(text + own))
        seen[1].append(np.unique(np.repeat(text, sizes) + sequences[every]))
    pairs = [np.concatenate(part) for part in seen]
    tables = lambda used: [log_odds(part, labels, used) for part in pairs]
    inputs = [np.zeros((max(1, len(words.text)), INPUTS), np.float32) for words in chunks]
    for k in range(FOLDS):
        odds = tables(fold != k)
        for words, into in zip(chunks, inputs):
            mine = np.flatnonzero(fold[words.text + words.first] == k)
            into[mine] = word_inputs(words, *odds)[mine]
    shift = np.cumsum([0, *map(len, inputs)])
    cut = [(owner + words.first, places + at, inside) for words, at in zip(chunks, shift) for owner, places, inside in [windows(words)]]
    owner, places, inside = (np.concatenate(part) for part in zip(*cut))
    inputs = np.concatenate(inputs)
    picked = np.where(inside, inputs[places, :2].sum(2), -99).max(1)
    importance = np.where(labels == 1, share_toxic / max(labels.mean(), 1e-9), (1 - share_toxic) / max(1 - labels.mean(), 1e-9))
    mean, square = ({name: np.zeros_like(value) for name, value in net.items()} for _ in range(2))
    step = 0
    for epoch in range(EPOCHS):
        if epoch in (EPOCHS // 3, 2 * EPOCHS // 3):
            picked = np.concatenate([forward(net, inputs[p], i)[0] for p, i in zip(
                np.array_split(places, len(places) // 8192 + 1), np.array_split(inside, len(places) // 8192 + 1))])
        order = np.lexsort((picked, owner))
        top = order[np.append(owner[order][1:] != owner[order][:-1], True)]
        for part in np.array_split(rng.permutation(top), len(top) // BATCH + 1):
            step += 1
            grads = gradients(net, inputs[places[part]], inside[part], labels[owner[part]],
                              importance[owner[part]])
            for name, grad in grads.items():
                mean[name] += 0.1 * (grad - mean[name])
                square[name] += 0.01 * (grad ** 2 - square[name])
                net[name] -= (RATE * (mean[name] / (1 - 0.9 ** step)) /
                              (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-6)).astype(np.float32)
    net["word_odds"], net["sequence_odds"] = tables(np.ones(len(texts), bool))
    return net


def score_texts(net: dict[str, np.ndarray], texts: list[str | None]) -> np.ndarray:
    """The most toxic window's probability for each text; 0 for texts without words."""
    scores = []
    for words in split_words([text and text.lower() for text in texts]):
        inputs = word_inputs(words, net["word_odds"], net["sequence_odds"])
        owner, places, inside = windows(words)
        most = np.full(words.texts, -np.inf)
        for a in range(0, len(owner), 4096):
            here = slice(a, a + 4096)
            np.maximum.at(most, owner[here], forward(net, inputs[places[here]], inside[here])[0])
        scores.append(_sigmoid(most))
    return np.concatenate(scores) if scores else np.zeros(0)


def training_sample(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray, float]:
    """Texts and labels to train on, at most ``sample`` of each label, and the share of toxic ones."""
    known = labels.filter(F.col("toxic").isin(0, 1) & ~held_out()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    share_toxic = known.agg(F.avg("toxic")).first()[0] or 0.0
    of_label = lambda k: known.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id")
    texts = docs.select("doc_id", "text").filter("text is not null")
    short = (texts.filter(F.length("text") <= SAMPLE_CHARS)
             .join(F.broadcast(of_label(0).limit(sample).unionByName(of_label(1).limit(sample))), "doc_id"))
    rows = short.orderBy("doc_id").select("text", "toxic").collect()
    if len({row["toxic"] for row in rows}) < 2:
        # Only long texts have one of the labels: learn both from whole texts of any length.
        sizes, rows = texts.join(known, "doc_id").select("doc_id", "toxic", F.length("text").alias("size")), []
        for k in (0, 1):
            room, chosen = sample * SAMPLE_CHARS, []
            for row in sizes.filter(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample).collect():
                if row["size"] <= room or not chosen:
                    chosen.append(row["doc_id"])
                    room -= row["size"]
            if chosen:
                rows += texts.filter(F.col("doc_id").isin(chosen)).orderBy("doc_id").select("text", F.lit(k).alias("toxic")).collect()
    return [row["text"] for row in rows], np.array([row["toxic"] for row in rows], np.int64), share_toxic


def learn(docs: DataFrame, labels: DataFrame) -> dict[str, np.ndarray] | None:
    """A trained network, or none where the labels do not hold both kinds."""
    texts, known, share_toxic = training_sample(docs, labels)
    if len(set(known)) < 2:
        warnings.warn("no text is scored as toxic: the labels to learn from lack toxic or other documents")
        return None
    return train(texts, known, share_toxic)


def score_batch(net: dict[str, np.ndarray] | None, batch: pa.RecordBatch) -> np.ndarray:
    return np.zeros(len(batch)) if net is None else score_texts(net, batch.column("text").to_pylist())


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every row of ``docs`` (``doc_id`` and ``text`` are read) by how likely it is toxic.

    ``labels`` has ``doc_id`` and ``toxic``; null labels and those kept back (``held_out``) are not
    learned from. Returns ``doc_id``, ``held_out``, ``score`` between 0 and 1 and ``predicted``, 1
    from a score of 0.3. Texts without words score 0; so does everything where the labels that may
    be used do not hold both kinds.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_batch(shared.value, batch)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])
    scored = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score as toxic, all columns as they were."""
    shared = docs.sparkSession.sparkContext.broadcast(learn(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = score_batch(shared.value, batch)
            yield batch.filter(pa.array(scores < THRESHOLD))
    return docs.mapInArrow(run, docs.schema)


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of the whole ``documents`` table, learned from ``labels``."""
    return score_toxicity(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))
