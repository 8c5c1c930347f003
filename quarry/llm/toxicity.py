"""Toxicity of documents by a bidirectional gated recurrent network.

A text is read as overlapping windows of 32 words.  Each word enters as a vector of its
own, or one for all words rare in training, joined with the mean vector of its bytes.  Gated
recurrent units read the window in both directions, attention weighs the words, and a
logistic unit scores the result.  A document's score is that of its worst window.

The network is trained in numpy on a bounded sample of labelled documents of any length.  Only
documents are labelled, not windows, so each one teaches through its worst window.
Scoring runs in the tasks, over all windows of all texts.

Texts without words get the score of an empty window.  Repeated rows score alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import WORD_PATTERN, TextSlice, text_slices

WINDOW = 32
STRIDE = 16
#: Words in fewer training documents than this share one vector.
KNOWN_FROM = 5
WORD_SIZE = 8
BYTE_SIZE = 6
STATE = 8
#: At most this many labelled documents are learned from, up to the one with which they reach TRAIN_WORDS words.
TRAIN_DOCUMENTS = 4_000
TRAIN_WORDS = 600_000
EPOCHS = 12
#: Texts are learned in about so many batches an epoch, of 8 to 128 each.
BATCHES = 60
#: Every fifth document by checksum of its id is held out.
FOLDS = 5

LOWER = np.arange(256)
LOWER[65:91] += 32

Net = dict[str, np.ndarray]


def word_inputs(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word in a slice, the slice's bytes in lower case, and where words start and end."""
    data = LOWER.astype(np.uint8)[part.data]
    return part.word_hashes(data), data, np.stack(part.spans, axis=1)


def word_ids(net: Net, hashes: np.ndarray) -> np.ndarray:
    """The vector that each word has; the last one is for unknown words."""
    known = net["known"]
    if not len(known):
        return np.zeros(len(hashes), int)
    place = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[place] == hashes, place, len(known))


def window_rows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word indexes of all windows (-1 past the text's end) and the text of each."""
    words = np.diff(bounds)
    count = 1 + np.maximum(0, -(-(words - WINDOW) // STRIDE))
    owner = np.repeat(np.arange(len(words)), count)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
    rows = (bounds[owner] + place * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(rows < bounds[owner + 1][:, None], rows, -1), owner


def new_net(known: np.ndarray, seed: int = 5) -> Net:
    """An untrained network for the given word hashes, which are sorted."""
    random = np.random.default_rng(seed)

    def normal(*shape: int, scale: float) -> np.ndarray:
        return (random.standard_normal(shape) * scale).astype(np.float32)

    size = WORD_SIZE + BYTE_SIZE
    net = {"known": known, "word": normal(len(known) + 1, WORD_SIZE, scale=0.1), "byte": normal(256, BYTE_SIZE, scale=0.3)}
    for way in ("ahead", "back"):
        net[f"{way}_in"] = normal(size, 3 * STATE, scale=size**-0.5)
        net[f"{way}_state"] = normal(STATE, 3 * STATE, scale=STATE**-0.5)
        net[f"{way}_bias"] = np.zeros(3 * STATE, np.float32)
    net |= {"look": normal(2 * STATE, STATE, scale=0.3), "weigh": normal(STATE, scale=0.3)}
    return net | {"out": normal(2 * STATE, scale=0.3), "out_bias": np.full(1, -1.0, np.float32)}


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def byte_means(net: Net, data: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Mean byte vector of every word."""
    if not len(spans):
        return np.zeros((0, BYTE_SIZE), np.float32)
    sums = np.empty((len(spans), BYTE_SIZE), np.float32)
    for column in range(BYTE_SIZE):
        values = net["byte"][:, column][data]
        total = np.concatenate([[0.0], np.cumsum(values, dtype=np.float64)])
        sums[:, column] = total[spans[:, 1]] - total[spans[:, 0]]
    return sums / (spans[:, 1] - spans[:, 0])[:, None]


def read(net: Net, way: str, inputs: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of one direction for inputs of shape (time, window, size)."""
    projected = inputs @ net[f"{way}_in"] + net[f"{way}_bias"]
    times = range(len(inputs)) if way == "ahead" else range(len(inputs) - 1, -1, -1)
    state = np.zeros((inputs.shape[1], STATE), np.float32)
    states = np.empty((*inputs.shape[:2], STATE), np.float32)
    for time in times:
        recurrent = state @ net[f"{way}_state"]
        gates = sigmoid(projected[time, :, : 2 * STATE] + recurrent[:, : 2 * STATE])
        reset, keep = gates[:, :STATE], gates[:, STATE:]
        fresh = np.tanh(projected[time, :, 2 * STATE :] + reset * recurrent[:, 2 * STATE :])
        if trace is not None:
            trace.append((time, state, recurrent[:, 2 * STATE :], reset, keep, fresh))
        state = keep * state + (1 - keep) * fresh
        states[time] = state
    return states


def attend(net: Net, states: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, ...]:
    """Logit of every window, with the attention's parts."""
    looked = np.tanh(states @ net["look"])
    weight = np.where(filled, looked @ net["weigh"], -1e9)
    weight = np.exp(weight - weight.max(axis=0))
    weight /= weight.sum(axis=0)
    pooled = np.einsum("tn,tnh->nh", weight, states)
    return pooled @ net["out"] + net["out_bias"][0], looked, weight, pooled


def window_logits(net: Net, vectors: np.ndarray, rows: np.ndarray, chunk: int = 2048) -> np.ndarray:
    """Logits of windows over word vectors, of which the last one stands for no word."""
    found = [np.zeros(0, np.float32)]
    for start in range(0, len(rows), chunk):
        part = rows[start : start + chunk].T
        inputs = vectors[part]
        states = np.concatenate([read(net, "ahead", inputs), read(net, "back", inputs)], axis=2)
        found.append(attend(net, states, (part >= 0) | (np.arange(len(part)) == 0)[:, None])[0])
    return np.concatenate(found)


def gradients(net: Net, inputs: np.ndarray, filled: np.ndarray, labels: np.ndarray) -> tuple[Net, np.ndarray]:
    """Gradients of the mean log loss for the weights and for the inputs."""
    traces: dict[str, list] = {"ahead": [], "back": []}
    states = np.concatenate([read(net, way, inputs, trace) for way, trace in traces.items()], axis=2)
    logit, looked, weight, pooled = attend(net, states, filled)
    wrong = (sigmoid(logit) - labels) / len(labels)
    change = {"out": pooled.T @ wrong, "out_bias": wrong.sum(keepdims=True)}
    to_pooled = wrong[:, None] * net["out"]
    to_weight = np.einsum("nh,tnh->tn", to_pooled, states)
    to_score = weight * (to_weight - (weight * to_weight).sum(axis=0))
    change["weigh"] = np.einsum("tn,tnh->h", to_score, looked)
    to_looked = to_score[:, :, None] * net["weigh"] * (1 - looked**2)
    change["look"] = np.einsum("tnh,tnk->hk", states, to_looked)
    to_states = weight[:, :, None] * to_pooled + to_looked @ net["look"].T
    to_inputs = np.zeros_like(inputs)
    for side, (way, trace) in enumerate(traces.items()):
        incoming = to_states[:, :, side * STATE : (side + 1) * STATE]
        to_projected = np.zeros((*inputs.shape[:2], 3 * STATE), np.float32)
        change[f"{way}_state"] = np.zeros_like(net[f"{way}_state"])
        later = np.zeros_like(incoming[0])
        for time, before, recurrent, reset, keep, fresh in reversed(trace):
            here = incoming[time] + later
            to_fresh = here * (1 - keep) * (1 - fresh**2)
            to_keep = here * (before - fresh) * keep * (1 - keep)
            to_reset = to_fresh * recurrent * reset * (1 - reset)
            to_projected[time] = np.concatenate([to_reset, to_keep, to_fresh], axis=1)
            to_recurrent = np.concatenate([to_reset, to_keep, to_fresh * reset], axis=1)
            change[f"{way}_state"] += before.T @ to_recurrent
            later = here * keep + to_recurrent @ net[f"{way}_state"].T
        change[f"{way}_in"] = np.einsum("tni,tnj->ij", inputs, to_projected)
        change[f"{way}_bias"] = to_projected.sum(axis=(0, 1))
        to_inputs += to_projected @ net[f"{way}_in"].T
    return change, to_inputs


def word_vectors(net: Net, ids: np.ndarray, means: np.ndarray) -> np.ndarray:
    """Input vector of every word, and one for no word at the end."""
    ids = np.append(ids, len(net["known"]))
    return np.concatenate([net["word"][ids], np.vstack([means, np.zeros((1, BYTE_SIZE), np.float32)])], axis=1)


def train(texts: list[str], labels: np.ndarray, epochs: int = EPOCHS, rate: float = 0.01) -> Net:
    """Fit a network to whole texts; each epoch learns from the window that scores worst in each text."""
    random = np.random.default_rng(3)
    hashes, rows, owners, text_of, spellings, byte_shares, words, seen = [], [], [], [], [], [], 0, 0
    for part in text_slices(pa.array(texts, pa.string())):
        found_words, data, spans = word_inputs(part)
        # Bytes are counted once for each distinct word.
        spelling, example = np.unique(found_words, return_index=True)
        spans = spans[example]
        lengths = spans[:, 1] - spans[:, 0]
        places = np.repeat(spans[:, 0] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        cell = np.repeat(np.arange(len(lengths)), lengths) * 256 + data[places]
        shares = np.bincount(cell, minlength=256 * len(lengths)).reshape(-1, 256) / lengths[:, None]
        spellings.append(spelling)
        byte_shares.append(shares.astype(np.float32))
        found, owner = window_rows(part.bounds)
        rows.append(np.where(found >= 0, found + words, -1))
        owners.append(owner + seen)
        hashes.append(found_words)
        text_of.append(part.owner + seen)
        words, seen = words + len(found_words), seen + len(part)
    hashes, rows, owner = np.concatenate(hashes), np.concatenate(rows), np.concatenate(owners)
    pairs = np.unique(np.stack([hashes, np.concatenate(text_of).astype(np.uint64)]), axis=1)[0]
    known, documents = np.unique(pairs, return_counts=True)
    net = new_net(known[documents >= KNOWN_FROM])
    ids = word_ids(net, hashes)
    spelling, example = np.unique(np.concatenate(spellings), return_index=True)
    shares = np.vstack([np.concatenate(byte_shares)[example], np.zeros((1, 256), np.float32)])
    spelled = np.append(np.searchsorted(spelling, hashes), len(spelling))  # the last one stands for no word
    labels = labels.astype(np.float32)
    first, second = ({name: np.zeros_like(value) for name, value in net.items()} for _ in range(2))
    step, batch = 0, min(128, max(8, len(labels) // BATCHES))
    for epoch in range(epochs):
        if epoch < 2:  # before the scores say anything, every window is taken for its text
            chosen = random.permutation(len(rows))[: 2 * len(labels)]
        else:
            logits = window_logits(net, word_vectors(net, ids, (shares @ net["byte"])[spelled[:-1]]), rows)
            order = np.lexsort([-logits, owner])
            chosen = order[np.unique(owner[order], return_index=True)[1]]
            chosen = random.permutation(chosen)
        for start in range(0, len(chosen), batch):
            part = rows[chosen[start : start + batch]].T
            used = np.where(part >= 0, part, len(ids))
            word = np.append(ids, len(net["known"]))[used]
            mixed = shares[spelled[used]]
            inputs = np.concatenate([net["word"][word], mixed @ net["byte"]], axis=2)
            filled = (part >= 0) | (np.arange(len(part)) == 0)[:, None]
            change, to_inputs = gradients(net, inputs, filled, labels[owner[chosen[start : start + batch]]])
            change["byte"] = np.einsum("tnb,tnk->bk", mixed, to_inputs[:, :, WORD_SIZE:], optimize=True)
            change["word"] = np.zeros_like(net["word"])
            np.add.at(change["word"], word, to_inputs[:, :, :WORD_SIZE])
            step += 1
            pace = rate * (1 - 0.9 * epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for name, slope in change.items():  # Adam
                first[name] += 0.1 * (slope - first[name])
                second[name] += 0.001 * (slope**2 - second[name])
                net[name] -= (pace * first[name] / (np.sqrt(second[name]) + 1e-8)).astype(np.float32)
    return net


def toxicity(text: Column, net: Net) -> Column:
    """Score between 0 and 1 of a whole text."""
    shared = SparkSession.active().sparkContext.broadcast(net)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            scores = [np.zeros(0)]
            for part in text_slices(texts):
                hashes, data, spans = word_inputs(part)
                vectors = word_vectors(shared.value, word_ids(shared.value, hashes), byte_means(shared.value, data, spans))
                rows, owner = window_rows(part.bounds)
                worst = np.full(len(part), -np.inf)
                np.maximum.at(worst, owner, window_logits(shared.value, vectors, rows))
                scores.append(sigmoid(worst))
            yield pa.array(np.concatenate(scores).astype(float))

    return score(text)


def fold(doc_id: Column) -> Column:
    """Remainder of the id's checksum; rows without an id are in none."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS


def training_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of a fixed choice of labelled documents that are not held out.

    A text of any length may be chosen, but one of twice the length a quarter as readily:
    short ones say more plainly what is toxic, and a few long ones would use up the words.
    """
    known = labels.where(F.col("toxic").isin(0, 1) & (fold(F.col("doc_id")) != 0)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    words = F.regexp_count("text", F.lit(WORD_PATTERN)).alias("words")
    sized = docs.where("text is not null").select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), words)
    chance = (F.shiftrightunsigned("row_key", 11) + 1) * 2.0**-53
    order = [-F.log(chance) * F.col("words") ** 2, "row_key"]
    some = sized.join(known, "doc_id").orderBy(*order).limit(TRAIN_DOCUMENTS)
    before = F.sum("words").over(Window.orderBy(*order)) - F.col("words")
    chosen = some.withColumn("before", before).where(F.col("before") < TRAIN_WORDS).select("row_key", "toxic").distinct()
    keyed = docs.select("text", F.xxhash64("doc_id", "text").alias("row_key"))
    return keyed.join(F.broadcast(chosen), "row_key").orderBy("row_key").limit(TRAIN_DOCUMENTS).select("text", "toxic")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labelled documents outside the held-out fold."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    sample = training_sample(docs, spark.read.parquet(f"{base_dir}/labels.parquet")).toPandas()
    net = train(list(sample["text"]), sample["toxic"].to_numpy()) if len(sample) else new_net(np.zeros(0, np.uint64))
    scored = docs.select("doc_id", (F.coalesce(fold(F.col("doc_id")), F.lit(-1)) == 0).alias("held_out"), toxicity(F.col("text"), net).alias("score"))
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
