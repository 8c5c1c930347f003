"""Code length of documents by prediction by partial matching.

The model is a trie of byte contexts up to five bytes long with the bytes that followed
them in the training documents.  A byte is predicted from the longest known context.  If
it never followed there, an escape is paid (half a count for each different byte
seen, by method D) and the next shorter context predicts, without the bytes already ruled
out.  A document's score is the log10 probability of its words, each with a separator, and
of its end.

The trie counts every training document and grows with them.  Tasks look the most frequent
followers of the longest contexts up themselves.  The other bytes are predicted once for
each distinct context and joined: the trie is dealt out by the last two bytes of a context,
which all its shorter contexts but the two shortest share, and those are small enough for
every part.  Words are looked up likewise, frequent ones in the tasks and all others by a
join, so the word baseline is exact and no common word gathers in one place.

Null and empty texts consist of their end alone.  Rows without an id are training rows.
Without training rows every byte has the same probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.words import TextSlice, text_slices
from quarry.session import checkpoint_dir

ORDER = 5
#: Most followers of five-byte contexts that tasks look up themselves.
TRIE_NODES = 1_500_000
#: Words that tasks look up themselves.
FREQUENT_WORDS = 1 << 17
#: Every fifth document by checksum of its id is held out.
FOLDS, HELD_OUT = 5, 1
#: Distinct counts a task holds before it passes them on.
HELD = 1 << 21

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SEPARATOR, END = 32, 10
#: Stands for a text's end among the words.
END_WORD = 1
WORDS, CONTEXTS = 0, 1


def byte_stream(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """The texts of a slice as the model reads them, and where each begins.

    Every text is ORDER end bytes (its first context), its words with a
    separator after each, and an end byte.
    """
    starts, ends = part.spans
    lengths = ends - starts
    words = np.arange(len(lengths))
    shift = words + (ORDER + 1) * part.owner + ORDER
    letters = np.concatenate([[0], np.cumsum(lengths)])
    begins = letters[part.bounds] + part.bounds + (ORDER + 1) * np.arange(len(part) + 1)
    stream = np.full(begins[-1], END, np.uint8)
    stream[letters[1:] + shift] = SEPARATOR
    inside = np.repeat(starts - letters[:-1], lengths) + np.arange(letters[-1])
    stream[np.arange(letters[-1]) + np.repeat(shift, lengths)] = LOWER[part.data[inside]]
    return stream, begins


def context_keys(stream: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ORDER bytes before it as one number, last byte lowest; and its text."""
    wide = stream.astype(np.uint64)
    keys = wide.copy()
    for back in range(1, ORDER + 1):
        keys[back:] |= wide[:-back] << np.uint64(8 * back)
    lengths = np.diff(begins)
    read = np.ones(len(stream), bool)
    read[(begins[:-1, None] + np.arange(ORDER)).ravel()] = False
    return keys[read], np.repeat(np.arange(len(lengths)), lengths - ORDER)


def merged(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sums of their counts."""
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    return found, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words and of five-byte contexts with their next byte."""
    held: dict[int, tuple[list, list]] = {WORDS: ([], []), CONTEXTS: ([], [])}

    def passed_on(kind: int) -> pa.RecordBatch:
        keys, counts = merged(*held[kind])
        held[kind] = ([], [])
        columns = [pa.array(np.full(len(keys), kind)), pa.array(keys.view(np.int64)), pa.array(counts)]
        return pa.RecordBatch.from_arrays(columns, names=["kind", "key", "times"])

    for batch in batches:
        for part in text_slices(batch.column(0)):
            words = np.append(part.word_hashes(LOWER[part.data]), np.full(len(part), END_WORD, np.uint64))
            for kind, keys in ((WORDS, words), (CONTEXTS, context_keys(*byte_stream(part))[0])):
                found, counts = np.unique(keys, return_counts=True)
                held[kind][0].append(found)
                held[kind][1].append(counts)
                if sum(map(len, held[kind][0])) >= HELD:
                    found, counts = merged(*held[kind])
                    held[kind] = ([found], [counts])
                    if len(found) >= HELD // 2:
                        yield passed_on(kind)
    for kind in held:
        if held[kind][0]:
            yield passed_on(kind)


class Lookup:
    """Positions of 64-bit keys (none of them 0) by open addressing."""

    def __init__(self, keys: np.ndarray):
        self.bits = max(4, int(np.ceil(np.log2(max(len(keys), 1) * 1.4))))
        self.keys = np.zeros(1 << self.bits, np.uint64)
        self.place = np.full(1 << self.bits, -1, np.int32)
        waiting, slot = np.arange(len(keys)), self.slots(keys)
        while len(waiting):
            free = self.keys[slot] == 0
            self.keys[slot[free]] = keys[waiting[free]]
            settled = self.keys[slot] == keys[waiting]
            self.place[slot[settled]] = waiting[settled]
            waiting, slot = waiting[~settled], (slot[~settled] + 1) & ((1 << self.bits) - 1)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of every key, -1 for unknown ones."""
        slot = self.slots(keys)
        held = self.keys[slot]
        found = np.where(held == keys, self.place[slot], -1)
        open_ = np.flatnonzero((held != keys) & (held != 0))
        while len(open_):
            slot_here = (slot[open_] + 1) & ((1 << self.bits) - 1)
            slot[open_] = slot_here
            held, wanted = self.keys[slot_here], keys[open_]
            hit = held == wanted
            found[open_[hit]] = self.place[slot_here[hit]]
            open_ = open_[~hit & (held != 0)]
        return found


def low_bytes(count: int) -> np.uint64:
    return np.uint64((1 << (8 * count)) - 1)


def tagged(keys: np.ndarray, order: int, context: bool = False) -> np.ndarray:
    """Keys of one order made different from those of others."""
    return keys | np.uint64((2 * order + context + 1) << 56)


class Trie:
    """Log10 probabilities of bytes after contexts, ready to look up.

    Each context has four values: the log of its total, its escape, and both again for its shorter context without the bytes seen here.

    ``pairs`` has the sorted keys and the counts of one-byte contexts, for a part of the trie that does not hold all of them.
    """

    def __init__(self, keys: np.ndarray, counts: np.ndarray, pairs: tuple[np.ndarray, np.ndarray] | None = None):
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(float)
        levels = {ORDER: (keys, counts)}
        for level in range(ORDER - 1, -1, -1):
            keys, counts = pairs if pairs and level == 1 else merged([keys & low_bytes(level + 1)], [counts])
            levels[level] = (keys, counts.astype(float))
        found, values, contexts, context_values = [], [], [], []
        shorter = None
        for level in range(ORDER + 1):
            keys, counts = levels[level]
            names, owner = np.unique(keys >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(owner, counts), np.bincount(owner)
            rows = np.zeros((len(names), 4), np.float32)
            with np.errstate(divide="ignore"):
                rows[:, 0], rows[:, 1] = np.log10(total), np.log10(kinds / 2 / total)
                if shorter is not None:
                    below_keys, below_counts, below_names, below_total, below_kinds = shorter
                    seen = np.bincount(owner, below_counts[np.searchsorted(below_keys, keys & low_bytes(level))])
                    place = np.searchsorted(below_names, names & low_bytes(level - 1))
                    left, kinds_left = below_total[place] - seen, below_kinds[place] - kinds
                    some = kinds_left > 0
                    rows[some, 2] = np.log10(left[some])
                    rows[some, 3] = np.log10((kinds_left / 2 / np.maximum(left, 1))[some])
            shorter = (keys, counts, names, total, kinds)
            found.append(tagged(keys, level))
            values.append(np.log10(counts - 0.5) - (rows[owner, 0] if level == ORDER else 0))
            contexts.append(tagged(names, level, context=True))
            context_values.append(rows)
        self.followers = Lookup(np.concatenate(found))
        self.values = np.concatenate(values).astype(np.float32)
        self.contexts = Lookup(np.concatenate(contexts))
        self.context_values = np.concatenate(context_values)
        self.unseen = -np.log10(max(1, 256 - len(levels[0][0])))

    def log_probability(self, keys: np.ndarray) -> np.ndarray:
        """Log10 probability of every byte after its context, as given by ``context_keys``."""
        place = self.followers.find(tagged(keys, ORDER))
        result = np.where(place >= 0, self.values[place], 0).astype(float) if len(self.values) else np.zeros(len(keys))
        open_ = np.flatnonzero(place < 0)
        # Total and escape that hold at the next context; not a number until one is known.
        total, escape = (np.full(len(open_), np.nan) for _ in range(2))
        for level in range(ORDER, -1, -1):
            here = keys[open_] & low_bytes(level + 1)
            context = self.contexts.find(tagged(here >> np.uint64(8), level, context=True))
            known = context >= 0
            rows = self.context_values[context] if len(self.context_values) else np.zeros((len(here), 4))
            fresh = np.isnan(total)
            total, escape = np.where(fresh, rows[:, 0], total), np.where(fresh, rows[:, 1], escape)
            hit = np.zeros(len(open_), bool)
            if level < ORDER and len(self.values):
                place = self.followers.find(tagged(here, level))
                hit = known & (place >= 0)
                result[open_[hit]] += self.values[place[hit]] - total[hit]
            missed = known & ~hit
            result[open_[missed]] += escape[missed]
            total, escape = np.where(known, rows[:, 2], np.nan)[~hit], np.where(known, rows[:, 3], np.nan)[~hit]
            open_ = open_[~hit]
        result[open_] += self.unseen
        return result


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT, F.lit(False))


def corpus_counts(docs: DataFrame) -> DataFrame:
    """``kind, key, times`` of all words and contexts in the documents."""
    found = docs.select("text").mapInArrow(count_texts, "kind long, key long, times long")
    return found.groupBy("kind", "key").agg(F.sum("times").alias("times"))


def frequent_followers(contexts: DataFrame) -> tuple[Lookup, np.ndarray]:
    """The most frequent followers of the longest contexts, and the log10 probability of each."""
    sizes = contexts.groupBy(F.floor(F.log2("times")).alias("power")).agg(F.count("*").alias("nodes")).toPandas()
    least, nodes = 0, 0
    for power, size in sorted(zip(sizes["power"], sizes["nodes"], strict=True), reverse=True):
        nodes += size
        if nodes > TRIE_NODES:
            least = power + 1
            break
    total = F.sum("times").over(Window.partitionBy(F.shiftrightunsigned("key", 8)))
    log = F.log10(F.col("times") - 0.5) - F.log10(total)
    kept = contexts.select("key", "times", log.alias("log")).where(F.col("times") >= 2 ** int(least)).select("key", "log").toArrow()
    keys, logs = (column.to_numpy() for column in kept.columns)
    return Lookup(tagged(keys.view(np.uint64), ORDER)), logs


def predicted(wanted: DataFrame, contexts: DataFrame) -> DataFrame:
    """``key, log`` of the wanted keys: the log10 probability of each byte after its context."""
    counted = contexts.groupBy(F.col("key").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("times")).orderBy("pair").toArrow()
    keys, times = (column.to_numpy() for column in counted.columns)
    pairs = wanted.sparkSession.sparkContext.broadcast((keys.view(np.uint64), times.astype(float)))

    def predict(asked: pa.Table, trained: pa.Table) -> pa.Table:
        keys = asked["key"].to_numpy()
        logs = np.zeros(0)
        if len(keys):
            trie = Trie(trained["key"].to_numpy().view(np.uint64), trained["times"].to_numpy(), pairs.value)
            logs = trie.log_probability(keys.view(np.uint64))
        return pa.table({"key": pa.array(keys, pa.int64()), "log": pa.array(logs, pa.float64())})

    part = F.shiftrightunsigned("key", 8).bitwiseAND(0xFFFF).alias("part")
    parts = [table.select(part, *table.columns).groupBy("part") for table in (wanted, contexts.select("key", "times"))]
    return parts[0].cogroup(parts[1]).applyInArrow(predict, "key long, log double")


def read_text(text: Column, followers: tuple[Lookup, np.ndarray], frequent: tuple[np.ndarray, np.ndarray]) -> Column:
    """Score of a text's frequent followers and the keys of its others; its words likewise, with hashes.

    ``frequent`` has sorted word hashes and the log10 of each count plus a half.
    """
    shared = SparkSession.active().sparkContext.broadcast((followers, frequent))

    @F.arrow_udf("struct<n_tokens: bigint, n_frequent: bigint, frequent_log: double, score: double, others: array<bigint>, rare: array<bigint>>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        (lookup, follower_logs), (known, logs) = shared.value
        for texts in batches:
            columns: list[list] = [[np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)], [np.zeros(0)]]
            others, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            rare, rare_sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for part in text_slices(texts):
                keys, owner = context_keys(*byte_stream(part))
                place = lookup.find(tagged(keys, ORDER))
                hit = place >= 0
                score = np.bincount(owner[hit], follower_logs[place[hit]], minlength=len(part))
                rare.append(keys[~hit])
                rare_sizes.append(np.bincount(owner[~hit], minlength=len(part)))
                words = np.append(part.word_hashes(LOWER[part.data]), np.full(len(part), END_WORD, np.uint64))
                text = np.append(part.owner, np.arange(len(part)))
                place = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
                hit = known[place] == words if len(known) else np.zeros(len(words), bool)
                in_text = np.bincount(text[hit], minlength=len(part))
                log = np.bincount(text[hit], logs[place[hit]], minlength=len(part))
                for column, values in zip(columns, (np.diff(part.bounds) + 1, in_text, log, score), strict=True):
                    column.append(values)
                rest = np.flatnonzero(~hit)
                rest = rest[np.argsort(text[rest], kind="stable")]
                others.append(words[rest])
                sizes.append(np.bincount(text[rest], minlength=len(part)))
            lists = []
            for found, lengths in ((others, sizes), (rare, rare_sizes)):
                offsets = np.concatenate([[0], np.cumsum(np.concatenate(lengths))]).astype(np.int32)
                lists.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(found).view(np.int64))))
            yield pa.StructArray.from_arrays(
                [*(pa.array(np.concatenate(column)) for column in columns), *lists],
                names=["n_tokens", "n_frequent", "frequent_log", "score", "others", "rare"],
            )

    return measure(text)


def score_documents(docs: DataFrame) -> DataFrame:
    """Model and word-count scores of every document, learned from those not held out."""
    checkpoint_dir(docs.sparkSession)
    counts = corpus_counts(docs.where(~is_held_out(F.col("doc_id")))).checkpoint()
    words = counts.where(F.col("kind") == WORDS).select(F.col("key").alias("word"), "times")
    total, distinct = words.agg(F.coalesce(F.sum("times"), F.lit(0)), F.count("*")).first()
    top = words.orderBy(F.desc("times"), "word").limit(FREQUENT_WORDS).toArrow()
    known, times = (column.to_numpy() for column in top.columns)
    order = np.argsort(known.view(np.uint64))
    frequent = (known.view(np.uint64)[order], np.log10(times[order] + 0.5))

    row = F.xxhash64("doc_id", "text").alias("row_key")
    contexts = counts.where(F.col("kind") == CONTEXTS)
    read = read_text(F.col("text"), frequent_followers(contexts), frequent).alias("r")
    scored = docs.select("doc_id", row, read).select("doc_id", "row_key", "r.*").checkpoint()
    # Repeated rows share a key; means over their words are the same as for one of them.
    others = scored.select("row_key", F.explode("others").alias("word")).join(words, "word", "left")
    others = others.groupBy("row_key").agg(
        F.avg(F.log10(F.coalesce("times", F.lit(0)) + 0.5)).alias("log"), F.avg(F.col("times").isNotNull().cast("int")).alias("known")
    )
    rare = scored.select("row_key", F.explode("rare").alias("key"))
    rare = rare.join(predicted(rare.select("key").distinct(), contexts), "key").groupBy("row_key").agg(F.avg("log").alias("rare_log"))
    size = F.size("others")
    norm = float(np.log10(total + 0.5 * (distinct + 1)))
    return scored.join(others, "row_key", "left").join(rare, "row_key", "left").select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "n_tokens",
        (F.col("n_frequent") + F.coalesce(F.round(F.col("known") * size), F.lit(0))).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("frequent_log") + F.coalesce(F.col("log") * size, F.lit(0.0)) - F.col("n_tokens") * norm).alias("base_score"),
        (F.col("score") + F.coalesce(F.col("rare_log") * F.size("rare"), F.lit(0.0))).alias("score"),
    )


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scores of all documents."""
    return score_documents(spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text"))
