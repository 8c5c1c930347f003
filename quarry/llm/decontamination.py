"""Find copies of benchmark items in documents, edited ones too.

Texts are compared as lower-cased words without punctuation.  An item's pairs of
neighbouring words are its seeds.  Where a document holds a searched seed, the item is
aligned with the words around it by the Smith-Waterman algorithm, which tolerates
changed, added and missing words.  The similarity is the alignment's score over the
item's length.

No copy is lost by searching only some seeds.  Each edit costs a point and breaks the
matching words into at most one run more, so a copy that scores s keeps at least s - 1
of its item's seeds.  One seed more than such a copy can lack is searched, and at least
one of them is left in it, whichever they are; the rarest in the documents cost least.

A few common words prove nothing, so at least eight points are asked for, and items of
fewer words are found only whole.

Items reach the tasks in blocks of bounded size, with a pass over the documents for
each block.

Null and empty documents hold nothing, documents of any length are searched in full, and
an empty benchmark finds nothing.  Null items and items of one word are never found.
Repeated items are found under each of their ids, repeated documents each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import spare_names
from quarry.llm.key_filter import key_filter
from quarry.llm.words import TextSlice, range_hashes, text_slices
from quarry.session import checkpoint_dir

SEED_WORDS = 2
SIMILARITY = 0.5
#: A copy has so many matching words more than edits, or is the whole item if that is shorter.
LEAST_POINTS = 8
#: Words of the items that tasks receive at once.
BLOCK_WORDS = 1 << 20
#: Cells of the alignment matrices held at once.
ALIGNED_CELLS = 1 << 21

#: ASCII letters in lower case, digits and all non-ASCII bytes stay; the rest separates words.
PLAIN = np.full(256, 32, np.uint8)
for _kept in (range(48, 58), range(97, 123), range(128, 256)):
    PLAIN[list(_kept)] = list(_kept)
PLAIN[65:91] = np.arange(97, 123)


def plain_words(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of a slice's words and the bounds of its texts among them."""
    plain = TextSlice(part.first, PLAIN[part.data], part.offsets)
    return plain.word_hashes(), plain.bounds


def least_score(length: int | np.ndarray, similarity: float) -> int | np.ndarray:
    """The lowest alignment score of a copy of an item of so many words."""
    share = np.ceil(similarity * length - 1e-9).astype(int)
    return np.maximum(share, np.minimum(length, LEAST_POINTS))


def seed_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of the pair that each word but the last begins."""
    starts = np.arange(max(0, len(words) - SEED_WORDS + 1))
    return range_hashes(words, starts, starts + SEED_WORDS)


@dataclass
class Items:
    """A block of benchmark items with their seeds in order of hash."""

    ids: list
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray
    place: np.ndarray

    @classmethod
    def of(cls, ids: list, texts: list[str]) -> Items:
        words = []
        for part in text_slices(pa.array(texts, pa.string())):
            hashes, bounds = plain_words(part)
            words += [hashes[a:b] for a, b in zip(bounds, bounds[1:], strict=False)]
        groups = [seed_hashes(hashes) for hashes in words]
        seeds = np.concatenate(groups)
        order = np.argsort(seeds, kind="stable")
        item = np.repeat(np.arange(len(groups)), [len(group) for group in groups])
        place = np.concatenate([np.arange(len(group)) for group in groups])
        return cls(ids, words, seeds[order], item[order], place[order])

    def rare(self, counts: dict[int, int], similarity: float = SIMILARITY) -> Items:
        """The same items with each one's rarest seeds, as many as no copy can lack."""
        count = np.array([counts.get(int(seed), 0) for seed in self.seeds.view(np.int64)])
        order = np.lexsort([self.place, count, self.item])
        rank = np.empty(len(order), int)
        sizes = np.bincount(self.item, minlength=len(self.ids))
        rank[order] = np.arange(len(order)) - (np.cumsum(sizes) - sizes)[self.item[order]]
        lengths = np.array([len(words) for words in self.words])
        kept = rank < (lengths - least_score(lengths, similarity) + 1)[self.item]
        return Items(self.ids, self.words, self.seeds[kept], self.item[kept], self.place[kept])


def hits(words: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and seed indexes at which the words hold a seed; equal seeds each count."""
    groups = seed_hashes(words)
    # A small table of hash ends rules out nearly all words before the search.
    ends = np.zeros(1 << 16, bool)
    ends[seeds & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(ends[groups & np.uint64(0xFFFF)])
    first, last = np.searchsorted(seeds, groups[at]), np.searchsorted(seeds, groups[at], "right")
    times = last - first
    seed = np.repeat(first, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    return np.repeat(at, times), seed


def align(item: np.ndarray, passages: np.ndarray) -> np.ndarray:
    """Best local alignment score of an item with each row of words: 1 for a match, -1 for a change or gap."""
    width = passages.shape[1]
    slope = np.arange(width, dtype=np.int32)
    row = np.zeros(passages.shape, np.int32)
    best = np.zeros(len(passages), np.int32)
    for word in item:
        diagonal = np.zeros_like(row)
        diagonal[:, 1:] = row[:, :-1]
        score = np.maximum(diagonal + np.where(passages == word, 1, -1), row - 1)
        np.maximum(score, 0, out=score)
        # Gaps along the row: the best earlier score less one for each word between.
        row = (np.maximum.accumulate(score + slope, axis=1) - slope).astype(np.int32)
        np.maximum(best, row.max(axis=1), out=best)
    return best


def leaks(words: np.ndarray, bounds: np.ndarray, items: Items, similarity: float) -> dict[tuple[int, int], tuple[float, int]]:
    """Best similarity and its word position for each text and item found in a slice."""
    at, seed = hits(words, items.seeds)
    text = np.searchsorted(bounds, at, "right") - 1
    inside = at + SEED_WORDS <= bounds[text + 1]
    at, seed, text = at[inside], seed[inside], text[inside]
    found: dict[tuple[int, int], tuple[float, int]] = {}
    padded = np.append(words, np.uint64(0))
    for item in np.unique(items.item[seed]):
        mine = items.item[seed] == item
        length = len(items.words[item])
        # A copy has at most so many edits, so its words begin and end at most so far off.
        edits = length - int(least_score(length, similarity))
        step = max(4, length // 4)
        begin = at[mine] - items.place[seed[mine]]
        # Seeds of one copy start about the same place; one of them is kept for each step.
        spots = np.unique(np.stack([text[mine], begin // step * step], axis=1), axis=0)
        reach = np.arange(-edits, length + edits + step)
        rows = max(1, ALIGNED_CELLS // len(reach))
        for chunk in (spots[i : i + rows] for i in range(0, len(spots), rows)):
            place = chunk[:, 1:] + reach
            owned = (place >= bounds[chunk[:, :1]]) & (place < bounds[chunk[:, :1] + 1])
            points = align(items.words[item], padded[np.where(owned, place, len(words))])
            enough = points >= least_score(length, similarity)
            for (owner, start), score in zip(chunk[enough].tolist(), (points[enough] / length).tolist(), strict=True):
                if score > found.get((owner, item), (0.0, 0))[0]:
                    found[owner, int(item)] = (score, max(0, start - int(bounds[owner])))
    return found


def seed_counts(texts: DataFrame, items: Items) -> dict[int, int]:
    """How often each seed of a block occurs in all texts."""
    seeds = texts.sparkSession.sparkContext.broadcast(np.unique(items.seeds))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(seeds.value), np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0)):
                _, seed = hits(plain_words(part)[0], seeds.value)
                total += np.bincount(seed, minlength=len(total))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array(seeds.value[seen].view(np.int64)), pa.array(total[seen])], names=["seed", "times"]
        )

    counted = texts.mapInArrow(count, "seed long, times long").groupBy("seed").agg(F.sum("times").alias("times"))
    return dict(counted.toPandas().itertuples(index=False, name=None))


def found_items(text: Column, shared: Broadcast, similarity: float = SIMILARITY) -> Column:
    """Array of ``item_id, similarity, word`` for the items that a text holds."""
    kind = pa.list_(pa.struct({"item_id": pa.int64(), "similarity": pa.float64(), "word": pa.int64()}))

    @F.arrow_udf("array<struct<item_id: bigint, similarity: double, word: bigint>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            rows: list[list] = [[] for _ in range(len(texts))]
            for part in text_slices(texts):
                words, bounds = plain_words(part)
                for (owner, item), (score, word) in sorted(leaks(words, bounds, shared.value, similarity).items()):
                    rows[part.first + owner].append(
                        {"item_id": shared.value.ids[item], "similarity": score, "word": word}
                    )
            yield pa.array(rows, kind)

    return search(text)


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The benchmark's items in blocks of about BLOCK_WORDS words, one at a time."""
    ids, texts, held = [], [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        ids.append(row["item_id"])
        texts.append(row["text"])
        held += len(row["text"].split())
        if held >= BLOCK_WORDS:
            yield Items.of(ids, texts)
            ids, texts, held = [], [], 0
    if ids:
        yield Items.of(ids, texts)


def leaks_in(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``row_key, doc_id, item_id, similarity, word`` of every benchmark item found in a document.

    ``row_key`` is a hash of id and text.  Each block's finds are written before the next
    block is read, so a single one is held at any time.
    """
    checkpoint_dir(docs.sparkSession)
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")
    parts = []
    for block in item_blocks(benchmark):
        if len(block.seeds):
            items = docs.sparkSession.sparkContext.broadcast(block.rare(seed_counts(docs.select("text"), block)))
            parts.append(keyed.select("row_key", "doc_id", F.inline(found_items(F.col("text"), items))).checkpoint())
            items.unpersist()
    none = keyed.selectExpr("row_key", "doc_id", "0L item_id", "0D similarity", "0L word").limit(0)
    return reduce(DataFrame.unionByName, parts) if parts else none


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, columns unchanged."""
    leaked = leaks_in(docs, benchmark).select("row_key").distinct()
    [key] = spare_names(docs, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    may_leak = key_filter(leaked)(F.col(key))
    # Only the few documents that may hold an item are moved for the exact join.
    checked = keyed.where(may_leak).join(leaked.withColumnRenamed("row_key", key), key, "left_anti")
    return keyed.where(~may_leak).select(*docs.columns).unionByName(checked.select(*docs.columns))


def leaked_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document and benchmark item it holds, with similarity and place."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return leaks_in(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet")).drop("row_key")
