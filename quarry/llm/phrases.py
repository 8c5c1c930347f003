"""Find fixed phrases of two to four words in each language, by exact counts.

Most runs of words are rare, so counting them all exactly would shuffle every place in
every text.  Misra-Gries summaries go first.  Runs are dealt by hash over partitions,
and a partition's summary keeps more counters than its runs divided by the threshold:
whatever it takes off a counter stays below the threshold, so no frequent run is lost.
Words and pairs are summarised first, then runs of three and four whose pairs all may
be frequent.  The survivors set bits in a bitmap of one size, and a last pass counts
exactly the runs whose bits are set.

Texts are lower-cased (A-Z only) and cut into pieces at ``. , ; : ! ?`` and line breaks;
no phrase crosses a piece.  Null and empty texts hold no words, a null language is
``und``, and repeated rows count each time.  Other columns play no part.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.key_filter import BITS, Bitmap
from quarry.llm.words import TextSlice, mix, range_hashes, text_slices
from quarry.session import checkpoint_dir

#: A phrase must occur so often in its language.
LEAST_COUNT = 30
LONGEST = 4
PER_LANGUAGE = 2000
#: A phrase is part of a longer one that has this share of its places, in per cent.
ABSORBED = 80
#: Bytes of text for each hash partition; the number of partitions is a power of two.
PARTITION_BYTES = 1 << 27
LEAST_PARTITION_BITS, MOST_PARTITION_BITS = 5, 20
#: Runs a task holds before it passes their counts on, and counters merged at once.
HELD = 1 << 22

_PIECE_BREAKS = b".,;:!?\x0a\x0b\x0c\x0d"
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_FOLDED[list(_PIECE_BREAKS)] = 10

Filter = Callable[[np.ndarray], np.ndarray]


def language_hash(language: str) -> int:
    return int.from_bytes(hashlib.blake2b(language.encode(), digest_size=8).digest(), "little")


@dataclass
class Pieces:
    """The words of some texts, lower-cased, with the piece that each word is in."""

    part: TextSlice
    languages: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """Hashes of the words, different in each language."""
        return mix(self.part.word_hashes() ^ self.languages[self.part.owner])

    @cached_property
    def piece(self) -> np.ndarray:
        breaks = np.flatnonzero(self.part.data == 10)
        return np.searchsorted(breaks, self.part.spans[0]) + self.part.owner

    def runs(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every run of ``width`` words inside one piece."""
        first = np.arange(max(0, len(self.hashes) - width + 1))
        first = first[self.piece[first] == self.piece[first + width - 1]]
        return first, range_hashes(self.hashes, first, first + width)

    def likely_runs(self, width: int, known: Filter | None) -> tuple[np.ndarray, np.ndarray]:
        """The runs whose pairs of neighbouring words are all known to the filter."""
        first, hashes = self.runs(width)
        if known is not None and width > 2:
            pair, pair_hashes = self.runs(2)
            likely = np.zeros(len(self.hashes) + 1, bool)
            likely[pair[known(pair_hashes)]] = True
            kept = np.logical_and.reduce([likely[first + i] for i in range(width - 1)])
            first, hashes = first[kept], hashes[kept]
        return first, hashes

    def texts(self, first: np.ndarray, width: int) -> pa.Array:
        """The words of each run, joined by one space."""
        starts, ends = self.part.spans
        kept = np.zeros(len(self.part.data) + 1, np.int8)
        kept[starts] += 1
        kept[ends] -= 1
        inside = np.cumsum(kept[:-1], dtype=np.int8) > 0
        inside[ends[ends < len(inside)]] = True  # the white space after a word
        places = np.zeros(len(inside) + 1, np.int64)
        np.cumsum(inside, out=places[1:])
        data = self.part.data[inside]
        data[(data == 9) | (data == 10)] = 32
        begin, length = places[starts[first]], places[ends[first + width - 1]] - places[starts[first]]
        offsets = np.concatenate([[0], np.cumsum(length)])
        taken = data[np.arange(offsets[-1]) + np.repeat(begin - offsets[:-1], length)]
        return pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(taken)).cast(pa.string())


def pieces(batch: pa.RecordBatch) -> Iterator[tuple[Pieces, pa.Array]]:
    """The pieces of a batch of texts and languages, a slice at a time, and the slice's languages."""
    names = batch.column(1).dictionary_encode()
    known = np.array([language_hash(name) for name in names.dictionary.to_pylist()], np.uint64)
    hashes = known[names.indices.to_numpy()] if len(known) else known
    for part in text_slices(batch.column(0)):
        rows = slice(part.first, part.first + len(part))
        folded = TextSlice(part.first, _FOLDED[part.data], part.offsets)
        yield Pieces(folded, hashes[rows]), batch.column(1)[rows]


def partial_counts(hashes: np.ndarray, bits: int) -> pa.RecordBatch:
    """Counts of some runs, cut by hash partition, after a row with each partition's total.

    Within a partition a run goes by the next 32 bits of its hash.  Runs that share them
    are counted together, which can only keep more of them.
    """
    hashes = np.sort(hashes >> np.uint64(32 - bits))
    edges = np.flatnonzero(np.diff(hashes, prepend=~hashes[:1]))
    keys, counts = hashes[edges], np.diff(np.append(edges, len(hashes)))
    cuts = np.searchsorted(keys, np.arange((1 << bits) + 1, dtype=np.uint64) << np.uint64(32))
    rows = []
    for number, (a, b) in enumerate(pairwise(cuts)):
        if a < b:
            once = counts[a:b] == 1
            low = keys[a:b].astype("<u4")
            rows.append((number, int(counts[a:b].sum()), b"", b"", b""))
            rows.append((number, 0, low[once].tobytes(), low[~once].tobytes(), counts[a:b][~once].astype("<u4").tobytes()))
    part, mass, *packed = zip(*rows, strict=True)
    arrays = [pa.array(part, pa.int32()), pa.array(mass, pa.int64()), *(pa.array(x, pa.binary()) for x in packed)]
    return pa.RecordBatch.from_arrays(arrays, names=["part", "mass", "once", "more", "counts"])


PARTIAL = "part int, mass long, once binary, more binary, counts binary"


class Summary:
    """Misra-Gries counters of one hash partition, mergeable in any order."""

    def __init__(self, mass: int, threshold: int) -> None:
        self.threshold, self.capacity = threshold, mass // threshold + 1
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
        self.lost = 0
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > max(self.capacity, HELD):
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(keys for keys, _ in self.waiting)])
        counts = np.concatenate([self.counts, *(counts for _, counts in self.waiting)])
        self.waiting, self.size = [], 0
        if not len(keys):
            return
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        edges = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        keys, counts = keys[edges], np.add.reduceat(counts, edges)
        if len(keys) > self.capacity:
            # Taking the next largest count off all of them leaves ``capacity`` counters at most.
            taken = int(np.partition(counts, len(counts) - self.capacity - 1)[len(counts) - self.capacity - 1])
            self.lost += taken
            kept = counts > taken
            keys, counts = keys[kept], counts[kept] - taken
        self.keys, self.counts = keys, counts

    def frequent(self) -> np.ndarray:
        """Every key that may have reached the threshold, and all that have."""
        self.merge()
        return self.keys[self.counts + self.lost >= self.threshold]


def merge_partials(batches: Iterator[pa.RecordBatch], bits: int, threshold: int) -> Iterator[pa.RecordBatch]:
    """Merge partial counts, sorted by partition with the totals first, into the partition's bits."""

    def finished(part: int, summary: Summary) -> pa.RecordBatch:
        marks = np.zeros(1 << (BITS - bits), bool)
        marks[summary.frequent() >> np.uint32(32 - BITS + bits)] = True
        packed = np.packbits(marks, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([packed])], names=["part", "bits"])

    current, total, summary = None, 0, None
    for batch in batches:
        for i in range(batch.num_rows):
            part, mass, once, more, counts = (column[i].as_py() for column in batch.columns)
            if part != current:
                if summary:
                    yield finished(current, summary)
                current, total, summary = part, 0, None
            if mass:
                total += mass
                continue
            summary = summary or Summary(total, threshold)
            single = np.frombuffer(once, "<u4")
            summary.add(single, np.ones(len(single), np.int64))
            summary.add(np.frombuffer(more, "<u4"), np.frombuffer(counts, "<u4").astype(np.int64))
    if summary:
        yield finished(current, summary)


def holds(bitmap: Broadcast) -> Filter:
    """A test that is true for the hash of every run in the bitmap, and few others."""
    return lambda hashes: bitmap.value.holds(hashes >> np.uint64(64 - BITS))


def frequent_runs(texts: DataFrame, widths: tuple[int, ...], bits: int, threshold: int, known: Broadcast | None) -> Broadcast:
    """A bitmap of the runs that may occur ``threshold`` times; it misses none."""

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        likely = holds(known) if known else None
        held, count = [], 0
        for batch in batches:
            for part, _ in pieces(batch):
                for width in widths:
                    held.append(part.likely_runs(width, likely)[1])
                    count += len(held[-1])
                if count >= HELD:
                    yield partial_counts(np.concatenate(held), bits)
                    held, count = [], 0
        if count:
            yield partial_counts(np.concatenate(held), bits)

    partial = texts.mapInArrow(summarise, PARTIAL)
    dealt = partial.repartition(1 << bits, "part").sortWithinPartitions("part", F.col("mass") == 0)
    merged = dealt.mapInArrow(lambda batches: merge_partials(batches, bits, threshold), "part int, bits binary")
    bitmap = np.zeros((1 << bits, 1 << (BITS - bits - 3)), np.uint8)
    for row in merged.toLocalIterator():
        bitmap[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return texts.sparkSession.sparkContext.broadcast(Bitmap(bitmap.reshape(-1)))


def phrase_counts(docs: DataFrame, threshold: int = LEAST_COUNT) -> DataFrame:
    """``lang, phrase, width, f``: exact counts of all runs of one to four words that reach the threshold.

    The row of a language with ``width`` 0 counts all of its words.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max((size // PARTITION_BYTES).bit_length(), LEAST_PARTITION_BITS), MOST_PARTITION_BITS)
    short = frequent_runs(texts, (1, 2), bits, threshold, None)
    long = frequent_runs(texts, tuple(range(3, LONGEST + 1)), bits, threshold, short)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known_short, known_long = holds(short), holds(long)
        for batch in batches:
            for part, languages in pieces(batch):
                owner = part.part.owner
                for width in range(1, LONGEST + 1):
                    first, hashes = part.likely_runs(width, known_short)
                    first = first[(known_short if width < 3 else known_long)(hashes)]
                    runs = pa.table({"lang": languages.take(pa.array(owner[first])), "phrase": part.texts(first, width)})
                    yield from counted(runs, width)
                yield from counted(pa.table({"lang": languages.take(pa.array(owner)), "phrase": pa.repeat("", len(owner))}), 0)

    def counted(runs: pa.Table, width: int) -> list[pa.RecordBatch]:
        found = runs.group_by(["lang", "phrase"]).aggregate([([], "count_all")])
        columns = [found["lang"], found["phrase"], pa.repeat(pa.scalar(width, pa.int32()), len(found)), found["count_all"]]
        return pa.table(columns, names=["lang", "phrase", "width", "f"]).to_batches()

    counts = texts.mapInArrow(count, "lang string, phrase string, width int, f long")
    return counts.groupBy("lang", "phrase", "width").agg(F.sum("f").alias("f")).where((F.col("width") == 0) | (F.col("f") >= threshold))


def cohesion(a: Column, parts: Column) -> Column:
    """Twice the share of the parts' places that the phrase has, in millionths, rounded down."""
    return F.call_function("div", a.cast("decimal(20,0)") * F.lit(2_000_000), parts)


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Score phrases by their weakest cut, and drop those that mostly occur inside a longer one.

    Of equally weak cuts the first counts.  ``counts`` is the result of ``phrase_counts``.
    """
    phrases = counts.where("width > 1").withColumnRenamed("f", "a")
    words = F.split("phrase", " ")
    cut = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("width") - 1))).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice(words, F.lit(1), F.col("k")), " ").alias("head"),
        F.array_join(F.slice(words, F.col("k") + 1, F.col("width")), " ").alias("tail"),
    )
    parts = counts.where(f"width between 1 and {LONGEST - 1}")
    heads = parts.select("lang", F.col("phrase").alias("head"), F.col("f").alias("l"))
    tails = parts.select("lang", F.col("phrase").alias("tail"), F.col("f").alias("r"))
    both = F.col("l").cast("decimal(20,0)") + F.col("r")
    weakest = F.min(F.struct(cohesion(F.col("a"), both).alias("score"), "k", "l", "r")).alias("cut")
    scored = cut.join(heads, ["lang", "head"]).join(tails, ["lang", "tail"]).groupBy("lang", "phrase", "a").agg(weakest)

    inner = F.explode(F.sequence(F.lit(2), F.col("width") - 1))
    start = F.explode(F.sequence(F.lit(1), F.col("width") - F.col("inner") + 1))
    longer = (
        phrases.where("width > 2")
        .withColumn("inner", inner)
        .withColumn("start", start)
        .select("lang", F.array_join(F.slice(words, F.col("start"), F.col("inner")), " ").alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("around"))
    )
    absorbed = F.col("around").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * ABSORBED
    kept = scored.join(longer, ["lang", "phrase"], "left").where(~F.coalesce(absorbed, F.lit(False)))
    totals = counts.where("width = 0").select("lang", F.col("f").alias("n"))
    return kept.join(totals, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def mined_phrases(docs: DataFrame, threshold: int = LEAST_COUNT, per_language: int = PER_LANGUAGE) -> DataFrame:
    """The best phrases of each language, ranked by score, then count, then text."""
    checkpoint_dir(docs.sparkSession)
    scored = scored_phrases(phrase_counts(docs, threshold).checkpoint())
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_language)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 best phrases of each language in ``documents``."""
    return mined_phrases(spark.read.parquet(f"{base_dir}/documents.parquet"))
