"""Remove passages of 35 or more words that occur anywhere else.

A window of 35 words is repeated if its words, in order, also start at another
place, in the same document or another one.  Counting all windows exactly would
shuffle each of them, so a count-min sketch goes first.  Every window holds one
*anchor*, the 8-word group with the lowest hash, and equal windows have equal
anchors at different places: an anchor's count is never below its windows' counts.
Partitions sketch their anchors (about one per 14 words), the sketches are merged,
and only windows whose anchor is estimated to repeat are then counted exactly, by
96 bits of two hashes.  Repeated windows are never missed.  A sketch that is too
small for the data lets more windows through to the exact count and changes no result.

Windows repeated within one task's rows are settled there and stand for one another
as a single witness, so a passage found everywhere stays small in the exact count.

Null and empty texts have no words.  A repeated row repeats all of its windows, and
so loses every word in a window.  Texts under 35 words lose nothing.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.columns import spare_names
from quarry.llm.words import WORD_PATTERN, TextSlice, mix, range_hashes, text_slices

WINDOW = 35
ANCHOR = 8
#: Two rows of ``2**SKETCH_BITS`` cells: 64 MB as the bitmap that tasks receive,
#: whatever the input.  Sized for about 10**8 anchors, or 8 GB of text.
SKETCH_BITS = 28
SKETCH_ROWS = 2
#: The sketch is merged in so many parts.
SHARDS = 64
SHARD_CELLS = (1 << SKETCH_BITS) // SHARDS
#: Anchors or windows a task holds before it passes them on.  Sorting and dealing them takes several copies.
HELD = 1 << 19

_SECOND = 0xD6E8FEB86659FD93
#: Marks an entry that witnesses a repetition but needs no answer itself.
_WITNESS = np.uint32(0xFFFFFFFF)
ENTRY = np.dtype([("hash", "<u8"), ("check", "<u4"), ("word", "<u4"), ("text", "<u8")])
SPAN = np.dtype([("text", "<u8"), ("start", "<u4"), ("stop", "<u4")])


def anchored_windows(part: TextSlice, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, anchor position and anchor hash of every window in a slice."""
    first = np.arange(max(0, len(hashes) - WINDOW + 1))
    first = first[part.owner[first] == part.owner[first + WINDOW - 1]]
    if not len(first):
        return first, first, first.astype(np.uint64)
    starts = np.arange(len(hashes) - ANCHOR + 1)
    lowest, place = range_hashes(hashes, starts, starts + ANCHOR), starts
    reach, wanted = 1, WINDOW - ANCHOR + 1
    while reach < wanted:  # the lowest of twice as many groups, the earlier one on ties
        step = min(reach, wanted - reach)
        later = lowest[step:] < lowest[:-step]
        place = np.where(later, place[step:], place[:-step])
        lowest = np.where(later, lowest[step:], lowest[:-step])
        reach += step
    return first, place[first], lowest[first]


def cells(anchors: np.ndarray, row: int) -> np.ndarray:
    """The sketch cell of each anchor in one row of the sketch."""
    return mix(anchors ^ np.uint64(_SECOND >> row)) >> np.uint64(64 - SKETCH_BITS)


def sketch_rows(anchors: np.ndarray) -> pa.RecordBatch:
    """Cells hit by some anchors, and those hit again, cut by part of the sketch."""
    part, once, twice = [], [], []
    for row in range(SKETCH_ROWS):
        hit = np.sort(cells(anchors, row))
        again = np.unique(hit[1:][hit[1:] == hit[:-1]])
        hit = np.unique(hit)
        edges = np.arange(SHARDS + 1, dtype=np.uint64) * np.uint64(SHARD_CELLS)
        cuts = [np.searchsorted(found, edges) for found in (hit, again)]
        for shard in range(SHARDS):
            part.append(row * SHARDS + shard)
            for column, found, cut in zip((once, twice), (hit, again), cuts, strict=True):
                column.append((found[cut[shard] : cut[shard + 1]] - edges[shard]).astype("<u4").tobytes())
    return pa.RecordBatch.from_arrays([pa.array(part), pa.array(once), pa.array(twice)], names=["part", "once", "twice"])


def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sketch the anchors of a partition's texts."""
    held, count = [], 0
    for batch in batches:
        for part in text_slices(batch.column(0)):
            _, place, anchors = anchored_windows(part, part.word_hashes())
            fresh = anchors[np.diff(place, prepend=-1) != 0]
            held.append(fresh)
            count += len(fresh)
            if count >= HELD:
                yield sketch_rows(np.concatenate(held))
                held, count = [], 0
    if count:
        yield sketch_rows(np.concatenate(held))


def merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up partial sketches, given in order of part: which cells were hit at least twice, as compressed bits.

    Only one part is held at a time.
    """

    def bits(part: int, again: np.ndarray) -> pa.RecordBatch:
        packed = zlib.compress(np.packbits(again), 1)
        return pa.RecordBatch.from_arrays([pa.array([part]), pa.array([packed])], names=["part", "bits"])

    current = None
    hit, again = np.zeros(SHARD_CELLS, bool), np.zeros(SHARD_CELLS, bool)
    for batch in batches:
        for row in range(batch.num_rows):
            part, once, twice = (column[row].as_py() for column in batch.columns)
            if part != current:
                if current is not None:
                    yield bits(current, again)
                current = part
                hit[:], again[:] = False, False
            cells_hit = np.frombuffer(once, "<u4")
            again[cells_hit[hit[cells_hit]]] = True
            hit[cells_hit] = True
            again[np.frombuffer(twice, "<u4")] = True
    if current is not None:
        yield bits(current, again)


class Sketch:
    """A bit per sketch cell: whether at least two anchors fell into it.

    It is made of compressed parts and unpacked only where it is received, so that the
    driver never holds it whole.
    """

    def __init__(self, parts: dict[int, bytes]) -> None:
        self.parts = parts

    def __reduce__(self) -> tuple:
        return unpacked, (self.parts,)


def unpacked(parts: dict[int, bytes]) -> np.ndarray:
    """The bits of each sketch row."""
    bits = np.zeros((SKETCH_ROWS * SHARDS, SHARD_CELLS // 8), np.uint8)
    for part, packed in parts.items():
        bits[part] = np.frombuffer(zlib.decompress(packed), np.uint8)
    return bits.reshape(SKETCH_ROWS, -1)


def repeated_anchor_sketch(texts: DataFrame) -> Sketch:
    """The sketch of all texts."""
    partial = texts.mapInArrow(sketch_texts, "part long, once binary, twice binary")
    merged = partial.repartition("part").sortWithinPartitions("part").mapInArrow(merge_sketches, "part long, bits binary")
    return Sketch({row["part"]: bytes(row["bits"]) for row in merged.toLocalIterator()})


def may_repeat(anchors: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Whether the sketch estimates at least two of each anchor."""
    found = np.ones(len(anchors), bool)
    for row in range(SKETCH_ROWS):
        cell = cells(anchors, row)
        bit = np.uint64(7) - (cell & np.uint64(7))
        found &= (sketch[row][cell >> np.uint64(3)] >> bit.astype(np.uint8)) & 1 == 1
    return found


def spans_of(texts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Runs of window starts, given in order of text and word."""
    if not len(texts):
        return np.zeros(0, SPAN)
    breaks = np.flatnonzero((texts[1:] != texts[:-1]) | (words[1:] != words[:-1] + 1)) + 1
    first, last = np.concatenate([[0], breaks]), np.concatenate([breaks, [len(texts)]]) - 1
    spans = np.zeros(len(first), SPAN)
    spans["text"], spans["start"], spans["stop"] = texts[first], words[first], words[last] + 1
    return spans


def groups_of_equals(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries in order of their hashes, and which of them have an equal neighbour."""
    entries = entries[np.argsort(entries["hash"], kind="stable")]
    # Different windows under one 64-bit hash are rare; only then does the second hash need sorting.
    same = entries["hash"][1:] == entries["hash"][:-1]
    if (same & (entries["check"][1:] != entries["check"][:-1])).any():
        entries = entries[np.lexsort([entries["check"], entries["hash"]])]
        same = entries["hash"][1:] == entries["hash"][:-1]
    same &= entries["check"][1:] == entries["check"][:-1]
    return entries, same


def requests(entries: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Settle repetitions among some windows and put the others to the exact count."""
    entries, same = groups_of_equals(entries)
    after, before = np.append(same, False), np.insert(same, 0, False)
    settled = entries[after | before]
    settled = settled[np.lexsort([settled["word"], settled["text"]])]
    known = spans_of(settled["text"], settled["word"])
    asked = entries[~before]  # alone, or the first of equals
    asked["word"][after[~before]] = _WITNESS
    bucket = asked["hash"] % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    asked, cuts = asked[order], np.searchsorted(bucket[order], np.arange(buckets + 1, dtype=np.uint64))
    known_bucket = known["text"] % np.uint64(buckets)
    known_order = np.argsort(known_bucket, kind="stable")
    known, known_cuts = known[known_order], np.searchsorted(known_bucket[known_order], np.arange(buckets + 1, dtype=np.uint64))
    rows = [
        (b, asked[cuts[b] : cuts[b + 1]].tobytes(), known[known_cuts[b] : known_cuts[b + 1]].tobytes())
        for b in range(buckets)
        if cuts[b + 1] > cuts[b] or known_cuts[b + 1] > known_cuts[b]
    ]
    columns = list(zip(*rows, strict=True)) or [(), (), ()]
    kinds = (pa.int64(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays(
        [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)], names=["bucket", "asked", "known"]
    )


def settle(table: pa.Table, buckets: int) -> pa.Table:
    """Repeated windows of one bucket as runs of window starts, cut by bucket of texts."""
    entries = np.concatenate([np.frombuffer(x, ENTRY) for x in table["asked"].to_pylist()])
    entries, same = groups_of_equals(entries)
    found = entries[np.append(same, False) | np.insert(same, 0, False)]
    found = found[found["word"] != _WITNESS]
    found = found[np.lexsort([found["word"], found["text"]])]
    known = [np.frombuffer(x, SPAN) for x in table["known"].to_pylist()]
    spans = np.concatenate([spans_of(found["text"], found["word"]), *known])
    home = spans["text"] % np.uint64(buckets)
    order = np.argsort(home, kind="stable")
    spans, cuts = spans[order], np.searchsorted(home[order], np.arange(buckets + 1, dtype=np.uint64))
    filled = [b for b in range(buckets) if cuts[b + 1] > cuts[b]]
    parts = [spans[cuts[b] : cuts[b + 1]].tobytes() for b in filled]
    return pa.table({"home": pa.array(filled, pa.int64()), "spans": pa.array(parts, pa.binary())})


def gather(table: pa.Table) -> pa.Table:
    """All runs of each text in one bucket of texts."""
    spans = np.concatenate([np.frombuffer(x, SPAN) for x in table["spans"].to_pylist()])
    spans = spans[np.argsort(spans["text"], kind="stable")]
    edges = np.concatenate([[0], np.flatnonzero(spans["text"][1:] != spans["text"][:-1]) + 1, [len(spans)]])
    pairs = np.stack([spans["start"], spans["stop"]], axis=1)
    return pa.table(
        {
            "text_key": pa.array(spans["text"][edges[:-1]].view(np.int64)),
            "spans": pa.array([pairs[a:b].tobytes() for a, b in zip(edges, edges[1:], strict=False)], pa.binary()),
        }
    )


def repeated_spans(keyed: DataFrame) -> DataFrame:
    """``text_key, spans`` of the texts that hold repeated windows.

    ``keyed`` has a text and a 64-bit key for each document.  ``spans`` holds
    the first and the last window start (exclusive) of each run.
    """
    spark = keyed.sparkSession
    sketch = spark.sparkContext.broadcast(repeated_anchor_sketch(keyed.select(keyed.columns[0])))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            keys = batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)
            for part in text_slices(batch.column(0)):
                hashes = part.word_hashes()
                first, _, anchors = anchored_windows(part, hashes)
                first = first[may_repeat(anchors, sketch.value)]
                if not len(first):
                    continue
                owner = part.owner[first]
                entries = np.zeros(len(first), ENTRY)
                entries["hash"] = range_hashes(hashes, first, first + WINDOW)
                entries["check"] = range_hashes(mix(hashes), first, first + WINDOW, _SECOND) >> np.uint64(32)
                entries["word"] = first - part.bounds[owner]
                entries["text"] = keys[part.first + owner]
                held.append(entries)
                count += len(first)
                if count >= HELD:
                    yield requests(np.concatenate(held), buckets)
                    held, count = [], 0
        if count:
            yield requests(np.concatenate(held), buckets)

    asked = keyed.mapInArrow(ask, "bucket long, asked binary, known binary")
    answers = asked.groupBy("bucket").applyInArrow(lambda table: settle(table, buckets), "home long, spans binary")
    return answers.groupBy("home").applyInArrow(gather, "text_key long, spans binary")


def without_spans(text: Column, spans: Column) -> Column:
    """Struct ``n_words, n_removed, text`` after removing the words of repeated windows.

    Each remaining word keeps the white space after it.
    """

    @F.arrow_udf("struct<n_words: bigint, n_removed: bigint, text: string>")
    def cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, spans in batches:
            counts, removed, kept = [], [], []
            runs = spans.to_pylist()
            for part in text_slices(texts):
                starts, _ = part.spans
                for i in range(len(part)):
                    a, b, first, last = *part.bounds[i : i + 2], *part.offsets[i : i + 2]
                    data, gone = part.data[first:last], np.zeros(b - a, bool)
                    if found := runs[part.first + i]:
                        pairs = np.frombuffer(found, "<u4").reshape(-1, 2).astype(int)
                        steps = np.bincount(pairs[:, 0], minlength=b - a + 1)
                        steps -= np.bincount(pairs[:, 1] + WINDOW - 1, minlength=b - a + 1)
                        gone = np.cumsum(steps)[: b - a] > 0
                        lengths = np.diff(np.append(starts[a:b], last))
                        lead = np.ones(starts[a] - first, bool)
                        data = data[np.concatenate([lead, np.repeat(~gone, lengths)])]
                    counts.append(b - a)
                    removed.append(int(gone.sum()))
                    kept.append(data.tobytes())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
                names=["n_words", "n_removed", "text"],
            )

    return cut(text, spans)


def remove_repeated(docs: DataFrame) -> tuple[DataFrame, str]:
    """Add a struct ``n_words, n_removed, text`` to every document; returns its column's name too."""
    key, spans, result = spare_names(docs, "text_key", "spans", "result")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    found = repeated_spans(keyed.select("text", key)).toDF(key, spans)
    joined = keyed.join(found, key, "left")
    return joined.withColumn(result, without_spans(F.col("text"), F.col(spans))).drop(key, spans), result


def deduplicated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words, removed words and a digest of the kept words of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    cleaned, result = remove_repeated(docs)
    kept = F.array_join(F.regexp_extract_all(f"{result}.text", F.lit(WORD_PATTERN), F.lit(0)), " ")
    return cleaned.select("doc_id", f"{result}.n_words", f"{result}.n_removed", F.sha2(kept, 256).alias("kept_sha256"))
