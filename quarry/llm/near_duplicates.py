"""Group near-duplicate documents by BagMinHash and exact multiset overlap.

A document is the bag of its shingles, runs of five lower-cased words with their
counts.  BagMinHash draws, for every shingle, points of a Poisson process over time
and weight; a signature slot keeps the earliest point whose weight lies below the
shingle's count, so two slots agree with the probability of the weighted Jaccard
similarity.  Weights are cut into strips that double in height, each with a process
of its own, and only points up to the time by which all slots are surely filled are
drawn: about as many as a document has slots, whatever its counts.

Signatures are cut into bands.  Texts that share a band are compared with one leading
text of the band, never all with all, by their exact overlap.  That joins most copies in
few comparisons.  Bands that still hold several groups afterwards are settled exactly:
two texts can only overlap enough if they share one of their rarest shingles, so those
are joined, and only across groups.  Linked texts form a group.

Equal word sequences are one text throughout, so thousands of copies cost as much as
one.  Texts of one to four words are a single shingle; texts without words are never
duplicates.  Rows without an id, and repeated rows, take part like others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.columns import spare_names
from quarry.llm.key_filter import key_filter
from quarry.llm.words import TextSlice, mix, range_hashes, text_slices
from quarry.operators.components import connected_components
from quarry.session import checkpoint_dir

SHINGLE = 5
SIMILARITY = 0.8
#: A pair at the similarity limit shares one of 25 bands of 4 slots with probability 0.999998.
BANDS = 25
BAND_SLOTS = 4
SLOTS = BANDS * BAND_SLOTS
#: A small search takes few tasks, and leaves few files behind.
ROWS_PER_TASK = 100_000
#: The texts that share a rare shingle are dealt to tasks in blocks of about this many.
TEXTS_PER_BLOCK = 1_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SECOND = 0xD6E8FEB86659FD93


def turn_of(number: int) -> np.uint64:
    """A 64-bit offset that differs for every number."""
    return np.uint64(number * int(_STEP) % (1 << 64))


def shingles(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """Hash and text of every shingle in a slice."""
    hashes = part.word_hashes(LOWER[part.data])
    first, found = part.windows(hashes, SHINGLE)
    words = np.diff(part.bounds)
    short = np.flatnonzero((words > 0) & (words < SHINGLE))
    whole = range_hashes(hashes, part.bounds[short], part.bounds[short + 1])
    return np.concatenate([found, whole]), np.concatenate([part.owner[first], short])


def bags(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of every text in a slice: hash, text and count, in order of text."""
    hashes, owner = shingles(part)
    order = np.lexsort([hashes, owner])
    hashes, owner = hashes[order], owner[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    start = np.flatnonzero(fresh)
    return hashes[start], owner[start], np.diff(np.append(start, len(hashes)))


def strips(hashes: np.ndarray, owner: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Weights 0-1, 1-2, 2-4, 4-8 ... up to each count: seed, text, count, bottom and height."""
    rows, bottom, height, level = [], 0, 1, 0
    held = np.arange(len(hashes))
    while len(held):
        seed = mix(hashes[held] + turn_of(level))
        rows.append((seed, owner[held], counts[held], np.full(len(held), bottom), np.full(len(held), height)))
        bottom, height, level = bottom + height, max(1, bottom + height), level + 1
        held = held[counts[held] > bottom]
    return tuple(np.concatenate(column) for column in zip(*rows, strict=True)) if rows else (hashes, owner, counts, counts, counts)


def signatures(hashes: np.ndarray, owner: np.ndarray, counts: np.ndarray, texts: int) -> np.ndarray:
    """SLOTS earliest points per text; texts without shingles keep infinite ones."""
    slots = np.full((texts, SLOTS), np.inf)
    weight = np.bincount(owner, counts, minlength=texts)
    columns = strips(hashes, owner, counts)
    horizon = SLOTS * (np.log(SLOTS) + 3) / np.maximum(weight, 1)
    while len(columns[0]):
        seed, text, count, bottom, height = columns
        time, step = np.zeros(len(seed)), 0
        while len(seed):
            step += 1
            draw = mix(seed + turn_of(step))
            time = time - np.log(((draw >> np.uint64(11)) + 1) * 2.0**-53) / height
            early = time <= horizon[text]
            if not early.all():
                seed, text, count, bottom, height, time, draw = (
                    x[early] for x in (seed, text, count, bottom, height, time, draw)
                )
            place = mix(draw)
            below = bottom + height * ((place >> np.uint64(32)) * 2.0**-32) < count
            slot = (place & np.uint64(0xFFFFFFFF)) % np.uint64(SLOTS)
            np.minimum.at(slots.reshape(-1), text[below] * SLOTS + slot[below].astype(int), time[below])
        # A text with an empty slot is drawn again up to a later time; its points so far stay the same.
        lacking = np.isinf(slots).any(axis=1)
        horizon = horizon * 2
        again = lacking[columns[1]]
        columns = tuple(column[again] for column in columns)
    return slots


def band_keys(slots: np.ndarray) -> np.ndarray:
    """One hash per band of each signature."""
    rows = slots.view(np.uint64).reshape(len(slots), BANDS, BAND_SLOTS)
    keys = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(slots), 1))
    for slot in range(BAND_SLOTS):
        keys = mix(keys * _STEP + rows[:, :, slot])
    return keys.view(np.int64)


def lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """An Arrow list array of the given lengths."""
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)), pa.array(values))


def sketched(text: Column) -> Column:
    """Struct ``text_id, bands`` of a text: 128 bits of its words, and its band keys (none without words)."""

    @F.arrow_udf("struct<text_id: binary, bands: array<bigint>>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            ids, bands, lengths = [], [np.zeros(0, np.int64)], []
            for part in text_slices(texts):
                words = part.word_hashes(LOWER[part.data])
                first, last = part.bounds[:-1], part.bounds[1:]
                pair = [range_hashes(words, first, last), range_hashes(mix(words), first, last, _SECOND)]
                ids += [row.tobytes() for row in np.stack(pair, axis=1)]
                filled = last > first
                keys = band_keys(signatures(*bags(part), len(part)))
                bands.append(keys[filled].reshape(-1))
                lengths.append(filled * BANDS)
            lengths = np.concatenate(lengths) if lengths else np.zeros(0, int)
            yield pa.StructArray.from_arrays(
                [pa.array(ids, pa.binary()), lists(np.concatenate(bands), lengths)], names=["text_id", "bands"]
            )

    return sketch(text)


def bag_elements(text: Column) -> Column:
    """A text's bag as a set: the n-th copy of a shingle is an element of its own."""

    @F.arrow_udf("array<bigint>")
    def elements(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found, lengths = [np.zeros(0, np.uint64)], [np.zeros(0, int)]
            for part in text_slices(texts):
                hashes, owner, counts = bags(part)
                copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                found.append(mix(np.repeat(hashes, counts) + copy.astype(np.uint64) * _STEP))
                lengths.append(np.bincount(owner, counts, minlength=len(part)).astype(int))
            yield lists(np.concatenate(found).view(np.int64), np.concatenate(lengths))

    return elements(text)


def linked(pairs: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` of text ids whose bags overlap enough."""
    # Only the bags of texts in a pair are moved.
    asked = elements.where(key_filter(pairs.select(F.explode(F.array("a", "b"))))(F.col("text_id")))
    sides = [asked.select(F.col("text_id").alias(side), F.col("elements").alias(f"in_{side}")) for side in ("a", "b")]
    shared = F.size(F.array_intersect("in_a", "in_b"))
    return (
        pairs.join(sides[0], "a")
        .join(sides[1], "b")
        .where(shared >= similarity * (F.size("in_a") + F.size("in_b") - shared))
        .select("a", "b")
    )


def rare_element_pairs(texts: DataFrame, elements: DataFrame, similarity: float) -> DataFrame:
    """All pairs ``a, b`` of different groups that may overlap enough, by their rarest elements.

    ``texts`` has ``text_id, group``.  With the elements of all bags in one order, two bags
    of sizes m and n that share k elements have one in common among the first m - k + 1 of
    one and n - k + 1 of the other.  Elements that only one group has come first in that
    order, as they join nothing, then the others, rarest first.
    """
    # Small numbers stand for texts and groups wherever single elements are moved.
    texts = texts.withColumn("n", F.monotonically_increasing_id()).checkpoint()
    held = texts.join(texts.groupBy("group").agg(F.min("n").alias("led")), "group").join(elements, "text_id")
    single = held.select("n", "led", F.size("elements").alias("size"), F.explode("elements").alias("element"))
    same = Window.partitionBy("element")
    seen = single.withColumns({"texts": F.count("*").over(same), "low": F.min("led").over(same), "high": F.max("led").over(same)})
    mixed = seen.where("low != high").groupBy("n", "led", "size").agg(F.sort_array(F.collect_list(F.struct("texts", "element"))).alias("mixed"))
    first = mixed.select("n", "led", "size", (F.col("size") - F.size("mixed")).alias("before"), F.posexplode("mixed").alias("at", "e"))
    first = first.select("n", "led", "size", (F.col("before") + F.col("at")).alias("place"), "e.*")

    def least_shared(share: float) -> Column:
        # Rounding must not ask for one element too many.
        return F.ceil(F.col("size") * share - 1e-6)

    # The larger text of a pair looks for the smaller one, which needs fewer of its elements.
    blocks = F.floor(F.col("texts") / TEXTS_PER_BLOCK)
    larger = first.where(F.col("place") <= F.col("size") - least_shared(similarity)).withColumn("block", F.col("n") % (blocks + 1))
    smaller = first.where(F.col("place") <= F.col("size") - least_shared(2 * similarity / (1 + similarity)))
    smaller = smaller.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks)))
    x, y = larger.alias("x"), smaller.alias("y")
    needed = F.ceil((F.col("x.size") + F.col("y.size")) * (similarity / (1 + similarity)) - 1e-6)
    met = x.join(y, ["element", "block"]).where(
        (F.col("x.led") != F.col("y.led"))
        & (F.struct("x.size", "x.n") > F.struct("y.size", "y.n"))
        & (F.col("x.place") <= F.col("x.size") - needed)
        & (F.col("y.place") <= F.col("y.size") - needed)
    )
    pairs = met.select(F.col("x.n").alias("x"), F.col("y.n").alias("y")).distinct()
    names = [texts.select(F.col("n").alias(side), F.col("text_id").alias(f"{side}_id")) for side in ("x", "y")]
    return pairs.join(names[0], "x").join(names[1], "y").select(F.col("x_id").alias("a"), F.col("y_id").alias("b"))


def text_groups(docs: DataFrame, sketches: DataFrame, similarity: float) -> DataFrame:
    """``text_id, group`` of all texts that have a near duplicate.

    ``docs`` has ``row_key`` and ``text``, ``sketches`` has ``row_key, text_id, bands``.
    """
    hits = sketches.select("text_id", F.explode("bands").alias("band")).distinct()
    shared = hits.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
    hits = hits.join(shared, "band")
    reach = hits.groupBy("text_id").agg(F.sum("texts").alias("reach"))
    members = hits.join(reach, "text_id").select("band", "text_id", "reach").checkpoint()
    tasks = 1 + members.count() // ROWS_PER_TASK

    chosen = sketches.join(members.select("text_id").distinct(), "text_id").groupBy("text_id").agg(F.min("row_key").alias("row_key"))
    chosen = chosen.checkpoint()
    candidates = docs.where(key_filter(chosen.select("row_key"))(F.col("row_key")))
    texts = candidates.join(chosen, "row_key").dropDuplicates(["row_key", "text_id"])
    elements = texts.select("text_id", bag_elements(F.col("text")).alias("elements")).persist(StorageLevel.DISK_ONLY)

    # Most copies are linked to the text that shares its bands with the most others.
    leaders = members.groupBy("band").agg(F.max_by("text_id", F.struct("reach", "text_id")).alias("leader"))
    led = members.join(leaders, "band").where("text_id != leader")
    pairs = led.select(F.least("text_id", "leader").alias("a"), F.greatest("text_id", "leader").alias("b")).distinct()
    links = linked(pairs.coalesce(tasks).checkpoint(), elements, similarity)
    groups = connected_components(links).toDF("text_id", "joined")
    # Bands whose texts are all in one group by now are done with.
    members = members.join(groups, "text_id", "left").select("band", "text_id", F.coalesce("joined", "text_id").alias("group"))
    unsettled = members.groupBy("band").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low != high")
    texts = members.join(unsettled, "band", "left_semi").select("text_id", "group").distinct()
    pairs = rare_element_pairs(texts, elements, similarity).coalesce(tasks).checkpoint()
    # The first links are kept as ties between a text and its group, which need little joining.
    groups = connected_components(groups.union(linked(pairs, elements, similarity)))
    elements.unpersist()
    return groups.toDF("text_id", "group")


def grouped(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``doc_id, row_key, group`` of every row; near duplicates share a group.

    ``row_key`` is a hash of id and text, so that rows without an id have one too.
    """
    checkpoint_dir(docs.sparkSession)
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    sketches = keyed.select("doc_id", "row_key", sketched(F.col("text")).alias("s")).select("doc_id", "row_key", "s.*").checkpoint()
    groups = text_groups(keyed, sketches, similarity)
    # Texts without words are alone: each row is its own group.
    alone = F.concat(F.lit(b"row"), F.encode(F.col("row_key").cast("string"), "utf-8"))
    return sketches.join(groups, "text_id", "left").select(
        "doc_id", "row_key", F.when(F.size("bands") == 0, alone).otherwise(F.coalesce("group", "text_id")).alias("group")
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The document with the lowest id of every group, columns unchanged."""
    key, turn = spare_names(docs, "row_key", "turn")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    found = grouped(docs).checkpoint()
    groups = found.groupBy("group").agg(first.alias("kept"), F.count("*").alias("rows")).where("rows > 1").checkpoint()
    in_group = key_filter(found.join(groups, "group", "left_semi").select("row_key"))
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    # Documents that are alone stay where they are; only the others are moved.
    alone = keyed.where(~in_group(F.col(key)))
    dropped = found.join(groups, "group").where("row_key != kept").select(F.col("row_key").alias(key))
    others = keyed.where(in_group(F.col(key))).join(dropped, key, "left_anti")
    # Repeated rows have one key and are told apart only here.
    numbered = others.withColumn(turn, F.row_number().over(Window.partitionBy(key).orderBy(key)))
    return alone.select(*docs.columns).unionByName(numbered.where(F.col(turn) == 1).select(*docs.columns))


def document_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with the lowest id of its group and the group's size."""
    found = grouped(spark.read.parquet(f"{base_dir}/documents.parquet"))
    sizes = found.groupBy("group").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("class_size"))
    return found.join(sizes, "group").select("doc_id", "class_id", "class_size")
