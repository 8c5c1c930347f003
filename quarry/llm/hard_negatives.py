"""Mine hard negatives for embedding training, exactly, with a multiway hyperplane tree.

An anchor's positives are the rows of its label that score highest with it, by inner
product.  Its hard negatives for one positive are the best rows of other labels that
score nearly as high as that positive, and no higher.

The tree splits space by nearest split point, several at a time, and is grown from a
bounded sample; every row is then dealt to its leaf.  For each split point the tree
holds the range of distances to the rows of every sibling subtree, and the range of
their norms.  A window of scores is a ring around the anchor, so a subtree whose
ranges don't meet the ring holds no answer.  The leaves that remain are searched in
full: results are exact, whatever the sample.

Large leaves are dealt over blocks of bounded size, also when most rows are equal.

Rows with a null id, label or vector, or a null or non-finite component, take no part.
Components that a shorter vector lacks count as 0.  Repeated rows are rows of their own,
but rows with the anchor's id never answer it, and an id is an anchor once.  Equal
scores go by the smaller id.  Scores are exact up to 2**53.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

POSITIVES = 5
NEGATIVES = 5
#: A negative scores at least this share of its positive's score, in per cent.
NEAREST_SHARE = 80
#: Rows from which the tree is grown; they also give each anchor a first bound.
SAMPLE_ROWS = 4096
BRANCHES = 8
#: A subtree with fewer sampled rows is a leaf.
LEAF_SAMPLE = 64
DEPTH = 4
#: Rows of one block, and anchors compared with a block at once.
BLOCK_ROWS = 8192
ANCHORS_AT_ONCE = 256
#: Distances are rounded, so rings are widened by this much, relatively.
SLACK = 1e-6


def matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of one matrix; missing components at the end are 0."""
    found = np.zeros((len(vectors), width))
    for i, packed in enumerate(vectors.to_pylist()):
        values = np.frombuffer(packed, np.float64)
        found[i, : len(values)] = values
    return found


def norms(rows: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", rows, rows))


def distances(rows: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Distance of every row to every point, and to the origin in the last column."""
    size = np.einsum("ij,ij->i", rows, rows)[:, None]
    squares = size + np.einsum("ij,ij->i", points, points) - 2 * rows @ points.T
    return np.sqrt(np.maximum(np.hstack([squares, size]), 0))


@dataclass
class Node:
    """Split points, and what lies nearest to each: another node, or a leaf as ``-1 - leaf``."""

    points: np.ndarray
    children: list[int]
    #: Smallest and largest distance from each point, or the origin, to each subtree's rows.
    low: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))
    high: np.ndarray = field(default_factory=lambda: np.zeros((0, 0)))


@dataclass
class Tree:
    """Nodes with the root first; no nodes if there is a single leaf."""

    width: int
    nodes: list[Node]
    leaves: int

    def descend(self, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Every node that rows reach: its number, the rows, their distances and nearest points."""
        waiting = [(0, np.arange(len(rows)))] if self.nodes else []
        while waiting:
            number, members = waiting.pop()
            node = self.nodes[number]
            away = distances(rows[members], node.points)
            nearest = away[:, :-1].argmin(axis=1)
            yield number, members, away, nearest
            for branch, child in enumerate(node.children):
                if child >= 0 and (nearest == branch).any():
                    waiting.append((child, members[nearest == branch]))

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        leaf = np.zeros(len(rows), np.int64)
        for number, members, _, nearest in self.descend(rows):
            leaf[members] = -1 - np.array(self.nodes[number].children)[nearest]
        return leaf

    def leaves_within(self, anchor: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[int]:
        """Leaves that may hold a row whose score with the anchor lies in one of the windows."""
        if not self.nodes:
            return [0]
        size = float(anchor @ anchor)
        found, waiting = [], [0]
        while waiting:
            node = self.nodes[waiting.pop()]
            away = distances(anchor[None], node.points)[0][:, None]
            # A score within the window puts a row of norm s at this distance from the anchor.
            nearest = np.sqrt(np.maximum(size + node.low[-1] ** 2 - 2 * high[:, None], 0)) * (1 - SLACK)
            farthest = np.sqrt(np.maximum(size + node.high[-1] ** 2 - 2 * low[:, None], 0)) * (1 + SLACK)
            slack = SLACK * (away + node.high)
            for inner, outer in zip(nearest, farthest, strict=True):
                least = np.maximum(inner - away, away - outer) - slack
                meets = (node.high >= least) & (node.low <= away + outer + slack)
                for branch in np.flatnonzero(meets.all(axis=0)):
                    child = node.children[branch]
                    (waiting if child >= 0 else found).append(child if child >= 0 else -1 - child)
            waiting = list(dict.fromkeys(waiting))
        return sorted(set(found))


def split_points(rows: np.ndarray) -> np.ndarray:
    """Rows that lie far apart, each the farthest from those before it."""
    chosen = [int(norms(rows - rows.mean(axis=0)).argmax())]
    away = norms(rows - rows[chosen[0]])
    while len(chosen) < BRANCHES and away.max() > 0:
        chosen.append(int(away.argmax()))
        away = np.minimum(away, norms(rows - rows[chosen[-1]]))
    return rows[chosen]


def grow(sample: np.ndarray) -> Tree:
    """A tree over a sample, without its distance ranges."""
    tree = Tree(sample.shape[1], [], 0)

    def subtree(rows: np.ndarray, depth: int) -> int:
        points = split_points(rows) if len(rows) > LEAF_SAMPLE and depth < DEPTH else rows[:0]
        if len(points) < 2:
            tree.leaves += 1
            return -tree.leaves
        node = Node(points, [])
        tree.nodes.append(node)
        number = len(tree.nodes) - 1
        nearest = distances(rows, points)[:, :-1].argmin(axis=1)
        node.children = [subtree(rows[nearest == branch], depth + 1) for branch in range(len(points))]
        return number

    subtree(sample, 0)
    return tree


RANGES = "node int, point int, branch int, low double, high double, rows long"


def measure(rows: DataFrame, tree: Tree) -> np.ndarray:
    """Set the tree's distance ranges from all rows; returns the number of rows of each leaf."""

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for number, _, away, nearest in tree.descend(matrix(batch.column("vector"), tree.width)):
                for branch in np.unique(nearest):
                    inside = away[nearest == branch]
                    for point, (low, high) in enumerate(zip(inside.min(axis=0), inside.max(axis=0), strict=True)):
                        found.append((number, point, int(branch), low, high, len(inside)))
            if found:
                kinds = (pa.int32(), pa.int32(), pa.int32(), pa.float64(), pa.float64(), pa.int64())
                columns = [pa.array(column, kind) for column, kind in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "point", "branch", "low", "high", "rows"])

    leaf_rows = np.zeros(tree.leaves, np.int64)
    if not tree.nodes:
        leaf_rows[0] = rows.count()
    for node in tree.nodes:
        shape = (len(node.points) + 1, len(node.points))
        node.low, node.high = np.full(shape, np.inf), np.full(shape, -np.inf)  # no row, no distance
    merged = rows.mapInArrow(ranges, RANGES).groupBy("node", "point", "branch")
    for row in merged.agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("rows").alias("n")).collect():
        node = tree.nodes[row.node]
        node.low[row.point, row.branch], node.high[row.point, row.branch] = row.low, row.high
        if node.children[row.branch] < 0:
            leaf_rows[-1 - node.children[row.branch]] = row.n
    for node in tree.nodes:
        empty = np.isinf(node.low[-1])
        node.low[-1, empty], node.high[-1, empty] = 0, 0
    return leaf_rows


@dataclass
class Blocks:
    """Where the rows of each leaf are: so many blocks from a first one on."""

    first: np.ndarray
    count: np.ndarray


def blocks_of(leaf_rows: np.ndarray) -> Blocks:
    count = np.maximum(1, -(-leaf_rows // BLOCK_ROWS))
    return Blocks(np.cumsum(count) - count, count)


DEALT = "block long, asks boolean, id long, label long, vector binary, low array<double>, high array<double>"
FOUND = "anchor_id long, place int, id long, score long"


def best_in_block(
    anchors: dict[str, np.ndarray | list], ids: np.ndarray, labels: np.ndarray, rows: np.ndarray, same_label: bool, most: int
) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """The best rows of a block, given in order of id, in each window of some anchors."""
    scores = anchors["vector"] @ rows.T
    usable = ((anchors["label"][:, None] == labels) == same_label) & (anchors["id"][:, None] != ids)
    for place in range(max(map(len, anchors["low"]), default=0)):
        asked = np.array([len(low) > place for low in anchors["low"]])
        low = np.array([x[place] if len(x) > place else np.inf for x in anchors["low"]])
        high = np.array([x[place] if len(x) > place else -np.inf for x in anchors["high"]])
        if not asked.any():
            continue
        inside = np.where(usable & (scores >= low[:, None]) & (scores <= high[:, None]), scores, -np.inf)
        last = np.partition(inside, -most, axis=1)[:, -most] if inside.shape[1] > most else np.full(len(inside), -np.inf)
        anchor, row = np.nonzero((inside >= last[:, None]) & (inside > -np.inf))
        order = np.lexsort([row, -inside[anchor, row], anchor])
        anchor, row = anchor[order], row[order]
        rank = np.arange(len(anchor)) - np.searchsorted(anchor, anchor)
        anchor, row = anchor[rank < most], row[rank < most]
        yield anchors["id"][anchor], place, ids[row], inside[anchor, row]


def search_blocks(width: int, same_label: bool, most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Search of sorted blocks, each with its rows first and the anchors that ask it after them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, block = None, [], None
        for batch in batches:
            number, asks = batch.column("block").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((np.diff(number) != 0) | (np.diff(asks.astype(int)) != 0)) + 1
            for start, stop in zip([0, *edges], [*edges, batch.num_rows], strict=True):
                part = batch.slice(start, stop - start)
                if not len(part):
                    continue
                if number[start] != current:
                    current, held, block = number[start], [], None
                if not asks[start]:
                    held.append(part)
                    continue
                if not held:
                    continue
                if block is None:
                    rows = pa.Table.from_batches(held)
                    ids, labels = rows["id"].to_numpy(), rows["label"].to_numpy()
                    order = np.argsort(ids, kind="stable")
                    block = ids[order], labels[order], matrix(rows["vector"].combine_chunks(), width)[order]
                for first in range(0, len(part), ANCHORS_AT_ONCE):
                    some = part.slice(first, ANCHORS_AT_ONCE)
                    anchors = {
                        "id": some.column("id").to_numpy(),
                        "label": some.column("label").to_numpy(),
                        "vector": matrix(some.column("vector"), width),
                        "low": some.column("low").to_pylist(),
                        "high": some.column("high").to_pylist(),
                    }
                    for anchor, place, row, score in best_in_block(anchors, *block, same_label, most):
                        columns = [pa.array(anchor), pa.repeat(pa.scalar(place, pa.int32()), len(anchor)), pa.array(row)]
                        yield pa.RecordBatch.from_arrays(
                            [*columns, pa.array(score.astype(np.int64))], names=["anchor_id", "place", "id", "score"]
                        )

    return search


@dataclass
class Index:
    """Rows dealt to the blocks of a tree's leaves."""

    rows: DataFrame
    tree: Tree
    blocks: Blocks

    def search(self, anchors: DataFrame, same_label: bool, most: int) -> DataFrame:
        """``anchor_id, place, id, score, rank``: the best rows in each of an anchor's windows.

        ``anchors`` has ``id, label, vector`` and the windows' ends as arrays ``low`` and ``high``.
        """
        tree, blocks = self.tree, self.blocks

        @F.arrow_udf("array<long>")
        def blocks_within(vector: pa.Array, low: pa.Array, high: pa.Array) -> pa.Array:
            found = []
            for row, least, most in zip(matrix(vector, tree.width), low.to_pylist(), high.to_pylist(), strict=True):
                leaves = tree.leaves_within(row, np.array(least), np.array(most)) if least else []
                found.append([b for leaf in leaves for b in range(blocks.first[leaf], blocks.first[leaf] + blocks.count[leaf])])
            return pa.array(found, pa.list_(pa.int64()))

        block = F.explode(blocks_within("vector", "low", "high")).alias("block")
        asked = anchors.select(block, F.lit(True).alias("asks"), "id", "label", "vector", "low", "high")
        both = self.rows.unionByName(asked, allowMissingColumns=True)
        dealt = both.repartition("block").sortWithinPartitions("block", "asks")
        found = dealt.mapInArrow(search_blocks(tree.width, same_label, most), FOUND)
        order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def usable_rows(frame: DataFrame, vector: str, label: Column) -> DataFrame:
    """``id, label, vector`` of the rows that take part; components become ``floor(256 * x)``."""
    value = F.col(vector)
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))

    @F.arrow_udf("binary")
    def packed(vectors: pa.Array) -> pa.Array:
        return pa.array([np.floor(256 * np.array(row, np.float64)).tobytes() for row in vectors.to_pylist()], pa.binary())

    taken = frame.where(F.col("id").isNotNull() & label.isNotNull() & value.isNotNull() & finite)
    return taken.select(F.col("id").cast("long"), label.cast("long").alias("label"), packed(vector).alias("vector"))


def build_index(rows: DataFrame) -> tuple[Index, list]:
    """Grow a tree from a sample, deal all rows to its leaves; returns the sample too."""
    sample = rows.orderBy(F.xxhash64("id", "vector"), "id").limit(SAMPLE_ROWS).collect()
    width = (rows.agg(F.max(F.octet_length("vector"))).first()[0] or 0) // 8
    tree = grow(matrix(pa.array([row.vector for row in sample], pa.binary()), width))
    blocks = blocks_of(measure(rows, tree))

    @F.arrow_udf("long")
    def block_of(vector: pa.Array, key: pa.Array) -> pa.Array:
        leaf = tree.leaf_of(matrix(vector, tree.width))
        return pa.array(blocks.first[leaf] + key.to_numpy() % blocks.count[leaf])

    dealt = rows.withColumn("block", block_of("vector", F.xxhash64("id", "vector"))).withColumn("asks", F.lit(False))
    return Index(dealt, tree, blocks), sample


def first_bound(sample: list, width: int) -> Callable[[str, str, str], Column]:
    """A score that an anchor's last positive reaches, from the sampled rows of its label."""
    ids, labels = np.array([row.id for row in sample], np.int64), np.array([row.label for row in sample], np.int64)
    rows = matrix(pa.array([row.vector for row in sample], pa.binary()), width)

    @F.arrow_udf("double")
    def bound(id: pa.Array, label: pa.Array, vector: pa.Array) -> pa.Array:
        found = np.full(len(id), -np.inf)
        for first in range(0, len(id), ANCHORS_AT_ONCE):
            some = slice(first, first + ANCHORS_AT_ONCE)
            scores = matrix(vector[some], width) @ rows.T
            usable = (label.to_numpy()[some][:, None] == labels) & (id.to_numpy()[some][:, None] != ids)
            scores = np.where(usable, scores, -np.inf)
            if len(ids) >= POSITIVES:
                found[some] = np.partition(scores, -POSITIVES, axis=1)[:, -POSITIVES]
        return pa.array(found)

    return bound


def hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """Positives of every anchor, and up to five hard negatives for each.

    ``rows`` has ``id, label, vector`` as ``usable_rows`` makes them.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    index, sample = build_index(rows)
    one_row = F.min(F.struct("label", "vector")).alias("row")
    anchors = rows.where(is_anchor).groupBy("id").agg(one_row).select("id", "row.*")
    bound = first_bound(sample, index.tree.width)
    near = anchors.withColumns({"low": F.array(bound("id", "label", "vector")), "high": F.array(F.lit(float("inf")))})
    positives = index.search(near, True, POSITIVES).select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank") - 1
    )
    positives = positives.toDF("anchor_id", "positive_id", "positive_score", "place").checkpoint()
    score = F.col("positive_score")
    least = F.call_function("div", score * NEAREST_SHARE + 99, F.lit(100).cast("long"))
    window = F.struct("place", least.cast("double").alias("low"), score.cast("double").alias("high"))
    windows = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.array_sort(F.collect_list(window)).alias("windows"))
    asking = anchors.join(windows, "id").select("id", "label", "vector", "windows.low", "windows.high")
    negatives = index.search(asking, False, NEGATIVES).select(
        "anchor_id", "place", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")
    )
    return positives.join(negatives, ["anchor_id", "place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of ``embeddings``; a seventh of the labels is moved on by one."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet").withColumnRenamed("vec_id", "id")
    label = F.when(F.col("id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(usable_rows(vectors, "embedding", label), F.col("id") % 100 == 0)
