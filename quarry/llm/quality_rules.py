"""Document quality by fixed rules and an isolation forest on rule statistics.

Every text gets counts (words, symbols, repeated lines, words in repeated
8-word windows).  Fixed rules reject very short and very repetitive texts.
For the others an isolation forest looks at ratios of those counts: it is
grown from random splits of documents labelled good, and a document whose
average path through the trees is short is unlike them.  The path length
that separates good from bad is calibrated on labelled rows.

Null and empty texts have no words and fail the fixed rules.  A statistic
depends on the text alone, so repeated rows and tied values get equal
verdicts.  Without labelled good rows only the fixed rules decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.words import byte_table, count_within, covered, mix, text_slices

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = byte_table(b"#*$%&|<>")
UPPER = byte_table(bytes(range(65, 91)))
DIGIT = byte_table(b"0123456789")
MARKS = byte_table(b"!?")
#: Letters, digits and everything beyond ASCII.
CONTENT = UPPER | DIGIT | byte_table(bytes(range(97, 123))) | byte_table(bytes(range(128, 256)))
PUNCTUATION = byte_table(b".,;:")

#: At most this many labelled rows are used to fit the forest and its threshold.
LABELLED_ROWS = 20_000
TREES = 100
TREE_ROWS = 256
#: The threshold gives up at most this share of the labelled good rows.
GOOD_LOSS = 0.002

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
RATIOS = ("word_length", "symbols", "dup_lines", "repeats", "upper", "digits", "marks", "punctuation", "distinct", "bare")


def repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def distinct_per_text(keys: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """Number of distinct keys in each text; keys of different texts differ."""
    _, first = np.unique(keys, return_index=True)
    return np.bincount(owner[first], minlength=texts)


def statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Counts (by COUNTS) and ratios (by RATIOS), one row per text."""
    counts, ratios = [np.zeros((0, len(COUNTS)), np.int64)], [np.zeros((0, len(RATIOS)))]
    for part in text_slices(texts):
        size, data, offsets = len(part), part.data, part.offsets
        salt = mix(np.arange(1, size + 1, dtype=np.uint64))
        words = np.diff(part.bounds)
        starts, ends = part.spans
        code_points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        letters = np.concatenate([[0], np.cumsum(code_points[ends] - code_points[starts])])
        chars = np.diff(letters[part.bounds])
        symbols = count_within(SYMBOLS[data], offsets)
        content = np.flatnonzero(CONTENT[data])
        bare = count_within(np.searchsorted(content, starts) == np.searchsorted(content, ends), part.bounds)

        lines, line_owner = part.line_hashes()
        all_lines = np.bincount(line_owner, minlength=size)
        dup_lines = all_lines - distinct_per_text(lines ^ salt[line_owner], line_owner, size)

        hashes = part.word_hashes()
        first, windows = part.windows(hashes, REPEAT_WINDOW)
        twice = first[repeated(windows ^ salt[part.owner[first]])]
        repeats = count_within(covered(twice, REPEAT_WINDOW, len(hashes)), part.bounds)

        counts.append(np.stack([words, chars, symbols, dup_lines, repeats], axis=1))
        n, c = np.maximum(words, 1), np.maximum(chars, 1)
        distinct = distinct_per_text(hashes ^ salt[part.owner], part.owner, size)
        ratios.append(
            np.stack(  # square roots spread out the many small shares
                [
                    chars / n,
                    np.minimum(symbols / n, 1),
                    dup_lines / np.maximum(all_lines, 1),
                    repeats / n,
                    count_within(UPPER[data], offsets) / c,
                    count_within(DIGIT[data], offsets) / c,
                    count_within(MARKS[data], offsets) / n,
                    count_within(PUNCTUATION[data], offsets) / n,
                    # Long texts repeat common words more; the exponent takes that out.
                    distinct / n**0.9,
                    bare / n,
                ],
                axis=1,
            )
            ** 0.5
        )
    return np.concatenate(counts), np.concatenate(ratios)


def fails_rules(counts: np.ndarray) -> np.ndarray:
    """Too few words, or too many of them in repeated windows."""
    words, repeats = counts[:, 0], counts[:, 4]
    return (words < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * words)


def expected_path(rows: np.ndarray) -> np.ndarray:
    """Average depth at which a random search tree of so many rows ends."""
    rows = np.maximum(rows, 1).astype(float)
    return np.where(rows > 1, 2 * (np.log(np.maximum(rows - 1, 1)) + np.euler_gamma) - 2 * (rows - 1) / rows, 0.0)


@dataclass
class IsolationForest:
    """Trees as flat arrays: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    feature: np.ndarray
    cut: np.ndarray
    leaf: np.ndarray
    threshold: float = 1.0

    @classmethod
    def grow(
        cls, rows: np.ndarray, low: np.ndarray, high: np.ndarray, trees: int = TREES, sample: int = TREE_ROWS, seed: int = 7
    ) -> IsolationForest:
        """Split random samples of ``rows`` at random values between ``low`` and ``high``.

        The bounds span all labelled rows, so cuts also fall where no good
        document lies, and whatever lands there is isolated early.
        """
        random = np.random.default_rng(seed)
        sample = min(sample, len(rows))
        depth = max(1, int(np.ceil(np.log2(max(sample, 2)))))
        nodes = 2 ** (depth + 1) - 1
        feature, cut, leaf = np.full((trees, nodes), -1), np.zeros((trees, nodes)), np.zeros((trees, nodes))
        for tree in range(trees):
            waiting = [(0, 0, rows[random.choice(len(rows), sample, replace=False)], low, high)]
            while waiting:
                node, level, held, least, most = waiting.pop()
                varied = np.flatnonzero(most > least)
                if level == depth or len(held) < 2 or not len(varied):
                    leaf[tree, node] = level + expected_path(np.array(len(held)))
                    continue
                column = random.choice(varied)
                value = random.uniform(least[column], most[column])
                feature[tree, node], cut[tree, node] = column, value
                left, below, above = held[:, column] < value, most.copy(), least.copy()
                below[column] = above[column] = value
                waiting.append((2 * node + 1, level + 1, held[left], least, below))
                waiting.append((2 * node + 2, level + 1, held[~left], above, most))
        return cls(feature, cut, leaf / max(expected_path(np.array(sample)), 1e-9))

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Score in (0, 1]: 0.5 for an average path, higher for shorter ones."""
        total = np.zeros(len(rows))
        every = np.arange(len(rows))
        for feature, cut, leaf in zip(self.feature, self.cut, self.leaf, strict=True):
            node = np.zeros(len(rows), int)
            for _ in range(int(np.log2(len(feature) + 1)) - 1):
                inner = feature[node] >= 0
                node = np.where(inner, 2 * node + 1 + (rows[every, feature[node]] >= cut[node]), node)
            total += leaf[node]
        return 2.0 ** -(total / len(self.feature))


def calibrate(scores: np.ndarray, good: np.ndarray, good_loss: float = GOOD_LOSS) -> float:
    """The lowest anomaly score at which at most ``good_loss`` of the good rows are rejected."""
    ordered = np.sort(scores[good])
    return float(ordered[len(ordered) - 1 - int(good_loss * len(ordered))]) + 1e-9


def labelled_sample(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> DataFrame:
    """``text, quality`` of a fixed choice of at most ``rows`` labelled documents."""
    chosen = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(rows)
    )
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "quality")


def statistics_column(text: Column) -> Column:
    """Counts and ratios of a text as one array of doubles."""

    @F.arrow_udf("array<double>")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            table = np.concatenate(statistics(texts), axis=1)
            offsets = np.arange(0, table.size + 1, table.shape[1], dtype=np.int32)
            yield pa.ListArray.from_arrays(pa.array(offsets), pa.array(table.ravel()))

    return measure(text)


def fit_forest(docs: DataFrame, labels: DataFrame) -> IsolationForest | None:
    """Grow a forest on labelled good documents; none if too few pass the fixed rules."""
    sample = labelled_sample(docs, labels).select(statistics_column(F.col("text")).alias("row"), "quality")
    found = sample.toPandas()
    if not len(found):
        return None
    rows, good = np.stack(found["row"].to_numpy()), found["quality"].to_numpy() == 1
    order = np.lexsort(np.column_stack([rows, good]).T)
    rows, good = rows[order], good[order]
    passed = ~fails_rules(rows[:, : len(COUNTS)])
    rows, good = rows[passed][:, len(COUNTS) :], good[passed]
    if good.sum() < 2:
        return None
    forest = IsolationForest.grow(rows[good], rows.min(axis=0), rows.max(axis=0))
    forest.threshold = calibrate(forest.anomaly(rows), good)
    return forest


def verdict(text: Column, forest: IsolationForest | None) -> Column:
    """Struct of the counts, ``base_failed``, ``anomaly`` and ``kept`` for a text column."""
    fields = ", ".join(f"{name}: bigint" for name in COUNTS)

    @F.arrow_udf(f"struct<{fields}, base_failed: boolean, anomaly: double, kept: boolean>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            counts, ratios = statistics(texts)
            failed = fails_rules(counts)
            anomaly = forest.anomaly(ratios) if forest else np.zeros(len(counts))
            kept = ~failed & (anomaly <= forest.threshold if forest else True)
            columns = [*(pa.array(counts[:, i]) for i in range(len(COUNTS))), *map(pa.array, (failed, anomaly, kept))]
            yield pa.StructArray.from_arrays(columns, names=[*COUNTS, "base_failed", "anomaly", "kept"])

    return judge(text)


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass the fixed rules and look like labelled good ones, all columns unchanged."""
    return docs.where(verdict(F.col("text"), fit_forest(docs, labels))["kept"])


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rule statistics and verdict of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    forest = fit_forest(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    judged = docs.select("doc_id", verdict(F.col("text"), forest).alias("verdict"))
    counts = [F.col(f"verdict.{name}") for name in COUNTS if name != "word_chars"]
    return judged.select(
        "doc_id", counts[0], "verdict.word_chars", *counts[1:], "verdict.base_failed", "verdict.kept", "verdict.anomaly"
    )
