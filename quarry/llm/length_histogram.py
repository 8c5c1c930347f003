"""Exact token totals for every context limit from one histogram of encoded lengths.

Documents are encoded once and counted by length.  Sums over the longer and the
shorter lengths then answer, for every limit at once, how many documents and
tokens fit, how many tokens remain if longer documents are cut, and which share
of the documents is no longer (the quantile).

Null and empty texts have length 0.  An empty table gives an empty histogram.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

RANKS = "byte_bpe_50k.tiktoken"
#: How byte-pair encoders of this family cut a text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space of this length is encoded by itself, which gives the same tokens: the split
#: pattern makes it one piece, less its last character if a word follows, but needs memory for each character.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")
#: Lengths are summed within blocks of this many, then over blocks.
BLOCK = 1024


@cache
def encoder(path: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer in a rank file, loaded once per process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def token_count(text: str, path: str) -> int:
    """Number of tokens of a whole text, with white space of any length."""
    encode, count, begin = encoder(path).encode_to_numpy, 0, 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        count += len(encode(text[begin : space.start()], disallowed_special=()))
        count += len(encoder(path, r"(?s:.+)").encode_to_numpy(text[space.start() : end], disallowed_special=()))
        begin = end
    return count + len(encode(text[begin:], disallowed_special=()))


def encoded_length(text: Column, ranks_path: str | None = None) -> Column:
    """Number of tokens of a whole text.

    ``ranks_path`` is a rank file that every executor can read; by default it is
    found in the executors' ``TOKENIZER_DIR``.
    """

    @F.arrow_udf("bigint")
    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
        for texts in batches:
            yield pa.array((token_count(text.as_py() or "", path) for text in texts), pa.int64())

    return measure(text)


def length_histogram(lengths: DataFrame) -> DataFrame:
    """Totals for every length in ``lengths.length``, each read as a context limit.

    ``documents`` and ``tokens`` count those of just this length,
    ``documents_within`` and ``tokens_within`` those up to it, ``tokens_cut`` all
    tokens left when longer documents are cut to it, and ``quantile`` is the share
    of documents up to it.
    """
    checkpoint_dir(lengths.sparkSession)
    # The counts are read twice, and texts must be encoded only once.
    counts = lengths.groupBy("length").agg(F.count("*").alias("documents")).checkpoint()
    counts = counts.withColumns(
        {"tokens": F.col("length") * F.col("documents"), "block": F.floor(F.col("length") / BLOCK)}
    )
    blocks = counts.groupBy("block").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
    shorter = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    longer = Window.orderBy("block").rowsBetween(1, Window.unboundedFollowing)
    blocks = blocks.select(
        "block",
        F.coalesce(F.sum("d").over(shorter), F.lit(0)).alias("documents_before"),
        F.coalesce(F.sum("t").over(shorter), F.lit(0)).alias("tokens_before"),
        F.coalesce(F.sum("d").over(longer), F.lit(0)).alias("documents_after"),
    )
    up_to = Window.partitionBy("block").orderBy("length").rowsBetween(Window.unboundedPreceding, 0)
    beyond = Window.partitionBy("block").orderBy("length").rowsBetween(1, Window.unboundedFollowing)
    above = F.col("documents_after") + F.coalesce(F.sum("documents").over(beyond), F.lit(0))
    summed = counts.join(blocks, "block").select(
        "length",
        "documents",
        "tokens",
        (F.col("documents_before") + F.sum("documents").over(up_to)).alias("documents_within"),
        (F.col("tokens_before") + F.sum("tokens").over(up_to)).alias("tokens_within"),
        above.alias("documents_above"),
    )
    return summed.select(
        "length",
        "documents",
        "tokens",
        "documents_within",
        "tokens_within",
        (F.col("tokens_within") + F.col("length") * F.col("documents_above")).alias("tokens_cut"),
        (F.col("documents_within") / (F.col("documents_within") + F.col("documents_above"))).alias("quantile"),
    )


def document_lengths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Length histogram of all documents."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return length_histogram(docs.select(encoded_length(F.col("text")).alias("length")))
