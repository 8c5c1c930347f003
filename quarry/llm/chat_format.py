"""Render conversations with a template and mask the tokens to learn from.

A conversation is written as one string and encoded once with character offsets.
The spans of the assistant's texts and the spans of the tokens are both sorted, so
the tokens of a text are found by binary search.

Control strings start with ``<|``.  Inside roles and texts a backslash is put
between ``<`` (with any backslashes after it) and ``|``, which removing one
backslash undoes, so nobody can write a control string and every text can be read
back.  Control strings are tokens of their own: no token crosses a text's border.

Rows of a conversation are ordered by turn (null first), then role and text.  Null
roles and texts count as empty, and rows without a conversation id form one
conversation.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

VOCABULARY = "byte_bpe_50k.json"
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
LEARNED_ROLE = "assistant"

_UNSAFE = re.compile(r"<(\\*)\|")
_ESCAPED = re.compile(r"<\\(\\*)\|")
_TURN = re.compile(re.escape(TURN) + "(.*?)" + re.escape(TEXT) + "(.*?)" + re.escape(END), re.DOTALL)


def escape(text: str) -> str:
    """The text without control strings."""
    return _UNSAFE.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    """The text that ``escape`` was given."""
    return _ESCAPED.sub(r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, list[tuple[int, int]]]:
    """The formatted conversation, and where the texts to learn from lie in it."""
    parts, spans, length = [], [], 0
    for role, text in turns:
        head, body = TURN + escape(role) + TEXT, escape(text)
        length += len(head)
        if role == LEARNED_ROLE and body:
            spans.append((length, length + len(body)))
        length += len(body) + len(END)
        parts += [head, body, END]
    return "".join(parts), spans


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


@cache
def tokenizer(path: str) -> Tokenizer:
    """The tokenizer in a file with the control strings added, loaded once per process."""
    loaded = Tokenizer.from_file(path)
    loaded.add_tokens([AddedToken(control, normalized=False) for control in (TURN, TEXT, END)])
    return loaded


def loss_mask(offsets: np.ndarray, spans: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens lie in a span; ``offsets`` has a row (start, end) per token, in order."""
    mask = np.zeros(len(offsets), bool)
    if spans:
        starts, ends = np.array(spans).T
        first = np.searchsorted(offsets[:, 1], starts, "right")
        last = np.searchsorted(offsets[:, 0], ends, "left")
        for a, b in zip(first, last, strict=True):
            mask[a:b] = True
    return mask


def masked_text(formatted: str, starts: np.ndarray, ends: np.ndarray, mask: np.ndarray) -> list[str]:
    """The runs of text under the mask; characters that several tokens share count once."""
    runs: list[list[int]] = []
    for start, end in zip(starts[mask], ends[mask], strict=True):
        if runs and start <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], end)
        else:
            runs.append([start, end])
    return [formatted[start:end] for start, end in runs]


FORMATTED = (
    "struct<formatted: string, token_ids: array<int>, token_starts: array<int>, token_ends: array<int>,"
    " loss_mask: array<boolean>>"
)


def format_turns(turns: Column, vocabulary_path: str | None = None) -> Column:
    """Formatted text, tokens with offsets, and loss mask of an array of (role, text) structs.

    ``vocabulary_path`` is a tokenizer file that every executor can read; by default
    it is found in the executors' ``TOKENIZER_DIR``.
    """

    @F.arrow_udf(FORMATTED)
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = tokenizer(vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).encode
        kind = pa.list_(pa.int32())
        for batch in batches:
            texts, ids, starts, ends, masks = [], [], [], [], []
            for conversation in batch:
                text, spans = render([(turn["role"], turn["text"]) for turn in conversation.as_py()])
                encoded = encode(text, add_special_tokens=False)
                offsets = np.array(encoded.offsets, np.int32).reshape(-1, 2)
                texts.append(text)
                ids.append(np.array(encoded.ids, np.int32))
                starts.append(offsets[:, 0])
                ends.append(offsets[:, 1])
                masks.append(loss_mask(offsets, spans))
            columns = [pa.array(texts, pa.string()), *(pa.array(x, kind) for x in (ids, starts, ends))]
            yield pa.StructArray.from_arrays(
                [*columns, pa.array(masks, pa.list_(pa.bool_()))],
                names=["formatted", "token_ids", "token_starts", "token_ends", "loss_mask"],
            )

    return run(turns)


def format_conversations(rows: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """One row per conversation of ``conv_id, turn, role, text``, ready to train on."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    turns = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return grouped.select("conv_id", format_turns(turns, vocabulary_path).alias("out")).select("conv_id", "out.*")


def read_back(formatted: Column, starts: Column, ends: Column, mask: Column) -> Column:
    """Digests of the turns in a formatted text and of the text under its loss mask."""

    @F.arrow_udf("struct<n_turns: bigint, turns_sha256: string, loss_chars: bigint, loss_sha256: string>")
    def run(formatted: pa.Array, starts: pa.Array, ends: pa.Array, mask: pa.Array) -> pa.Array:
        columns: tuple[list, ...] = ([], [], [], [])
        for text, *tokens in zip(formatted, starts, ends, mask, strict=True):
            turns = read_turns(text.as_py())
            said = "".join(f"{role}\n{words}\n" for role, words in turns)
            spans = [column.values.to_numpy(zero_copy_only=False) for column in tokens]
            learned = "".join(map(unescape, masked_text(text.as_py(), *spans)))
            digests = [hashlib.sha256(part.encode()).hexdigest() for part in (said, learned)]
            for column, value in zip(columns, (len(turns), digests[0], len(learned), digests[1]), strict=True):
                column.append(value)
        return pa.StructArray.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()),
             pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.string())],
            names=["n_turns", "turns_sha256", "loss_chars", "loss_sha256"],
        )

    return run(formatted, starts, ends, mask)


def conversation_digests(rows: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Per conversation, what its formatted text and the tokens to learn from say when read back."""
    out = format_conversations(rows, vocabulary_path)
    digests = read_back(F.col("formatted"), F.col("token_starts"), F.col("token_ends"), F.col("loss_mask"))
    return out.select("conv_id", digests.alias("digests"), F.length("formatted").cast("long").alias("formatted_chars")).select(
        "conv_id", "digests.*", "formatted_chars"
    )
