"""Words and windows of whole Arrow text batches as numpy arrays.

A word is a maximal run of characters other than the ASCII white space
``\\x20`` and ``\\x09``-``\\x0D``.  All delimiters are single bytes, so words are
found on the UTF-8 bytes of many documents at once.  Hashes are 64-bit
polynomial hashes taken from prefix sums: a word or a window of any length
costs the same few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTES = b"\x20\x09\x0a\x0b\x0c\x0d"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_ODD = np.uint64(0xBF58476D1CE4E5B9)
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def byte_table(members: bytes) -> np.ndarray:
    """A 256-entry lookup that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


IS_SPACE = byte_table(SPACE_BYTES)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _ODD
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def powers(base: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``count`` powers of an odd base and of its inverse, modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known[0]) < count:
        size = 1 << max(16, int(count - 1).bit_length())
        inverse = pow(base, -1, 1 << 64)
        made = []
        for factor in (base, inverse):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            made.append(np.cumprod(steps))
        known = _powers[base] = (made[0], made[1])
    return known[0][:count], known[1][:count]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Hash of ``values[start:end]`` for every range, equal for equal contents."""
    up, down = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def count_within(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marks are set between each pair of neighbouring bounds."""
    return np.diff(np.searchsorted(np.flatnonzero(marks), bounds))


@dataclass
class TextSlice:
    """Some consecutive texts of a batch: their bytes and where each begins."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Byte positions at which words start and end."""
        inside = ~IS_SPACE[self.data]
        before = np.zeros(len(inside) + 1, bool)
        before[1:] = inside
        after = np.zeros(len(inside) + 1, bool)
        after[:-1] = inside
        before[self.offsets] = False
        after[self.offsets] = False
        return np.flatnonzero(inside & ~before[:-1]), np.flatnonzero(inside & ~after[1:]) + 1

    @cached_property
    def bounds(self) -> np.ndarray:
        """Index of each text's first word, and the number of all words at the end."""
        return np.searchsorted(self.spans[0], self.offsets)

    @cached_property
    def owner(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self)), np.diff(self.bounds))

    def word_hashes(self, data: np.ndarray | None = None) -> np.ndarray:
        """One hash per word, of ``data`` in place of the bytes themselves if given."""
        return range_hashes(_BYTE_VALUES[self.data if data is None else data], *self.spans)

    def line_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Hash and text index of every line that holds a word."""
        breaks = np.flatnonzero(self.data == 10)
        starts = np.sort(np.concatenate([self.offsets[:-1], breaks + 1]))
        ends = np.sort(np.concatenate([self.offsets[1:], breaks]))
        filled = np.searchsorted(self.spans[0], ends) > np.searchsorted(self.spans[0], starts)
        starts, ends = starts[filled], ends[filled]
        return range_hashes(_BYTE_VALUES[self.data], starts, ends), np.searchsorted(self.offsets, starts, "right") - 1

    def windows(self, hashes: np.ndarray, width: int, base: int = _BASE) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every window of ``width`` words inside one text."""
        first = np.arange(max(0, len(hashes) - width + 1))
        first = first[self.owner[first] == self.owner[first + width - 1]]
        return first, range_hashes(hashes, first, first + width, base)


def covered(starts: np.ndarray, width: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a window of ``width`` words at one of the starts."""
    steps = np.bincount(starts, minlength=count + 1)[: count + 1]
    steps[width:] -= np.bincount(starts, minlength=count + 1)[: count + 1 - width] if count >= width else 0
    return np.cumsum(steps)[:count] > 0


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a batch into slices of about ``limit`` bytes; a longer text is a slice of its own.

    Null texts count as empty.  Working by slices keeps the arrays small
    whatever the batch holds.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1)
        last = min(last, len(texts))
        yield TextSlice(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        first = last
