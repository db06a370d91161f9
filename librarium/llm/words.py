"""Vectorized word splitting and hashing of whole Arrow text columns.

A block of texts is one UTF-8 byte buffer plus offsets.  Words are maximal runs
of the bytes a word class accepts; hashes of words and of runs of consecutive
words are differences of running sums of a polynomial modulo 2**64, so every
window of any length costs the same few operations.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a single longer text is one block of its own.
BLOCK_BYTES = 1 << 18

_BASE = np.uint64(0x9E3779B97F4A7C13)
_STEP = np.uint64(0xD1342543DE82EF9B)


def is_blank_separated() -> np.ndarray:
    """Word bytes of [^\\x20\\x09-\\x0D]+."""
    table = np.ones(256, bool)
    table[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
    return table


def is_alphanumeric() -> np.ndarray:
    """Word bytes of [^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+ once A-Z are lower-cased."""
    table = np.zeros(256, bool)
    table[0x30:0x3A] = table[0x41:0x5B] = table[0x61:0x7B] = table[0x80:] = True
    return table


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 bits of the result (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    return h


@lru_cache(4)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def _power_table(base: np.uint64, n: int) -> np.ndarray:
    """At least n powers; tables for a single very long text are not kept."""
    if n > 2 * BLOCK_BYTES:
        return _powers.__wrapped__(int(base), n)
    return _powers(int(base), 1 << max(16, int(n).bit_length()))


def _inverse(base: np.uint64) -> np.uint64:
    return np.uint64(pow(int(base), -1, 1 << 64))


@lru_cache(2)
def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        values[0x41:0x5B] = values[0x61:0x7B]
    return values


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: np.uint64) -> np.ndarray:
    """Position-independent hash of values[start:end] for each pair of bounds."""
    n = len(values)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _power_table(base, n)[:n], out=sums[1:])
    found = (sums[ends] - sums[starts]) * _power_table(_inverse(base), n)[starts]
    return mix(found + (ends - starts).astype(np.uint64) * np.uint64(0xA0761D6478BD642F))


class Words:
    """The words of a block of texts.

    ``first[i]:first[i + 1]`` are the words of text i; ``start`` and ``end`` are
    their byte bounds in ``data``.  A null text has no words.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray):
        self.data, self.offsets = utf8_buffer(texts)
        n = len(self.data)
        inside = word_bytes[self.data]
        begins, ends = inside.copy(), inside.copy()
        begins[1:] &= ~inside[:-1]
        ends[:-1] &= ~inside[1:]
        edges = self.offsets[(self.offsets > 0) & (self.offsets < n)]
        begins[edges] = inside[edges]
        ends[edges - 1] = inside[edges - 1]
        self.start = np.flatnonzero(begins)
        self.end = np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of each word, with A-Z lower-cased if asked."""
        return range_hashes(_byte_values(lower)[self.data], self.start, self.end, _BASE)

    def windows(self, word_hashes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all windows of so many words inside one text, and their hashes."""
        n = len(word_hashes)
        last = np.repeat(self.first[1:], self.counts())
        starts = np.flatnonzero(np.arange(n) + length <= last)
        return starts, range_hashes(word_hashes, starts, starts + length, _STEP)


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string array and the n + 1 offsets of its texts; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def return_memory() -> None:
    """Give the system back what this process has freed.

    Spark keeps Python workers for later tasks, and what each of them holds on to adds up."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def blocks(
    batches: Iterator[pa.RecordBatch], text: str = "text", size: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of the batches in pieces of about ``size`` bytes of text."""
    return_memory()
    for batch in batches:
        if not batch.num_rows:
            continue
        _, offsets = utf8_buffer(batch.column(batch.schema.get_field_index(text)))
        at = 0
        while at < batch.num_rows:
            upto = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, side="right")) - 1)
            yield batch.slice(at, upto - at)
            at = upto
    return_memory()


def gathered(
    batches: Iterator[pa.RecordBatch], text: str = "text", size: int = 32 << 20
) -> Iterator[pa.Table]:
    """Runs of consecutive blocks with about ``size`` bytes of text together."""
    held, total = [], 0
    for block in blocks(batches, text):
        held.append(block)
        total += block.nbytes
        if total >= size:
            yield pa.Table.from_batches(held)
            held, total = [], 0
    if held:
        yield pa.Table.from_batches(held)
