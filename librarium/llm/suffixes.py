"""Suffix order of a text by induced sorting, with its queues on disk.

A suffix is sampled if it begins a rise after a fall.  The sampled suffixes are ranked
first, by giving names to the stretches between them and then, recursively, to pairs of
names.  The order of all others follows by induction: a suffix whose successor's place
is known waits in the priority queue of its first byte.  The queues are emptied from the
least byte upwards for falling suffixes and from the greatest downwards for rising ones.
Suffixes reach a queue in their final order, so each queue is a stretch of one mapped
file and is read front to back, a batch at a time.

Each entry carries how many bytes it shares with the one before it in the queue: one more
than the least such number between their successors.

Only the first ``most`` bytes of a suffix count; the order of suffixes that share more is
left open.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np

#: Queue entries handled at once.
BATCH = 1 << 19


def file_array(n: int, kind: type) -> np.ndarray:
    """Zeros in a mapped file where Spark keeps its own spill files.

    The file has no name, so it is gone when the array is, however the task ends.
    """
    spill = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0]
    with tempfile.TemporaryFile(dir=spill if os.path.isdir(spill) else None) as file:
        file.truncate(max(n, 1) * np.dtype(kind).itemsize)
        return np.asarray(np.memmap(file, kind, "r+", shape=(max(n, 1),)))[:n]


class Text:
    """A byte text that ends with its only 0, and where its bytes change."""

    def __init__(self, data: np.ndarray):
        self.size = len(data)
        self.data = file_array(self.size + 8, np.uint8)
        self.data[: self.size] = data
        self.words = np.ndarray(self.size, "<u8", self.data, strides=(1,))
        data = self.data[: self.size]
        #: Last places of runs of equal bytes, but for the final 0.
        self.run_ends = np.flatnonzero(data[1:] != data[:-1])
        rises = data[self.run_ends] < data[self.run_ends + 1]
        self.sampled = np.append(self.run_ends[:-1][~rises[:-1] & rises[1:]] + 1, self.size - 1)
        self.counts = np.bincount(data, minlength=256)

    def run(self, at: int) -> int:
        """How often the byte at a place is repeated from there on."""
        i = np.searchsorted(self.run_ends, at)
        return int(self.run_ends[i] - at + 1) if i < len(self.run_ends) else 1

    def shared(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Number of bytes that suffixes a and b have in common, up to ``most`` at least."""
        out, active, offset = most.astype(np.int32), np.arange(len(a)), 0
        while len(active):
            apart = self.words[a[active] + offset] ^ self.words[b[active] + offset]
            differ = apart != 0
            lowest = apart[differ] & -apart[differ]
            out[active[differ]] = offset + (np.frexp(lowest.astype(float))[1] - 1) // 8
            offset += 8
            active = active[~differ]
            active = active[most[active] > offset]
        return out


class Queues:
    """One queue for each first byte, filled upwards or downwards."""

    def __init__(self, text: Text, order: np.ndarray, common: np.ndarray | None, down: bool):
        self.text, self.order, self.common, self.down = text, order, common, down
        ends = np.cumsum(text.counts)
        #: Where each queue's next entry goes.
        self.next = ends - 1 if down else ends - text.counts
        #: Least number of shared bytes since a queue's last entry; -1: it has none.
        self.least = np.full(256, -1, np.int64)

    def push_before(self, found: np.ndarray, shared: np.ndarray | None, first: int, last: int) -> None:
        """Queue the suffixes one byte longer than ``found`` that begin with first..last."""
        before = found - 1
        begin = self.text.data[before]
        at = np.flatnonzero((found > 0) & (begin >= first) & (begin <= last))
        at = at[np.argsort(begin[at], kind="stable")]
        queue = begin[at].astype(np.int64)
        heads = np.flatnonzero(np.diff(queue, prepend=-1))
        sizes, own = np.diff(np.append(heads, len(queue))), queue[heads]
        step = np.arange(len(at)) - np.repeat(heads, sizes)
        place = self.next[queue] + (-step if self.down else step)
        self.order[place] = before[at]
        self.next[own] += -sizes if self.down else sizes
        if self.common is None or not len(found):
            return
        open_end = np.append(shared, [np.iinfo(np.int32).max] * 2)
        before_all, self.least = self.least, np.minimum(self.least, shared.min())
        if len(at):
            start = np.append(0, at[:-1] + 1)
            start[heads] = 0
            least = np.minimum.reduceat(open_end, np.stack([start, at + 1], 1).ravel())[::2]
            least[heads] = np.minimum(least[heads], before_all[own])
            self.common[place + self.down] = least + 1
            after = at[heads + sizes - 1] + 1
            rest = np.stack([after, np.full(len(after), len(found) + 1)], 1).ravel()
            self.least[own] = np.minimum.reduceat(open_end, rest)[::2]


def induced(text: Text, samples: np.ndarray, shared: np.ndarray | None) -> tuple[np.ndarray, np.ndarray | None]:
    """All suffixes in order, from the sampled ones in order of at least their first byte.

    ``shared`` has the bytes that each sample shares with the one before it; if given,
    the second result has them for all suffixes."""
    order = file_array(text.size, np.int32)
    common = None if shared is None else file_array(text.size + 1, np.int32)
    starts = np.append(0, np.cumsum(text.counts))
    own = np.searchsorted(text.data[samples], np.arange(257))

    def seam(falling: int, rising: int) -> int:
        return min(text.run(falling), text.run(rising))

    falls = Queues(text, order, common, down=False)
    for byte in np.flatnonzero(text.counts):
        low = starts[byte]
        while low < falls.next[byte]:
            high = min(falls.next[byte], low + BATCH)
            falls.push_before(order[low:high], None if common is None else common[low:high], byte, 255)
            low = high
        for a in range(own[byte], own[byte + 1], BATCH):
            part = slice(a, min(a + BATCH, own[byte + 1]))
            near = None
            if common is not None:
                near = shared[part].copy()
                if a == own[byte]:
                    near[0] = seam(order[low - 1], samples[a]) if low > starts[byte] else 0
            falls.push_before(samples[part], near, byte + 1, 255)

    rises = Queues(text, order, common, down=True)
    order[0] = text.size - 1
    for byte in np.flatnonzero(text.counts)[:0:-1]:
        high, least = starts[byte + 1], falls.next[byte]
        while high > rises.next[byte] + 1:
            low = max(rises.next[byte] + 1, high - BATCH)
            near = None if common is None else common[low + 1 : high + 1][::-1]
            rises.push_before(order[low:high][::-1], near, 1, byte)
            high = low
        if common is not None and starts[byte] < least < starts[byte + 1]:
            common[least] = seam(order[least - 1], order[least])
        for high in range(least, starts[byte], -BATCH):
            low = max(high - BATCH, starts[byte])
            near = None if common is None else common[low + 1 : high + 1][::-1]
            rises.push_before(order[low:high][::-1], near, 1, byte - 1)
    return order, common


def ranked(names: np.ndarray, span: int, most: int) -> np.ndarray:
    """Ranks of the suffixes of a sequence of names, each of which covers ``span`` bytes at
    least; pairs of names become names until all differ or cover ``most`` bytes."""
    step = 1
    while step * span < most and names.max() + 1 < len(names):
        pairs = names * (len(names) + 1)
        pairs[:-step] += names[step:] + 1
        names = np.unique(pairs, return_inverse=True)[1]
        step *= 2
    return names


def suffix_order(data: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all suffixes in ascending order of their first ``most`` bytes, and how many
    bytes each shares with the one before it (``most`` or more: any such number).

    ``data`` are bytes from 1 to 255 with a 0 at the end."""
    text = Text(data)
    samples = text.sampled
    rough = samples[np.argsort(text.data[samples], kind="stable")]
    order, _ = induced(text, rough, None)
    is_sample = np.zeros(text.size, bool)
    is_sample[samples] = True
    stretches = order[is_sample[order]]
    length = np.zeros(text.size, np.int32)
    length[samples] = np.diff(samples, append=text.size) + 1
    lengths = length[stretches]
    alike = lengths[1:] == lengths[:-1]
    alike[alike] = text.shared(stretches[1:][alike], stretches[:-1][alike], lengths[1:][alike]) >= lengths[1:][alike]
    names = np.empty(text.size, np.int64)
    names[stretches] = np.cumsum(np.append(0, ~alike))
    samples = samples[np.argsort(ranked(names[samples], 2, most), kind="stable")]
    shared = np.zeros(len(samples), np.int32)
    shared[1:] = text.shared(samples[1:], samples[:-1], np.full(len(samples) - 1, most))
    order, common = induced(text, samples, shared)
    return order, common[: text.size]
