"""Packing tokenized documents into as few fixed-length sequences as possible.

Only lengths matter for the plan, and there are at most ``capacity`` different ones,
so it is made from a histogram of fixed size at any number of documents.  Longest
first, each length is completed to full sequences by one, two or three other lengths
that fill its gap exactly, as often as the counts allow.  What is left goes to the
fullest sequence it fits into.  The plan is then dealt to the pieces by their number
among those of equal length; no document's text or ids are ever moved.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .pretokens import IdCache, PreTokenizer, read_tokenizer
from .tables import bounded_batches, column, documents, stored
from .words import blocks

#: One sequence layout: (length, copies) in order, and how many sequences have it.
Layout = tuple[list[tuple[int, int]], int]


def _complement(free: np.ndarray, gap: int) -> list[int] | None:
    """One, two or three lengths with pieces left that add up to the gap exactly."""
    if gap < len(free) and free[gap]:
        return [gap]

    def pair(total: int) -> list[int] | None:
        low = np.arange(max(1, total - len(free) + 1), total // 2 + 1)
        fits = np.flatnonzero((free[low] > 0) & (free[total - low] > 0) & ((low * 2 < total) | (free[low] > 1)))
        return [int(total - low[fits[0]]), int(low[fits[0]])] if len(fits) else None

    if found := pair(gap):
        return found
    for longest in np.flatnonzero(free[: max(0, gap - 1)])[::-1]:
        if 3 * longest < gap:
            return None
        free[longest] -= 1
        rest = pair(int(gap - longest))
        free[longest] += 1
        if rest:
            return [int(longest), *rest]
    return None


def plan_layouts(counts: np.ndarray, capacity: int) -> list[Layout]:
    """Layouts that use up ``counts[length]`` pieces of each length."""
    free = counts.astype(np.int64).copy()
    done: list[Layout] = []
    left = np.zeros_like(free)
    for length in range(capacity, 0, -1):
        while free[length]:
            if length == capacity:
                done.append(([(length, 1)], int(free[length])))
                free[length] = 0
                break
            free[length] -= 1
            found = _complement(free, capacity - length)
            free[length] += 1
            if not found:
                left[length], free[length] = free[length], 0
                break
            items = defaultdict(int)
            for size in (length, *found):
                items[size] += 1
            times = min(int(free[size]) // n for size, n in items.items())
            for size, n in items.items():
                free[size] -= n * times
            done.append((sorted(items.items(), reverse=True), times))
    # Best fit for the rest: the fullest open sequences take the longest pieces.
    open_by_gap: dict[int, list[Layout]] = defaultdict(list)
    gaps = np.zeros(capacity + 1, bool)

    def put(layout: list[tuple[int, int]], times: int, gap: int) -> None:
        if times and gap:
            open_by_gap[gap].append((layout, times))
            gaps[gap] = True
        elif times:
            done.append((layout, times))

    for length in range(capacity, 0, -1):
        more = int(left[length])
        while more:
            fits = np.flatnonzero(gaps[length:])
            if len(fits):
                gap = int(fits[0]) + length
                layout, times = open_by_gap[gap].pop()
                gaps[gap] = bool(open_by_gap[gap])
            else:
                gap, layout, times = capacity, [], more
            copies = min(gap // length, more)
            used = min(times, more // copies)
            put([*layout, (length, copies)], used, gap - length * copies)
            if layout:
                put(layout, times - used, gap)
            more -= used * copies
    return done + [layout for group in open_by_gap.values() for layout in group]


def _places(layouts: list[Layout], capacity: int) -> np.ndarray:
    """Runs of pieces by (length, number): their start key, first sequence, copies in
    each sequence and offset there."""
    runs, taken, sequence = [], np.zeros(capacity + 1, np.int64), 0
    for items, times in layouts:
        offset = 0
        for length, copies in items:
            runs.append((length << 40 | int(taken[length]), sequence, copies, offset))
            taken[length] += copies * times
            offset += length * copies
        sequence += times
    return np.array(sorted(runs), np.int64).reshape(-1, 4).T


PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
     ("task", pa.int32()), ("number", pa.int64())]
)


def _pieces(source, end_id: int, capacity: int, with_ids: bool):
    """Pieces of each text's ids, numbered by length within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = IdCache(PreTokenizer(source.value))
        task, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        end = np.array([end_id], np.int32)
        for block in blocks(batches):
            ids, bounds = cache.encode(column(block, "text").fill_null("").to_pylist())
            rows, kept = [], []
            for doc, a, b in zip(column(block, "doc_id").to_pylist(), bounds.tolist(), bounds[1:].tolist()):
                own = np.concatenate([ids[a:b], end]).astype("<i4", copy=False)
                for piece, start in enumerate(range(0, len(own), capacity)):
                    part = own[start : start + capacity]
                    rows.append((doc, piece, start, len(part), zlib.crc32(part), task, int(seen[len(part)])))
                    seen[len(part)] += 1
                    if with_ids:
                        kept.append(part)
            arrays = [pa.array(v, f.type) for v, f in zip(zip(*rows), PIECES)]
            names = PIECES.names
            if with_ids:
                arrays, names = [*arrays, pa.array(kept, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    return run


def _deal(runs):
    """The sequence and offset of each piece, by its number among equal lengths."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        begins, sequences, copies, offsets = runs.value
        for batch in batches:
            if not batch.num_rows:
                continue
            length, number = column(batch, "length").to_numpy(), column(batch, "number").to_numpy()
            at = np.searchsorted(begins, length << 40 | number, side="right") - 1
            inside = number - (begins[at] & (1 << 40) - 1)
            rest = [(n, column(batch, n)) for n in batch.schema.names if n != "number"]
            new = sequences[at] + inside // copies[at], offsets[at] + inside % copies[at] * length
            yield pa.RecordBatch.from_arrays(
                [c for _, c in rest] + [pa.array(v) for v in new], names=[n for n, _ in rest] + ["sequence_id", "offset"]
            )

    return run


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, with_ids: bool = False
) -> DataFrame:
    """Place every document's token ids in sequences of at most ``capacity`` ids.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.  A
    document is its ids by the tokenizers JSON file ``tokenizer``, then ``end_id``.
    Only documents longer than ``capacity`` are cut, into full pieces and a rest.
    Returns a row for each piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``, and its ``ids`` if asked; pieces of a sequence follow
    each other without gaps.  ``ids_crc32`` is over little-endian 32-bit ids.

    Null and empty texts are one piece that holds only ``end_id``.  Repeated rows
    and null ids are documents of their own.  An empty table gives no pieces.
    """
    bounded_batches(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    source = context.broadcast(read_tokenizer(tokenizer))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    kind = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, number long"
    kind += ", ids array<int>" if with_ids else ""
    pieces = stored(texts.mapInArrow(_pieces(source, end_id, capacity, with_ids), kind), "pieces")

    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_task.groupBy("length").agg(F.sum("n")).collect():  # at most one row for each length
        counts[length] = n
    runs = context.broadcast(_places(plan_layouts(counts, capacity), capacity))

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "task"]).withColumn("number", F.col("number") + F.col("before"))
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]
    kind = "doc_id long, piece int, start long, length long, ids_crc32 long, " + "ids array<int>, " * with_ids
    return numbered.select(*columns, "number").mapInArrow(_deal(runs), kind + "sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Where each document's tokens lie in training sequences of 4,096 tokens."""
    return pack_documents(documents(spark, root), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
