"""Removal of byte strings that occur more than once anywhere in a corpus.

A string of ``window`` bytes is repeated if two suffixes that begin with it stand side by
side in suffix order.  To order suffixes shard by shard and still miss no pair, every
window is dealt by its anchor, the least hash of the short grams inside it: equal windows
have equal anchors.  Neighbouring windows mostly share an anchor, so they travel together
as one stretch of text.

Most stretches never travel.  First only their hashes are counted: an anchor that occurs
in one place can't belong to a repeat, and stretches that occur twice as a whole are repeats
from end to end, of which one copy is enough to compare others with.  What is left, mostly the
edges of copied passages, is put in suffix order, shard by shard (see ``suffixes``).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .suffixes import file_array, suffix_order
from .tables import add_columns, column, documents, stored, text_rows, with_columns
from .words import blocks, mix, range_hashes, utf8_buffer

#: Bytes of a gram; windows with no gram of this length in common are never compared.
GRAM = 64
#: Window starts handled at once; longer texts are taken in overlapping pieces.
PIECE = 1 << 19
#: Bytes of the corpus for each shard; about a fifth of them reach it.
TEXT_PER_SHARD = 16 << 20

_BASE = np.uint64(0x9E3779B97F4A7C13)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    size, least = 1, values
    while size * 2 <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - size :][:n])


def _times(hashes: np.ndarray, wanted: np.ndarray, first: np.ndarray, number: np.ndarray) -> np.ndarray:
    """How often each wanted hash is among so many hashes from its first place on."""
    begins = np.cumsum(number) - number
    places = np.repeat((first - begins).astype(np.int32), number) + np.arange(number.sum(), dtype=np.int32)
    return np.add.reduceat(hashes[places] == np.repeat(wanted, number), begins, dtype=np.int32)


def _stretches(window: int):
    """Runs of windows with one anchor: their text, first place and number, and hashes."""
    byte_values = mix(np.arange(1, 257, dtype=np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = utf8_buffer(column(block, "text"))
            keys = column(block, "row_key").to_numpy()
            for low in range(0, len(data) - window + 1, PIECE):
                part = data[low : low + PIECE + window - 1]
                values = byte_values[part]
                grams = np.arange(len(part) - GRAM + 1)
                hashes = range_hashes(values, grams, grams + GRAM, _BASE)
                anchors = _least(hashes, window - GRAM + 1)
                own = np.searchsorted(offsets, np.arange(low, low + len(anchors)), side="right") - 1
                at = np.flatnonzero(np.arange(low, low + len(anchors)) + window <= offsets[own + 1])
                if not len(at):
                    continue
                begins = np.ones(len(at), bool)
                begins[1:] = (anchors[at[1:]] != anchors[at[:-1]]) | (own[at[1:]] != own[at[:-1]])
                first = at[begins]
                number = np.diff(np.append(np.flatnonzero(begins), len(at)))
                yield pa.RecordBatch.from_pydict({
                    "row_key": keys[own[first]],
                    "start": first + low - offsets[own[first]],
                    "windows": number.astype(np.int32),
                    "anchor": anchors[first].view(np.int64),
                    "periodic": _times(hashes, anchors[first], first, number + window - GRAM) > 1,
                    "content": range_hashes(values, first, first + number + window - 1, _BASE).view(np.int64),
                })

    return run


def _cut_out(window: int):
    """The text of each wanted stretch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            for text, wanted in zip(column(block, "text"), column(block, "wanted").to_pylist()):
                raw = memoryview(text.as_buffer())
                yield pa.RecordBatch.from_pydict({
                    "shard": pa.array([w["shard"] for w in wanted], pa.int64()),
                    "content": pa.array([w["content"] for w in wanted], pa.int64()),
                    "whole": pa.array([w["whole"] for w in wanted], pa.bool_()),
                    "stretch": pa.array([bytes(raw[w["start"] : w["start"] + w["windows"] + window - 1]) for w in wanted], pa.binary()),
                })

    return run


def _repeats(window: int):
    """For each stretch not yet known to be repeated as a whole, its repeated windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, tuple[bool, bytes]] = {}
        for batch in batches:
            rows = zip(*(column(batch, n).to_pylist() for n in ("content", "whole", "stretch")))
            found.update((content, (whole, stretch)) for content, whole, stretch in rows)
        starts = np.cumsum([0, *(len(s) + 1 for _, s in found.values())])
        data = file_array(int(starts[-1]) + 1, np.uint8)
        data[:-1] = 1
        for low, (_, stretch) in zip(starts, found.values()):
            data[low : low + len(stretch)] = np.frombuffer(stretch, np.uint8) + 2
        order, common = suffix_order(data, window)
        near = np.flatnonzero(common >= window)
        again = np.zeros(len(data) + 1, np.int8)
        again[order[near]] = again[order[near - 1]] = 1
        contents, bounds = [], []
        for low, (content, (whole, stretch)) in zip(starts, found.items()):
            windows = again[low : low + len(stretch) - window + 1]
            if not whole and windows.any():
                contents.append(content)
                bounds.append(np.flatnonzero(np.diff(windows, prepend=0, append=0)))
        yield pa.RecordBatch.from_pydict({
            "content": pa.array(contents, pa.int64()), "bounds": pa.array(bounds, pa.list_(pa.int32())),
        })

    return run


def _cut(window: int, schema):
    """Counts, and each text without the bytes that its repeated windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            data, offsets = utf8_buffer(column(block, "text"))
            change = np.zeros(len(data) + 1, np.int32)
            for low, repeats in zip(offsets, column(block, "repeats").to_pylist()):
                for repeat in repeats or ():
                    bounds = np.array(repeat["bounds"]) + repeat["start"] + low
                    np.add.at(change, bounds[::2], 1)
                    np.add.at(change, bounds[1::2] + window - 1, -1)
            gone = np.cumsum(change[:-1]) > 0
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = offsets[offsets < len(data)]
            begins[inner] = gone[inner]
            removed = np.append(0, np.cumsum(gone))[offsets]
            spans = np.append(0, np.cumsum(begins))[offsets]
            kept = [data[a:b][~gone[a:b]].tobytes() for a, b in zip(offsets, offsets[1:])]
            yield with_columns(block, {
                "n_bytes": np.diff(offsets),
                "n_removed": np.diff(removed),
                "n_spans": np.diff(spans),
                "kept_bytes": kept,
                "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
            }, schema)

    return run


CUT = "n_bytes long, n_removed long, n_spans long, kept_bytes binary, kept_sha256 string"


def remove_repeated_bytes(docs: DataFrame, window: int = 400, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Add ``n_bytes, n_removed, n_spans, kept_bytes, kept_sha256`` to every row.

    A byte of a text's UTF-8 form is removed if a string of ``window`` bytes that covers
    it also starts at any other place, in the same text or another; overlaps count.  All
    occurrences go; strings are judged on the input.  ``n_spans`` counts the maximal runs
    removed.  ``kept_bytes`` may begin or end inside a character.  ``window`` must be 64
    or more.

    Null and empty texts have no bytes; texts shorter than ``window`` keep all.  Repeated
    rows are repeats of each other.  Keys may be null or repeated.  Input columns that have
    one of the new names are replaced.
    """
    rows = text_rows(docs, text, F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`")).alias("row_key"))
    texts = rows.select("row_key", "text")
    kinds = "row_key long, start long, windows int, anchor long, periodic boolean, content long"
    stretches = stored(texts.mapInArrow(_stretches(window), kinds), "stretches")

    total = stretches.agg(F.sum("windows")).first()[0] or 0
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // TEXT_PER_SHARD)
    counts = F.count("*").alias("n"), F.max("periodic").alias("within")
    repeated = stretches.groupBy("anchor").agg(*counts).where("n > 1 or within")
    stretches = stored(stretches.join(repeated, "anchor", "left_semi"), "compared-stretches")
    distinct = stretches.groupBy("anchor", "content", "periodic").agg(
        F.min(F.struct("row_key", "start", "windows")).alias("place"), (F.count("*") > 1).alias("whole")
    )
    shared = distinct.groupBy("anchor").agg(*counts).where("n > 1 or within")
    wanted = distinct.join(shared, "anchor", "left_semi").select(
        "place.row_key", F.struct("place.start", "place.windows", "content", "whole", F.pmod("anchor", F.lit(shards)).alias("shard")).alias("one")
    )
    wanted = wanted.groupBy("row_key").agg(F.collect_list("one").alias("wanted"))
    cut_out = texts.join(wanted, "row_key").dropDuplicates(["row_key"]).select("text", "wanted")
    cut_out = cut_out.mapInArrow(_cut_out(window), "shard long, content long, whole boolean, stretch binary")
    partly = cut_out.groupBy("shard").applyInArrow(_repeats(window), "content long, bounds array<int>")

    wholly = distinct.where("whole").select("content", F.array(F.lit(0), "place.windows").alias("bounds"))
    repeats = stretches.join(wholly.union(partly), "content").groupBy("row_key")
    repeats = repeats.agg(F.collect_set(F.struct("start", "bounds")).alias("repeats"))
    return add_columns(rows.join(repeats, "row_key", "left"), lambda schema: _cut(window, schema), CUT)


def repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its bytes lie in strings of 400 or more bytes that occur
    elsewhere too, and the digest of what is left without them."""
    cut = remove_repeated_bytes(documents(spark, root).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
