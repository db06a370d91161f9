"""Removal of passages that occur more than once anywhere in a corpus.

Every text is cut into non-overlapping blocks of words, the anchors.  A repeated
window of ``window`` words always holds one whole anchor of its other occurrence,
so probing the anchors with every rolling run of block length finds all repeats.
Hits are then extended: every window of words around a hit is compared with all
other such windows, and the union of the equal ones is the maximal exact repeat.

Probes travel packed: one row holds the probes of a chunk of texts that fall into
one hash range, as byte planes of sorted keys and positions (about six bytes a
word).  Anchors and probes are matched per hash range, so no pair of documents is
ever formed, and a passage in a third of all texts costs one entry an occurrence.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import add_columns, column, documents, hash_ranges, text_rows, with_columns
from .words import Words, blocks, gathered, is_blank_separated

#: Bytes of text whose probes one matching task holds.
TEXT_PER_RANGE = 24 << 20
#: Bytes of text whose probes one task packs together.
TEXT_PER_CHUNK = 5 << 20
#: Low bits that probe keys leave out; a false hit only costs a later comparison.
PROBE_SHIFT = 20

ENTRIES = pa.schema(
    [("bucket", pa.int32()), ("chunk", pa.int64()), ("keys", pa.binary()), ("places", pa.binary()), ("texts", pa.binary())]
)
HITS = pa.schema([("chunk", pa.int64()), ("places", pa.binary()), ("texts", pa.binary())])
PLACES = pa.schema([("row_key", pa.int64()), ("places", pa.binary())])


def ddl(schema: pa.Schema) -> str:
    names = {pa.int32(): "int", pa.int64(): "long", pa.binary(): "binary", pa.string(): "string"}
    return ", ".join(f"{f.name} {names[f.type]}" for f in schema)


def to_planes(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bytes of each value, one byte position after the other."""
    raw = np.ascontiguousarray(values, "<u8").view(np.uint8).reshape(-1, 8)
    return np.ascontiguousarray(raw[:, :width].T).tobytes()


def from_planes(data: bytes, width: int) -> np.ndarray:
    got = np.frombuffer(data, np.uint8).reshape(width, -1)
    out = np.zeros((got.shape[1], 8), np.uint8)
    out[:, :width] = got.T
    return out.view("<u8").ravel()


def _entries(
    chunk: int, row_keys: np.ndarray, first: np.ndarray, keys: np.ndarray, places: np.ndarray,
    anchors: np.ndarray, ranges: int, shift: int,
) -> Iterator[pa.RecordBatch]:
    """A chunk's entries by hash range, and one row that says where its texts begin."""
    order = np.argsort(keys)
    keys = keys[order]
    marked = (places.astype(np.uint64) << np.uint64(1) | anchors.astype(np.uint64))[order]
    bucket = (keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
    bounds = np.searchsorted(bucket, np.arange(ranges + 1, dtype=np.uint64))
    keys >>= np.uint64(shift)
    for b in np.flatnonzero(np.diff(bounds)):
        part = slice(bounds[b], bounds[b + 1])
        row = [int(b)], [chunk], [to_planes(np.diff(keys[part], prepend=np.uint64(0)), 8)], [to_planes(marked[part], 5)], [None]
        yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, ENTRIES)], schema=ENTRIES)
    texts = np.concatenate([row_keys.astype("<i8"), first[:-1].astype("<i8")]).tobytes()
    row = [chunk % ranges], [chunk], [None], [None], [texts]
    yield pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(row, ENTRIES)], schema=ENTRIES)


def _chunk_ids() -> Iterator[int]:
    at = TaskContext.get().partitionId() << 32
    while True:
        yield at
        at += 1


def _probes(block_words: int, ranges: int):
    """Each rolling run of ``block_words`` words; those at whole blocks are anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_bytes = is_blank_separated()
        for chunk, table in zip(_chunk_ids(), gathered(batches, size=TEXT_PER_CHUNK)):
            keys, places, anchors, first, total = [], [], [], [np.zeros(1, np.int64)], 0
            for block in blocks(table.to_batches()):
                words = Words(column(block, "text"), word_bytes)
                starts, found = words.windows(words.hashes(), block_words)
                begin = np.repeat(words.first[:-1], words.counts())[starts]
                keys.append(found)
                places.append(starts + total)
                anchors.append((starts - begin) % block_words == 0)
                first.append(words.first[1:] + total)
                total += len(words.start)
            yield from _entries(
                chunk, column(table, "row_key").to_numpy(), np.concatenate(first), np.concatenate(keys),
                np.concatenate(places), np.concatenate(anchors), ranges, PROBE_SHIFT,
            )

    return run


def _windows(window: int, block_words: int, ranges: int):
    """The windows of words around each hit, all to be compared with each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_bytes = is_blank_separated()
        for chunk, table in zip(_chunk_ids(), gathered(batches, size=TEXT_PER_CHUNK)):
            keys, places, first, total = [], [], [np.zeros(1, np.int64)], 0
            for block in blocks(table.to_batches()):
                words = Words(column(block, "text"), word_bytes)
                starts, found = words.windows(words.hashes(), window)
                hit = np.zeros(len(words.start) + 1, np.int64)
                for at, data in zip(words.first, column(block, "places")):
                    hit[np.frombuffer(data.as_buffer(), "<u4") + at] = 1
                before = np.concatenate([[0], np.cumsum(hit)])
                near = before[starts + window - block_words + 1] > before[starts]
                keys.append(found[near])
                places.append(starts[near] + total)
                first.append(words.first[1:] + total)
                total += len(words.start)
            keys = np.concatenate(keys)
            yield from _entries(
                chunk, column(table, "row_key").to_numpy(), np.concatenate(first), keys,
                np.concatenate(places), np.ones(len(keys), bool), ranges, 0,
            )

    return run


def _match(rows: pa.Table) -> pa.Table:
    """Entries whose key an anchor at another place has, by chunk."""
    chunks, keys, places, texts = (column(rows, n) for n in ("chunk", "keys", "places", "texts"))
    out = [(c, None, t) for c, t in zip(chunks.to_pylist(), texts.to_pylist()) if t is not None]
    entries = []
    for chunk, k, p in zip(chunks, keys, places):
        if k.is_valid:
            marked = from_planes(p.as_buffer(), 5)
            entries.append((chunk.as_py(), np.cumsum(from_planes(k.as_buffer(), 8), dtype=np.uint64), marked))
    if entries:
        anchors, times = np.unique(
            np.concatenate([k[(m & np.uint64(1)).astype(bool)] for _, k, m in entries]), return_counts=True
        )
        for chunk, k, m in entries:
            if not len(anchors):
                break
            at = np.minimum(np.searchsorted(anchors, k), len(anchors) - 1)
            others = times[at] - (m & np.uint64(1)).astype(np.int64)
            hit = (anchors[at] == k) & (others > 0)
            if hit.any():
                out.append((chunk, (m[hit] >> np.uint64(1)).astype("<u4").tobytes(), None))
    return pa.Table.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*out), HITS)] if out else HITS.empty_table().columns, schema=HITS)


def _by_text(rows: pa.Table) -> pa.Table:
    """A chunk's hits, dealt to the texts they lie in and counted from their start."""
    texts = next((t for t in column(rows, "texts").to_pylist() if t is not None), b"")
    hits = [np.frombuffer(p.as_buffer(), "<u4") for p in column(rows, "places") if p.is_valid]
    if not hits or not texts:
        return PLACES.empty_table()
    row_keys, first = np.frombuffer(texts, "<i8").reshape(2, -1)
    hits = np.sort(np.concatenate(hits)).astype(np.int64)
    bounds = np.searchsorted(hits, np.append(first, np.iinfo(np.int64).max))
    own = np.flatnonzero(np.diff(bounds))
    parts = [(hits[bounds[i] : bounds[i + 1]] - first[i]).astype("<u4").tobytes() for i in own]
    return pa.Table.from_arrays([pa.array(row_keys[own]), pa.array(parts, pa.binary())], schema=PLACES)


def _hits(entries: DataFrame) -> DataFrame:
    """Hits of packed entries: row_key, places; one row for each text that has any."""
    found = entries.groupBy("bucket").applyInArrow(_match, ddl(HITS))
    return found.groupBy("chunk").applyInArrow(_by_text, ddl(PLACES)).dropDuplicates(["row_key"])


def _cut(window: int, schema: pa.Schema):
    """Counts, and each text without the words that its repeated windows cover."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_bytes = is_blank_separated()
        for block in blocks(batches):
            words = Words(column(block, "text"), word_bytes)
            change = np.zeros(len(words.start) + 1, np.int64)
            for at, data in zip(words.first, column(block, "places")):
                if data.is_valid:
                    starts = np.frombuffer(data.as_buffer(), "<u4") + at
                    np.add.at(change, starts, 1)
                    np.add.at(change, starts + window, -1)
            keep = np.cumsum(change[:-1]) == 0
            held = np.concatenate([[0], np.cumsum(keep)])[words.first]
            n_words, n_kept = words.counts(), np.diff(held)
            raw = words.data.tobytes()
            spans = list(zip(words.start[keep].tolist(), words.end[keep].tolist()))
            kept = [b" ".join([raw[a:b] for a, b in spans[i:j]]) for i, j in zip(held, held[1:])]
            new = {
                "n_words": n_words,
                "n_removed": n_words - n_kept,
                "kept_text": pa.array(kept, pa.binary()).cast(pa.string()),
                "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept],
            }
            yield with_columns(block, new, schema)

    return run


CUT = "n_words long, n_removed long, kept_text string, kept_sha256 string"


def remove_repeated_passages(
    docs: DataFrame, window: int = 35, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Add ``n_words, n_removed, kept_text, kept_sha256`` to every row.

    Words are runs of anything but space and the control characters 9 to 13.  A
    word is removed if a run of ``window`` words that covers it also starts at any
    other place, in the same text or another.  All occurrences go; windows are
    judged on the input.  ``kept_text`` joins the kept words by single spaces, and
    ``kept_sha256`` is the lower-case hex SHA-256 of its UTF-8 form.

    Null and empty texts have no words and an empty kept text; texts shorter than
    ``window`` words keep all.  Repeated rows are repeats of each other, so they
    lose every window.  Keys may be null or repeated.  Input columns that have one
    of the new names are replaced.
    """
    block_words = (window + 1) // 2
    ranges = hash_ranges(docs, text, TEXT_PER_RANGE)
    rows = text_rows(docs, text, F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`")).alias("row_key"))
    probes = rows.select("row_key", "text").mapInArrow(_probes(block_words, ranges), ddl(ENTRIES))
    near = rows.join(_hits(probes), "row_key").mapInArrow(_windows(window, block_words, ranges), ddl(ENTRIES))
    covered = rows.join(_hits(near), "row_key", "left")
    return add_columns(covered, lambda schema: _cut(window, schema), CUT)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many of its words lie in passages of 35 or more words that
    occur elsewhere too, and the digest of what is left without them."""
    cut = remove_repeated_passages(documents(spark, root).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", "kept_sha256")
