"""Compression of vectors to short codes by product quantization.

A vector's components become integers, and the vector is cut into equal parts.  Each
part position has a codebook; a part is stored as the number of its nearest entry, so
64 floats shrink to 16 small numbers.  All arithmetic is exact, so results don't depend
on how Spark deals the rows.

Nearest entries are found on a trie of the distinct parts: parts that begin alike share
the distances that their common components add up to, for all entries at once, and equal
parts share one leaf.  The trie is walked depth first, subtree by subtree, so no more
than one subtree's distances are held.  Every task builds tries over its own rows; only
sums and counts per entry are shuffled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

from ..sources.tables import read_table
from .tables import column, stored

#: Distinct parts whose distances are held at once.
SUBTREE = 4096
#: Rows that share a trie.
ROWS = 1 << 15
#: Integer components are held within these bounds, so that sums of squares fit 64 bits.
LARGEST = 1 << 28


@dataclass
class Codebooks:
    """``entries[part, entry]`` are integer components."""

    entries: np.ndarray

    @property
    def length(self) -> int:
        return self.entries.shape[0] * self.entries.shape[2]

    def sha256(self) -> str:
        """Digest of all components in order, as decimals with commas between."""
        return hashlib.sha256(",".join(map(str, self.entries.ravel().tolist())).encode()).hexdigest()


def integers(vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of the usable vectors, and their components as floor(256 * x)."""
    places = np.flatnonzero(pc.equal(pc.list_value_length(vectors), length).fill_null(False).to_numpy(zero_copy_only=False))
    values = vectors.take(pa.array(places)).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, length)
    finite = np.isfinite(values).all(axis=1)
    return places[finite], np.clip(np.floor(values[finite] * 256), -LARGEST, LARGEST).astype(np.int64)


class PartTrie:
    """The distinct parts of some vectors in lexicographic order."""

    def __init__(self, parts: np.ndarray):
        order = np.lexsort(parts.T[::-1])
        rows = parts[order]
        differs = np.ones(rows.shape, bool)
        differs[1:] = np.logical_or.accumulate(rows[1:] != rows[:-1], axis=1)
        first = differs[:, -1]
        self.leaves = rows[first]
        #: begins[i, d]: leaf i is the first with its first d + 1 components.
        self.begins = differs[first]
        self.times = np.diff(np.append(np.flatnonzero(first), len(rows)))
        self.leaf_of = np.empty(len(rows), np.int64)
        self.leaf_of[order] = np.cumsum(first) - 1

    def nearest(self, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each leaf's nearest entry, the first among equals, and its squared distance."""
        codes = np.empty(len(self.leaves), np.int64)
        errors = np.empty(len(self.leaves), np.int64)

        def walk(low: int, high: int, depth: int, shared: np.ndarray) -> None:
            if high - low > SUBTREE:
                children = low + np.flatnonzero(self.begins[low:high, depth])
                for a, b in zip(children, np.append(children[1:], high)):
                    walk(a, b, depth + 1, shared + (self.leaves[a, depth] - book[:, depth]) ** 2)
                return
            node = np.zeros(high - low, np.int64)
            sums = shared[None]
            for d in range(depth, book.shape[1]):
                begins = self.begins[low:high, d].copy()
                begins[0] = True
                at = np.flatnonzero(begins)
                sums = sums[node[at]] + (self.leaves[low + at, d, None] - book[:, d]) ** 2
                node = np.cumsum(begins) - 1
            sums = sums[node]
            codes[low:high] = sums.argmin(axis=1)
            errors[low:high] = sums.min(axis=1)

        if len(self.leaves):
            walk(0, len(self.leaves), 0, np.zeros(len(book), np.int64))
        return codes, errors


def _gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def vector_length(vectors: DataFrame, parts: int, vector: str) -> int:
    """The most common vector length that ``parts`` divides, the least among equals."""
    lengths = vectors.groupBy(F.size(f"`{vector}`").alias("n")).count().where((F.col("n") > 0) & (F.col("n") % parts == 0))
    found = lengths.orderBy(F.desc("count"), "n").first()
    return found.n if found else 0


def fit_codebooks(
    vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, key: str = "vec_id", vector: str = "embedding"
) -> Codebooks:
    """Codebooks after ``rounds`` of assigning all parts and averaging by entry.

    They start as the parts of the ``entries`` usable vectors with the smallest keys
    (null keys last, equal keys in order of their components).  An entry becomes the
    rounded-down mean of its parts; one without parts stays.  Fewer usable vectors give
    fewer entries, none give none.
    """
    length = vector_length(vectors, parts, vector)
    if not length:
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    narrow = vectors.select(F.col(f"`{key}`").alias("key"), F.col(f"`{vector}`").alias("vector"))

    def usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places, values = integers(column(batch, "vector"), length)
            yield pa.RecordBatch.from_pydict({
                "key": column(batch, "key").take(pa.array(places)),
                "vector": pa.array(list(values), pa.list_(pa.int64())),
            })

    kind = StructType([narrow.schema["key"]]).add("vector", ArrayType(LongType()))
    first = narrow.mapInArrow(usable, kind).orderBy(F.asc_nulls_last("key"), "vector").limit(entries).collect()
    if not first:
        return Codebooks(np.zeros((parts, 0, 0), np.int64))
    books = np.array([r.vector for r in first]).reshape(len(first), parts, -1).swapaxes(0, 1)
    for _ in range(rounds):
        books = _averaged(narrow, books)
    return Codebooks(books)


def _averaged(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean of the parts nearest to it."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(books.shape, np.int64), np.zeros((parts, entries), np.int64)
        for table in _gathered(batches):
            _, values = integers(column(table, "vector"), parts * width)
            for p in range(parts):
                trie = PartTrie(values[:, p * width : (p + 1) * width])
                codes, _ = trie.nearest(books[p])
                np.add.at(counts[p], codes, trie.times)
                np.add.at(sums[p], codes, trie.leaves * trie.times[:, None])
        used = np.flatnonzero(np.repeat(counts.ravel(), width))
        yield pa.RecordBatch.from_pydict({
            "place": used, "total": sums.ravel()[used], "times": np.repeat(counts.ravel(), width)[used],
        })

    found = vectors.select("vector").mapInArrow(add_up, "place long, total long, times long")
    means = books.copy().ravel()
    for place, total, times in found.groupBy("place").agg(F.sum("total"), F.sum("times")).collect():
        means[place] = total // times
    return means.reshape(books.shape)


def encode_vectors(vectors: DataFrame, codebooks: Codebooks, vector: str = "embedding") -> DataFrame:
    """Usable rows as ``row`` (all columns but the vector), ``code`` and ``error``.

    ``code`` has two hex digits for each part, ``error`` is the squared distance between
    the integer vector and what its code stands for.  Rows are left out if their vector
    is null, holds null or non-finite components, or has another length than the
    codebooks.  Components beyond 2**20 in size count as 2**20.
    """
    books, length = codebooks.entries, codebooks.length
    parts, _, width = books.shape
    digits = np.array([f"{i:02x}" for i in range(256)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _gathered(batches) if length else ():
            places, values = integers(column(table, "vector"), length)
            codes, errors = np.empty((len(values), parts), np.int64), np.zeros(len(values), np.int64)
            for p in range(parts):
                trie = PartTrie(values[:, p * width : (p + 1) * width])
                found, distances = trie.nearest(books[p])
                codes[:, p] = found[trie.leaf_of]
                errors += distances[trie.leaf_of]
            yield pa.RecordBatch.from_pydict({
                "row": column(table, "row").take(pa.array(places)),
                "code": pa.array(["".join(c) for c in digits[codes]], pa.string()),
                "error": errors,
            })

    rest = [F.col(f"`{c}`") for c in vectors.columns if c != vector] or [F.lit(None).cast("string").alias("no_column")]
    rows = vectors.select(F.struct(*rest).alias("row"), F.col(f"`{vector}`").alias("vector"))
    return rows.mapInArrow(encode, StructType([rows.schema["row"]]).add("code", "string").add("error", "long"))


def compressed_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding's code and error, with the error of all vectors of its label."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", "label", "embedding")
    codebooks = fit_codebooks(vectors)
    codes = stored(encode_vectors(vectors, codebooks).select("row.*", "code", "error"), "codes")
    sums = stored(codes.groupBy(F.col("label").alias("own")).agg(F.sum("error").alias("label_error")), "labels")
    return codes.join(sums, F.col("label").eqNullSafe(F.col("own"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks.sha256()).alias("codebooks_sha256")
    )
