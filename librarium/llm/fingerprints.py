"""Order MinHash fingerprints: likeness of texts under edit distance.

A text's k-mers are numbered by occurrence, so repeats count.  Each component of the
fingerprint ranks them by a hash of its own, takes the few least ones, and hashes
them in the order they have in the text.  Two texts share a component when the same
k-mers come in the same order, so moved passages lower the likeness, unlike with
plain MinHash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import column, documents, hash_ranges
from .words import blocks, mix, range_hashes

COMPONENTS = 64
KMER = 8
TAKEN = 2
#: Positions ranked at once; longer texts keep the least of each stretch.
STRETCH = 1 << 13
TEXT_PER_RANGE = 24 << 20

_BASE = np.uint64(0x9E3779B97F4A7C13)


@lru_cache(1)
def _multipliers() -> np.ndarray:
    return (mix(np.arange(1, COMPONENTS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _numbered(kmers: np.ndarray) -> np.ndarray:
    """Hashes of the k-mers together with how often each came before."""
    order = np.argsort(kmers)
    ranked = kmers[order]
    repeated = np.zeros(len(kmers), bool)
    repeated[1:] = ranked[1:] == ranked[:-1]
    if not repeated.any():
        return mix(kmers)
    runs = repeated.copy()
    runs[:-1] |= repeated[1:]
    at = order[runs]
    at = at[np.lexsort((at, kmers[at]))]
    same = np.concatenate([[False], kmers[at][1:] == kmers[at][:-1]])
    index = np.arange(len(at))
    earlier = np.zeros(len(kmers), np.uint64)
    earlier[at] = index - np.maximum.accumulate(np.where(same, 0, index))
    return mix(kmers + earlier * np.uint64(0xA0761D6478BD642F))


def _least(ranks: np.ndarray, count: int) -> np.ndarray:
    """Columns of the ``count`` least values of each row."""
    rows, found = np.arange(len(ranks)), []
    for _ in range(min(count, ranks.shape[1])):
        at = ranks.argmin(axis=1)
        found.append(at)
        ranks[rows, at] = np.iinfo(np.uint32).max
    return np.stack(found, axis=1)


def fingerprint(values: np.ndarray) -> np.ndarray:
    """The components for the numbered k-mer hashes of one text, 16 bits each."""
    if not len(values):
        return np.zeros(COMPONENTS, np.uint16)
    short, factors = (values >> np.uint64(32)).astype(np.uint32), _multipliers()[:, None]
    taken = np.concatenate(
        [_least(short[i : i + STRETCH] * factors, TAKEN) + i for i in range(0, len(short), STRETCH)], axis=1
    )
    if taken.shape[1] > TAKEN:
        taken = np.take_along_axis(taken, _least(short[taken] * factors, TAKEN), axis=1)
    taken.sort(axis=1)
    digest = np.arange(1, COMPONENTS + 1, dtype=np.uint64)
    for i in range(taken.shape[1]):
        digest = mix(digest * np.uint64(0xD1342543DE82EF9B) + values[taken[:, i]])
    return (digest >> np.uint64(48)).astype(np.uint16)


def fingerprints(texts: list[str]) -> np.ndarray:
    """One row of components for each text; equal texts have equal rows."""
    chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    values, out, at = mix(chars.astype(np.uint64) + np.uint64(1)), [], 0
    bounds = np.cumsum([0, *map(len, texts)])
    starts = np.arange(len(chars))
    ends = np.minimum(starts + KMER, np.repeat(bounds[1:], np.diff(bounds)))
    kmers = range_hashes(values, starts, ends, _BASE)
    for at, end in zip(bounds, bounds[1:]):
        out.append(fingerprint(_numbered(kmers[at : max(at + 1, end - KMER + 1)] if end > at else kmers[:0])))
    return np.array(out, np.uint16).reshape(-1, COMPONENTS)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal components, 0 to 1."""
    return (a == b).mean(axis=1)


def as_text(prints: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in prints]


RESULT = pa.schema(
    [("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()),
     ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())]
)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts in order of their ids, each compared with its successor and with itself
    after an edit that takes its second half from there."""
    last: tuple | None = None
    for block in blocks(batches):
        columns = ("part", "guest", "doc_id", "text")
        rows = list(zip(*(column(block, c).to_pylist() for c in columns)))
        prints = fingerprints([r[3] for r in rows])
        if last:
            rows, prints = [last[0], *rows], np.concatenate([last[1][None], prints])
        last = rows[-1], prints[-1]
        pairs = [i for i in range(len(rows) - 1) if not rows[i][1] and rows[i][0] == rows[i + 1][0]]
        if not pairs:
            continue
        texts, following = [rows[i][3] for i in pairs], [rows[i + 1][3] for i in pairs]
        edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following)]
        changed, own = fingerprints(edited), prints[pairs]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([rows[i][2] for i in pairs], pa.int64()), pa.array(map(len, texts), pa.int64()),
                pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited]), pa.array(as_text(own)),
                pa.array(as_text(changed)), pa.array(likeness(own, changed)), pa.array(likeness(own, prints[[i + 1 for i in pairs]])),
            ],
            schema=RESULT,
        )


def compare_neighbours(docs: DataFrame) -> DataFrame:
    """Fingerprint every text, and compare it with an edited form and the next text.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.  The next
    text is that of the next greater id, after the last one the first.  The edited form
    has the last half of its characters replaced by the first as many of the next text.
    Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next``; likenesses are shares of equal components.

    Null texts count as empty; all empty texts are alike.  Rows with the same id follow
    each other by text; null ids come first.  A single row is its own successor.
    """
    docs = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    )
    # Stretches of ids with about equal numbers of rows, each read by one task in order.
    ranges = hash_ranges(docs, "text", TEXT_PER_RANGE)
    shares = [i / ranges for i in range(1, ranges)]
    cuts = docs.agg(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0] if shares else None
    limits = F.array(*[F.lit(c).cast("long") for c in sorted(set(cuts or []))]).cast("array<long>")
    part = F.size(F.filter(limits, lambda c: c < F.col("doc_id")))
    placed = docs.select(F.when(F.col("doc_id").isNull(), 0).otherwise(part).alias("part"), F.lit(False).alias("guest"), "doc_id", "text")
    firsts = sorted(placed.groupBy("part").agg(F.min("doc_id")).collect())
    known = [r for r in firsts if r[1] is not None]
    # The first text of each stretch is also a guest at the end of the one before.
    guests = [(r[1], before[0]) for before, r in zip([firsts[-1], *firsts], known)] if known else []
    visits = docs.sparkSession.createDataFrame(guests, "doc_id long, part int")
    heads = docs.join(F.broadcast(visits), "doc_id").select("part", F.lit(True).alias("guest"), "doc_id", "text")
    ordered = placed.unionByName(heads).repartition("part").sortWithinPartitions("part", "guest", "doc_id", "text")
    kind = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return ordered.mapInArrow(_compare, kind)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Edit-sensitive fingerprints of all documents, with their likeness to an edited
    form and to the next document."""
    return compare_neighbours(documents(spark, root))
