"""Exact set-similarity join of documents by the Jaccard index of their n-grams.

The join partitions vertically.  All n-grams have one global order, rare ones
first; each document's n-grams are sorted by it.  Two sets that are similar enough
must share one of the few first n-grams of their order, which gives candidates.
The order is then cut into fragments of equal weight, overlaps are counted in each
fragment separately, and a pair's overlap is the sum over its fragments.

Rarity comes from a fixed number of counters that all n-grams of the corpus are
hashed into, so the order needs little memory at any size.  Any order gives exact
results; a good one keeps common passages out of the first n-grams.

Most candidates share a rare n-gram by chance.  Each set therefore has a small parity
sketch: one bit for each slot that its n-grams are hashed into, telling whether their
number is odd.  Bits that differ between two sketches are at most as many as n-grams
that only one set has, so pairs with too many are dropped before any n-gram is moved,
and no link is lost.

Hot groups: documents with equal sets are joined once.  Where many documents share
a first n-gram, each is first compared with one leader; only those that this leaves
in different groups are then compared with each other, and only where size and
position still allow a link.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.components import connected_components
from .tables import IdFilter, bounded_batches, column, documents, stored
from .words import Words, blocks, is_blank_separated

#: Counters for the n-grams' frequencies, as a power of two, and their parts.
COUNTER_BITS = 22
COUNTER_PARTS = 64


def shingle_sets(block: pa.RecordBatch, n: int) -> Iterator[np.ndarray]:
    """Per text, its sorted distinct n-gram hashes; a shorter text is one n-gram."""
    words = Words(column(block, "text"), is_blank_separated())
    hashes = words.hashes(lower=True)
    starts, grams = words.windows(hashes, n)
    bounds = np.searchsorted(starts, words.first)
    for i, count in enumerate(words.counts()):
        if count >= n:
            yield np.unique(grams[bounds[i] : bounds[i + 1]])
        else:
            own = hashes[words.first[i] : words.first[i + 1]]
            whole = blake2b(own.tobytes(), digest_size=8).digest() if count else b""
            yield np.frombuffer(whole, "<u8")


def _count(n: int):
    """Per task, how many texts' n-grams fall on each counter, in parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.uint32)
        for block in blocks(batches):
            slots = np.concatenate(list(shingle_sets(block, n))) >> np.uint64(64 - COUNTER_BITS)
            np.add.at(counts, slots.astype(np.int64), np.uint32(1))
        if counts.any():
            parts = [p.tobytes() for p in np.split(counts, COUNTER_PARTS)]
            yield pa.RecordBatch.from_pydict({"part": pa.array(range(COUNTER_PARTS), pa.int32()), "counts": parts})

    return run


def _add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the counters of each part that this task has, as logarithms."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(*(column(batch, c).to_pylist() for c in ("part", "counts"))):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.uint64)
    for part, total in sums.items():
        levels = np.floor(2 * np.log2(np.maximum(total, 1))).astype(np.uint8)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array([part], pa.int32()), "levels": [levels.tobytes()], "weights": [_weights(levels, total)]}
        )


def _weights(levels: np.ndarray, total: np.ndarray) -> bytes:
    return np.bincount(levels, total, minlength=128).tobytes()


class GramOrder:
    """The global order of n-grams: by frequency level, then by hash.

    ``levels`` has one byte for each counter; ``begin`` the share of all n-grams
    that lies below each level, from which equal fragments follow.
    """

    def __init__(self, levels: np.ndarray, weights: np.ndarray):
        self.levels = levels
        self.begin = np.append(0, np.cumsum(weights)) / max(1.0, weights.sum())

    def keys(self, grams: np.ndarray) -> np.ndarray:
        """Sort keys; distinct n-grams keep distinct keys but for 7 dropped hash bits."""
        level = self.levels[grams >> np.uint64(64 - COUNTER_BITS)].astype(np.uint64)
        return level << np.uint64(57) | grams >> np.uint64(7)

    def fragments(self, keys: np.ndarray, count: int) -> np.ndarray:
        """In which of ``count`` equally heavy stretches of the order each key lies."""
        level = (keys >> np.uint64(57)).astype(np.int64)
        inside = (keys & np.uint64((1 << 57) - 1)).astype(np.float64) / float(1 << 57)
        share = self.begin[level] + inside * (self.begin[level + 1] - self.begin[level])
        return np.minimum((share * count).astype(np.int64), count - 1)


def gram_order(docs: DataFrame, n: int) -> GramOrder:
    """Count all n-grams of the corpus into the fixed counters (a few MB)."""
    counted = docs.select("text").mapInArrow(_count(n), "part int, counts binary")
    summed = counted.repartition(F.col("part")).mapInArrow(_add, "part int, levels binary, weights binary")
    rows = sorted(summed.collect())
    if not rows:
        return GramOrder(np.zeros(1 << COUNTER_BITS, np.uint8), np.zeros(128))
    levels = np.concatenate([np.frombuffer(r.levels, np.uint8) for r in rows])
    return GramOrder(levels, sum(np.frombuffer(r.weights) for r in rows))


def parity_sketch(grams: np.ndarray) -> np.ndarray:
    """Whether each slot has an odd number of the n-grams, in 64-bit words.

    There are one to two slots for each n-gram; their number is a power of two.
    """
    slots = 64
    while slots < len(grams):
        slots *= 2
    odd = np.bincount((grams & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def _lists(values: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, values)]).astype(np.int32), np.concatenate(values))


def _prefixes(order, n: int, percent: int):
    """Size, digest, parity sketch and first n-grams of each text's set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            sizes, digests, sketches, firsts = [], [], [], []
            for grams in shingle_sets(block, n):
                size = len(grams)
                first = size - -(-percent * size // 100) + 1 if size else 0
                sizes.append(size)
                digests.append(blake2b(grams.tobytes(), digest_size=16).digest())
                sketches.append(parity_sketch(grams))
                firsts.append(np.sort(order.value.keys(grams))[:first].astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    column(block, "doc_id"), pa.array(sizes, pa.int64()), pa.array(digests),
                    _lists(sketches), _lists(firsts),
                ],
                names=["doc_id", "n_shingles", "digest", "sketch", "first"],
            )

    return run


def _fragments(order, members, n: int, count: int):
    """Each member's n-grams, one row for each fragment of the global order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = (b.filter(members.value.may_hold(column(b, "doc_id"))) for b in batches)
        for block in blocks(batches):
            for doc, grams in zip(column(block, "doc_id").to_pylist(), shingle_sets(block, n)):
                part = order.value.fragments(order.value.keys(grams), count)
                parts = np.flatnonzero(np.bincount(part, minlength=count))
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc": pa.array([doc] * len(parts), pa.int64()),
                        "size": pa.array([len(grams)] * len(parts), pa.int64()),
                        "fragment": pa.array(parts, pa.int32()),
                        "grams": pa.array([grams[part == p].astype(np.int64) for p in parts], pa.list_(pa.int64())),
                    }
                )

    return run


def _may_link(percent: int, a: tuple[str, str], b: tuple[str, str]) -> Column:
    """Whether two sets, given size and position of the first n-gram they share, can
    still overlap enough: |A and B| >= t / (1 + t) * (|A| + |B|)."""
    (size_a, at_a), (size_b, at_b) = ((F.col(s), F.col(p)) for s, p in (a, b))
    return (100 + percent) * (F.least(size_a - at_a, size_b - at_b)) >= percent * (size_a + size_b)


def _apart(a: Column, b: Column) -> Column:
    """In how many bits two parity sketches differ, the longer one folded to the
    length of the other; lengths are equal or one is twice the other."""

    def folded(x: Column, length: Column) -> Column:
        halves = F.slice(x, F.lit(1), length), F.slice(x, length + 1, length)
        return F.when(F.size(x) > length, F.zip_with(*halves, lambda p, q: p.bitwiseXOR(q))).otherwise(x)

    length = F.least(F.size(a), F.size(b))
    differ = F.zip_with(folded(a, length), folded(b, length), lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    return F.aggregate(differ, F.lit(0), lambda total, bits: total + bits)


def _near(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b, size_a, size_b) whose parity sketches still allow a link:
    |A xor B| <= (1 - t) / (1 + t) * (|A| + |B|)."""
    sketches = sets.select("doc_id", "n_shingles", "sketch")
    both = pairs.join(sketches.toDF("a", "size_a", "sketch_a"), ["a", "size_a"]).join(
        sketches.toDF("b", "size_b", "sketch_b"), ["b", "size_b"]
    )
    apart = _apart(F.col("sketch_a"), F.col("sketch_b"))
    return both.where((100 + percent) * apart <= (100 - percent) * (F.col("size_a") + F.col("size_b"))).select(
        *pairs.columns
    ).distinct()


def _linked(docs: DataFrame, pairs: DataFrame, order, n: int, percent: int, fragments: int) -> DataFrame:
    """Those of the pairs (a, b, size_a, size_b) whose sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    members = docs.sparkSession.sparkContext.broadcast(IdFilter.of(wanted, "doc_id"))
    parts = docs.where("doc_id is not null").mapInArrow(
        _fragments(order, members, n, fragments), "doc long, size long, fragment int, grams array<long>"
    )
    parts = stored(parts, "fragments")
    left = pairs.join(parts.toDF("a", "size_a", "fragment", "grams_a"), ["a", "size_a"])
    both = left.join(parts.toDF("b", "size_b", "fragment", "grams_b"), ["b", "size_b", "fragment"])
    partial = both.select(
        "a", "b", "size_a", "size_b", "fragment", F.size(F.array_intersect("grams_a", "grams_b")).alias("common")
    ).distinct()  # a repeated row has each fragment more than once
    total = partial.groupBy("a", "b", "size_a", "size_b").agg(F.sum("common").alias("common"))
    return total.where(100 * F.col("common") >= percent * (F.col("size_a") + F.col("size_b") - F.col("common")))


def _groups(links: DataFrame) -> DataFrame:
    """node, component of all linked documents."""
    members = links.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("hub"))
    return connected_components(members)


def similar_documents(
    docs: DataFrame, n: int = 4, percent: int = 85, fragments: int = 8
) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id``.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.  Words
    are runs of anything but space and the control characters 9 to 13, with A-Z
    lower-cased.  A document's set is its distinct runs of ``n`` words, or its whole
    word sequence if shorter.  Documents are linked if their sets' Jaccard index is
    at least ``percent`` / 100; ``component_id`` is the least id reachable by links.

    Null, empty and blank texts have an empty set and are linked with nothing.
    Repeated rows are linked like any equal texts and each gets a row; rows that
    share an id count as one document.  A null id stays null and links nothing.
    """
    spark = docs.sparkSession
    bounded_batches(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    order = spark.sparkContext.broadcast(gram_order(docs, n))
    sets = stored(
        docs.mapInArrow(
            _prefixes(order, n, percent), "doc_id long, n_shingles long, digest binary, sketch array<long>, first array<long>"
        ),
        "sets",
    )
    # One node for each distinct set: the least id that has it.
    known = sets.where("n_shingles > 0 and doc_id is not null")
    nodes = known.groupBy("digest").agg(F.min("doc_id").alias("node"))
    postings = (
        known.join(nodes.select(F.col("node").alias("doc_id"), F.col("digest").alias("own")), "doc_id")
        .where("digest = own")
        .select(F.col("doc_id").alias("node"), F.col("n_shingles").alias("size"), F.posexplode("first").alias("at", "gram"))
    )
    leaders = (
        postings.groupBy("gram")
        .agg(F.min(F.struct("at", "node", "size")).alias("lead"), F.count("*").alias("n"))
        .where("n > 1")
        .select("gram", F.col("lead.node").alias("a"), F.col("lead.at").alias("at_a"), F.col("lead.size").alias("size_a"))
    )
    shared = stored(postings.join(leaders, "gram"), "shared")

    to_leader = (
        shared.where("node <> a").where(_may_link(percent, ("size_a", "at_a"), ("size", "at")))
        .select("a", F.col("node").alias("b"), "size_a", F.col("size").alias("size_b")).distinct()
    )
    first_links = stored(_linked(docs, stored(_near(to_leader, known, percent), "pairs"), order, n, percent, fragments), "links")
    groups = _groups(first_links)

    rest = shared.select("gram", "node", "size", "at").join(groups, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    split = rest.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rest = stored(rest.join(split.select("gram"), "gram", "left_semi"), "rest")
    kinds = rest.select("gram", "size", "at").distinct()
    allowed = (
        kinds.toDF("gram", "size_a", "at_a").join(kinds.toDF("gram", "size_b", "at_b"), "gram")
        .where(_may_link(percent, ("size_a", "at_a"), ("size_b", "at_b")))
    )
    others = (
        allowed.join(rest.toDF(*_suffixed(rest, "a")).withColumnRenamed("gram_a", "gram"), ["gram", "size_a", "at_a"])
        .join(rest.toDF(*_suffixed(rest, "b")).withColumnRenamed("gram_b", "gram"), ["gram", "size_b", "at_b"])
        .where("node_a < node_b and component_a <> component_b")
        .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), "size_a", "size_b").distinct()
    )
    more_links = _linked(docs, stored(_near(others, known, percent), "pairs"), order, n, percent, fragments)
    groups = _groups(first_links.unionByName(more_links)).withColumnRenamed("component", "linked")

    labels = nodes.join(groups, "node", "left").select("digest", F.coalesce("linked", "node").alias("component_id"))
    found = sets.select("doc_id", "n_shingles", "digest").join(labels, "digest", "left")
    alone = F.col("doc_id").isNull() | (F.col("n_shingles") == 0)
    return found.select(
        "doc_id", "n_shingles", F.when(alone, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )


def _suffixed(df: DataFrame, side: str) -> list[str]:
    return [f"{c}_{side}" for c in df.columns]


def similar_document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Groups of near copies: documents whose sets of four-word runs overlap by 85 %."""
    return similar_documents(documents(spark, root))
