"""Helpers shared by the text operators: input rows, added columns, scratch tables.

An operator packs each input row into one struct column ``row`` beside the text it
works on, so columns of any name pass through without clashing with its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..sources.sinks import scratch_path
from ..sources.tables import read_table
from .words import mix


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def bounded_batches(spark: SparkSession) -> None:
    """Let Spark hand Python workers at most ``BATCH_BYTES`` of rows at once, or one row.

    Batches are sized by their number of rows otherwise, and 10,000 texts can be any size.
    A lower setting of the session stays, and so does one with a unit, such as 8m.
    """
    now = spark.conf.get(BATCH_SETTING).removesuffix("b")
    if now.isdigit() and int(now) > BATCH_BYTES:
        spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))


BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2 << 20


def text_rows(docs: DataFrame, text: str, *more: Column) -> DataFrame:
    """``row`` (the whole input row but its text), ``text``, and further columns."""
    bounded_batches(docs.sparkSession)
    rest = [F.col(f"`{c}`") for c in docs.columns if c != text] or [F.lit(None).alias("no_column")]
    return docs.select(F.struct(*rest).alias("row"), F.col(f"`{text}`").cast("string").alias("text"), *more)


def with_columns(block: pa.RecordBatch, new: dict[str, Any], schema: StructType) -> pa.RecordBatch:
    """The block's ``row`` and ``text`` with the new columns, typed by ``schema``."""
    types = {f.name: ARROW_TYPES[f.dataType.simpleString()] for f in schema if f.name in new}
    added = [
        v.cast(types[n]) if isinstance(v, pa.Array) else pa.array(v, types[n]) for n, v in new.items()
    ]
    kept = [column(block, "row"), column(block, "text")]
    return pa.RecordBatch.from_arrays([*kept, *added], names=["row", "text", *new])


ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<string>": pa.list_(pa.string()),
}


def add_columns(rows: DataFrame, make: Callable[[StructType], Callable], ddl: str, text: str = "text") -> DataFrame:
    """Input rows again, with the columns of ``ddl`` that a batch function adds.

    ``make(schema)`` gives the function; it returns :func:`with_columns` blocks.
    """
    new = StructType.fromDDL(ddl)
    schema = StructType([rows.schema["row"], rows.schema["text"], *new])
    done = rows.mapInArrow(make(schema), schema)
    old = [n for n in rows.schema["row"].dataType.names if n not in new.names and n != "no_column"]
    return done.select(*[F.col(f"row.`{n}`") for n in old], F.col("text").alias(text), *new.names)


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, written once to the shared scratch folder and read back.

    This cuts the lineage without depending on any executor staying alive.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def labelled_sample(docs: DataFrame, labels: DataFrame, most_rows: int) -> DataFrame:
    """At most ``most_rows`` different labelled texts, picked evenly by a hash of the text.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and any labels.  Rows
    are matched and picked by id and hash, so only the texts picked ever move; null
    texts are left out.
    """
    names = [c for c in labels.columns if c != "doc_id"]
    hashed = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_id"))
    matched = hashed.drop("text").join(labels, "doc_id").groupBy("text_id", *names).agg(F.min("doc_id").alias("doc_id"))
    picked = stored(matched.orderBy("text_id", *names).limit(most_rows), "picked")
    texts = hashed.join(F.broadcast(picked), ["doc_id", "text_id"])
    return texts.dropDuplicates(["text_id", *names]).select("text", *names)


def column(batch: pa.RecordBatch | pa.Table, name: str) -> pa.Array:
    """One column as a single array."""
    found = batch.column(batch.schema.get_field_index(name))
    return found.combine_chunks() if isinstance(found, pa.ChunkedArray) else found


def hash_ranges(docs: DataFrame, text: str, per_range: int) -> int:
    """How many hash ranges keep each at about ``per_range`` bytes of text, and at
    least one for every shuffle partition."""
    total = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
    return max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // per_range))


class IdFilter:
    """A fixed-size bitmap that holds every id of a set, and few others.

    Scans drop most other rows with it before any shuffle; a join still decides.
    It has ``BITS`` bits at any size of the set, so it can be broadcast.
    """

    BITS = 26
    PARTS = 64

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def slots(cls, ids: pa.Array) -> np.ndarray:
        values = ids.fill_null(0).to_numpy(zero_copy_only=False).astype(np.uint64)
        return (mix(values) >> np.uint64(64 - cls.BITS)).astype(np.int64)

    def may_hold(self, ids: pa.Array) -> pa.Array:
        slots = self.slots(ids)
        return pa.array((self.bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool))

    @classmethod
    def of(cls, df: DataFrame, name: str) -> IdFilter:
        size = 1 << cls.BITS - 3

        def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            bits = np.zeros(size, np.uint8)
            for batch in batches:
                slots = cls.slots(column(batch, name))
                np.bitwise_or.at(bits, slots >> 3, np.uint8(1) << (slots & 7).astype(np.uint8))
            for i, part in enumerate(np.split(bits, cls.PARTS)):
                if part.any():
                    yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()), "bits": [part.tobytes()]})

        def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            parts: dict[int, np.ndarray] = {}
            for batch in batches:
                for i, bits in zip(column(batch, "part").to_pylist(), column(batch, "bits").to_pylist()):
                    parts[i] = parts.get(i, np.uint8(0)) | np.frombuffer(bits, np.uint8)
            for i, bits in parts.items():
                yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()), "bits": [bits.tobytes()]})

        kind = "part int, bits binary"
        rows = df.select(name).mapInArrow(mark, kind).repartition("part").mapInArrow(unite, kind).collect()
        whole = np.zeros((cls.PARTS, size // cls.PARTS), np.uint8)
        for i, bits in rows:
            whole[i] = np.frombuffer(bits, np.uint8)
        return cls(whole.ravel())


def unclashing(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no name in ``taken`` equals it."""
    used = {c.lower() for c in taken}
    while name.lower() in used:
        name += "_"
    return name
