"""A wide table of lookup answers whose columns come from the answers themselves.

The declared schema drops fields it doesn't name, and schema inference turns a field
that is an object in some answers and a text in others into one text.  Here every path
that leads to a value gets a column of its own.
"""

from __future__ import annotations

import json
import sys
from collections import Counter
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.jsontext import is_json_object
from ..operators.flatten import leaf_paths
from ..sources.lake_table import LakeTable
from ..sources.schemas import VOLUME_SCHEMA
from ..sources.sinks import scratch_path
from .history import stored_answers

#: A value below ``depth`` arrays: (depth, value), the value nested in as many lists.
Leaf = tuple[int, Any]

#: Volumes whose values a task holds as Python objects, which take far more memory than their text.
PARSED_AT_ONCE = 1000


def _wrapped(value: Any, times: int) -> Any:
    for _ in range(times if value is not None else 0):
        value = [value]
    return value


def leaves(value: Any) -> dict[str, Leaf]:
    """The texts, numbers and booleans below a parsed JSON value, by dotted path.

    Arrays add no name: the values of their elements lie side by side, null where an
    element has none.  Null, {} and [] lead to nothing.
    """
    if isinstance(value, dict):
        below = ((name, leaves(v)) for name, v in value.items())
        return {f"{name}.{path}" if path else name: leaf for name, found in below for path, leaf in found.items()}
    if isinstance(value, list):
        each = [leaves(v) for v in value]
        depths = {path: max(e[path][0] for e in each if path in e) for path in dict.fromkeys(p for e in each for p in e)}
        return {
            path: (depth + 1, [_wrapped(e[path][1], depth - e[path][0]) if path in e else None for e in each])
            for path, depth in depths.items()
        }
    return {} if value is None else {"": (0, value)}


def _kind(value: Any) -> str:
    """The narrowest column type that holds all values of a leaf."""
    if isinstance(value, list):
        return _common({_kind(v) for v in value if v is not None})
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, int) and -(1 << 63) <= value < 1 << 63:
        return "bigint"
    return "string" if isinstance(value, str) else "double"


def _common(kinds: set[str]) -> str:
    if len(kinds) == 1:
        return next(iter(kinds))
    return "double" if kinds == {"bigint", "double"} else "string"


def _as(kind: str, value: Any) -> Any:
    if isinstance(value, list):
        return [_as(kind, v) for v in value]
    if value is None or kind in ("boolean", "bigint"):
        return value
    if kind == "double":
        return float(value)
    return value if isinstance(value, str) else json.dumps(value)


def _parsed(volume: str) -> dict[str, Leaf]:
    sys.setrecursionlimit(max(sys.getrecursionlimit(), 10_000))  # Spark reads 1,000 levels
    return leaves(json.loads(volume))


def _find_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = Counter(
            (path, depth, _kind(value))
            for volume in batch.column("volume")
            for path, (depth, value) in _parsed(volume.as_py()).items()
        )
        if found:
            columns = [*zip(*found), found.values()]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["path", "depth", "kind", "books"])


def _fill(columns: list[tuple[str, int, str]], schema: pa.Schema) -> Callable:
    """A row for each volume with the value at each (path, depth, kind)."""

    def filled(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [_parsed(v.as_py()) for v in batch.column("volume")]
        arrays = [batch.column("isbn").cast(pa.string())]
        for (path, depth, kind), field in zip(columns, list(schema)[1:]):
            values = [_as(kind, _wrapped(f[path][1], depth - f[path][0])) if path in f else None for f in found]
            arrays.append(pa.array(values, field.type))
        return pa.RecordBatch.from_arrays(arrays, schema=schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, PARSED_AT_ONCE):
                yield filled(batch.slice(first, PARSED_AT_ONCE))

    return run


def first_items(history: DataFrame) -> DataFrame:
    """isbn, and as JSON text ``volume``, the first item of each stored answer; null where
    there is none."""
    parsed = F.from_json("body", "items array<variant>").getField("items")
    items = F.col("_items")
    # A variant can't hold an object that repeats a key; its text can be taken as it is.
    plain = F.get(F.from_json("body", "items array<string>").getField("items"), F.lit(0))
    volume: Column = F.when(items.isNotNull(), F.to_json(F.get(items, F.lit(0)))).when(is_json_object(plain), plain)
    return stored_answers(history).select("isbn", "body", parsed.alias("_items")).select("isbn", volume.alias("volume"))


def column_names(paths: list[str]) -> list[str]:
    """A column name for each path: the path, with underscores after it where it equals
    ``isbn`` or an earlier one but for case, which Spark does not tell apart."""
    used, names = {"isbn"}, []
    for path in paths:
        while path.lower() in used:
            path += "_"
        used.add(path.lower())
        names.append(path)
    return names


def flatten_inferred(history: DataFrame, table: LakeTable) -> DataFrame:
    """Write the wide table of all stored answers, and return its paths.

    The table has a row for each ISBN whose answer has an object as its first item:
    ``isbn``, and a column for each path to a text, number or boolean in any of them.
    Below arrays of objects, values become parallel arrays.  A column is boolean,
    bigint or double if all its values are, else string.

    Returned, per path: ``path``, ``declared`` (whether the declared volume schema has it
    as a leaf) and ``books``, the ISBNs that have it.
    """
    spark = history.sparkSession
    # Stored, as they are read twice: for the columns and for the rows.
    items, path = first_items(history), scratch_path(spark, "first-items")
    items.write.parquet(path)
    volumes = spark.read.schema(items.schema).parquet(path).where(F.startswith("volume", F.lit("{")))
    found = volumes.select("volume").mapInArrow(_find_paths, "path string, depth long, kind string, books long")
    paths = found.groupBy("path").agg(
        F.max("depth").alias("depth"), F.collect_set("kind").alias("kinds"), F.sum("books").alias("books")
    )
    rows = paths.orderBy("path").collect()  # a row for each column of the table
    columns = [(r.path, r.depth, _common(set(r.kinds))) for r in rows]

    types = ["array<" * depth + kind + ">" * depth for _, depth, kind in columns]
    ddl = ", ".join(["isbn string", *(f"c{i} {t}" for i, t in enumerate(types))])
    arrow = {"string": pa.string(), "boolean": pa.bool_(), "bigint": pa.int64(), "double": pa.float64()}
    fields = [pa.field("isbn", pa.string())]
    for i, (_, depth, kind) in enumerate(columns):
        dtype = arrow[kind]
        for _ in range(depth):
            dtype = pa.list_(dtype)
        fields.append(pa.field(f"c{i}", dtype))
    wide = volumes.mapInArrow(_fill(columns, pa.schema(fields)), ddl)
    table.replace(wide.toDF("isbn", *column_names([r.path for r in rows])))

    declared = set(leaf_paths(VOLUME_SCHEMA))
    return spark.createDataFrame(
        [(r.path, r.path in declared, r.books) for r in rows], "path string, declared boolean, books long"
    )
