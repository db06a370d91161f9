"""Flatten nested records into dot-named columns.

Structs are entered field by field; an array of structs becomes one array per
leaf (parallel arrays, built with ``transform`` so that arrays inside arrays
stay nested); maps and arrays of scalars are leaves.  The row count never
changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

Builder = Callable[[Column], Column]


def _identity(c: Column) -> Column:
    return c


def _under_field(build: Builder, name: str) -> Builder:
    return lambda c: build(c.getField(name))


def _over_elements(build: Builder) -> Builder:
    return lambda c: F.transform(c, lambda x: build(x))


def _leaf_builders(dtype: DataType) -> list[tuple[str, Builder]]:
    """(dotted suffix, column builder) for every leaf below a value of ``dtype``."""
    if isinstance(dtype, StructType):
        return [
            (f".{field.name}{suffix}", _under_field(build, field.name))
            for field in dtype.fields
            for suffix, build in _leaf_builders(field.dataType)
        ]
    if isinstance(dtype, ArrayType):
        inner = _leaf_builders(dtype.elementType)
        if inner == [("", _identity)]:
            return inner
        return [(suffix, _over_elements(build)) for suffix, build in inner]
    return [("", _identity)]


def leaf_paths(schema: StructType) -> list[str]:
    """Dot-joined leaf paths, depth first in schema order."""
    return [f"{f.name}{suffix}" for f in schema.fields for suffix, _ in _leaf_builders(f.dataType)]


def flatten(df: DataFrame) -> DataFrame:
    """Select every leaf of ``df`` as a column named by its dotted path."""
    cols = [
        build(F.col(f"`{field.name}`")).alias(f"{field.name}{suffix}")
        for field in df.schema.fields
        for suffix, build in _leaf_builders(field.dataType)
    ]
    return df.select(*cols)
