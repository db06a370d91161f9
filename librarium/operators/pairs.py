"""Unordered pairs of the distinct elements of one array.

Pairs are formed inside each row's own array (a record's authors, a book's
categories), so no join or shuffle is needed to build them and no group of
rows is ever paired against itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def distinct_sorted(values: Column) -> Column:
    """Distinct non-null elements, ascending."""
    return F.array_sort(F.array_distinct(F.array_compact(values)))


def unordered_pairs(values: Column, first: str = "a", second: str = "b") -> Column:
    """Array of structs (first < second) over the distinct non-null elements."""
    items = distinct_sorted(values)
    return F.flatten(
        F.transform(
            items,
            lambda x, i: F.transform(
                F.slice(items, i + 2, F.greatest(F.size(items) - i - 1, F.lit(0))),
                lambda y: F.struct(x.alias(first), y.alias(second)),
            ),
        )
    )
