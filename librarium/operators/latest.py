"""Latest row per key, as one hash-partitioned aggregation.

``max(struct(order..., payload...))`` compares structs field by field (nulls
lowest), so the greatest struct is the row that sorts last by the ordering
columns.  Unlike a ``row_number`` window it aggregates partially on the map
side, so a key that holds a large share of the rows costs one partial row per
task instead of one oversized sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_struct(order: list[str | Column], payload: list[str | Column] = ()) -> Column:
    """The struct whose maximum is the latest row; ordering fields come first."""
    return F.struct(*order, *payload)


def latest_per_key(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    payload: list[str] = (),
) -> DataFrame:
    """One row per key: the row that is greatest by ``order``.

    ``payload`` columns ride along without taking part in the comparison (so
    they may be of any type, maps included); rows equal on ``order`` should
    carry equal payloads.
    """
    packed = latest_struct(order, payload)
    latest = F.max_by(packed, F.struct(*order)) if payload else F.max(packed)
    fields = [F.col(f"_latest.{c}").alias(c) for c in [*order, *payload]]
    return df.groupBy(*keys).agg(latest.alias("_latest")).select(*keys, *fields)
