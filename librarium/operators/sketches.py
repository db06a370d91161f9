"""Approximate aggregates with stated error bounds.

``frequent_items`` finds every key holding at least a fraction ``support`` of the
rows in one pass: each input partition summarizes itself as its ``capacity``
most frequent keys (a Misra-Gries style summary: any key left out has at most
n_p / (capacity + 1) rows there), the summaries are summed per key, and the
partition totals give N.  Summed over partitions, an estimate undercounts by at
most N / (capacity + 1), and no shuffle ever carries more than ``capacity``
rows per partition.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..sources.sinks import scratch_root

_SUMMARY = StructType(
    [StructField("item", StringType()), StructField("n", LongType()), StructField("total", LongType())]
)


def _summaries(capacity: int, column: str):
    """The per-partition summary as a closure (shipped to executors by value)."""

    def trim(counts: pd.Series) -> pd.Series:
        # Keep the ``capacity`` largest counts after subtracting the
        # (capacity+1)-th: the Misra-Gries decrement, which keeps every
        # estimate a lower bound within n / (capacity + 1) across repeated trims.
        if len(counts) <= capacity:
            return counts
        ordered = counts.sort_values(ascending=False)
        cut = ordered.iloc[capacity]
        kept = ordered.iloc[:capacity] - cut
        return kept[kept > 0]

    def summarize(batches):
        counts: pd.Series | None = None
        total = 0
        for batch in batches:
            values = batch[column]
            total += len(values)
            vc = values.value_counts(dropna=True)
            counts = vc if counts is None else counts.add(vc, fill_value=0)
            if len(counts) > 4 * capacity:
                counts = trim(counts)
        if counts is None:
            return
        counts = trim(counts)
        yield pd.DataFrame(
            {"item": counts.index.astype(object), "n": counts.values.astype("int64"), "total": 0}
        )
        yield pd.DataFrame({"item": [None], "n": [0], "total": [total]})

    return summarize


def frequent_items(df: DataFrame, column: str, support: float, error: float) -> DataFrame:
    """Keys with an estimated share of at least ``support - error / 2``.

    Returns ``item, estimate, total`` where ``count - error * N / 2 <= estimate
    <= count``: every key with count >= support * N is reported and none with
    count < (support - error / 2) * N.  Null keys are not items but count
    towards N, so filter them out first when N should exclude them.
    """
    scratch_root(df.sparkSession)
    capacity = int(math.ceil(2.0 / error))
    summaries = df.select(column).mapInPandas(_summaries(capacity, column), _SUMMARY)
    merged = (
        summaries.groupBy("item")
        .agg(F.sum("n").alias("estimate"), F.sum("total").alias("t"))
        .checkpoint()
    )
    total_row = merged.where(F.col("item").isNull()).select("t").first()
    total = int(total_row[0]) if total_row is not None and total_row[0] is not None else 0
    threshold = total * (support - error / 2.0)
    return (
        merged.where(F.col("item").isNotNull() & (F.col("estimate") >= F.lit(threshold)))
        .select("item", "estimate", F.lit(total).cast("long").alias("total"))
    )
