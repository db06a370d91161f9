"""Number the rows of a large table in a global order.

A window over the whole table would sort it in one task.  Here rows are dealt into
ranges of the order, numbered inside each range, and shifted by the sizes of the ranges
before it; only those sizes, one per range, pass through the driver.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.sinks import scratch_path


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their position, from 1 without gaps, in column ``name``.

    ``order`` must tell all rows apart.  The ranges are written down before they are
    numbered, so a lost task can't deal rows anew in the middle.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, "ranges")
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id())
    dealt.write.parquet(path)
    stored = spark.read.schema(dealt.schema).parquet(path)
    sizes = dict(stored.groupBy("_range").count().collect())
    before = list(accumulate((sizes.get(i, 0) for i in range(ranges)), initial=0))
    inside = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    shift = F.get(F.array(*map(F.lit, before)), F.col("_range")).cast("long")
    return stored.withColumn(name, shift + inside).drop("_range")
