"""Uniform sampling without replacement of up to m rows per group.

Every row gets a key by a seeded hash of its content and of its number among equal
rows, so the draw does not depend on how files are split; a group's sample is its m
rows with the least keys, which is a uniform draw without replacement.  ``row_number() <= m`` is
planned with a window group limit, so each task keeps at most m rows per group
before the shuffle and a group holding a third of all rows never reaches one
task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def stratified_sample(df: DataFrame, group_cols: list[str], m: int, seed: int = 7, tasks: int | None = None) -> DataFrame:
    """Up to ``m`` rows per group, drawn uniformly; same seed and input, same draw.

    ``tasks`` is the number of tasks that number and sort the rows (see ``tasks_for``);
    without it, the session's number of shuffle partitions.
    """
    if tasks is not None:
        df = df.repartition(tasks, *df.columns)
    equal = Window.partitionBy(*df.columns).orderBy(F.lit(0))
    keyed = df.withColumn("_n", F.row_number().over(equal))
    keyed = keyed.withColumn("_u", F.xxhash64(F.lit(seed), *df.columns, "_n")).drop("_n")
    window = Window.partitionBy(*group_cols).orderBy("_u")
    return keyed.withColumn("_r", F.row_number().over(window)).where(F.col("_r") <= m).drop("_u", "_r")
