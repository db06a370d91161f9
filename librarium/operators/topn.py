"""Top-n rows per group that keep ties.

``rank() <= n`` over a window is planned by Spark with a window group limit:
each task keeps only its own top n (plus ties) per group *before* the shuffle,
so a group holding a large share of the rows arrives at its final task already
cut down to n rows per upstream task.  Any row whose rank in the whole group
is <= n also has rank <= n within its task, so the result is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_with_ties(
    df: DataFrame, group_cols: list[str], order: list[Column], n: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows of each group whose rank (1 + rows strictly before them) is <= n."""
    window = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(window)).where(F.col(rank_col) <= n)
