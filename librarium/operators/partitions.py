"""How many tasks a shuffle of a large table needs.

The session's number of shuffle partitions is fixed, so the rows that one task holds in
memory would grow with the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def tasks_for(rows: DataFrame, rows_per_task: int = ROWS_PER_TASK) -> int:
    """A number of tasks that gives each about ``rows_per_task`` rows at most, and every
    core one.  Counting a stored table reads only its files' footers."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // rows_per_task))
