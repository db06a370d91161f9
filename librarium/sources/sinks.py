"""Writers for lake tables, and the shared scratch folder.

Tables are Parquet folders.  ``overwrite`` replaces a table, ``create`` refuses
to touch an existing one, ``append`` adds files.  Tables that are replaced while
others read them are ``lake_table.LakeTable``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

WRITE_MODES = {"overwrite": "overwrite", "create": "errorifexists", "append": "append"}


def write_table(
    df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None
) -> None:
    """Write a DataFrame as a Parquet table; mode is overwrite, create or append."""
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {sorted(WRITE_MODES)}, not {mode!r}")
    writer = df.write.mode(WRITE_MODES[mode])
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The session's ``spark.checkpoint.dir`` (or the context's checkpoint
    directory) when set; otherwise a folder under the session's warehouse
    directory, which a cluster keeps on shared storage.  The context's
    checkpoint directory is set to it only when it has none.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder name under the scratch root for one job run."""
    return f"{scratch_root(spark)}/{name}-{uuid.uuid4().hex}"
