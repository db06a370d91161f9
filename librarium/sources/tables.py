"""Readers for the raw inputs of the lake.

A table folder holds one Parquet dataset per raw input (``edition_dump``,
``author_dump``, ``rating_dump``, ``lookup_responses``).  Dumps can also be read
straight from text files, one row per line.  Paths are any Hadoop-compatible URI.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.jsontext import is_json_object, only_text

EDITION_DUMP = "edition_dump"
AUTHOR_DUMP = "author_dump"
RATING_DUMP = "rating_dump"
LOOKUP_RESPONSES = "lookup_responses"
LOOKUP_WORKERS = "lookup_workers"
LOOKUP_ARRIVALS = "lookup_arrivals"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One raw table of a table folder."""
    return spark.read.parquet(table_path(root, name))


def read_text_dump(spark: SparkSession, path: str | list[str], dump_date: str | None = None) -> DataFrame:
    """A dump file, or several, as lines (column ``line``), optionally with its dump date.

    Only a line feed ends a line: carriage returns belong to the text.  Empty lines count.
    """
    lines = spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")
    if dump_date is not None:
        lines = lines.withColumn("dump_date", F.to_date(F.lit(dump_date)))
    return lines


@dataclass
class DumpFiles:
    """Dumps as downloaded: text files, by dump date (yyyy-MM-dd) but for the ratings.

    Each path is a file, a folder or a glob.  Compressed files are read by one task each.
    """

    spark: SparkSession
    editions: dict[str, str]
    authors: dict[str, str]
    ratings: str

    def _dated(self, files: dict[str, str]) -> DataFrame:
        return reduce(DataFrame.unionByName, [read_text_dump(self.spark, path, date) for date, path in files.items()])

    @property
    def edition_dump(self) -> DataFrame:
        return self._dated(self.editions)

    @property
    def author_dump(self) -> DataFrame:
        return self._dated(self.authors)

    @property
    def rating_dump(self) -> DataFrame:
        return read_text_dump(self.spark, self.ratings)


class RawTables:
    """The raw inputs found in one table folder, read lazily."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def edition_dump(self) -> DataFrame:
        return self.table(EDITION_DUMP)

    @property
    def author_dump(self) -> DataFrame:
        return self.table(AUTHOR_DUMP)

    @property
    def rating_dump(self) -> DataFrame:
        return self.table(RATING_DUMP)

    @property
    def lookup_responses(self) -> DataFrame:
        return self.table(LOOKUP_RESPONSES)


def stream_source(root: str, name: str) -> str:
    """A file-stream source path for a table of a table folder.

    A file stream reads the files under a folder or matching a glob; the
    bracket glob matches the table whether it is one file or a folder of files.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def read_responses_json(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A directory of lookup answers stored as JSON objects (one per file or
    line).  Without ``schema`` Spark infers one from every object; with the
    declared response schema, unknown fields are ignored and mistyped ones are
    null."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.json(path)


def answer_folders(spark: SparkSession, path: str, at_once: int = 100) -> Iterator[str | list[str]]:
    """Parts of a folder of stored answers, each to be read on its own: ``at_once`` subfolders.

    Spark's driver keeps the name of every file that it reads, so millions of files are
    better read part by part.  A path that is a glob, or a folder that has files beside
    its subfolders, is one part.
    """
    top = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = top.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders, entries = [], fs.listStatusIterator(top) if fs.exists(top) else None
    while entries is not None and entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if name.startswith(".") or name.startswith("_") and "=" not in name:
            continue  # hidden from Spark's readers too
        if not entry.isDirectory():
            folders = []
            break
        folders.append(re.sub(r"([\\{}\[\]*?])", r"\\\1", entry.getPath().toString()))
    if not folders:
        yield path
    for first in range(0, len(folders), at_once):
        yield folders[first : first + at_once]


def import_answers(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """History rows (isbn, run_id, fetched_at, result, error, body) from a folder or several,
    at any depth, of stored answers with one JSON object per file.

    The file's text is kept whole as the body, so no field is lost; the ISBN is its
    'isbn' field, whatever the file is called, and the fetch time the file's
    modification time.  The run is 0.  Files that hold anything but an object with an
    'isbn' text are left out.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    body = F.rtrim(F.col("value"), F.lit("\r\n"))
    return (
        files.select(body.alias("body"), F.col("_metadata.file_modification_time").alias("fetched_at"))
        .where(is_json_object(F.col("body")))
        .select(
            only_text(F.from_json("body", "isbn variant").getField("isbn")).alias("isbn"),
            F.lit(0).cast("long").alias("run_id"),
            "fetched_at",
            F.lit("OK").alias("result"),
            F.lit(None).cast("string").alias("error"),
            "body",
        )
        .where("isbn is not null")
    )
