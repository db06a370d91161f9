"""Tables that are replaced, in whole or in part, without a moment of no table.

A table is a folder of data folders and ``_versions``, whose numbered files each
describe one state of the table: its schema and the data folders it consists of.
Data is written first, the version file last and under another name until it is
complete, so readers find the state before or the state after, whenever a writer
stops.  Two writers that replace the same version don't overwrite each other: the
second one fails.

A merge stores rows in buckets by a hash of their key and writes only the buckets
that its keys fall into; the new version names the other buckets' folders again.

A plain Parquet folder counts as a table that has not been replaced yet.  Folders that
no version needs any more are deleted only if this process wrote them; others stay
until the lake's owner removes them (``unused``).
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET = "key_bucket"
_ORIGIN = "row_origin"

_written_here: set[str] = set()


@dataclass
class Version:
    number: int
    schema: dict | None = None
    #: Bucket number, or "" for a table without buckets, to the folder under the table's.
    folders: dict[str, str] = field(default_factory=dict)
    buckets: int = 0


class LakeTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._jvm = spark.sparkContext._jvm
        self._fs = self._at("").getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _at(self, name: str):
        return self._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}" if name else self.path)

    def _names(self, name: str) -> list[str]:
        at = self._at(name)
        return [s.getPath().getName() for s in self._fs.listStatus(at)] if self._fs.exists(at) else []

    def current(self) -> Version | None:
        """The newest version; None if there is no table."""
        numbers = [int(n) for n in self._names("_versions") if n.isdigit()]
        if not numbers:
            return Version(0, folders={"": ""}) if self._fs.exists(self._at("")) and self._names("") else None
        return self._version(max(numbers))

    def _version(self, number: int) -> Version:
        stream = self._fs.open(self._at(f"_versions/{number:012d}"))
        try:
            return Version(**json.loads(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")))
        finally:
            stream.close()

    def exists(self) -> bool:
        return self.current() is not None

    def location(self) -> str:
        """The folder to append files to: that of the current version, without buckets."""
        now = self.current()
        folder = now.folders[""] if now else ""
        return f"{self.path}/{folder}" if folder else self.path

    def read(self, schema: StructType | None = None) -> DataFrame:
        """The current version's rows."""
        now = self.current()
        if now is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return self._rows(now, list(now.folders.values()), schema)

    def _rows(self, version: Version, folders: list[str], schema: StructType | None = None) -> DataFrame:
        if schema is None and version.schema:
            schema = StructType.fromJson(version.schema)
        if not folders:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*[f"{self.path}/{f}" if f else self.path for f in folders])

    def replace(self, rows: DataFrame, partition_by: list[str] | None = None) -> None:
        """Make ``rows``, which may read from this table, its whole content."""
        now = self.current()
        folder = self._write(rows, partition_by or [])
        self._publish(now, Version(0, rows.schema.jsonValue(), {"": folder}))

    def merge(self, keys: DataFrame, fresh: DataFrame, buckets: int = 64) -> None:
        """Put ``fresh`` in place of the rows that have one of ``keys``.

        ``keys`` has distinct non-null values in one column, whose name the table has
        too; all rows of ``fresh`` have one of them.  ``buckets`` is the number for a
        table that has none yet; choose it so that one bucket suits one task.
        """
        now = self.current()
        key = keys.columns[0]
        buckets = now.buckets if now and now.buckets else buckets
        if now and now.buckets:
            touched = {str(r[0]) for r in keys.select(_bucket(key, buckets)).distinct().collect()}
        else:
            touched = set(now.folders) if now else set()
        old = [f for b, f in now.folders.items() if b in touched] if now else []
        in_buckets = lambda rows: rows.withColumn(BUCKET, _bucket(key, buckets)).repartition(BUCKET)
        if old:
            # Old rows, new rows and keys are shuffled once, by bucket: that suits both the
            # search for replaced rows and the writing.
            sources = self._rows(now, old).select(fresh.columns), fresh, keys
            stored, new, replaced = (rows.withColumn(_ORIGIN, F.lit(n)) for n, rows in enumerate(sources))
            every = in_buckets(stored.unionByName(new).unionByName(replaced, allowMissingColumns=True))
            latest = F.max(_ORIGIN).over(Window.partitionBy(BUCKET, key))
            rows = every.withColumn("latest_origin", latest).where(f"{_ORIGIN} = 1 or latest_origin = 0")
            rows = rows.drop(_ORIGIN, "latest_origin")
        else:
            rows = in_buckets(fresh)
        folder = self._write(rows, [BUCKET])
        kept = {b: f for b, f in now.folders.items() if b not in touched} if now else {}
        written = [n for n in self._names(folder) if n.startswith(f"{BUCKET}=")]
        folders = kept | {n.split("=")[1]: f"{folder}/{n}" for n in written}
        self._publish(now, Version(0, fresh.schema.jsonValue(), folders, buckets))

    def _write(self, rows: DataFrame, partition_by: list[str]) -> str:
        folder = f"data-{uuid.uuid4().hex}"
        rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{self.path}/{folder}")
        _written_here.add(f"{self.path}/{folder}")
        return folder

    def _publish(self, now: Version | None, new: Version) -> None:
        new.number = now.number + 1 if now else 1
        draft, final = self._at(f"_versions/draft-{uuid.uuid4().hex}"), self._at(f"_versions/{new.number:012d}")
        stream = self._fs.create(draft, False)
        try:
            stream.write(bytearray(json.dumps(asdict(new)).encode()))
        finally:
            stream.close()
        if self._fs.exists(final) or not self._fs.rename(draft, final):
            raise OSError(f"another writer has replaced version {new.number - 1} of {self.path}")
        for folder in self.unused():
            if f"{self.path}/{folder.split('/')[0]}" in _written_here:
                self._fs.delete(self._at(folder), True)

    def unused(self) -> list[str]:
        """Data folders that neither the current version nor the one before it needs."""
        now = self.current()
        if now is None or not now.number:
            return []
        needed = set(now.folders.values())
        if now.number > 1:
            needed |= set(self._version(now.number - 1).folders.values())
        out = []
        for folder in (n for n in self._names("") if n.startswith("data-")):
            if folder in needed:
                continue
            inner = [f"{folder}/{n}" for n in self._names(folder) if n.startswith(f"{BUCKET}=")]
            out += [f for f in inner if f not in needed] if any(f in needed for f in inner) else [folder]
        return out


def _bucket(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
