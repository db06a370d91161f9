"""Tables stay complete when a writer stops at any step."""

from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from librarium.sources.lake_table import BUCKET, LakeTable


class Stopped(Exception):
    pass


@pytest.fixture()
def table(spark, scratch_dir):
    return LakeTable(spark, f"{scratch_dir}/table-{uuid4().hex}")


def rows(spark, **titles):
    return spark.createDataFrame([(k, v) for k, v in titles.items()] or [], "isbn string, title string")


def content(table):
    return {r.isbn: r.title for r in LakeTable(table.spark, table.path).read().collect()}


def files(table):
    return {str(p) for p in Path(table.path.replace("file:", "")).rglob("part-*")}


@pytest.mark.parametrize("step", ["_write", "_publish"])
@pytest.mark.parametrize("after", [False, True])
def test_readers_find_a_whole_table_wherever_a_writer_stops(spark, table, monkeypatch, step, after):
    table.merge(rows(spark, a="").select("isbn"), rows(spark, a="old"))
    table.merge(rows(spark, b="").select("isbn"), rows(spark, b="old"))
    real = getattr(LakeTable, step)

    def stopping(self, *args):
        if after:
            real(self, *args)
        raise Stopped

    monkeypatch.setattr(LakeTable, step, stopping)
    change = rows(spark, b="new", c="new")
    with pytest.raises(Stopped):
        table.merge(change.select("isbn"), change)
    done = step == "_publish" and after
    assert content(table) == ({"a": "old", "b": "new", "c": "new"} if done else {"a": "old", "b": "old"})
    monkeypatch.undo()
    table.merge(change.select("isbn"), change)
    assert content(table) == {"a": "old", "b": "new", "c": "new"}


def test_a_merge_leaves_other_buckets_alone(spark, table):
    many = spark.range(500).select(F.col("id").cast("string").alias("isbn"), F.lit("x").alias("title"))
    table.merge(many.select("isbn"), many, buckets=16)
    before = files(table)
    assert len(table.current().folders) == 16
    table.merge(rows(spark, **{"7": ""}).select("isbn"), rows(spark))
    new = files(table) - before
    assert len(new) == 1 and f"{BUCKET}=" in new.pop()
    left = content(table)
    assert len(left) == 499 and "7" not in left
    table.merge(many.select("isbn"), rows(spark))
    assert content(table) == {} and LakeTable(spark, table.path).read().columns == ["isbn", "title"]


def test_replacing_a_plain_folder_that_the_new_rows_read(spark, table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()
    spark.range(5).write.parquet(table.path)
    table.replace(table.read().where("id < 2"))
    assert table.read().count() == 2
    for n in (3, 2, 1):
        table.replace(spark.range(n))
    assert table.read().count() == 1
    assert len(table.current().folders) == 1 and not table.unused()


def test_the_second_of_two_writers_fails(spark, table, monkeypatch):
    table.replace(spark.range(1))
    seen = table.current()
    table.replace(spark.range(2))
    monkeypatch.setattr(LakeTable, "current", lambda self: seen)
    with pytest.raises(OSError, match="another writer"):
        table.replace(spark.range(3))
    monkeypatch.undo()
    assert table.read().count() == 2
