"""Merging lookup runs after compaction, late rows and stops, on made-up answers."""

import datetime as dt
import json

from librarium import queries
from librarium.functions.jsontext import is_json_object
from librarium.plans.silver import merge_new_runs, silver_books
from librarium.sources.lake_table import LakeTable
from librarium.sources.schemas import HISTORY_SCHEMA


def answer(isbn, run, minute, title):
    body = json.dumps({"kind": "k", "totalItems": 1, "items": [{"volumeInfo": {"title": title}}], "isbn": isbn})
    return isbn, run, dt.datetime(2026, 11, 2, 0, minute), "OK", None, body


def titles(df):
    return sorted((r.isbn, r.title) for r in df.collect())


def test_a_late_row_after_compaction_is_merged(spark, scratch_dir):
    old, late = answer("1", 1, 1, "old"), answer("1", 1, 2, "new")
    table, runs = f"{scratch_dir}/late/books", f"{scratch_dir}/late/runs"
    merge_new_runs(spark.createDataFrame([old, old], HISTORY_SCHEMA), table, runs)
    # One repeated row went and one late row came: the count is as before.
    history = spark.createDataFrame([old, late], HISTORY_SCHEMA)
    assert merge_new_runs(history, table, runs) == [1]
    assert titles(LakeTable(spark, table).read()) == titles(silver_books(history)) == [("1", "new")]
    assert merge_new_runs(spark.createDataFrame([old, late, late], HISTORY_SCHEMA), table, runs) == []


def test_a_missing_table_is_rebuilt_whole(spark, scratch_dir):
    first, second = answer("1", 1, 1, "a"), answer("2", 2, 1, "b")
    runs = f"{scratch_dir}/missing/runs"
    merge_new_runs(spark.createDataFrame([first], HISTORY_SCHEMA), f"{scratch_dir}/missing/books", runs)
    history, absent = spark.createDataFrame([first, second], HISTORY_SCHEMA), f"{scratch_dir}/missing/absent"
    assert merge_new_runs(history, absent, runs) == [1, 2]
    assert titles(LakeTable(spark, absent).read()) == [("1", "a"), ("2", "b")]


def test_only_whole_objects_count_as_objects(spark):
    texts = ['{"a":1}', ' {"a":{"b":[]}} ', '{"a":1} junk}', '{"a":1}{"b":2}', '{"a":1},{"b":2}', "[1]", '{"a":', "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r.i for r in df.where(is_json_object(df.t)).orderBy("i").collect()] == [0, 1]


def test_without_a_history_every_isbn_is_pending(spark, scratch_dir):
    lines = [('/type/edition\t/books/OL1M\t1\t2020\t{"key":"/books/OL1M","isbn_10":["1"]}', dt.date(2026, 10, 31))]
    root = f"{scratch_dir}/cold"
    spark.createDataFrame(lines, "line string, dump_date date").write.parquet(f"{root}/edition_dump.parquet")
    assert [r.isbn for r in queries.pending_isbns(spark, root).collect()] == ["1"]
    assert [r.isbn for r in queries.lookup_requests(spark, root).collect()] == ["1"]


def test_a_run_without_answers_rewrites_nothing(spark, scratch_dir):
    table, runs = f"{scratch_dir}/errors/books", f"{scratch_dir}/errors/runs"
    first, error = answer("1", 1, 1, "a"), ("1", 2, dt.datetime(2026, 11, 3), "Error", "timeout", None)
    merge_new_runs(spark.createDataFrame([first], HISTORY_SCHEMA), table, runs)
    before = LakeTable(spark, table).current().folders
    assert merge_new_runs(spark.createDataFrame([first, error], HISTORY_SCHEMA), table, runs) == [2]
    assert LakeTable(spark, table).current().folders == before


def test_a_late_row_of_an_older_run_keeps_newer_answers(spark, scratch_dir):
    table, runs = f"{scratch_dir}/older/books", f"{scratch_dir}/older/runs"
    rows = [answer("1", 1, 1, "a"), answer("1", 3, 1, "c"), answer("2", 1, 1, "a")]
    merge_new_runs(spark.createDataFrame(rows, HISTORY_SCHEMA), table, runs)
    rows += [answer("1", 2, 1, "b"), answer("2", 2, 1, "b")]
    assert merge_new_runs(spark.createDataFrame(rows, HISTORY_SCHEMA), table, runs) == [2]
    assert titles(LakeTable(spark, table).read()) == [("1", "c"), ("2", "b")]


def test_a_merge_reads_the_history_for_its_runs_and_for_its_answers_only(spark, scratch_dir):
    table, runs = f"{scratch_dir}/reads/books", f"{scratch_dir}/reads/runs"
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    def history(rows):
        return spark.createDataFrame(spark.sparkContext.parallelize(rows, 2).map(counted), HISTORY_SCHEMA)

    no_items = ("2", 2, dt.datetime(2026, 11, 3), "OK", None, '{"kind": "k"}')
    rows = [answer("1", 1, 1, "a"), answer("2", 1, 1, "b"), answer(None, 1, 1, "c"), answer("3", 1, 1, "d")]
    merge_new_runs(history(rows), table, runs)
    rows += [answer("1", 2, 1, "e"), answer("1", 2, 1, "e"), no_items]
    before = read.value
    assert merge_new_runs(history(rows), table, runs) == [2]
    assert read.value - before == 2 * len(rows)
    assert titles(LakeTable(spark, table).read()) == [("1", "e"), ("3", "d")]
