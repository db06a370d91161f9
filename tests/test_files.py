"""Dumps and stored answers read from files, and lookups that stop half-way.

All lines and answers are made up for the tests."""

import datetime as dt
import json
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import pytest

from librarium.__main__ import parsed
from librarium.plans.enrich import read_history, run_enrichment
from librarium.plans.history import lookup_requests
from librarium.plans.pipeline import Lake, import_stored_answers, ingest_bronze
from librarium.plans.silver import silver_books
from librarium.sources.lake_table import LakeTable
from librarium.sources.tables import DumpFiles


@pytest.fixture()
def folder(scratch_dir):
    path = Path(scratch_dir.replace("file:", "")) / f"files-{uuid4().hex}"
    path.mkdir(parents=True)
    return path


def edition(key, **fields):
    return f"/type/edition\t/books/{key}\t1\t2020\t" + json.dumps({"key": f"/books/{key}", **fields})


def test_dumps_are_loaded_from_text_files(spark, folder):
    kept = edition("OL1M", isbn_10=["1"])
    (folder / "old").write_bytes(f"{kept}\r\n\nno json\rhere\n".encode())
    (folder / "new").write_bytes("\n".join([kept, kept, edition("OL2M"), '/type/edition\t{"key":']).encode())
    (folder / "authors").write_bytes(b'/type/author\t/authors/OL1A\t1\t2020\t{"name": "A"}\n{\n')
    (folder / "ratings").write_bytes(b"/works/OL1W\t\t5\t2020-01-02\n\nshort\n")
    dumps = DumpFiles(
        spark, {"2026-09-30": str(folder / "old"), "2026-10-31": str(folder / "new")},
        {"2026-10-31": str(folder / "authors")}, str(folder / "ratings"),
    )
    lake = Lake(str(folder / "lake"))
    early, late = dt.date(2026, 9, 30), dt.date(2026, 10, 31)
    for _ in range(2):
        ingest_bronze(dumps, lake)
        report = LakeTable(spark, lake.load_report).read().collect()
        assert sorted(map(tuple, report), key=str) == [
            ("authors", late, 2, 1, 1), ("editions", late, 4, 2, 2), ("editions", early, 3, 1, 2), ("ratings", None, 3, 3, 2),
        ]
        assert [r.isbn for r in LakeTable(spark, lake.bronze_books).read().collect()] == ["1"] * 3
        reasons = LakeTable(spark, lake.edition_quarantine).read().collect()
        assert {(r.line, r.reason) for r in reasons if r.dump_date == early} == {("", "no_json"), ("no json\rhere", "no_json")}


def test_each_dump_is_read_once_for_its_table_and_once_for_its_quarantine(spark, folder):
    day = dt.date(2026, 10, 31)
    lines = {
        "editions": [(edition("OL1M", isbn_10=["1"]), day)] * 2 + [("{", None), (edition("OL2M", isbn_10=["2"]), None)],
        "authors": [("", day)],
        "ratings": [("/works/OL1W\t\t5\t2020-01-02",), ("short",), ("short",)],
    }
    read = {name: spark.sparkContext.accumulator(0) for name in lines}

    def dump(name):
        def count(line, seen=read[name]):
            seen.add(1)
            return line

        schema = "line string" if name == "ratings" else "line string, dump_date date"
        return spark.createDataFrame(spark.sparkContext.parallelize(lines[name], 2).map(count), schema)

    raw = SimpleNamespace(spark=spark, edition_dump=dump("editions"), author_dump=dump("authors"), rating_dump=dump("ratings"))
    lake = Lake(str(folder / "lake"))
    counts = ingest_bronze(raw, lake).counts
    assert {name: seen.value for name, seen in read.items()} == {name: 2 * len(found) for name, found in lines.items()}
    assert set(map(tuple, LakeTable(spark, lake.load_report).read().collect())) == {
        ("editions", day, 2, 2, 0), ("editions", None, 2, 1, 1), ("authors", day, 1, 0, 1), ("ratings", None, 3, 3, 2),
    }
    assert counts == {
        "bronze_books": 3, "edition_quarantine.bad_json": 1, "bronze_authors": 0, "author_quarantine.no_json": 1,
        "bronze_ratings": 3, "rating_quarantine.short": 2,
    }


def test_empty_dumps_give_an_empty_report(spark, folder):
    (folder / "empty").touch()
    path = str(folder / "empty")
    lake = Lake(str(folder / "lake"))
    ingest_bronze(DumpFiles(spark, {"2026-10-31": path}, {"2026-10-31": path}, path), lake)
    assert LakeTable(spark, lake.load_report).read().count() == LakeTable(spark, lake.bronze_books).read().count() == 0


def test_imported_answers_are_not_asked_for_again(spark, folder):
    answers = {"a.json": {"kind": "k", "items": [{"volumeInfo": {"title": "T"}, "other": 1}], "isbn": "1 x"},
               "b": {"error": "quota", "isbn": ""}, "deep/c": {"kind": "k", "totalItems": 0, "isbn": "3"}}
    (folder / "in/deep").mkdir(parents=True)
    for name, answer in answers.items():
        (folder / "in" / name).write_text(json.dumps(answer, indent=1) + "\n")
    (folder / "in/list").write_text("[1]")
    (folder / "in/nameless").write_text('{"kind": "k"}')
    lake = Lake(str(folder / "lake"))
    expected = [("", None, None, None, False), ("1 x", "k", None, 1, True), ("3", "k", 0, None, True)]
    for _ in range(2):
        assert sorted(map(tuple, import_stored_answers(spark, str(folder / "in"), lake).collect())) == expected
        history = read_history(spark, lake.lookup_history)
        assert history.count() == 3
    assert json.loads(history.where("isbn = '1 x'").first().body) == answers["a.json"]
    assert [r.title for r in silver_books(history).collect()] == ["T"]
    books = spark.createDataFrame([("1 x",), ("",), ("3",), ("4",)], "isbn string")
    assert {r.isbn for r in lookup_requests(books, history).collect()} == {"", "4"}


class Stopped(Exception):
    pass


def test_a_stopped_run_keeps_what_it_saved(spark, folder):
    asked = folder / "asked"
    asked.mkdir()

    def factory():
        def fetch(isbn):
            (asked / f"{isbn}-{uuid4().hex}").touch()
            return json.dumps({"kind": "k", "totalItems": 0})

        return fetch

    def stop(saved, batches):
        assert batches == 4
        if saved == 2:
            raise Stopped

    books = spark.range(40).selectExpr("cast(id as string) as isbn")
    path = str(folder / "history")
    with pytest.raises(Stopped):
        run_enrichment(books, path, factory, concurrency=3, batch_size=10, on_saved=stop)
    saved = {r.isbn for r in read_history(spark, path).collect()}
    assert 0 < len(saved) < 40
    second = run_enrichment(books, path, factory, concurrency=3, batch_size=10)
    assert {r.isbn for r in second.collect()} == {str(i) for i in range(40)} - saved
    assert len(list(asked.iterdir())) == 40
    assert run_enrichment(books, path, factory).count() == 0


def test_command_line():
    args = parsed(["ingest-files", "lake", "--editions", "2026-10-31=a", "--authors", "2026-10-31=b", "--ratings", "r"])
    assert (args.lake, args.editions, args.ratings) == ("lake", ["2026-10-31=a"], "r")
    assert parsed(["lookup", "lake", "--service", "https://books.example/?q="]).batch_size == 20_000
    assert parsed(["authors_view", "tables", "--show", "3"]).show == 3
