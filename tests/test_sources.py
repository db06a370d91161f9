"""Readers for the answer directory layout, and results under both ANSI settings."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

from librarium import queries
from librarium.plans.silver import silver_books
from librarium.sources.schemas import RESPONSE_SCHEMA
from librarium.sources.tables import answer_folders, import_answers, read_responses_json, read_text_dump


def test_response_directory(spark, scratch_dir):
    folder = Path(scratch_dir.replace("file:", "")) / f"answers-{uuid.uuid4().hex}"
    folder.mkdir(parents=True)
    # Answers made up for the test, one JSON object per file as a key-value store keeps them.
    answers = {
        "9780000000019": {"kind": "books#volumes", "totalItems": 1,
                          "items": [{"volumeInfo": {"title": "T1", "averageRating": 4.5, "extra": 1}}]},
        "9780000000026": {"kind": "books#volumes", "totalItems": 0},
        "9780000000033": {"error": {"code": 429}},
    }
    for isbn, body in answers.items():
        (folder / f"{isbn}.json").write_text(json.dumps(dict(body, isbn=isbn)))
    inferred = read_responses_json(spark, str(folder))
    assert {"error", "items", "kind", "isbn", "totalItems"} <= set(inferred.columns)
    typed = read_responses_json(spark, str(folder), RESPONSE_SCHEMA)
    assert typed.columns == ["isbn", "kind", "totalItems", "items"]
    history = import_answers(spark, str(folder))
    assert history.count() == 3
    books = {r["isbn"]: r for r in silver_books(history).collect()}
    assert set(books) == {"9780000000019"}
    assert books["9780000000019"]["average_rating"] == 4.5


def test_text_dump(spark, scratch_dir):
    path = Path(scratch_dir.replace("file:", "")) / f"dump-{uuid.uuid4().hex}.txt"
    path.write_text("a\tb\n\nc\n")
    df = read_text_dump(spark, str(path), dump_date="2026-10-31")
    assert [r["line"] for r in df.collect()] == ["a\tb", "", "c"]
    assert df.columns == ["line", "dump_date"]


def test_same_results_without_ansi(spark, tables):
    root = tables["odd"]
    names = ["bronze_books", "bronze_ratings", "bronze_authors", "silver_books", "authors_view", "pending_isbns"]
    with_ansi = {n: sorted(map(str, getattr(queries, n)(spark, root).collect())) for n in names}
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        for n in names:
            assert sorted(map(str, getattr(queries, n)(spark, root).collect())) == with_ansi[n], n
    finally:
        spark.conf.set("spark.sql.ansi.enabled", previous)


def test_answers_in_many_folders_are_imported_in_parts(spark, scratch_dir):
    # Made-up answers; folder names may hold signs that mean something in a glob.
    folder = Path(scratch_dir.replace("file:", "")) / f"parts-{uuid.uuid4().hex}"
    names = ["0", "1", "a{b", "[2]", "c d", ".hidden", "_hidden"]
    for name in names:
        (folder / name / "deeper").mkdir(parents=True)
        (folder / name / "deeper" / "answer").write_text(json.dumps({"isbn": name}))
    parts = list(answer_folders(spark, str(folder), at_once=2))
    assert [len(part) for part in parts] == [2, 2, 1]
    found = [r.isbn for part in parts for r in import_answers(spark, part).collect()]
    assert sorted(found) == sorted(names[:5])
    (folder / "answer").write_text(json.dumps({"isbn": "top"}))
    assert list(answer_folders(spark, str(folder))) == [str(folder)]
    assert list(answer_folders(spark, f"{folder}/*")) == [f"{folder}/*"]
