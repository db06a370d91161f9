"""Merged books, lookup plans, keywords, repaired references and merged Gold views, on
made-up rows."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from librarium import queries
from librarium.operators.numbering import numbered
from librarium.plans import gold, keywords, lookups, merged, redirects, silver
from librarium.sources.lake_table import LakeTable
from librarium.sources.sinks import scratch_path

from .test_lookups_and_redirects import answer, at, dump, edition, error, history

RATINGS = "work_key string, edition_key string, rating string, date date"


def rated(spark, *pairs):
    return spark.createDataFrame([("W", key, stars, None) for key, stars in pairs], RATINGS)


def refs(*keys):
    return [{"key": f"/authors/{k}"} for k in keys]


def redirect(key, target):
    return edition(key, type={"key": "/type/redirect"}, location=target)


def volume(isbn, second=1, run=1, **info):
    return isbn, run, at(second), "OK", None, json.dumps({"kind": "k", "items": [{"volumeInfo": info}]})


def test_catalog_values_win_and_only_null_is_a_gap(spark):
    editions = dump(
        spark,
        edition("A", isbn_13=["1"], title="", authors=refs("X", "none", "Y", "X"), publishers=[None, "P"], number_of_pages=0),
        edition("B", isbn_13=["1"], authors=refs("none"), description={"value": "own"}),
        edition("C", isbn_13=["2"], title="c"),
        edition("D", isbn_13=[None], title="d"),
    )
    authors = dump(spark, edition("X", name="Ex"), edition("Y", name="Why"), edition("Z"))
    past = history(
        spark, volume("1", title="t", authors=["S"], publisher="Q", publishedDate="1999", pageCount=7, description="said",
                      categories=["K"], averageRating=4),
    )
    ratings = rated(spark, ("A", "5"), ("A", "5"), ("A", "2"), ("A", "6"), ("", "1"), (None, "1"))
    found = {r.key: tuple(r)[1:] for r in merged.book_master(editions, authors, ratings, past).collect()}
    assert found == {
        "A": ("1", "", ["Ex", "Why", "Ex"], "P", "1999", 0, "said", ["K"], 4.0, 3, 4.0),
        "B": ("1", "t", ["S"], "Q", "1999", 7, "own", ["K"], 4.0, 0, None),
        "C": ("2", "c", None, None, None, None, None, None, None, 0, None),
        "D": (None, "d", None, None, None, None, None, None, None, 0, None),
    }


def test_gain_has_all_fields_even_without_editions(spark):
    editions = dump(spark, edition("A", isbn_13=["1"], title=" A  b", subtitle="", number_of_pages=3, authors=[]))
    past = history(spark, volume("1", title="a B", subtitle="s", pageCount=4, authors=["x"], language="en"))
    found = {r.field: tuple(r)[1:] for r in merged.enrichment_gain(editions, past).collect()}
    assert found["title"] == (1, 0, 0, 0, 0) and found["subtitle"] == (0, 0, 1, 0, 0)
    assert found["pages"] == (1, 0, 0, 0, 1) and found["authors"] == found["language"] == (0, 0, 1, 0, None)
    assert [sum(r[1:5]) for r in merged.enrichment_gain(editions.limit(0), past).collect()] == [0] * 8


def test_plan_serves_most_rated_books_first(spark):
    requests = spark.createDataFrame([(i,) for i in ("3", "1", "2", "")], "isbn string")
    current = spark.createDataFrame([("A", "2"), ("B", "2"), ("C", "3"), ("D", None)], "key string, isbn string")
    ratings = rated(spark, ("A", "1"), ("B", "2"), ("C", "5"), ("C", "x"), ("D", "5"), (None, "5"))
    plan = lookups.lookup_plan(requests, current, ratings, quota=3)
    assert [tuple(r) for r in plan.orderBy("place").collect()] == [("2", 2, 1, 1), ("3", 1, 2, 1), ("", 0, 3, 1), ("1", 0, 4, 2)]


def test_numbers_have_no_gaps_across_ranges(spark):
    rows = spark.range(5000).select((F.col("id") * 7919 % 5000).alias("id"))
    assert numbered(rows, [F.desc("id")], "n").where("n <> 5000 - id").isEmpty()
    assert numbered(rows, [F.asc("id")], "n").select("n").distinct().count() == 5000
    assert numbered(rows.limit(0), [F.asc("id")], "n").isEmpty()


def test_keywords_count_each_word_once_per_book(spark):
    books = spark.createDataFrame(
        [("1", ["A", "A", None], "Sea sea, ÉTÉ!"), ("2", ["B"], "sky"), ("3", None, "sea"), ("4", ["A"], None)],
        "isbn string, categories array<string>, description string",
    )
    found = [tuple(r) for r in keywords.category_keywords(books).orderBy("category", "rank").collect()]
    assert [r[:4] for r in found] == [("A", "été", 1, 1), ("A", "sea", 2, 1), ("B", "sky", 1, 1)]
    assert [round(r[4], 9) for r in found] == [0.666666667, 0.333333333, 0.666666667]
    assert keywords.category_keywords(books.limit(0)).isEmpty()


def test_references_move_to_survivors_and_repair_once(spark):
    editions = dump(
        spark, redirect("E1", "/books/E2"), redirect("E2", "/books/E3"), redirect("L", "/books/gone"),
        edition("E3", authors=refs("P1", "P2", "P1")), edition("E4", authors=refs("P1")),
    )
    authors = dump(spark, redirect("P1", "/authors/P2"), edition("P2", name="p"))
    ratings = rated(spark, ("E1", "5"), ("E1", "5"), ("E3", "1"), ("L", "2"), ("", "3"), (None, "4"))
    base = scratch_path(spark, "repair-test")
    tables = [LakeTable(spark, f"{base}/{n}") for n in ("ratings", "authorships")]
    report = redirects.repair_references(editions, authors, ratings, *tables)
    assert sorted(map(tuple, report.collect())) == [("authorships", "P1", "P2", 2), ("ratings", "E1", "E3", 2)]
    kept = tables[0].read()
    assert kept.columns == ratings.columns
    assert sorted((str(r.edition_key), r.rating) for r in kept.collect()) == [
        ("", "3"), ("E3", "1"), ("E3", "5"), ("E3", "5"), ("L", "2"), ("None", "4")
    ]
    assert sorted(map(tuple, tables[1].read().collect())) == [("E3", "P2"), ("E4", "P2")]
    again = redirects.repair_references(editions, authors, kept, *[LakeTable(spark, f"{base}/{n}") for n in ("r2", "a2")])
    assert [r.source for r in again.collect()] == ["authorships"]  # these are read from the dump, not repaired in it


def contents(df):
    return sorted(map(repr, df.collect()))


def test_merged_views_equal_rebuilt_ones(spark):
    def book(isbn, run, title, authors, categories, **info):
        return volume(isbn, run, run, title=title, authors=authors, categories=categories, language="en", **info)

    early = [book("1", 1, "a", ["X"], ["K"], averageRating=3), book("2", 1, "b", ["Y"], ["K"]), book("3", 1, "c", ["Z"], ["L"])]
    late = [book("1", 2, "a", ["Y"], ["K", "M"], averageRating=4), answer("3", 2, 2, None), error("2", 2, 2)]
    log = [(r[0], r[1], r[2], at(30)) for r in late]
    arrivals = spark.createDataFrame(log, "isbn string, run_id long, fetched_at timestamp, ingested_at timestamp")
    past = history(spark, *early, *late)
    books, before = silver.silver_books(past), silver.silver_books(lookups.earlier_history(past, arrivals, at(20)))
    base = scratch_path(spark, "views-test")
    tables = {v: LakeTable(spark, f"{base}/{v}") for v in gold.VIEWS}
    for view, table in tables.items():
        table.replace(gold.view_by_pairs(before, view))
    changed = lookups.changed_books(past, arrivals, at(20))
    report = {(r.view, r.group_key): tuple(r)[2:] for r in gold.merge_views(changed, books, tables).collect()}
    assert report == {
        ("authors", "X"): ("removed", 1, None), ("authors", "Y"): ("changed", 1, 3), ("authors", "Z"): ("removed", 1, None),
        ("categories", "K"): ("changed", 2, 2), ("categories", "L"): ("removed", 1, None), ("categories", "M"): ("added", None, 1),
        ("languages", "en"): ("changed", 3, 3),
    }
    for view, table in tables.items():
        assert contents(table.read()) == contents(gold.view_by_pairs(books, view))
    assert gold.merge_views(changed, books, tables).isEmpty()


def test_gold_views_are_merged_from_stored_books(spark, tables, scratch_dir, monkeypatch):
    seen = []
    monkeypatch.setattr(gold, "merge_views", lambda changed, books, views: seen.append(books) or books)
    queries.gold_merge(spark, tables["odd"])
    assert all(scratch_dir in name for name in seen[0].inputFiles())
