"""Gold views on a hand-worked book table, at pair and book grain."""

from __future__ import annotations

import pytest

from librarium.plans.gold import view_by_book, view_by_pairs

BOOKS = [
    ("1", "T1", ["Ann", "Bo"], ["Art", "Law"], "P1", "en", 4.0, 10),
    ("2", "T2", ["Ann"], ["Art"], "P1", "en", 1.0, 5),
    ("3", "T3", ["Bo"], None, "P2", "fr", 5.0, 7),
    ("4", "T4", [], ["Art"], "P2", "fr", 3.0, 1),
    ("5", "T5", ["Cy"], ["Law"], None, "pt", None, None),
    ("6", "T6", [None], ["Law"], "P3", None, 2.0, 2),
    ("7", "T7", ["Di", "Di"], ["Sea"], "P3", "pt", 5.0, 3),
]
SCHEMA = (
    "isbn string, title string, authors array<string>, categories array<string>, publisher string, "
    "language string, average_rating double, ratings_count bigint"
)


@pytest.fixture(scope="module")
def books(spark):
    return spark.createDataFrame(BOOKS, SCHEMA)


def _measures(df, key):
    return {
        r[key]: (None if r["average_rating"] is None else round(r["average_rating"], 9), r["total_ratings"],
                 r["total_books"], list(r["books_titles"]))
        for r in df.collect()
    }


def test_pair_grain(books):
    assert _measures(view_by_pairs(books, "authors"), "author") == {
        "Ann": (3.0, 25, 3, ["T1", "T2"]),
        "Bo": (4.0, 20, 2, ["T1"]),
        "Cy": (None, None, 1, ["T5"]),
        "Di": (5.0, 6, 2, ["T7"]),
    }
    assert _measures(view_by_pairs(books, "categories"), "category") == {
        "Art": (3.0, 25, 3, ["T1", "T2"]),
        "Law": (round(10 / 3, 9), 22, 4, ["T1", "T5", "T6"]),
        "Sea": (5.0, 6, 2, ["T7"]),
    }
    assert _measures(view_by_pairs(books, "languages"), "language") == {
        "en": (3.4, 45, 5, ["T1", "T2"]),
        "pt": (5.0, 6, 3, ["T5", "T7"]),
    }
    assert _measures(view_by_pairs(books, "publishers"), "publisher") == {
        "P1": (3.4, 45, 5, ["T1", "T2"]),
        "P3": (4.0, 8, 3, ["T6", "T7"]),
    }


def test_pair_grain_sets(books):
    rows = {r["author"]: r for r in view_by_pairs(books, "authors").collect()}
    assert rows["Ann"]["category"] == ["Art", "Law"]
    assert rows["Ann"]["languages"] == ["en"]
    assert rows["Cy"]["publisher"] == []


def test_book_grain(books):
    langs = _measures(view_by_book(books, "languages"), "language")
    assert langs["en"] == (2.5, 15, 2, ["T1", "T2"])
    assert langs["fr"] == (4.0, 8, 2, ["T3", "T4"])
    authors = _measures(view_by_book(books, "authors"), "author")
    assert authors["Di"] == (5.0, 3, 1, ["T7"])
    assert None not in authors
    columns = view_by_book(books, "publishers").columns
    assert columns == ["publisher", "average_rating", "total_ratings", "total_books", "books_titles",
                       "languages", "author", "category"]
