"""Fields of an unfitting JSON type are null at any depth, on made-up records."""

import datetime as dt
import json

from librarium.plans import bronze, history, silver
from librarium.sources.schemas import HISTORY_SCHEMA


def stored(spark, answers):
    rows = [(isbn, 1, dt.datetime(2026, 1, 1), "OK", None, json.dumps(body)) for isbn, body in answers]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def test_mistyped_fields_of_answers_are_null(spark):
    info = {"title": 123, "publisher": {"x": 1}, "authors": ["a", 3, None], "averageRating": "NaN", "pageCount": "7",
            "industryIdentifiers": [{"type": "t", "identifier": 9}], "language": "en"}
    volume = {"volumeInfo": info, "saleInfo": {"country": 5, "listPrice": {"amount": 4, "currencyCode": "EUR"}}}
    rows = stored(spark, [("1", {"kind": 7, "items": [volume]}), ("2", {"kind": "k", "items": []})])
    book, empty = silver.silver_books(rows).orderBy("isbn").collect()
    assert (book.title, book.publisher, book.average_rating, book.page_count) == (None, None, None, None)
    assert (book.authors, book.language) == (["a", None, None], "en")
    assert (book.industry_identifiers_type, book.industry_identifiers_values) == (["t"], [None])
    assert set(empty[1:]) == {None}
    sale = silver.volume_sale_access(rows).collect()
    assert [(r.isbn, r.country, r.list_price, r.list_currency) for r in sale] == [("1", None, 4.0, "EUR")]
    assert [r.kind for r in history.response_latest(rows).orderBy("isbn").collect()] == [None, "k"]


def test_mistyped_nested_fields_of_dumps_are_null(spark):
    record = {"key": "/authors/OL1A", "name": 3, "bio": {"value": 5}, "remote_ids": {"viaf": "9", "wikidata": [1]}}
    dump = spark.createDataFrame([("x\t" + json.dumps(record), dt.date(2026, 1, 1))], "line string, dump_date date")
    (row,) = bronze.bronze_authors(dump).collect()
    assert (row.key, row.name, row.bio.value) == ("OL1A", None, None)
    assert (row.remote_ids.viaf, row.remote_ids.wikidata, row.type) == ("9", None, None)


def test_items_that_are_no_objects_lose_only_themselves(spark):
    """Made-up answers whose items array holds a number."""
    volume = '{"id": "v", "volumeInfo": {"title": "T", "industryIdentifiers": [{"identifier": "3"}, {"identifier": 1}]}}'
    bodies = {"1": f'{{"kind": "k", "items": [5, {volume}]}}', "2": '{"kind": "k", "items": [null]}',
              "3": f'{{"kind": "k", "items": [{volume}, 5]}}', "4": '{"kind": "k", "items": "none"}'}
    rows = stored(spark, [(isbn, json.loads(body)) for isbn, body in bodies.items()])
    books = {r.isbn: r.title for r in silver.silver_books(rows).collect()}
    assert books == {"1": None, "2": None, "3": "T"}
    assert {r.isbn for r in silver.volume_sale_access(rows).collect()} == {"1", "2", "3"}
    assert sorted(map(tuple, silver.volume_isbn_mismatch(rows).collect())) == [("1", 2, None, None), ("2", 1, None, None)]
