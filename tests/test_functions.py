"""Column functions on hand-made rows, including odd and malformed ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from librarium.functions.isbn import clean_first_isbn, isbn_status, pair_consistent
from librarium.functions.jsontext import has_top_level, is_json_object
from librarium.functions.keys import json_payload, strip_key_namespaces
from librarium.functions.values import date_prefix, first_year, normalized_text, star_rating, strict_date
from librarium.plans.bronze import bronze_books, bronze_ratings, edition_quarantine, rating_quarantine


def _one(spark, values, fn, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(fn(F.col("s"))).collect()]


def test_strip_key_namespaces(spark):
    cases = {
        "/type/edition": "edition",
        "AC/DC": "AC/DC",
        "Either/Or/Both": "EitherBoth",
        "a/é/b": "ab",
        "a/{b": "ab",
        "https://example.org/a/b": "https:example.orgb",
        "x/日本/y": "xy",
        "/books/OL1M": "OL1M",
    }
    assert _one(spark, list(cases), strip_key_namespaces) == list(cases.values())


def test_json_payload(spark):
    got = _one(spark, ["a\tb\t{\"k\":1}", "no json here", "{x}{y}"], json_payload)
    assert got == ['{"k":1}', None, "{x}{y}"]


def test_clean_first_isbn(spark):
    rows = [
        (["0-00-000002-X", "1"], "000000002X"),
        (["000000003x"], "000000003"),
        (["978+1 (v. 2)"], "978+12"),
        (["n/a"], ""),
        ([None], None),
        ([], None),
        (None, None),
    ]
    df = spark.createDataFrame([(a,) for a, _ in rows], "a array<string>")
    got = [r[0] for r in df.select(clean_first_isbn(F.col("a"))).collect()]
    assert got == [want for _, want in rows]


def test_isbn_status(spark):
    cases = {
        "": "empty",
        "978+12": "bad_chars",
        "X000000002": "bad_chars",
        "00000000X": "bad_chars",
        "9780306406157": "valid_13",
        "9780306406158": "bad_check_13",
        "030640615X": "bad_check_10",
        "0306406152": "valid_10",
        "080442957X": "valid_10",
        "12345": "bad_length",
        "97803064061570": "bad_length",
    }
    assert _one(spark, list(cases), isbn_status) == list(cases.values())


def test_pair_consistency(spark):
    df = spark.createDataFrame(
        [("0306406152", "9780306406157"), ("080442957X", "9780804429573"), ("0306406152", "9780306406158")],
        "a string, b string",
    )
    got = [r[0] for r in df.select(pair_consistent(F.col("a"), F.col("b"))).collect()]
    assert got == [True, True, False]


def test_json_object_tests(spark):
    values = ['{"kind":"x"}', '{"kind":null}', "[1]", '{"a":1', "", None, '{"a":1} trailing', "  {}  "]
    assert _one(spark, values, is_json_object) == [True, True, False, False, False, False, False, True]
    assert _one(spark, values[:2], lambda c: has_top_level(c, "kind")) == [True, False]


def test_values(spark):
    assert _one(spark, ["1", "5", "0", "x", "", " 3", None], star_rating) == [1, 5, None, None, None, None, None]
    assert _one(spark, ["2020-02-03", "2020-02-30", "2020-2-03", "2020/02/03", None], strict_date) == [
        dt.date(2020, 2, 3), None, None, None, None
    ]
    assert _one(spark, ["2011-02-17T12:06:39.308914", "2011-2-17T1", "bad"], date_prefix) == [
        dt.date(2011, 2, 17), None, None
    ]
    assert _one(spark, ["c1998", "Mar 12, 1998", "199-?", "12345 1999", None, "1998-2000"], first_year) == [
        1998, 1998, None, 1999, None, 1998
    ]
    assert _one(spark, ["  The  Café\tX ", "ABC", None], normalized_text) == ["the café x", "abc", None]


def test_edition_lines(spark):
    # Edition dump lines made up for the test, one per case.
    lines = [
        '/type/edition\t/books/OL1M\t{"key":"/books/OL1M","title":"T1","isbn_13":["978-0-00-000001-9"]}',
        '/type/edition\t/books/OL2M\t{"key":"/books/OL2M","title":"Either/Or/Both","isbn_10":["0-00-000002-X"],"isbn_13":["978-0-00-000001-9"]}',
        '/type/edition\t/books/OL3M\t{"key":"/books/OL3M","isbn_10":["000000003x"],"isbn_13":[]}',
        '/type/edition\t/books/OL4M\t{"key":"/books/OL4M","isbn_10":["0-00-000002-X"],"isbn_13":["n/a"]}',
        '/type/edition\t/books/OL5M\t{"key":"/books/OL5M","isbn_13":[null]}',
        '/type/edition\t/books/OL6M\t{"key":"/books/OL6M","isbn_10":[]}',
        "/type/edition\t/books/OL7M\tno json",
        '/type/edition\t/books/OL8M\t{"key":"/books/OL8M","isbn_10":["1"',
        '/type/edition\t/books/OL9M\t{"key":"/books/OL9M","title":{"x":1},"number_of_pages":"300","isbn_10":["1"]}',
    ]
    dump = spark.createDataFrame([(l, dt.date(2026, 10, 31)) for l in lines], "line string, dump_date date")
    got = sorted(tuple(r) for r in bronze_books(dump).collect())
    assert got == sorted([
        ("OL1M", "T1", None, "9780000000019", "9780000000019"),
        ("OL2M", "EitherBoth", "000000002X", "9780000000019", "9780000000019"),
        ("OL3M", None, "000000003", None, "000000003"),
        ("OL4M", None, "000000002X", "", ""),
        ("OL5M", None, None, None, None),
        ("OL9M", None, "1", None, "1"),
    ])
    reasons = sorted((r["line"][-12:], r["reason"]) for r in edition_quarantine(dump).collect())
    assert [r for _, r in reasons].count("no_json") == 1
    assert [r for _, r in reasons].count("bad_json") == 1
    assert [r for _, r in reasons].count("no_isbn") == 1
    assert bronze_books(dump).count() + edition_quarantine(dump).count() == len(lines)


def test_rating_lines(spark):
    # Ratings dump lines made up for the test.
    lines = [
        "/works/OL1W\t/books/OL1M\t5\t2020-02-03",
        "/works/OL2W\t\t3\t2020-02-03",
        "/works/OL3W\t\t4\t2020-02-30",
        "/works/OL4W",
        "/works/OL5W\t\tx\t2020-02-03\textra",
        "/works/OL1W\t/books/OL1M\t5\t2020-02-03",
        "/works/OL6W\t\t4\t2020-02-03\textra",
    ]
    dump = spark.createDataFrame([(l,) for l in lines], "line string")
    got = [tuple(r) for r in bronze_ratings(dump).collect()]
    d = dt.date(2020, 2, 3)
    assert got == [
        ("OL1W", "OL1M", "5", d),
        ("OL2W", "", "3", d),
        ("OL3W", "", "4", None),
        ("OL4W", None, None, None),
        ("OL5W", "", "x", d),
        ("OL1W", "OL1M", "5", d),
        ("OL6W", "", "4", d),
    ]
    reasons = {r["line"]: r["reason"] for r in rating_quarantine(dump).collect()}
    assert reasons == {
        lines[2]: "bad_date",
        lines[3]: "short",
        lines[4]: "bad_rating",
        lines[6]: "extra_fields",
    }


def test_strip_keys_only_keeps_titles(spark):
    # An edition line made up for the test.
    line = '/type/edition\t/books/OL1M\t{"key":"/books/OL1M","title":"Either/Or/Both","isbn_10":["1"]}'
    dump = spark.createDataFrame([(line, dt.date(2026, 10, 31))], "line string, dump_date date")
    assert bronze_books(dump).first()["title"] == "EitherBoth"
    row = bronze_books(dump, strip="keys").first()
    assert (row["key"], row["title"]) == ("OL1M", "Either/Or/Both")


def test_legacy_integer_ratings(spark):
    from librarium.plans.silver import silver_rows

    # Answers made up for the test.
    answers = spark.createDataFrame(
        [("1", '{"items":[{"volumeInfo":{"averageRating":4.5,"ratingsCount":2}}]}'),
         ("2", '{"items":[{"volumeInfo":{"averageRating":4,"ratingsCount":3}}]}')],
        "isbn string, body string",
    )
    as_double = {r["isbn"]: r["average_rating"] for r in silver_rows(answers).collect()}
    as_long = {r["isbn"]: (r["average_rating"], r["ratings_count"]) for r in silver_rows(answers, "long").collect()}
    assert as_double == {"1": 4.5, "2": 4.0}
    assert as_long == {"1": (None, 2), "2": (4, 3)}


def test_flatten_declared_answers(spark, tables):
    from librarium.operators.flatten import flatten, leaf_paths
    from librarium.sources.schemas import RESPONSE_SCHEMA, VOLUME_SCHEMA
    from librarium import queries

    assert len(leaf_paths(VOLUME_SCHEMA)) == 67
    paths = leaf_paths(RESPONSE_SCHEMA)
    assert len(paths) == 70 and "items.volumeInfo.industryIdentifiers.identifier" in paths
    flat = queries.flatten_responses(spark, tables["odd"])
    assert flat.columns == paths
    assert flat.count() == queries.response_latest(spark, tables["odd"]).count()
    # Two answers made up for the test: arrays of structs inside arrays stay nested.
    nested = spark.createDataFrame(
        [([("a", [("x", 1)])],), (None,)], "items array<struct<id:string, ids:array<struct<t:string, n:int>>>>"
    )
    got = flatten(nested).collect()
    assert got[0]["items.id"] == ["a"] and got[0]["items.ids.t"] == [["x"]] and got[0]["items.ids.n"] == [[1]]
    assert got[1]["items.id"] is None


def test_author_name_collisions(spark):
    from librarium.plans.catalog import author_name_collisions

    # Author lines made up for the test.
    def line(key, name, rev=1):
        return f'/type/author\t/authors/{key}\t{rev}\t2020\t{{"key":"/authors/{key}","name":"{name}","revision":{rev}}}'

    lines = [
        line("OL1A", "Ana  Lima"),
        line("OL2A", " ana lima "),
        line("OL3A", "Ána Lima"),
        line("OL4A", "Bo Berg"),
        line("OL4A", "BO BERG", 2),
    ]
    dump = spark.createDataFrame([(l, dt.date(2026, 10, 31)) for l in lines], "line string, dump_date date")
    got = {r["normalized"]: (r["n_keys"], list(r["keys"])) for r in author_name_collisions(dump).collect()}
    assert got == {"ana lima": (2, ["OL1A", "OL2A"])}


def test_edition_dump_changes(spark):
    from librarium.plans.catalog import edition_dump_changes

    # Edition lines made up for the test, over two dump dates.
    def line(key, rev, kind="edition"):
        return f'/type/{kind}\t/books/{key}\t{rev}\t2020\t{{"type":{{"key":"/type/{kind}"}},"key":"/books/{key}","revision":{rev}}}'

    old, new = dt.date(2026, 9, 30), dt.date(2026, 10, 31)
    rows = [
        (line("OL1M", 1), old), (line("OL1M", 2), new),
        (line("OL2M", 1), new),
        (line("OL3M", 4), old), (line("OL3M", 5, "delete"), new),
        (line("OL4M", 2), old), (line("OL4M", 3, "redirect"), new),
        (line("OL5M", 7), old),
    ]
    dump = spark.createDataFrame(rows, "line string, dump_date date")
    got = {r["key"]: (r["change"], r["old_revision"], r["new_revision"]) for r in edition_dump_changes(dump).collect()}
    assert got == {
        "OL1M": ("updated", 1, 2),
        "OL2M": ("added", None, 1),
        "OL3M": ("deleted", 4, 5),
        "OL4M": ("redirected", 2, 3),
    }


def test_failure_holdback_streaks(spark):
    from librarium.plans.history import failure_holdback

    # Lookup history rows made up for the test.
    t = lambda d: dt.datetime(2026, 11, d)
    ok = '{"kind":"books#volumes","totalItems":0}'
    quota = '{"error":{"code":429}}'
    rows = [
        ("A", 1, t(1), "Error", "timeout 1", None),
        ("A", 2, t(2), "OK", None, ok),
        ("A", 3, t(3), "Error", "timeout 3", None),
        ("A", 4, t(4), "OK", None, quota),
        ("A", 5, t(5), "Error", "timeout 5", None),
        ("A", 5, t(5), "Error", "timeout 5", None),
        ("B", 1, t(1), "Error", "e1", None),
        ("B", 2, t(2), "Error", "e2", None),
        ("B", 3, t(3), "OK", None, ok),
        ("C", 1, t(1), "OK", None, quota),
        ("C", 2, t(2), "OK", None, quota),
        ("C", 3, t(3), "OK", None, "not json"),
    ]
    history = spark.createDataFrame(
        rows, "isbn string, run_id bigint, fetched_at timestamp, result string, error string, body string"
    )
    got = {r["isbn"]: (r["streak"], r["last_error"]) for r in failure_holdback(history).collect()}
    assert got == {"A": (3, "timeout 5"), "C": (3, None)}


def test_stale_answers_boundaries(spark):
    from librarium.plans.history import stale_answers

    # Lookup history rows made up for the test.
    ok = '{"kind":"books#volumes","totalItems":0}'
    as_of = dt.datetime(2026, 12, 31, 12, 0)
    rows = [
        ("exactly", 1, as_of - dt.timedelta(days=30), "OK", None, ok),
        ("older", 1, as_of - dt.timedelta(days=30, seconds=1), "OK", None, ok),
        ("much_older", 1, as_of - dt.timedelta(days=45, hours=23), "OK", None, ok),
        ("unsettled", 1, as_of - dt.timedelta(days=90), "OK", None, '{"error":{}}'),
        ("refreshed", 1, as_of - dt.timedelta(days=90), "OK", None, ok),
        ("refreshed", 2, as_of - dt.timedelta(days=2), "OK", None, ok),
    ]
    history = spark.createDataFrame(
        rows, "isbn string, run_id bigint, fetched_at timestamp, result string, error string, body string"
    )
    got = {r["isbn"]: r["age_days"] for r in stale_answers(history, as_of=as_of).collect()}
    assert got == {"older": 30, "much_older": 45}
    assert {r["isbn"] for r in stale_answers(history, as_of=as_of, max_age_days=40).collect()} == {"much_older"}


def test_pending_rules(spark):
    from librarium.plans.history import lookup_requests, pending_isbns

    # Books and lookup history rows made up for the test.
    books = spark.createDataFrame([("A",), ("B",), ("C",), ("D",), ("E",), (None,), ("A",), ("",)], "isbn string")
    t = lambda d: dt.datetime(2026, 11, d)
    final = '{"kind":"books#volumes","totalItems":0}'
    quota = '{"error":{"code":429}}'
    rows = [
        ("A", 1, t(1), "OK", None, final),
        ("B", 1, t(1), "OK", None, final),
        ("B", 2, t(2), "OK", None, quota),
        ("C", 1, t(1), "Error", "timeout", None),
        ("D", 1, t(1), "OK", None, final),
        ("D", 2, t(2), "Error", "timeout", None),
        ("", 1, t(1), "OK", None, final),
    ]
    history = spark.createDataFrame(
        rows, "isbn string, run_id bigint, fetched_at timestamp, result string, error string, body string"
    )
    pending = sorted((r["isbn"] is None, r["isbn"] or "") for r in pending_isbns(books, history).collect())
    assert pending == [(False, "B"), (False, "C"), (False, "E"), (True, "")]
    assert sorted(r["isbn"] for r in lookup_requests(books, history).collect()) == ["B", "C", "E"]


def test_latest_answer_and_unmatched(spark):
    from librarium.plans.history import response_latest
    from librarium.plans.silver import unmatched_isbns

    # Lookup history rows made up for the test.
    t = lambda d: dt.datetime(2026, 11, d)
    empty = '{"kind":"k","totalItems":0,"items":[]}'
    absent = '{"kind":"k","totalItems":"0"}'
    matched = '{"kind":"k","totalItems":1,"items":[{"id":"v"}]}'
    rows = [
        ("A", 1, t(1), "OK", None, matched),
        ("A", 2, t(2), "OK", None, empty),
        ("A", 2, t(2), "OK", None, empty),
        ("A", 3, t(3), "Error", "timeout", None),
        ("B", 1, t(1), "OK", None, absent),
        ("C", 1, t(1), "OK", None, "[1]"),
    ]
    history = spark.createDataFrame(
        rows, "isbn string, run_id bigint, fetched_at timestamp, result string, error string, body string"
    )
    latest = {r["isbn"]: (r["run_id"], r["kind"], r["total_items"], r["n_items"], r["attempts"])
              for r in response_latest(history).collect()}
    assert latest == {"A": (2, "k", 0, 0, 3), "B": (1, "k", None, None, 1)}
    unmatched = {r["isbn"]: (r["total_items"], r["has_empty_items"]) for r in unmatched_isbns(history).collect()}
    assert unmatched == {"A": (0, True), "B": (None, False)}


def test_run_summary_counts(spark):
    from librarium.plans.history import lookup_run_summary

    # Lookup history rows made up for the test.
    t = lambda d, h: dt.datetime(2026, 11, d, h)
    matched = '{"kind":"k","items":[{"id":"v"}]}'
    rows = [
        ("A", 1, t(1, 1), "OK", None, matched),
        ("A", 1, t(1, 1), "OK", None, matched),
        ("B", 1, t(1, 2), "OK", None, '{"kind":"k","items":[]}'),
        ("C", 1, t(1, 3), "OK", None, "<html>"),
        ("D", 1, t(3, 9), "Error", "timeout", None),
        (None, 1, t(1, 4), "OK", None, '{"error":{}}'),
    ]
    history = spark.createDataFrame(
        rows, "isbn string, run_id bigint, fetched_at timestamp, result string, error string, body string"
    )
    r = lookup_run_summary(history).first()
    assert (r["rows"], r["isbns"], r["ok"], r["errors"], r["no_kind"], r["matched"]) == (5, 4, 4, 1, 2, 1)
    assert (r["first_fetched_at"], r["last_fetched_at"]) == (t(1, 1), t(3, 9))
