"""Lookup statistics, the change feed, redirects and rating trends, on made-up rows."""

import datetime as dt
import json

from librarium.plans import lookups, ratings, redirects
from librarium.sources.schemas import HISTORY_SCHEMA

DAY = dt.datetime(2026, 3, 1)


def at(seconds):
    return DAY + dt.timedelta(seconds=seconds)


def answer(isbn, run, second, title="t", **body):
    items = {"items": [{"volumeInfo": {"title": title}}]} if title else {}
    return isbn, run, at(second), "OK", None, json.dumps({"kind": "k", **items, **body})


def error(isbn, run, second):
    return isbn, run, at(second), "Error", "timeout", None


def history(spark, *rows):
    return spark.createDataFrame(list(rows), HISTORY_SCHEMA)


def test_lookups_count_until_the_first_that_settles(spark):
    rows = history(
        spark, error("1", 1, 1), error("1", 1, 1), error("1", 1, 2), answer("1", 2, 1, None, kind=None),
        answer("1", 3, 1), answer("1", 4, 1), error("2", 1, 1), answer(None, 1, 1),
    )
    assert [tuple(r) for r in lookups.lookup_cost_per_isbn(rows).collect()] == [("1", 4, 2, 1, 1)]


def test_lags_are_occurring_values(spark):
    rows = [answer(str(i), 1, i / 4) for i in range(1, 101)]
    workers = spark.createDataFrame([(1, at(0)), (1, at(5))], "run_id long, started_at timestamp")
    result = lookups.lookup_latency(history(spark, *rows, rows[0], error("1", 2, 1)), workers)
    assert [tuple(r) for r in result.orderBy("run_id").collect()] == [
        (1, at(0), 100, 0.25, 12.5, 23.75, 24.75, 25.0), (2, None, 1, None, None, None, None, None)
    ]


def edition(key, revision=1, **fields):
    return f"x\t{json.dumps({'key': f'/books/{key}', 'revision': revision, **fields})}", DAY.date()


def dump(spark, *lines):
    return spark.createDataFrame(list(lines), "line string, dump_date date")


def test_untried_isbns_of_unmatched_editions_are_requested(spark):
    editions = dump(
        spark, edition("A", isbn_10=["1-0", "2", "2", None], isbn_13=["9", "3", "", "4"]),
        edition("B", isbn_13=["8", "5"]),
    )
    rows = history(spark, answer("9", 1, 1, None), answer("8", 1, 1), error("4", 1, 1))
    found = lookups.alternate_isbn_requests(editions, rows).collect()
    assert sorted(map(tuple, found)) == [("A", "9", "10"), ("A", "9", "2"), ("A", "9", "3")]


def test_change_feed_names_what_late_answers_changed(spark):
    early = [answer("1", 1, 1, "old"), answer("2", 2, 1, "kept"), answer("4", 1, 1, "gone")]
    late = [answer("1", 2, 2, "new"), answer("2", 1, 2, "older run"), answer("3", 2, 2), answer("4", 2, 2, None)]
    arrivals = [(r[0], r[1], r[2], at(10)) for r in early[:2]] + [(r[0], r[1], r[2], at(30)) for r in late]
    log = spark.createDataFrame(arrivals, "isbn string, run_id long, fetched_at timestamp, ingested_at timestamp")
    feed = lookups.silver_change_feed(history(spark, *early, *late), log, since=at(20))
    assert sorted(map(tuple, feed.collect())) == [("1", "changed", ["title"]), ("3", "added", None), ("4", "removed", None)]
    recent = lookups.silver_change_feed(history(spark, *early, *late), log).collect()  # all logged answers are recent
    assert {r.isbn: r.change for r in recent} == {"1": "added", "2": "added", "3": "added", "4": "removed"}


def test_redirects_end_at_survivors(spark):
    def to(target):
        return {"type": {"key": "/type/redirect"}, "location": target}

    chain = [edition(f"C{i}", **to(f"/books/C{i + 1}")) for i in range(9)]
    editions = dump(
        spark, *chain, edition("C9", type={"key": "/type/edition"}), edition("L1", **to("/books/L2")),
        edition("L2", **to("/books/L1")), edition("IN", **to("/books/L1")), edition("N", **to(5)),
        edition("TON", **to("/books/N")), edition("M", **to("/books/none")), edition("D", **to("/books/X")),
        edition("X", type={"key": "/type/delete"}), edition("R", **to("/books/X")), edition("R", 2),
    )
    found = {r.key: (r.target, r.hops, r.status) for r in redirects.redirect_targets(editions, dump(spark, edition("A"))).collect()}
    expected = {f"C{i}": ("C9", 9 - i, "live") for i in range(9)}
    expected |= {k: (None, None, "loop") for k in ("L1", "L2", "IN")}
    expected |= {k: (None, None, "missing") for k in ("N", "TON")}
    assert found == expected | {"M": ("none", 1, "missing"), "D": ("X", 1, "deleted")}


def test_trend_shows_works_that_fell_silent(spark):
    def rated(work, stars, *date):
        return work, "", stars, dt.date(*date)

    rows = spark.createDataFrame(
        [rated("a", "5", 2024, 2, 29), rated("a", "4", 2024, 2, 1), rated("a", "2", 2025, 2, 3), rated("b", "1", 2024, 1, 9),
         rated("b", "9", 2025, 1, 9), rated(None, "3", 2025, 3, 1), rated("b", "3", 2024, 6, 1)],
        "work_key string, edition_key string, rating string, date date",
    )
    found = ratings.work_rating_trend(rows).orderBy("work_key", "month").collect()
    assert [(r[0], str(r[1])[:7], *r[2:]) for r in found] == [
        ("a", "2024-02", 2, 4.5, 0, None, 2, None), ("a", "2025-02", 1, 2.0, 2, 4.5, -1, -2.5),
        ("b", "2024-01", 1, 1.0, 0, None, 1, None), ("b", "2024-06", 1, 3.0, 0, None, 1, None),
        ("b", "2025-01", 0, None, 1, 1.0, -1, None),
    ]
