"""Approximate queries stay within their stated bounds of the exact answers."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from librarium import queries
from librarium.plans.ratings import valid_ratings
from librarium.plans.bronze import bronze_ratings
from librarium.sources.tables import RawTables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, tables):
    return tables[request.param]


def _valid(spark, root):
    rows = valid_ratings(bronze_ratings(RawTables(spark, root).rating_dump)).collect()
    return [r for r in rows if r["work_key"] is not None]


def test_heavy_hitters(spark, root):
    rows = _valid(spark, root)
    n = len(rows)
    exact = Counter(r["work_key"] for r in rows)
    got = {r["work_key"]: r["est_ratings"] for r in queries.heavy_hitter_works(spark, root).collect()}
    for work, c in exact.items():
        if c >= 0.01 * n:
            assert work in got
    for work, est in got.items():
        assert exact[work] >= 0.009 * n
        assert exact[work] - 0.001 * n <= est <= exact[work] + 0.001 * n


def test_quantiles(spark, root):
    by_work = defaultdict(list)
    for r in _valid(spark, root):
        by_work[r["work_key"]].append(r["stars"])
    got = {r["work_key"]: r for r in queries.approx_rating_quantiles_by_work(spark, root).collect()}
    assert set(got) == set(by_work)
    for work, stars in by_work.items():
        n = len(stars)
        assert got[work]["ratings"] == n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            v = got[work][col]
            assert v in stars
            assert sum(s < v for s in stars) <= q * n + 0.01 * n
            assert sum(s <= v for s in stars) >= q * n - 0.01 * n


def test_distinct_works_monthly(spark, root):
    exact = defaultdict(set)
    counts = Counter()
    for r in _valid(spark, root):
        if r["date"] is not None:
            m = r["date"].replace(day=1)
            counts[m] += 1
            exact[m].add(r["work_key"])
    got = {r["month"]: r for r in queries.approx_distinct_works_monthly(spark, root).collect()}
    assert set(got) == set(counts)
    for m, works in exact.items():
        assert got[m]["ratings"] == counts[m]
        e = len(works)
        if e < 50:
            assert got[m]["works"] == e
        else:
            assert abs(got[m]["works"] - e) <= 0.03 * e


def test_distinct_isbns_by_publisher(spark, root):
    from librarium.plans.catalog import edition_current

    current = edition_current(RawTables(spark, root).edition_dump, extra=["publishers"]).collect()
    editions, isbns = defaultdict(set), defaultdict(set)
    for r in current:
        for p in set(r["publishers"] or []):
            if p is None:
                continue
            editions[p].add(r["key"])
            if r["isbn"]:
                isbns[p].add(r["isbn"])
    got = {r["publisher"]: r for r in queries.approx_distinct_isbns_by_publisher(spark, root).collect()}
    assert set(got) == set(editions)
    for p in editions:
        assert got[p]["editions"] == len(editions[p])
        e = len(isbns[p])
        if e < 20:
            assert got[p]["isbns"] == e
        else:
            assert abs(got[p]["isbns"] - e) <= 0.10 * e


def test_median_pages(spark, root):
    books = queries.silver_books(spark, root).collect()
    pages = defaultdict(list)
    for b in books:
        for c in set(b["categories"] or []):
            if c is not None and b["page_count"] is not None:
                pages[c].append(b["page_count"])
    got = {r["category"]: r for r in queries.approx_median_pages_by_category(spark, root).collect()}
    assert set(got) == set(pages)
    for c, values in pages.items():
        n = len(values)
        values.sort()
        assert got[c]["with_pages"] == n
        v = got[c]["median_pages"]
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and min(abs(rk - (n + 1) / 2) for rk in ranks) <= 0.01 * n + 1


def test_sample_by_work(spark, root):
    rows = _valid(spark, root)
    pool = defaultdict(Counter)
    for r in rows:
        pool[r["work_key"]][(r["work_key"], r["edition_key"], r["rating"], r["date"])] += 1
    sample = queries.ratings_sample_by_work(spark, root).collect()
    drawn = defaultdict(Counter)
    for r in sample:
        drawn[r["work_key"]][tuple(r)] += 1
    assert set(drawn) == set(pool)
    for work, available in pool.items():
        assert sum(drawn[work].values()) == min(50, sum(available.values()))
        for row, k in drawn[work].items():
            assert k <= available[row]
    again = queries.ratings_sample_by_work(spark, root).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, sample), key=str)


def test_rollup_levels_add_up(spark, root):
    from collections import Counter

    rows = queries.ratings_rollup(spark, root).collect()
    months, years, total = Counter(), {}, None
    for r in rows:
        if r["level"] == "month":
            months[r["year"]] += r["ratings"]
        elif r["level"] == "year":
            assert r["month"] is None
            years[r["year"]] = r["ratings"]
        else:
            assert r["year"] is None and r["month"] is None
            total = r["ratings"]
    assert years == dict(months)
    assert total == sum(years.values())
