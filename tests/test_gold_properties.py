"""Property: the weighted Gold rollup equals a brute-force double explode."""

from __future__ import annotations

from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from librarium.plans.gold import VIEWS, view_by_pairs

NAMES = st.one_of(st.none(), st.sampled_from(["", "A", "B", "Ç", "a"]))
ARRAYS = st.one_of(st.none(), st.lists(NAMES, max_size=3))
BOOK = st.tuples(
    st.one_of(st.none(), st.sampled_from(["1", "2", "3"])),
    st.one_of(st.none(), st.sampled_from(["T1", "T2", "t1"])),
    ARRAYS,
    ARRAYS,
    NAMES,
    NAMES,
    st.one_of(st.none(), st.sampled_from([1.0, 2.5, 4.0, 5.0])),
    st.one_of(st.none(), st.integers(0, 9)),
)
SCHEMA = (
    "isbn string, title string, authors array<string>, categories array<string>, publisher string, "
    "language string, average_rating double, ratings_count bigint"
)
SOURCE = {"languages": 5, "publisher": 4, "category": "c", "author": "a"}


def brute_force(books, view):
    key, sets = VIEWS[view]
    groups = defaultdict(list)
    for b in books:
        isbn, title, authors, categories, publisher, language, rating, count = b
        if not authors or not categories:
            continue
        for a in authors:
            for c in categories:
                k = {"author": a, "category": c, "language": language, "publisher": publisher}[key]
                if k is not None:
                    groups[k].append((b, a, c))
    out = {}
    for k, pairs in groups.items():
        ratings = [p[0][6] for p in pairs if p[0][6] is not None]
        counts = [p[0][7] for p in pairs if p[0][7] is not None]
        row = [
            round(sum(ratings) / len(ratings), 9) if ratings else None,
            sum(counts) if counts else None,
            sum(1 for p in pairs if p[0][0] is not None),
            sorted({p[0][1] for p in pairs if p[0][1] is not None}),
        ]
        for s in sets:
            src = SOURCE[s]
            values = {p[1] if src == "a" else p[2] if src == "c" else p[0][src] for p in pairs}
            row.append(sorted(v for v in values if v is not None))
        out[k] = row
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(books=st.lists(BOOK, max_size=8))
def test_weighted_rollup_equals_double_explode(spark, books):
    df = spark.createDataFrame(books, SCHEMA) if books else spark.createDataFrame([], SCHEMA)
    for view in VIEWS:
        key = VIEWS[view][0]
        got = {
            r[key]: [
                None if r["average_rating"] is None else round(r["average_rating"], 9),
                r["total_ratings"],
                r["total_books"],
                list(r["books_titles"]),
                *[list(r[s]) for s in VIEWS[view][1]],
            ]
            for r in view_by_pairs(df, view).collect()
        }
        assert got == brute_force(books, view), view
