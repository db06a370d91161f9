"""Gold layer: the Silver books rolled up by author, category, language and publisher.

Pair grain (the published views).  Measures count author x category pairs: a
book with authors [A, B] and categories [X, Y] counts twice for A and four
times for its language, and books lacking either array count nowhere.  Rather
than exploding both arrays (a per-book cross product), each book is exploded
only on the view's own key and carries a weight, the number of pairs it adds
to that key:

    authors view     explode authors      weight = size(categories)
    categories view  explode categories   weight = size(authors)
    languages view   no explode           weight = size(authors) * size(categories)
    publishers view  no explode           weight = size(authors) * size(categories)

so the rows shuffled are the books (or book-author rows), never the pairs.

Sets are made in two steps: values are first reduced to distinct (group, set, value)
rows, which carry the sums along, and only those are collected.  No group ever holds a
value twice, however many books repeat it.

Book grain (the *_by_book variants).  Each book counts once per group.

Group keys are exact text ('' is a group, null is not).  Sets hold distinct
non-null values sorted by code point (Spark orders strings by UTF-8 bytes,
which is code point order); an empty set is [].
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.pairs import distinct_sorted
from ..sources.lake_table import LakeTable
from ..sources.sinks import scratch_root

MEASURES = ["average_rating", "total_ratings", "total_books", "books_titles"]

# view name -> (key column, set columns in output order)
VIEWS = {
    "authors": ("author", ["languages", "category", "publisher"]),
    "categories": ("category", ["languages", "author", "publisher"]),
    "languages": ("language", ["category", "author", "publisher"]),
    "publishers": ("publisher", ["languages", "author", "category"]),
}

# set column -> the book column it is drawn from
_SET_SOURCES = {
    "languages": "language",
    "publisher": "publisher",
    "category": "categories",
    "author": "authors",
}
_ARRAY_SOURCES = {"categories", "authors"}


def _values(name: str, source: str) -> Column:
    """A book's values for one set, each with the set's name."""
    named = lambda value: F.struct(F.lit(name).alias("name"), value.alias("value"))
    return F.transform(source, named) if source in _ARRAY_SOURCES else F.array(named(F.col(source)))


def _rolled_up(rows: DataFrame, key: str, sets: list[str], sums: dict[str, Column]) -> DataFrame:
    """Per group the ``sums`` over its rows, its titles and its sets."""
    sources = {"books_titles": "title"} | {s: _SET_SOURCES[s] for s in sets}
    entries = F.concat(*[_values(name, source) for name, source in sources.items() if source not in _ARRAY_SOURCES])
    for name, source in sources.items():
        if source in _ARRAY_SOURCES:
            entries = F.concat(entries, F.coalesce(_values(name, source), F.slice(entries, 1, 0)))
    spread = rows.select(key, *[c.alias(n) for n, c in sums.items()], F.explode(entries).alias("entry"))
    once = F.col("entry.name") == "books_titles"
    distinct = spread.groupBy(key, "entry.name", "entry.value").agg(*[F.sum(F.when(once, F.col(n))).alias(n) for n in sums])
    return distinct.groupBy(key).agg(
        *[F.sum(n).alias(n) for n in sums],
        *[F.sort_array(F.collect_list(F.when(F.col("name") == n, F.col("value")))).alias(n) for n in sources],
    )


def _view(rows: DataFrame, key: str, sets: list[str], weight: Column, books: Column) -> DataFrame:
    """The view's columns; each row counts ``weight`` times in the mean and totals."""
    rated = F.when(F.col("average_rating").isNotNull(), weight)
    sums = {
        "points": weight * F.col("average_rating"), "rated": rated,
        "total_ratings": weight * F.col("ratings_count"), "total_books": books,
    }
    return _rolled_up(rows, key, sets, sums).select(
        key, F.try_divide("points", "rated").alias("average_rating"), F.col("total_ratings").cast("long").alias("total_ratings"),
        F.col("total_books").cast("long").alias("total_books"), "books_titles", *sets,
    )


def view_by_pairs(books: DataFrame, view: str, groups: DataFrame | None = None) -> DataFrame:
    """One Gold view at pair grain (see the module notes); only the groups whose keys
    ``groups`` lists, if it is given."""
    key, sets = VIEWS[view]
    both = books.where((F.size("authors") > 0) & (F.size("categories") > 0))
    if view == "authors":
        rows = both.select("*", F.explode("authors").alias("author"))
        weight = F.size("categories")
    elif view == "categories":
        rows = both.select("*", F.explode("categories").alias("category"))
        weight = F.size("authors")
    else:
        rows = both
        weight = F.size("authors") * F.size("categories")
    rows = rows.where(F.col(key).isNotNull())
    if groups is not None:
        rows = rows.join(groups, key, "left_semi")
    return _view(rows, key, sets, weight, F.when(F.col("isbn").isNotNull(), weight).otherwise(0))


def view_by_book(books: DataFrame, view: str) -> DataFrame:
    """One Gold view at book grain: each book counts once per group it belongs to."""
    key, sets = VIEWS[view]
    if view == "authors":
        rows = books.select("*", F.explode(distinct_sorted(F.col("authors"))).alias("author"))
    elif view == "categories":
        rows = books.select("*", F.explode(distinct_sorted(F.col("categories"))).alias("category"))
    else:
        rows = books.where(F.col(key).isNotNull())
    return _view(rows, key, sets, F.lit(1), F.lit(1))


def gold_union(views: dict[str, DataFrame]) -> DataFrame:
    """The four views as one table: view, group_key and the shared measures."""
    parts = [
        df.select(F.lit(name).alias("view"), F.col(VIEWS[name][0]).alias("group_key"), *MEASURES)
        for name, df in views.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _groups_of(books: DataFrame, view: str) -> DataFrame:
    """The distinct keys of the groups that the books are in."""
    key = VIEWS[view][0]
    source = _SET_SOURCES["languages" if key == "language" else key]
    value = F.explode(source) if source in _ARRAY_SOURCES else F.col(source)
    return books.select(value.alias(key)).where(F.col(key).isNotNull()).distinct()


def _differs(column: str) -> Column:
    """Old and new value differ; means may deviate by rounding."""
    old, new = F.col(f"old.{column}"), F.col(f"new.{column}")
    if column != "average_rating":
        return ~old.eqNullSafe(new)
    close = F.abs(old - new) <= F.greatest(F.abs(old), F.abs(new)) * 1e-9
    return ~F.coalesce(close, old.isNull() & new.isNull())


def merge_views(changed: DataFrame, books: DataFrame, tables: dict[str, LakeTable]) -> DataFrame:
    """Bring the stored views (pair grain) up to date with ``books`` after some changed.

    ``changed`` has the changed books as structs ``old`` and ``new``, null where there is
    none.  Only groups that hold such a book, before or after, are computed anew and put
    into their buckets; groups without books go.  Returns the groups that differ: view,
    group_key, change (added, removed, changed), old_books, new_books.

    What changed is written down before the first table is, and each table changes at
    once, so running the job again after a stop ends with the same tables.
    """
    scratch_root(books.sparkSession)
    sides = changed.select(F.explode(F.array("old", "new")).alias("book")).where("book is not null").select("book.*")
    sides = sides.select(*_SET_SOURCES.values()).checkpoint()
    merges, reports = [], []
    for view, table in tables.items():
        key = VIEWS[view][0]
        groups = _groups_of(sides, view).checkpoint()
        fresh = view_by_pairs(books, view, groups).checkpoint()
        packed = lambda rows, name: rows.select(key, F.struct(*[c for c in fresh.columns if c != key]).alias(name))
        stored = table.read().join(groups, key, "left_semi")
        pairs = packed(stored, "old").join(packed(fresh, "new"), key, "full")
        change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
        differing = reduce(or_, [_differs(c) for c in fresh.columns if c != key])
        reports.append(
            pairs.where(F.col("old").isNull() | F.col("new").isNull() | differing).select(
                F.lit(view).alias("view"), F.col(key).alias("group_key"), change.alias("change"),
                F.col("old.total_books").alias("old_books"), F.col("new.total_books").alias("new_books"),
            )
        )
        merges.append((table, groups, fresh))
    report = reduce(DataFrame.unionByName, reports).checkpoint()
    for table, groups, fresh in merges:
        table.merge(groups, fresh)
    return report
