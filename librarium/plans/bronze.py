"""Bronze layer: raw dump lines to typed records.

Editions and authors arrive as ``type \\t key \\t revision \\t time \\t {json}``
lines; ratings as ``work \\t edition \\t rating \\t date``.  Everything here is a
narrow, map-only projection over the lines (no shuffle), so the Bronze jobs
scale with the number of scan tasks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..functions.isbn import clean_first_isbn, has_isbn
from ..functions.jsontext import is_json_object, typed, untyped
from ..functions.keys import json_payload, strip_key_namespaces, stripped_payload
from ..functions.values import date_prefix, strict_date
from ..sources.schemas import AUTHOR_SCHEMA, edition_fields

BRONZE_BOOK_COLUMNS = ["key", "title", "isbn_10", "isbn_13", "isbn"]
BRONZE_RATING_COLUMNS = ["work_key", "edition_key", "rating", "date"]

#: Observes all lines of a dump, once they are parsed and before any is dropped.
Watch = Callable[[DataFrame], DataFrame]


def _unwatched(lines: DataFrame) -> DataFrame:
    return lines


def parse_records(
    dump: DataFrame, schema: StructType, keep: list[str] = (), strip: str = "text", watch: Watch = _unwatched
) -> DataFrame:
    """Lines whose payload is a JSON object, parsed under ``schema``.

    Returns the record's fields at top level plus the ``keep`` columns of the
    dump.  A field of an unfitting JSON type is null; other fields survive.
    ``strip="text"`` removes key namespaces from the whole payload before
    parsing (the catalog's convention, which also rewrites '/word/' inside
    titles); ``strip="keys"`` parses the payload as it is and leaves the
    namespaces for the caller to strip from key fields only.
    """
    if strip not in ("text", "keys"):
        raise ValueError("strip must be 'text' or 'keys'")
    payload = stripped_payload(F.col("line")) if strip == "text" else json_payload(F.col("line"))
    lines = dump.select(*keep, payload.alias("_payload")).select(
        *keep, is_json_object(F.col("_payload")).alias("_object"), F.from_json("_payload", untyped(schema)).alias("_r")
    )
    return (
        watch(lines)
        .where("_object")
        .select(*keep, *[typed(F.col("_r").getField(f.name), f.dataType).alias(f.name) for f in schema])
    )


def book_identifiers(isbn_10: Column, isbn_13: Column) -> list[Column]:
    """The cleaned ISBN columns of a record: isbn_10, isbn_13 and the preferred isbn."""
    i10 = clean_first_isbn(isbn_10)
    i13 = clean_first_isbn(isbn_13)
    return [i10.alias("isbn_10"), i13.alias("isbn_13"), F.coalesce(i13, i10).alias("isbn")]


def bronze_books(
    edition_dump: DataFrame, strip: str = "text", keep: list[str] = (), watch: Watch = _unwatched
) -> DataFrame:
    """One row per edition line that parses and carries an ISBN array.

    key and title are kept as parsed (namespaces stripped); isbn_10 / isbn_13 are
    the cleaned first elements; isbn prefers isbn_13.  Repeated lines repeat.
    With ``strip="keys"`` only the key loses its namespace and titles stay intact.
    Columns of the dump named in ``keep`` follow.
    """
    records = parse_records(
        edition_dump, edition_fields("key", "title", "isbn_10", "isbn_13"), keep=list(keep), strip=strip, watch=watch
    )
    key = F.col("key") if strip == "text" else strip_key_namespaces(F.col("key"))
    return records.where(has_isbn(F.col("isbn_10"), F.col("isbn_13"))).select(
        key.alias("key"), "title", *book_identifiers(F.col("isbn_10"), F.col("isbn_13")), *keep
    )


def _with_reason(lines: DataFrame, watch: Watch) -> DataFrame:
    return watch(lines).where(F.col("reason").isNotNull())


def edition_quarantine(edition_dump: DataFrame, watch: Watch = _unwatched) -> DataFrame:
    """Edition lines that ``bronze_books`` drops, with the reason.

    no_json: the line has no '{'; bad_json: the stripped payload is not a JSON
    object; no_isbn: it parses but has no non-empty ISBN array.  Together with
    ``bronze_books`` every line is accounted for exactly once.
    """
    payload = stripped_payload(F.col("line"))
    parsed = edition_dump.select(
        "line",
        "dump_date",
        json_payload(F.col("line")).isNull().alias("_no_json"),
        is_json_object(payload).alias("_object"),
        F.from_json(payload, edition_fields("isbn_10", "isbn_13")).alias("_r"),
    )
    reason = (
        F.when(F.col("_no_json"), "no_json")
        .when(~F.col("_object"), "bad_json")
        .when(~has_isbn(F.col("_r.isbn_10"), F.col("_r.isbn_13")), "no_isbn")
    )
    return _with_reason(parsed.select("line", "dump_date", reason.alias("reason")), watch)


def _rating_fields(line: Column) -> Column:
    return F.split(strip_key_namespaces(line), "\t")


def bronze_ratings(rating_dump: DataFrame) -> DataFrame:
    """Ratings lines split into work_key, edition_key, rating (text) and date.

    Namespaces are stripped from the whole line first.  An empty field stays '',
    a missing one is null, fields after the fourth are ignored; the date is
    null unless field 4 is a real yyyy-MM-dd date.  Identical lines are distinct
    ratings and all are kept.
    """
    fields = _rating_fields(F.col("line"))
    return rating_dump.select(fields.alias("_f")).select(
        F.get("_f", 0).alias("work_key"),
        F.get("_f", 1).alias("edition_key"),
        F.get("_f", 2).alias("rating"),
        strict_date(F.get("_f", 3)).alias("date"),
    )


def rating_quarantine(rating_dump: DataFrame, watch: Watch = _unwatched) -> DataFrame:
    """Rating lines that cannot give a usable rating, with the first failing test:
    short, bad_rating, bad_date, extra_fields.  ``line`` is the original text."""
    f = F.col("_f")
    reason = (
        F.when(F.size(f) < 4, "short")
        .when(~F.get(f, 2).isin("1", "2", "3", "4", "5"), "bad_rating")
        .when(strict_date(F.get(f, 3)).isNull(), "bad_date")
        .when(F.size(f) > 4, "extra_fields")
    )
    parsed = rating_dump.select("line", _rating_fields(F.col("line")).alias("_f"))
    return _with_reason(parsed.select("line", reason.alias("reason")), watch)


AUTHOR_COLUMNS = [
    "key", "name", "birth_date", "death_date", "location", "date", "entity_type",
    "fuller_name", "personal_name", "title", "revision", "latest_revision",
    "alternate_names", "photos", "type", "bio", "remote_ids", "links",
    "created", "last_modified",
]


def _date_value(field: str) -> Column:
    value = date_prefix(F.col(f"{field}.value"))
    return F.when(F.col(field).isNotNull(), F.struct(value.alias("value"))).alias(field)


def bronze_authors(author_dump: DataFrame, keep: list[str] = (), watch: Watch = _unwatched) -> DataFrame:
    """Author lines parsed under the 20-field author schema.

    created / last_modified keep the date of their first ten characters when
    those form a valid yyyy-MM-dd; a bio given as plain text is null.
    """
    records = parse_records(author_dump, AUTHOR_SCHEMA, keep=list(keep), watch=watch)
    cols = [
        _date_value(c) if c in ("created", "last_modified") else F.col(c) for c in AUTHOR_COLUMNS
    ]
    return records.select(*cols, *keep)


def author_quarantine(author_dump: DataFrame, watch: Watch = _unwatched) -> DataFrame:
    """Author lines that ``bronze_authors`` drops: no_json has no '{', bad_json has no
    JSON object after it."""
    reason = F.when(json_payload(F.col("line")).isNull(), "no_json").when(
        ~is_json_object(stripped_payload(F.col("line"))), "bad_json"
    )
    return _with_reason(author_dump.select("line", "dump_date", reason.alias("reason")), watch)
