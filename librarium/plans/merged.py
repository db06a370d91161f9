"""The catalog and the lookup service side by side, one row per live edition.

Catalog records are joined with the Silver fields of the same ISBN once; the merged book
table and the comparison of both sources read that join.  Editions without an ISBN have
no service side, and no edition is lost for want of one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from ..functions.values import normalized_text, star_rating
from ..operators.joins import spread_key
from ..sources.schemas import VOLUME_SCHEMA, fields_of
from ..sources.sinks import scratch_root
from .catalog import author_current, edition_current
from .history import stored_answers
from .silver import first_volumes

SERVICE_FIELDS = [
    "title", "subtitle", "authors", "publisher", "description", "pageCount", "categories", "averageRating", "language"
]


def _service_books(history: DataFrame) -> DataFrame:
    """``isbn`` and the first volume's fields, in struct ``service``, of each stored answer."""
    info = fields_of(VOLUME_SCHEMA["volumeInfo"].dataType, *SERVICE_FIELDS).add("publishedDate", StringType())
    volumes = first_volumes(stored_answers(history).select("isbn", "body"), StructType().add("volumeInfo", info))
    return volumes.select(F.col("isbn").alias("_isbn"), F.col("_v.volumeInfo").alias("service"))


def both_sources(editions: DataFrame, history: DataFrame) -> DataFrame:
    """The editions and ``service``, the lookup service's fields for their ``isbn``; null
    where no answer is stored."""
    usable = F.col("isbn").isNotNull()
    keyed = editions.select("*", usable.alias("_usable"), spread_key(F.col("isbn"), usable).alias("_jk"))
    return keyed.join(
        _service_books(history), (F.col("_jk") == F.col("_isbn")) & F.col("_usable"), "left"
    ).drop("_isbn", "_jk", "_usable")


def _first_publisher() -> Column:
    return F.get(F.array_compact("publishers"), 0)


def _author_names(editions: DataFrame, author_dump: DataFrame) -> DataFrame:
    """Per edition key the names of its authors in the record's order, repeats kept."""
    listed = editions.select(F.col("key").alias("_edition"), F.posexplode("authors").alias("at", "author"))
    names = author_current(author_dump).where("name is not null").select(F.col("key").alias("_author"), "name")
    named = listed.join(names, F.col("author.key") == F.col("_author"))
    in_order = F.array_sort(F.collect_list(F.struct("at", "name")))
    return named.groupBy("_edition").agg(F.transform(in_order, lambda n: n["name"]).alias("names"))


def book_master(
    edition_dump: DataFrame, author_dump: DataFrame, ratings: DataFrame, history: DataFrame
) -> DataFrame:
    """One merged record per live edition: catalog values, with gaps filled by the lookup
    service, and the edition's star ratings.

    Only null is a gap; an empty text stays.  Author names come from the current author
    records; where none of an edition's authors has one, the service's names stand in.
    """
    scratch_root(edition_dump.sparkSession)
    fields = ["authors", "publishers", "publish_date", "number_of_pages", "description"]
    # Read twice, for the books and for their authors' names.
    editions = edition_current(edition_dump, extra=fields).checkpoint()
    stars = (
        ratings.select("edition_key", star_rating(F.col("rating")).alias("stars"))
        .where("edition_key is not null and stars is not null")
        .groupBy("edition_key")
        .agg(F.count("*").alias("ratings"), F.avg("stars").alias("avg_rating"))
    )
    names = _author_names(editions, author_dump)
    return (
        both_sources(editions, history)
        .join(names, F.col("key") == F.col("_edition"), "left")
        .join(stars, F.col("key") == F.col("edition_key"), "left")
        .select(
            "key",
            "isbn",
            F.coalesce("title", "service.title").alias("title"),
            F.coalesce("names", "service.authors").alias("authors"),
            F.coalesce(_first_publisher(), "service.publisher").alias("publisher"),
            F.coalesce("publish_date", "service.publishedDate").alias("published"),
            F.coalesce("number_of_pages", "service.pageCount").alias("pages"),
            F.coalesce("description.value", "service.description").alias("description"),
            F.col("service.categories").alias("categories"),
            F.col("service.averageRating").alias("service_rating"),
            F.coalesce("ratings", F.lit(0)).cast("long").alias("ratings"),
            "avg_rating",
        )
    )


def _has(value: Column, kind: str) -> Column:
    """The source says something: neither null nor an empty text or list."""
    if kind == "text":
        return F.coalesce(value != "", F.lit(False))
    return F.coalesce(F.size(value) > 0, F.lit(False)) if kind == "list" else value.isNotNull()


def enrichment_gain(edition_dump: DataFrame, history: DataFrame) -> DataFrame:
    """Per field, the live editions for which both sources, one or none have a value, and
    those whose values differ (texts compared without regard to case and spacing).

    Authors, languages and categories are written differently by the two sources, so
    their differences aren't counted.
    """
    fields = ["subtitle", "description", "authors", "publishers", "number_of_pages", "languages", "subjects"]
    pairs = [
        ("title", "text", F.col("title"), "title"),
        ("subtitle", "text", F.col("subtitle"), "subtitle"),
        ("description", "text", F.col("description.value"), "description"),
        ("authors", "list", F.col("authors"), "authors"),
        ("publisher", "text", _first_publisher(), "publisher"),
        ("pages", "number", F.col("number_of_pages"), "pageCount"),
        ("language", "list", F.col("languages"), "language"),
        ("categories", "list", F.col("subjects"), "categories"),
    ]
    facts, counts = [], []
    for name, kind, ours, theirs in pairs:
        service = F.col(f"service.{theirs}")
        in_catalog, in_service = _has(ours, kind), _has(service, "text" if name == "language" else kind)
        unequal = F.lit(None).cast("boolean")
        if kind == "text":
            unequal = normalized_text(ours) != normalized_text(service)
        elif kind == "number":
            unequal = ours != service
        facts.append(F.struct(in_catalog.alias("ours"), in_service.alias("theirs"), unequal.alias("unequal")).alias(f"_{name}"))
        ours, theirs = F.col(f"_{name}.ours"), F.col(f"_{name}.theirs")
        differ = F.count_if(ours & theirs & F.col(f"_{name}.unequal")) if kind != "list" else F.lit(None).cast("long")
        counts.append(
            F.struct(
                F.lit(name).alias("field"),
                F.count_if(ours & theirs).alias("in_both"),
                F.count_if(ours & ~theirs).alias("catalog_only"),
                F.count_if(~ours & theirs).alias("service_only"),
                F.count_if(~ours & ~theirs).alias("in_neither"),
                differ.alias("differ"),
            )
        )
    compared = both_sources(edition_current(edition_dump, extra=fields), history).select(*facts)
    return compared.agg(F.array(*counts).alias("rows")).select(F.inline("rows"))
