"""Silver layer: typed book rows from the stored lookup answers.

Answers are parsed once per ISBN, after the latest answer has been chosen, and
only under the narrowed schema a job needs: the JSON parser never builds the
fields nobody reads.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from ..functions.jsontext import has_top_level, only_text, typed, untyped
from ..operators.flatten import flatten
from ..operators.pairs import unordered_pairs
from ..sources.lake_table import LakeTable
from ..sources.schemas import RESPONSE_SCHEMA, VOLUME_SCHEMA, fields_of
from .history import HISTORY_COLUMNS, is_answer, stored_answers

# Silver column name and its path inside the first volume, in table order.
SILVER_FIELDS = [
    ("selfLink", "selfLink"),
    ("title", "volumeInfo.title"),
    ("subtitle", "volumeInfo.subtitle"),
    ("authors", "volumeInfo.authors"),
    ("publisher", "volumeInfo.publisher"),
    ("description", "volumeInfo.description"),
    ("industry_identifiers_type", "volumeInfo.industryIdentifiers.type"),
    ("industry_identifiers_values", "volumeInfo.industryIdentifiers.identifier"),
    ("page_count", "volumeInfo.pageCount"),
    ("categories", "volumeInfo.categories"),
    ("average_rating", "volumeInfo.averageRating"),
    ("ratings_count", "volumeInfo.ratingsCount"),
    ("thumbnail_link", "volumeInfo.imageLinks.thumbnail"),
    ("language", "volumeInfo.language"),
    ("previewLink", "volumeInfo.previewLink"),
    ("infoLink", "volumeInfo.infoLink"),
    ("canonicalVolumeLink", "volumeInfo.canonicalVolumeLink"),
]
SILVER_COLUMNS = ["isbn"] + [name for name, _ in SILVER_FIELDS]

_VOLUME_INFO = VOLUME_SCHEMA["volumeInfo"].dataType
SILVER_VOLUME = fields_of(VOLUME_SCHEMA, "selfLink").add(
    "volumeInfo",
    fields_of(
        _VOLUME_INFO,
        "title", "subtitle", "authors", "publisher", "description", "industryIdentifiers",
        "pageCount", "categories", "averageRating", "ratingsCount", "imageLinks", "language",
        "previewLink", "infoLink", "canonicalVolumeLink",
    ),
)


def _items_schema(volume: StructType) -> StructType:
    return StructType().add("items", ArrayType(volume))


def _field(name: str):
    """A one-argument lambda for ``transform`` that takes a struct field."""
    return lambda x: x.getField(name)


def _volume_path(volume: Column, path: str) -> Column:
    """The value at a dotted path of a volume; below an array of structs
    (industryIdentifiers) the leaf becomes an array over its elements."""
    col = volume
    parts = path.split(".")
    for i, part in enumerate(parts):
        if part == "industryIdentifiers":
            return F.transform(col.getField(part), _field(parts[i + 1]))
        col = col.getField(part)
    return col


def _silver_volume(rating_type: str) -> StructType:
    if rating_type == "double":
        return SILVER_VOLUME
    if rating_type != "long":
        raise ValueError("rating_type must be 'double' or 'long'")
    info = StructType(
        [
            StructField(f.name, LongType(), True) if f.name == "averageRating" else f
            for f in SILVER_VOLUME["volumeInfo"].dataType.fields
        ]
    )
    return fields_of(SILVER_VOLUME, "selfLink").add("volumeInfo", info)


_EACH_ITEM = "items array<variant>"


def first_volumes(answers: DataFrame, volume: StructType, *keep: str) -> DataFrame:
    """The first item of each (isbn, body) answer with an items array, as struct ``_v``
    (null for an empty array), and the number of items, ``n_items``.  Fields of an
    unfitting JSON type are null, and so is an item that is no object.

    The JSON reader gives up an array for one such item, so only then are the items
    parsed one by one."""
    items, each = F.col("_r.items"), F.col("_each")
    alone = F.from_json(F.to_json(F.get(each, 0)), untyped(volume))
    return (
        answers.select("isbn", *keep, "body", F.from_json("body", untyped(_items_schema(volume))).alias("_r"))
        .select("isbn", *keep, "_r", F.when(items.isNull(), F.from_json("body", _EACH_ITEM).getField("items")).alias("_each"))
        .where(items.isNotNull() | each.isNotNull())
        .select("isbn", *keep, F.when(items.isNotNull(), F.get(items, 0)).otherwise(alone).alias("_first"),
                F.coalesce(F.array_size(items), F.array_size(each)).alias("n_items"))
        .select("isbn", *keep, typed(F.col("_first"), volume).alias("_v"), "n_items")
    )


def silver_rows(answers: DataFrame, rating_type: str = "double", keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows from (isbn, body) answers: one per answer with an items array.
    Columns named in ``keep`` follow the Silver columns.

    ``rating_type="long"`` reads averageRating as an integer, so fractional
    ratings become null (the legacy table type); the default keeps 4 and 4.5.
    """
    return first_volumes(answers, _silver_volume(rating_type), *keep).select(
        "isbn", *[_volume_path(F.col("_v"), path).alias(name) for name, path in SILVER_FIELDS], *keep
    )


def silver_books(history: DataFrame, rating_type: str = "double") -> DataFrame:
    """The Silver book table: one typed row per ISBN from the first volume of its
    stored answer (even one describing another book).  ``items: []`` gives a
    row that is null except for isbn; an answer without items gives none."""
    return silver_rows(stored_answers(history).select("isbn", "body"), rating_type)


def flatten_responses(history: DataFrame) -> DataFrame:
    """Every stored answer as one row of dot-named columns over all declared
    leaves: isbn (the requested key), kind, totalItems, and each of the 67
    volume leaves as a parallel array over the answer's items."""
    answers = stored_answers(history).select(
        "isbn", F.from_json("body", untyped(RESPONSE_SCHEMA)).alias("_r")
    ).select("isbn", typed(F.col("_r"), RESPONSE_SCHEMA).alias("_r"))
    nested = answers.select(
        "isbn", F.col("_r.kind").alias("kind"), F.col("_r.totalItems").alias("totalItems"),
        F.col("_r.items").alias("items"),
    )
    return flatten(nested)


def volume_sale_access(history: DataFrame) -> DataFrame:
    """Sale and access facts of the first volume of each matched stored answer."""
    volumes = first_volumes(stored_answers(history), fields_of(VOLUME_SCHEMA, "saleInfo", "accessInfo"))
    sale, access = F.col("_v.saleInfo"), F.col("_v.accessInfo")
    return volumes.where("n_items > 0").select(
        "isbn",
        sale.getField("country").alias("country"),
        sale.getField("saleability").alias("saleability"),
        sale.getField("isEbook").alias("is_ebook"),
        sale.getField("listPrice").getField("amount").alias("list_price"),
        sale.getField("listPrice").getField("currencyCode").alias("list_currency"),
        sale.getField("retailPrice").getField("amount").alias("retail_price"),
        sale.getField("retailPrice").getField("currencyCode").alias("retail_currency"),
        access.getField("viewability").alias("viewability"),
        access.getField("publicDomain").alias("public_domain"),
        access.getField("epub").getField("isAvailable").alias("epub_available"),
        access.getField("pdf").getField("isAvailable").alias("pdf_available"),
    )


def volume_isbn_mismatch(history: DataFrame) -> DataFrame:
    """ISBNs whose stored answer's first volume does not list the requested ISBN,
    with the item count, the first item's id and the first position that does.
    Only identifiers that are texts count."""
    parsed = stored_answers(history).select("isbn", F.from_json("body", _EACH_ITEM).getField("items").alias("items"))

    def lists_isbn(item: Column) -> Column:
        identifiers = F.try_variant_get(item, "$.volumeInfo.industryIdentifiers", "array<variant>")
        found = F.exists(identifiers, lambda i: only_text(F.try_variant_get(i, "$.identifier", "variant")) == F.col("isbn"))
        return F.coalesce(found, F.lit(False))

    pos = F.array_position(F.transform("items", lists_isbn), True).cast("int")
    return (
        parsed.where(F.array_size("items") > 0)
        .select("isbn", F.array_size("items").alias("n_items"),
                only_text(F.try_variant_get(F.get("items", 0), "$.id", "variant")).alias("first_id"),
                F.when(pos > 0, pos).alias("match_position"))
        .where(F.col("match_position").isNull() | (F.col("match_position") != 1))
    )


def unmatched_isbns(history: DataFrame) -> DataFrame:
    """ISBNs answered with a 'kind' but no items (absent, null or [])."""
    parsed = stored_answers(history).select(
        "isbn", "fetched_at", "body",
        F.from_json("body", "totalItems long, items array<string>").alias("_r"),
    )
    items = F.col("_r.items")
    no_items = items.isNull() | (F.size(items) == 0)
    return parsed.where(has_top_level(F.col("body"), "kind") & no_items).select(
        "isbn",
        F.col("_r.totalItems").alias("total_items"),
        F.coalesce(F.size(items) == 0, F.lit(False)).alias("has_empty_items"),
        "fetched_at",
    )


def book_rating_history(history: DataFrame) -> DataFrame:
    """Versions of each book's service rating (SCD type 2).

    Observations are distinct OK rows with at least one item, in run_id then
    fetched_at order; consecutive equal (average_rating, ratings_count) pairs
    are one version, valid from its first observation to the next version.
    """
    rating = StructType().add("volumeInfo", fields_of(_VOLUME_INFO, "averageRating", "ratingsCount"))
    # Rows repeated exactly give the same observation, and rows differing only in
    # parts of the body other than the rating give equal pairs at the same point
    # in the order, so de-duplicating the parsed values (not whole bodies) keeps
    # the versions unchanged while shuffling only small columns.
    obs = (
        first_volumes(history.where(F.col("isbn").isNotNull() & is_answer()), rating, "run_id", "fetched_at")
        .where("n_items > 0")
        .select(
            "isbn", "run_id", "fetched_at",
            F.col("_v.volumeInfo.averageRating").alias("average_rating"),
            F.col("_v.volumeInfo.ratingsCount").alias("ratings_count"),
        )
        .dropDuplicates()
    )
    order = Window.partitionBy("isbn").orderBy("run_id", "fetched_at")
    prev_avg = F.lag("average_rating").over(order)
    prev_cnt = F.lag("ratings_count").over(order)
    first = F.row_number().over(order) == 1
    changed = first | ~(prev_avg.eqNullSafe(F.col("average_rating")) & prev_cnt.eqNullSafe(F.col("ratings_count")))
    starts = obs.withColumn("_start", changed).where("_start").select(
        "isbn", "average_rating", "ratings_count", F.col("fetched_at").alias("valid_from"), "run_id"
    )
    versions = Window.partitionBy("isbn").orderBy("run_id", "valid_from")
    return starts.select(
        "isbn", "average_rating", "ratings_count", "valid_from",
        F.lead("valid_from").over(versions).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def ebook_price_summary(history: DataFrame) -> DataFrame:
    """List and retail price statistics per (sale country, list currency)."""
    sale = volume_sale_access(history).where(F.col("list_price").isNotNull())
    return sale.groupBy("country", "list_currency").agg(
        F.count("*").alias("books"),
        F.min("list_price").alias("min_list"),
        F.max("list_price").alias("max_list"),
        F.avg("list_price").alias("avg_list"),
        F.avg("retail_price").alias("avg_retail"),
    )


def _book_categories(books: DataFrame, *cols: str) -> DataFrame:
    """One row per (book, distinct non-null category)."""
    return books.select(
        *cols, F.explode(F.array_distinct(F.array_compact("categories"))).alias("category")
    )


def category_page_stats(books: DataFrame) -> DataFrame:
    """Page-count statistics per category, with the exact median (mean of the two
    middle values for an even count)."""
    rows = _book_categories(books, "page_count")
    return rows.groupBy("category").agg(
        F.count("*").alias("books"),
        F.count("page_count").alias("with_pages"),
        F.min("page_count").alias("min_pages"),
        F.max("page_count").alias("max_pages"),
        F.avg("page_count").alias("avg_pages"),
        F.median("page_count").cast("double").alias("median_pages"),
    )


def approx_median_pages_by_category(books: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median page count per category (rank error at most n / accuracy)."""
    rows = _book_categories(books, "page_count").where(F.col("page_count").isNotNull())
    return rows.groupBy("category").agg(
        F.count("*").alias("with_pages"),
        F.percentile_approx("page_count", 0.5, accuracy).cast("long").alias("median_pages"),
    )


def category_cooccurrence(books: DataFrame) -> DataFrame:
    """Unordered pairs of categories found on the same book, with the book count."""
    pairs = books.select(
        F.explode(unordered_pairs(F.col("categories"), "category_a", "category_b")).alias("p")
    )
    return pairs.groupBy("p.category_a", "p.category_b").agg(F.count("*").alias("books"))


def _runs_to_merge(history: DataFrame, table_path: str, runs_path: str) -> tuple[DataFrame, list[int], bool]:
    """A fingerprint of each run's distinct rows, the runs that are new or have other
    rows than when recorded at ``runs_path`` (the number of runs is small), and whether a
    run that stays as it was came after one of them.

    Removing repeated rows leaves a fingerprint as it was; a late row changes it.
    Without the table every run has to be merged again."""
    spark = history.sparkSession
    rows = history.select("run_id", F.xxhash64(*HISTORY_COLUMNS).alias("row")).distinct()
    counts = rows.groupBy("run_id").agg(F.count("*").alias("rows"), F.bit_xor("row").alias("fingerprint"))
    found = counts.collect()
    counts = spark.createDataFrame(found, counts.schema)
    runs = LakeTable(spark, runs_path)
    done = runs.read() if runs.exists() and LakeTable(spark, table_path).exists() else None
    todo = counts if done is None else counts.join(done, counts.columns, "left_anti")
    run_ids = sorted(r["run_id"] for r in todo.select("run_id").collect())
    unchanged = {r["run_id"] for r in found}.difference(run_ids)
    return counts, run_ids, bool(run_ids) and any(run > run_ids[0] for run in unchanged)


def merge_new_runs(history: DataFrame, silver_path: str, runs_path: str) -> list[int]:
    """Merge into the Silver table the runs of ``history`` not merged before.

    ``runs_path`` records each merged run with a fingerprint of its rows; a run
    whose rows have changed since (late ones arrived) is merged again, so the table ends
    equal to ``silver_books`` over the whole history.  Only ISBNs that the runs
    being merged answer are recomputed, from these and all later runs (so a late
    row of an older run never beats a newer answer); their old rows are replaced
    and the rest of the table is kept.  The run record is written after the
    table, so a stop in between only makes the next merge redo the same work.
    Returns the run ids merged.
    """
    counts, run_ids, later_runs = _runs_to_merge(history, silver_path, runs_path)
    if not run_ids:
        return []
    latest = stored_answers(history.where(F.col("run_id") >= run_ids[0])).select("isbn", "body")
    if later_runs:
        answered = history.where(F.col("run_id").isin(run_ids) & F.col("isbn").isNotNull() & is_answer())
        # Joined after the latest answers are chosen, so that answers are shuffled only once.
        latest = latest.join(answered.select("isbn").distinct(), "isbn", "left_semi")
    # The merge needs the ISBNs before the rows; on disk, as a first run can be large.
    latest = latest.persist(StorageLevel.DISK_ONLY)
    try:
        LakeTable(history.sparkSession, silver_path).merge(latest.select("isbn"), silver_rows(latest))
    finally:
        latest.unpersist()
    LakeTable(history.sparkSession, runs_path).replace(counts)
    return run_ids


RATING_VERSION_COLUMNS = ["isbn", "average_rating", "ratings_count", "valid_from", "valid_to", "is_current"]


def merge_rating_versions(history: DataFrame, versions_path: str, runs_path: str) -> list[int]:
    """Merge the rating versions of new (or grown) runs into the stored version
    history: for every ISBN those runs name, its versions are rebuilt from its
    whole history, which closes the previous current version (its valid_to
    becomes the new version's valid_from) and opens the new one.  Rerunning
    after a stop redoes the same merge.  Returns the run ids merged."""
    counts, run_ids, _ = _runs_to_merge(history, versions_path, runs_path)
    if not run_ids:
        return []
    touched = history.where(F.col("run_id").isin(run_ids) & F.col("isbn").isNotNull()).select("isbn").distinct()
    fresh = book_rating_history(history.join(touched, "isbn", "left_semi")).select(*RATING_VERSION_COLUMNS)
    LakeTable(history.sparkSession, versions_path).merge(touched, fresh)
    LakeTable(history.sparkSession, runs_path).replace(counts)
    return run_ids
