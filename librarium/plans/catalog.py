"""The live catalog: current records across dumps, and analyses over them.

Each dump re-lists records; the current record of a key is the one with the
greatest revision (null lowest), ties to the later dump, then to the greater
line text.  A current record of type delete or redirect removes the key.  The
choice is one grouped maximum over (revision, dump_date, line) per key, so it
aggregates partially before the shuffle, and it gives the same table whether
the dumps are applied all at once or one date at a time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, MapType, StringType, StructType

from ..functions.isbn import has_isbn, isbn_status, pair_consistent
from ..functions.jsontext import is_json_object
from ..functions.keys import stripped_payload
from ..functions.values import first_year, normalized_text, star_rating
from ..operators.components import connected_components, with_component_sizes
from ..operators.joins import spread_key
from ..operators.latest import latest_per_key
from ..operators.pairs import distinct_sorted, unordered_pairs
from ..sources.lake_table import LakeTable
from ..sources.schemas import EDITION_SCHEMA, author_fields, edition_fields
from ..sources.sinks import scratch_root
from .bronze import book_identifiers, parse_records
from .history import ANSWER_ORDER, is_answer

REMOVED_TYPES = ["delete", "redirect"]


def _live_records(winners: DataFrame, schema_of: Callable[..., StructType], fields: list[str]) -> DataFrame:
    """Parse the winning lines (key, revision, dump_date, line) and drop keys
    whose current record is a delete or redirect."""
    wanted = [f for f in fields if f not in ("key", "revision", "type")]
    parsed = winners.select(
        "key",
        "revision",
        "dump_date",
        F.from_json(stripped_payload(F.col("line")), schema_of("type", *wanted)).alias("_r"),
    )
    live = ~F.coalesce(F.col("_r.type.key").isin(*REMOVED_TYPES), F.lit(False))
    return parsed.where(live).select(
        "key", "revision", "dump_date", *[F.col(f"_r.{f}").alias(f) for f in wanted]
    )


def _current_records(
    dump: DataFrame, schema_of: Callable[..., StructType], fields: list[str]
) -> DataFrame:
    # One parse per line: the requested fields ride along with the winning
    # line (which the shuffle carries anyway for the tie-break).
    wanted = [f for f in fields if f not in ("key", "revision", "type")]
    records = parse_records(dump, schema_of("key", "revision", "type", *wanted), keep=["line", "dump_date"])
    packed = F.struct(F.col("type.key").alias("_type"), *[F.col(f) for f in wanted]).alias("_rec")
    winners = latest_per_key(
        records.where(F.col("key").isNotNull()).select("key", "revision", "dump_date", "line", packed),
        ["key"],
        ["revision", "dump_date", "line"],
        ["_rec"],
    )
    live = ~F.coalesce(F.col("_rec._type").isin(*REMOVED_TYPES), F.lit(False))
    return winners.where(live).select(
        "key", "revision", "dump_date", *[F.col(f"_rec.{f}").alias(f) for f in wanted]
    )


def upsert_current(dump: DataFrame, state_path: str, schema_of: Callable[..., StructType] = edition_fields) -> None:
    """Upsert a batch of dump lines into a stored table of current records.

    The state keeps, per key, the winning line (greatest revision, then dump
    date, then line text) including delete and redirect records, so a later
    batch holding an older revision can never bring a removed key back.
    Applying dumps one at a time gives the same state as applying them all at
    once; the state is replaced atomically, so a rerun after a stop is safe.
    Read it with ``LakeTable`` and the current records with ``current_from_state``.
    """
    spark = dump.sparkSession
    heads = parse_records(dump, schema_of("key", "revision"), keep=["line", "dump_date"]).where(
        F.col("key").isNotNull()
    ).select("key", "revision", "dump_date", "line")
    state = LakeTable(spark, state_path)
    if state.exists():
        heads = state.read().select("key", "revision", "dump_date", "line").unionByName(heads)
    state.replace(latest_per_key(heads, ["key"], ["revision", "dump_date", "line"]))


def current_from_state(
    state: DataFrame, fields: list[str], schema_of: Callable[..., StructType] = edition_fields
) -> DataFrame:
    """Live current records (key, revision, dump_date and ``fields``) from an
    upserted state: tombstones (delete, redirect) are dropped here."""
    return _live_records(state, schema_of, fields)


def current_edition_records(edition_dump: DataFrame, fields: list[str]) -> DataFrame:
    """Per live edition key, the requested fields of its current record
    (with key, revision and dump_date); no ISBN test."""
    return _current_records(edition_dump, edition_fields, fields)


def current_author_records(author_dump: DataFrame, fields: list[str]) -> DataFrame:
    """Per live author key, the requested fields of its current record."""
    return _current_records(author_dump, author_fields, fields)


def edition_current(edition_dump: DataFrame, extra: list[str] = ()) -> DataFrame:
    """Current Bronze books: one row per live edition key whose current record
    carries an ISBN, with Bronze book columns, revision and dump_date (and any
    ``extra`` record fields after them)."""
    recs = current_edition_records(edition_dump, ["title", "isbn_10", "isbn_13", *extra])
    return recs.where(has_isbn(F.col("isbn_10"), F.col("isbn_13"))).select(
        "key",
        "title",
        *book_identifiers(F.col("isbn_10"), F.col("isbn_13")),
        "revision",
        "dump_date",
        *extra,
    )


def author_current(author_dump: DataFrame) -> DataFrame:
    """Current record per live author key: key, name, personal_name, birth and
    death dates as given, revision and dump_date."""
    return current_author_records(
        author_dump, ["name", "personal_name", "birth_date", "death_date"]
    ).select("key", "name", "personal_name", "birth_date", "death_date", "revision", "dump_date")


def edition_dump_changes(edition_dump: DataFrame) -> DataFrame:
    """Change feed of the latest dump date D: per key with a record dated D,
    whether it was added, updated, deleted or redirected, with the greatest
    revision before D and at D."""
    recs = parse_records(
        edition_dump, edition_fields("key", "revision", "type"), keep=["line", "dump_date"]
    ).where(F.col("key").isNotNull())
    latest_date = edition_dump.agg(F.max("dump_date")).first()[0]
    is_new = F.col("dump_date") == F.lit(latest_date)
    per_key = recs.groupBy("key").agg(
        F.max(F.when(is_new, F.struct("revision", "line", F.col("type.key").alias("t")))).alias("_new"),
        F.max(F.when(~is_new, F.col("revision"))).alias("old_revision"),
        F.max(F.when(~is_new, F.lit(1))).alias("_had_earlier"),
    )
    change = (
        F.when(F.col("_new.t") == "delete", "deleted")
        .when(F.col("_new.t") == "redirect", "redirected")
        .when(F.col("old_revision").isNull() & F.col("_had_earlier").isNull(), "added")
        .otherwise("updated")
    )
    return per_key.where(F.col("_new").isNotNull()).select(
        "key", change.alias("change"), "old_revision", F.col("_new.revision").alias("new_revision")
    )


def _keys_of(refs: Column) -> Column:
    """Distinct non-null ``key`` fields of an array of key references."""
    return distinct_sorted(F.transform(refs, lambda r: r.getField("key")))


def shared_isbns(current: DataFrame) -> DataFrame:
    """ISBNs held by two or more live editions, with those edition keys."""
    return (
        current.where(F.col("isbn").isNotNull() & (F.col("isbn") != ""))
        .groupBy("isbn")
        .agg(F.sort_array(F.collect_set("key")).alias("keys"))
        .select("isbn", F.size("keys").cast("long").alias("n_keys"), "keys")
        .where(F.col("n_keys") >= 2)
    )


def edition_exact_duplicates(edition_dump: DataFrame) -> DataFrame:
    """(line, dump_date) pairs that occur more than once within a dump."""
    return (
        edition_dump.groupBy("line", "dump_date")
        .agg(F.count("*").alias("copies"))
        .where(F.col("copies") >= 2)
    )


def isbn_checksum_audit(books: DataFrame) -> DataFrame:
    """Every distinct non-null Bronze ISBN with its edition count and format status."""
    return (
        books.where(F.col("isbn").isNotNull())
        .groupBy("isbn")
        .agg(F.count("*").alias("editions"))
        .select("isbn", "editions", isbn_status(F.col("isbn")).alias("status"))
    )


def isbn_pair_consistency(books: DataFrame) -> DataFrame:
    """Whether each well-shaped ISBN-10 / ISBN-13 pair denotes the same book."""
    shaped = F.col("isbn_10").rlike(r"^[0-9]{9}[0-9X]$") & F.col("isbn_13").rlike(r"^[0-9]{13}$")
    return books.where(shaped).select(
        "key", "isbn_10", "isbn_13", pair_consistent(F.col("isbn_10"), F.col("isbn_13")).alias("consistent")
    )


def title_agreement(current: DataFrame, silver: DataFrame) -> DataFrame:
    """Catalog title against the looked-up title of the same ISBN, compared after
    NFC normalization, case folding and white-space collapsing."""
    volumes = silver.where(F.col("title").isNotNull()).select(
        "isbn", F.col("title").alias("volume_title")
    )
    pairs = current.where(F.col("title").isNotNull() & F.col("isbn").isNotNull()).select(
        "key", "isbn", F.col("title").alias("edition_title")
    ).join(volumes, "isbn")
    agree = normalized_text(F.col("edition_title")) == normalized_text(F.col("volume_title"))
    return pairs.select("key", "isbn", "edition_title", "volume_title", agree.alias("agree"))


def orphan_author_refs(edition_dump: DataFrame, authors: DataFrame) -> DataFrame:
    """Author keys referenced by parsed editions that have no current author record."""
    refs = parse_records(edition_dump, edition_fields("key", "authors")).select(
        "key", F.explode(_keys_of(F.col("authors"))).alias("author_key")
    )
    return (
        refs.join(authors.select(F.col("key").alias("author_key")), "author_key", "left_anti")
        .groupBy("author_key")
        .agg(F.count_distinct("key").alias("editions"))
    )


def orphan_rating_refs(ratings: DataFrame, edition_dump: DataFrame) -> DataFrame:
    """Ratings whose work, or else whose edition, is missing from every edition dump.

    Ratings are first counted per (work_key, edition_key), so the lookups of
    known works and editions see one row per distinct pair however heavily a
    work is rated.  The lookups are outer joins with a flag, which keeps them
    after the counting (an anti-join would be pushed below it).
    """
    scratch_root(edition_dump.sparkSession)
    # Parsed once, read twice: the keys of every parsed edition and its works.
    parsed = (
        parse_records(edition_dump, edition_fields("key", "works"))
        .select("key", _keys_of(F.col("works")).alias("work_keys"))
        .checkpoint()
    )
    known_works = (
        parsed.select(F.explode("work_keys").alias("work_key"))
        .distinct()
        .withColumn("_work_known", F.lit(True))
    )
    known_editions = (
        parsed.where(F.col("key").isNotNull())
        .select(F.col("key").alias("_ek"))
        .distinct()
        .withColumn("_edition_known", F.lit(True))
    )
    counted = (
        ratings.where(F.col("work_key").isNotNull())
        .groupBy("work_key", "edition_key")
        .agg(F.count("*").alias("ratings"))
    )
    usable = F.col("edition_key").isNotNull() & (F.col("edition_key") != "")
    flagged = (
        counted.join(known_works, "work_key", "left")
        .select("*", usable.alias("_usable"), spread_key(F.col("edition_key"), usable).alias("_jk"))
        .join(known_editions, (F.col("_jk") == F.col("_ek")) & F.col("_usable"), "left")
    )
    reason = F.when(F.col("_work_known").isNull(), "work_unknown").when(
        F.col("_usable") & F.col("_edition_known").isNull(), "edition_unknown"
    )
    return (
        flagged.select("work_key", "edition_key", reason.alias("reason"), "ratings")
        .where(F.col("reason").isNotNull())
    )


def publish_year_histogram(edition_dump: DataFrame) -> DataFrame:
    """Live editions per publication year (first four-digit run of publish_date)."""
    current = edition_current(edition_dump, extra=["publish_date"])
    return current.groupBy(first_year(F.col("publish_date")).alias("year")).agg(
        F.count("*").alias("editions")
    )


def author_bibliography(author_dump: DataFrame, edition_dump: DataFrame) -> DataFrame:
    """Per current author: live editions listing them, their distinct works, and
    how many of those editions carry an ISBN (zeros for authors with none)."""
    recs = current_edition_records(edition_dump, ["authors", "works", "isbn_10", "isbn_13"])
    rows = recs.select(
        "key",
        has_isbn(F.col("isbn_10"), F.col("isbn_13")).alias("with_isbn"),
        F.explode(_keys_of(F.col("authors"))).alias("author_key"),
        _keys_of(F.col("works")).alias("work_keys"),
    ).select("key", "with_isbn", "author_key", F.explode_outer("work_keys").alias("work_key"))
    counts = rows.groupBy("author_key").agg(
        F.count_distinct("key").alias("editions"),
        F.count_distinct("work_key").alias("works"),
        F.count_distinct(F.when(F.col("with_isbn"), F.col("key"))).alias("with_isbn"),
    )
    authors = author_current(author_dump).select(F.col("key").alias("author_key"), "name")
    return authors.join(counts, "author_key", "left").select(
        "author_key",
        "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("editions", "works", "with_isbn")],
    )


def work_edition_summary(edition_dump: DataFrame) -> DataFrame:
    """Per work: live editions, those with an ISBN, their languages and the
    number of distinct publisher names."""
    recs = current_edition_records(
        edition_dump, ["works", "isbn_10", "isbn_13", "languages", "publishers"]
    )
    rows = recs.select(
        "key",
        has_isbn(F.col("isbn_10"), F.col("isbn_13")).cast("int").alias("with_isbn"),
        F.explode(_keys_of(F.col("works"))).alias("work_key"),
        _keys_of(F.col("languages")).alias("langs"),
        F.col("publishers").alias("pubs"),
    )
    publishers = (
        rows.select("work_key", F.explode("pubs").alias("publisher"))
        .groupBy("work_key")
        .agg(F.count_distinct("publisher").alias("publishers"))
    )
    works = rows.groupBy("work_key").agg(
        F.count("*").alias("editions"),
        F.sum("with_isbn").cast("long").alias("with_isbn"),
        distinct_sorted(F.flatten(F.collect_set("langs"))).alias("languages"),
    )
    return works.join(publishers, "work_key", "left").select(
        *works.columns, F.coalesce("publishers", F.lit(0)).cast("long").alias("publishers")
    )


def publisher_edition_counts(edition_dump: DataFrame) -> DataFrame:
    """Per publisher name (exact text): live editions listing it and their distinct works."""
    recs = current_edition_records(edition_dump, ["publishers", "works"])
    rows = recs.select(
        "key",
        F.explode(distinct_sorted(F.col("publishers"))).alias("publisher"),
        _keys_of(F.col("works")).alias("work_keys"),
    ).select("key", "publisher", F.explode_outer("work_keys").alias("work_key"))
    return rows.groupBy("publisher").agg(
        F.count_distinct("key").alias("editions"), F.count_distinct("work_key").alias("works")
    )


def subject_counts(edition_dump: DataFrame) -> DataFrame:
    """Live editions per subject heading; a subject repeated in a record counts once."""
    recs = current_edition_records(edition_dump, ["subjects"])
    return (
        recs.select(F.explode(distinct_sorted(F.col("subjects"))).alias("subject"))
        .groupBy("subject")
        .agg(F.count("*").alias("editions"))
    )


def coauthor_pairs(edition_dump: DataFrame) -> DataFrame:
    """Unordered pairs of authors listed together on live editions, with the
    number of editions they share.  Pairs come from each record's own author
    list; no self-join."""
    recs = current_edition_records(edition_dump, ["authors"])
    pairs = recs.select(
        F.explode(unordered_pairs(F.transform("authors", lambda a: a.getField("key")), "author_a", "author_b")).alias("p")
    )
    return pairs.groupBy("p.author_a", "p.author_b").agg(F.count("*").alias("editions"))


def coauthor_components(edition_dump: DataFrame) -> DataFrame:
    """Co-authorship networks: each author key labelled by the least author key
    reachable through shared live editions, with the network's size."""
    recs = current_edition_records(edition_dump, ["authors"])
    members = recs.select(
        F.explode(_keys_of(F.col("authors"))).alias("node"), F.col("key").alias("hub")
    )
    labels = connected_components(members)
    return with_component_sizes(labels).select(
        F.col("node").alias("author_key"), "component", "component_size"
    )


def edition_clusters(edition_dump: DataFrame) -> DataFrame:
    """Live editions clustered transitively by a shared ISBN or a shared work,
    labelled by the least edition key of the cluster."""
    scratch_root(edition_dump.sparkSession)
    # The live editions feed three inputs below; materialize their few columns
    # once instead of parsing the dump three times.
    current = (
        edition_current(edition_dump, extra=["works"])
        .select("key", "isbn", _keys_of(F.col("works")).alias("work_keys"))
        .checkpoint()
    )
    by_isbn = current.where(F.col("isbn").isNotNull() & (F.col("isbn") != "")).select(
        F.col("key").alias("node"), F.concat(F.lit("isbn:"), "isbn").alias("hub")
    )
    by_work = current.select(F.col("key").alias("node"), F.explode("work_keys").alias("w")).select(
        "node", F.concat(F.lit("work:"), "w").alias("hub")
    )
    labels = connected_components(
        by_isbn.unionByName(by_work), isolated=current.select(F.col("key").alias("node"))
    )
    return with_component_sizes(labels).select(
        F.col("node").alias("key"),
        F.col("component").alias("cluster"),
        F.col("component_size").alias("cluster_size"),
    )


def author_alias_names(author_dump: DataFrame) -> DataFrame:
    """Every name an author is known by, with where it first comes from:
    name, then personal_name, then alternate_names."""
    recs = current_author_records(author_dump, ["name", "personal_name", "alternate_names"])
    candidates = F.array(
        F.struct(F.col("name").alias("alias"), F.lit(1).alias("rank")),
        F.struct(F.col("personal_name").alias("alias"), F.lit(2).alias("rank")),
    )
    alternates = F.transform(
        F.coalesce(F.col("alternate_names"), F.array().cast("array<string>")),
        lambda a: F.struct(a.alias("alias"), F.lit(3).alias("rank")),
    )
    rows = recs.select(
        F.col("key").alias("author_key"), F.explode(F.concat(candidates, alternates)).alias("c")
    ).where(F.col("c.alias").isNotNull())
    source = F.element_at(F.array(F.lit("name"), F.lit("personal_name"), F.lit("alternate")), F.col("rank"))
    return (
        rows.groupBy("author_key", F.col("c.alias").alias("alias"))
        .agg(F.min("c.rank").alias("rank"))
        .select("author_key", "alias", source.alias("source"))
    )


def author_name_collisions(author_dump: DataFrame) -> DataFrame:
    """Normalized names shared by two or more current author keys."""
    authors = author_current(author_dump).where(F.col("name").isNotNull())
    return (
        authors.select("key", normalized_text(F.col("name")).alias("normalized"))
        .groupBy("normalized")
        .agg(F.sort_array(F.collect_set("key")).alias("keys"))
        .select("normalized", F.size("keys").cast("long").alias("n_keys"), "keys")
        .where(F.col("n_keys") >= 2)
    )


def lookup_status(history: DataFrame) -> DataFrame:
    """Per ISBN tried at least once: matched (stored answer has an item),
    unmatched (answer with 'kind' but no items) or unsettled."""
    per_isbn = (
        history.where(F.col("isbn").isNotNull())
        .groupBy("isbn")
        .agg(F.max(F.when(is_answer(), F.struct(*ANSWER_ORDER))).alias("_a"))
    )
    items = F.from_json(F.col("_a.body"), "items array<string>").getField("items")
    kind = F.get_json_object(F.col("_a.body"), "$.kind").isNotNull()
    status = (
        F.when(F.coalesce(F.size(items) >= 1, F.lit(False)), "matched")
        .when(F.coalesce(kind, F.lit(False)), "unmatched")
        .otherwise("unsettled")
    )
    return per_isbn.select("isbn", status.alias("status"))


ENRICHMENT_STATUSES = ["matched", "unmatched", "unsettled", "never_tried"]


def enrichment_coverage(edition_dump: DataFrame, history: DataFrame) -> DataFrame:
    """Per catalog language (first language key of the current record, null a
    group): live editions and how many are matched, unmatched, unsettled or
    never tried at the lookup service."""
    usable = F.col("isbn").isNotNull()
    current = edition_current(edition_dump, extra=["languages"]).select(
        spread_key(F.col("isbn"), usable).alias("_jk"),
        usable.alias("_usable"),
        F.get(F.col("languages"), 0).getField("key").alias("language"),
    )
    status = lookup_status(history).select(F.col("isbn").alias("_sk"), "status")
    with_status = current.join(status, (F.col("_jk") == F.col("_sk")) & F.col("_usable"), "left").select(
        "language", F.coalesce(F.col("status"), F.lit("never_tried")).alias("status")
    )
    return with_status.groupBy("language").agg(
        F.count("*").alias("editions"),
        *[F.count(F.when(F.col("status") == s, 1)).alias(s) for s in ENRICHMENT_STATUSES],
    )


def approx_distinct_isbns_by_publisher(edition_dump: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per publisher of live editions: exact edition count and an HLL estimate
    of distinct non-empty ISBNs (about 0.8% standard error at lg_k 14, exact
    while the sketch is still a coupon list)."""
    current = edition_current(edition_dump, extra=["publishers"])
    rows = current.select(
        "key",
        F.when(F.col("isbn") != "", F.col("isbn")).alias("isbn"),
        F.explode(distinct_sorted(F.col("publishers"))).alias("publisher"),
    )
    return rows.groupBy("publisher").agg(
        F.count("*").alias("editions"),
        F.hll_sketch_estimate(F.hll_sketch_agg("isbn", lg_k)).alias("isbns"),
    )


def _json_kind(dtype) -> str:
    if isinstance(dtype, ArrayType):
        return f"ARRAY<{_json_kind(dtype.elementType)}>"
    if isinstance(dtype, (StructType, MapType)):
        return "OBJECT"
    if isinstance(dtype, LongType):
        return "BIGINT"
    if isinstance(dtype, StringType):
        return "STRING"
    return dtype.simpleString().upper()


def _found_kind(schema_text: Column) -> Column:
    """Coarse JSON kind from a variant schema: OBJECT<...> -> OBJECT,
    ARRAY<OBJECT<...>> -> ARRAY<OBJECT>, DECIMAL(2,1) -> DECIMAL."""
    head = F.regexp_extract(schema_text, r"^([A-Z]+)", 1)
    elem = F.regexp_extract(schema_text, r"^ARRAY<([A-Z]+)", 1)
    return F.when(head == "ARRAY", F.concat(F.lit("ARRAY<"), elem, F.lit(">"))).otherwise(head)


def edition_type_anomalies(edition_dump: DataFrame) -> DataFrame:
    """Per declared edition field and JSON kind found in its place: how many
    parsed records carry that field with a kind other than the declared one
    (a description as plain text, pages as text, objects inside a text list).
    JSON null and empty arrays are not anomalies; undeclared fields are skipped.

    Each record is parsed once to a variant and exploded into its top-level
    (field, value) pairs, so the work is one row per field actually present.
    """
    spark = edition_dump.sparkSession
    declared = F.create_map(
        *[x for f in EDITION_SCHEMA.fields for x in (F.lit(f.name), F.lit(_json_kind(f.dataType)))]
    )
    records = (
        edition_dump.select(stripped_payload(F.col("line")).alias("_p"))
        .where(is_json_object(F.col("_p")))
        .select(F.try_parse_json("_p").alias("v"))
        .where(F.col("v").isNotNull())
    )
    fields = records.lateralJoin(spark.tvf.variant_explode(F.col("v").outer())).select(
        F.col("key").alias("field"),
        F.element_at(declared, F.col("key")).alias("declared_type"),
        _found_kind(F.schema_of_variant("value")).alias("found_type"),
    )
    ignorable = F.col("found_type").isin("VOID", "", "ARRAY<VOID>")
    mismatch = F.col("declared_type").isNotNull() & ~ignorable & (
        F.col("found_type") != F.col("declared_type")
    )
    return (
        fields.where(mismatch)
        .groupBy("field", "declared_type", "found_type")
        .agg(F.count("*").alias("records"))
    )


def title_key(title: Column) -> Column:
    """A title reduced for comparison: Unicode NFC, lower case, every run of
    characters other than letters and digits turned into one space, trimmed."""
    return F.trim(F.regexp_replace(normalized_text(title), r"[^\p{L}\p{N}]+", " "))


def near_duplicate_titles(edition_dump: DataFrame) -> DataFrame:
    """Live editions whose titles are near copies of each other across works.

    Near copies are titles with the same comparison key (``title_key``): they
    differ only in case, spacing, padding, punctuation or Unicode composition,
    as when one book is catalogued again under a new work.  Grouping by the
    key is one aggregation, so even a title shared by millions of editions
    costs no pairs.  Rows: key, title, work_key (first work), group_key,
    group_titles (distinct raw titles), group_editions, group_works; only
    groups spanning two or more works.
    """
    scratch_root(edition_dump.sparkSession)
    recs = current_edition_records(edition_dump, ["title", "works"]).where(F.col("title").isNotNull())
    # Keys are computed once (one pass of the normalization UDF) and read twice.
    editions = (
        recs.select(
            "key",
            "title",
            F.get(F.col("works"), 0).getField("key").alias("work_key"),
            _keys_of(F.col("works")).alias("work_keys"),
            title_key(F.col("title")).alias("group_key"),
        )
        .where(F.col("group_key") != "")
        .checkpoint()
    )
    works = (
        editions.select("group_key", F.explode("work_keys").alias("work"))
        .groupBy("group_key")
        .agg(F.count_distinct("work").alias("group_works"))
    )
    stats = editions.groupBy("group_key").agg(
        F.count_distinct("title").alias("group_titles"), F.count("*").alias("group_editions")
    ).join(works, "group_key")
    return editions.join(stats.where(F.col("group_works") >= 2), "group_key").select(
        "key", "title", "work_key", "group_key", "group_titles", "group_editions", "group_works"
    )


def author_rating_summary(author_dump: DataFrame, edition_dump: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per current author: the distinct works of their live editions, how many
    of those works have valid ratings, and the count and mean of those ratings.

    Ratings are reduced to one row per work before joining, so a work holding
    a large share of all ratings costs one row, and a work shared by several
    authors counts for each of them.
    """
    per_work = (
        ratings.select("work_key", star_rating(F.col("rating")).alias("stars"))
        .where(F.col("work_key").isNotNull() & F.col("stars").isNotNull())
        .groupBy("work_key")
        .agg(F.count("*").alias("_n"), F.sum("stars").alias("_s"))
    )
    recs = current_edition_records(edition_dump, ["authors", "works"])
    author_works = (
        recs.select(F.explode(_keys_of(F.col("authors"))).alias("author_key"), _keys_of(F.col("works")).alias("_w"))
        .select("author_key", F.explode("_w").alias("work_key"))
        .distinct()
    )
    per_author = (
        author_works.join(per_work, "work_key", "left")
        .groupBy("author_key")
        .agg(
            F.count("*").alias("works"),
            F.count("_n").alias("rated_works"),
            F.sum("_n").alias("_n"),
            F.sum("_s").alias("_s"),
        )
    )
    authors = author_current(author_dump).select(F.col("key").alias("author_key"), "name")
    return authors.join(per_author, "author_key", "left").select(
        "author_key",
        "name",
        F.coalesce(F.col("works"), F.lit(0)).cast("long").alias("works"),
        F.coalesce(F.col("rated_works"), F.lit(0)).cast("long").alias("rated_works"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("ratings"),
        (F.col("_s") / F.col("_n")).alias("avg_rating"),
    )
