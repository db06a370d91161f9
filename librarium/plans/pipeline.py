"""The lake as a whole: layer tables under one root, and the jobs that write them.

    <lake>/bronze/books, bronze/ratings, bronze/authors
    <lake>/bronze/edition_quarantine, bronze/rating_quarantine, bronze/author_quarantine
    <lake>/bronze/load_report
    <lake>/silver/lookup_history   (appended by enrichment runs, by run_id)
    <lake>/silver/books
    <lake>/gold/authors_view, categories_view, languages_view, publishers_view

Every table is a ``LakeTable``: a new version is written beside the old one, and readers
see it once it is complete, so rerunning a job after a stop at any point gives the same
tables.  Counts that a job reports are observed while it writes.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..sources.lake_table import LakeTable
from ..sources.sinks import scratch_path
from ..sources.tables import DumpFiles, RawTables, answer_folders, import_answers
from . import bronze, catalog, gold, history, ratings, silver
from .enrich import FetcherFactory, read_history, run_enrichment, run_status

log = logging.getLogger(__name__)

VIEW_NAMES = ["authors", "categories", "languages", "publishers"]


@dataclass
class Lake:
    """Table locations under one root URI."""

    root: str

    def path(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/"), *parts])

    @property
    def bronze_books(self) -> str:
        return self.path("bronze", "books")

    @property
    def bronze_ratings(self) -> str:
        return self.path("bronze", "ratings")

    @property
    def bronze_authors(self) -> str:
        return self.path("bronze", "authors")

    @property
    def edition_quarantine(self) -> str:
        return self.path("bronze", "edition_quarantine")

    @property
    def rating_quarantine(self) -> str:
        return self.path("bronze", "rating_quarantine")

    @property
    def author_quarantine(self) -> str:
        return self.path("bronze", "author_quarantine")

    @property
    def load_report(self) -> str:
        return self.path("bronze", "load_report")

    @property
    def lookup_history(self) -> str:
        return self.path("silver", "lookup_history")

    @property
    def silver_books(self) -> str:
        return self.path("silver", "books")

    @property
    def enriched_ratings(self) -> str:
        return self.path("silver", "enriched_ratings")

    def gold_view(self, view: str) -> str:
        return self.path("gold", f"{view}_view")


@dataclass
class Report:
    """What a job wrote and the counts it observed."""

    counts: dict[str, int] = field(default_factory=dict)
    previews: dict[str, list] = field(default_factory=dict)


def _write_counted(df: DataFrame, path: str, name: str, report: Report) -> None:
    obs = Observation(name)
    LakeTable(df.sparkSession, path).replace(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    report.counts[name] = int(obs.get["rows"])
    log.info("%s: %d rows written to %s", name, report.counts[name], path)


def _write_by_reason(df: DataFrame, path: str, name: str, report: Report) -> dict[date | None, int]:
    """Write a quarantine, and return its lines by dump date (null where there is none)."""
    table = LakeTable(df.sparkSession, path)
    table.replace(df)
    day = F.col("dump_date") if "dump_date" in df.columns else F.lit(None).cast("date")
    by_date: dict[date | None, int] = {}
    for reason, dump_date, n in table.read().groupBy("reason", day.alias("dump_date")).count().collect():
        report.counts[f"{name}.{reason}"] = report.counts.get(f"{name}.{reason}", 0) + n
        by_date[dump_date] = by_date.get(dump_date, 0) + n
    return by_date


class _DateCounts:
    """Counts rows by dump date while a job reads or writes them."""

    def __init__(self, dates: list[date]):
        self._dates = [*dates, None]
        self._seen = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        days = (F.lit(d).cast("date") for d in self._dates)
        counts = [F.count_if(F.col("dump_date").eqNullSafe(d)).alias(f"date_{i}") for i, d in enumerate(days)]
        return rows.observe(self._seen, *counts)

    def get(self) -> dict[date | None, int]:
        return {d: int(self._seen.get[f"date_{i}"]) for i, d in enumerate(self._dates)}


def _ingest_dated(
    dump: DataFrame, records: Callable, table: str, quarantine: Callable, quarantine_table: str, report: Report
) -> list[tuple[date | None, int, int, int]]:
    """Write a dated dump's quarantine and Bronze table, reading the dump once for each.

    Returns, per dump date, the lines read, those that gave a Bronze row and those in
    quarantine.  The first reading finds the dates, the second counts their lines.
    """
    found = Observation()
    lines = quarantine(dump, watch=lambda rows: rows.observe(found, F.collect_set("dump_date").alias("dates")))
    quarantined = _write_by_reason(lines, quarantine_table, quarantine.__name__, report)
    read, loaded = (_DateCounts(found.get["dates"]) for _ in range(2))
    rows = records(dump, keep=["dump_date"], watch=read.watch)
    _write_counted(loaded.watch(rows), table, records.__name__, report)
    return [(day, n, loaded.get()[day], quarantined.get(day, 0)) for day, n in read.get().items() if n]


def ingest_bronze(raw: RawTables | DumpFiles, lake: Lake, ratings_mode: str = "overwrite") -> Report:
    """Bronze books, ratings and authors from the dumps, with the quarantines and a
    load report: per dump and date the lines read, the lines that gave a Bronze row and
    the lines in quarantine.  A ratings line can be both: Bronze keeps it as it is, the
    quarantine says what is wrong with it.

    ``ratings_mode`` 'create' refuses to replace an existing ratings table.
    """
    report = Report()
    if ratings_mode == "create" and LakeTable(raw.spark, lake.bronze_ratings).exists():
        raise FileExistsError(f"there are ratings at {lake.bronze_ratings}")
    editions = _ingest_dated(
        raw.edition_dump, bronze.bronze_books, lake.bronze_books,
        bronze.edition_quarantine, lake.edition_quarantine, report,
    )
    authors = _ingest_dated(
        raw.author_dump, bronze.bronze_authors, lake.bronze_authors,
        bronze.author_quarantine, lake.author_quarantine, report,
    )
    ratings = _ingest_ratings(raw.rating_dump, lake, report)
    loads = {"editions": editions, "authors": authors, "ratings": ratings}
    rows = [(dump, *counts) for dump, found in loads.items() for counts in found]
    columns = "dump string, dump_date date, lines long, loaded long, quarantined long"
    LakeTable(raw.spark, lake.load_report).replace(raw.spark.createDataFrame(rows, columns).coalesce(1))
    return report


def _ingest_ratings(dump: DataFrame, lake: Lake, report: Report) -> list[tuple[None, int, int, int]]:
    _write_counted(bronze.bronze_ratings(dump), lake.bronze_ratings, "bronze_ratings", report)
    read = Observation()
    lines = bronze.rating_quarantine(dump, watch=lambda rows: rows.observe(read, F.count("*").alias("lines")))
    quarantined = _write_by_reason(lines, lake.rating_quarantine, "rating_quarantine", report)
    n = int(read.get["lines"])
    return [(None, n, report.counts["bronze_ratings"], quarantined.get(None, 0))] if n else []


def import_stored_answers(spark: SparkSession, answers_path: str, lake: Lake) -> DataFrame:
    """Append answers kept as one JSON file each to the lake's lookup history, and
    return what all imported answers say (see ``history.answer_summary``).

    Answers that the history has already, by ISBN and text, are skipped, so importing
    files again adds nothing.  Imported rows belong to run 0: answers of lookup runs,
    which are newer, stay the stored ones.

    The files are first gathered in a scratch table, some folders at a time.
    """
    gathered = scratch_path(spark, "imported-answers")
    for part in answer_folders(spark, answers_path):
        # Spark plans a task for every few dozen files, however small they are.
        import_answers(spark, part).coalesce(4 * spark.sparkContext.defaultParallelism).write.mode("append").parquet(gathered)
    known = read_history(spark, lake.lookup_history)
    rows = spark.read.parquet(gathered).dropDuplicates(["isbn", "body"])
    if known is not None:
        rows = rows.join(known.where("result = 'OK'").select("isbn", "body"), ["isbn", "body"], "left_anti")
    rows.select(*history.HISTORY_COLUMNS).write.mode("append").partitionBy("run_id").parquet(
        LakeTable(spark, lake.lookup_history).location()
    )
    return history.answer_summary(read_history(spark, lake.lookup_history).where("run_id = 0"))


def full_history(spark: SparkSession, lake: Lake, prior: DataFrame | None) -> DataFrame | None:
    """The given earlier history together with the lake's own appended runs."""
    stored = read_history(spark, lake.lookup_history)
    parts = [h.select(*history.HISTORY_COLUMNS) for h in (prior, stored) if h is not None]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def build_silver(answers_history: DataFrame, lake: Lake, report: Report) -> None:
    _write_counted(silver.silver_books(answers_history), lake.silver_books, "silver_books", report)


def refresh_gold(spark: SparkSession, lake: Lake, report: Report | None = None, preview: int = 5) -> DataFrame:
    """Write the four Gold views from the lake's Silver table, replacing each,
    and return their union as read back from the written tables."""
    report = report or Report()
    books = LakeTable(spark, lake.silver_books).read()
    written = {}
    for view in VIEW_NAMES:
        path = lake.gold_view(view)
        _write_counted(gold.view_by_pairs(books, view), path, f"{view}_view", report)
        written[view] = LakeTable(spark, path).read()
        key = gold.VIEWS[view][0]
        report.previews[view] = written[view].orderBy(key).limit(preview).collect()
        for row in report.previews[view]:
            log.info("%s view: %s", view, row.asDict())
    return gold.gold_union(written)


def rebuild(raw: RawTables, lake: Lake) -> tuple[DataFrame, Report]:
    """Every layer from the dumps and the existing history, without lookups."""
    spark = raw.spark
    report = ingest_bronze(raw, lake)
    books = LakeTable(spark, lake.bronze_books).read()
    answers = full_history(spark, lake, raw.lookup_responses)
    pending = history.pending_isbns(books, answers)
    report.counts["pending_isbns"] = pending.count()
    build_silver(answers, lake, report)
    return refresh_gold(spark, lake, report), report


def refresh(raw: RawTables, lake: Lake, factory: FetcherFactory, concurrency: int = 16) -> tuple[DataFrame, Report]:
    """The scheduled refresh: ingest, look up pending ISBNs, append, rebuild
    Silver and Gold."""
    spark = raw.spark
    report = ingest_bronze(raw, lake)
    books = LakeTable(spark, lake.bronze_books).read()
    run_rows = run_enrichment(books, lake.lookup_history, factory, concurrency, prior_history=raw.lookup_responses)
    for row in run_status(run_rows).collect():
        report.counts[f"lookups.{row['result']}"] = int(row["requests"])
    build_silver(full_history(spark, lake, raw.lookup_responses), lake, report)
    return refresh_gold(spark, lake, report), report


def compact_history(spark: SparkSession, lake: Lake) -> Report:
    """Rewrite the lake's lookup history without exact repeated rows, replacing
    it as a whole.  Don't append answers meanwhile: they would stay in the old version."""
    report = Report()
    stored = read_history(spark, lake.lookup_history)
    if stored is None:
        return report
    before = stored.count()
    compacted = history.history_compaction(stored)
    LakeTable(spark, lake.lookup_history).replace(compacted.repartition("run_id"), partition_by=["run_id"])
    report.counts["history_rows_before"] = before
    report.counts["history_rows_after"] = read_history(spark, lake.lookup_history).count()
    return report


def write_enriched_ratings(raw: RawTables, lake: Lake) -> Report:
    """Write every rating with the ISBN and title of its edition in the live catalog."""
    report = Report()
    enriched = ratings.ratings_enriched(
        bronze.bronze_ratings(raw.rating_dump), catalog.edition_current(raw.edition_dump)
    )
    _write_counted(enriched, lake.enriched_ratings, "enriched_ratings", report)
    return report
