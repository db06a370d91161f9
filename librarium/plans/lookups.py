"""What the lookup history tells about the lookups themselves: their cost, delay
and second chances, and which books late answers change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.isbn import clean_first_isbn, has_isbn
from ..functions.values import star_rating
from ..operators.numbering import numbered
from ..operators.pairs import distinct_sorted
from .bronze import book_identifiers
from .catalog import current_edition_records
from .history import distinct_history, has_kind, settled_isbns
from .silver import SILVER_COLUMNS, silver_books, unmatched_isbns

ARRIVAL_KEY = ["isbn", "run_id", "fetched_at"]


def lookup_cost_per_isbn(history: DataFrame) -> DataFrame:
    """Per settled ISBN, the lookups up to the first that settled it: their number,
    errors, answers without 'kind', and repeats within a run."""
    order = F.struct("run_id", "fetched_at", "body", "result", "error")
    ok = F.coalesce(F.col("result") == "OK", F.lit(False))
    rows = distinct_history(history.where(F.col("isbn").isNotNull())).join(settled_isbns(history), "isbn", "left_semi")
    rows = rows.select("isbn", "run_id", order.alias("_at"), ok.alias("_ok"), (ok & has_kind()).alias("_settles"))
    first = rows.where("_settles").groupBy("isbn").agg(F.min("_at").alias("_first"))
    return (
        rows.join(first, "isbn")
        .where(F.col("_at") <= F.col("_first"))
        .groupBy("isbn")
        .agg(
            F.count("*").alias("lookups"),
            F.count_if(~F.col("_ok")).alias("errors"),
            F.count_if(F.col("_ok") & ~F.col("_settles")).alias("no_kind"),
            (F.count("*") - F.count_distinct("run_id")).alias("repeats"),
        )
    )


def lookup_latency(history: DataFrame, workers: DataFrame, percents: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Per run: its start, its distinct rows, and least, greatest and percentile lags
    of its answers in seconds (occurring values, no interpolation).

    A run may hold a large share of the history, so its lags are first counted per
    whole second; only the rows of the seconds that hold a percentile are sorted.
    """
    starts = workers.groupBy("run_id").agg(F.min("started_at").alias("started_at"))
    micros = F.unix_micros("fetched_at") - F.unix_micros("started_at")
    lags = (
        distinct_history(history).select("run_id", "fetched_at").join(starts, "run_id", "left")
        .select("run_id", "started_at", micros.alias("_lag"), F.floor(micros / 1_000_000).alias("_second"))
    )
    runs = lags.groupBy("run_id").agg(
        F.min("started_at").alias("started_at"), F.count("*").alias("rows"),
        (F.min("_lag") / 1e6).alias("min_lag"), (F.max("_lag") / 1e6).alias("max_lag"),
    )
    run = Window.partitionBy("run_id")
    seconds = (
        lags.where("_lag is not null").groupBy("run_id", "_second").agg(F.count("*").alias("_n"))
        .withColumn("_upto", F.sum("_n").over(run.orderBy("_second")))
        .withColumn("_total", F.sum("_n").over(run))
        .withColumn("_percent", F.explode(F.array(*[F.lit(p) for p in percents])))
        .withColumn("_rank", F.ceil(F.col("_total") * F.col("_percent") / 100) - F.col("_upto") + F.col("_n"))
        .where("_rank between 1 and _n")
        .select("run_id", "_second", "_percent", "_rank")
    )
    found = (
        lags.join(seconds, ["run_id", "_second"])
        .groupBy("run_id", "_percent", "_rank")
        .agg(F.sort_array(F.collect_list("_lag")).alias("_lags"))
        .select("run_id", "_percent", (F.get("_lags", F.col("_rank").cast("int") - 1) / 1e6).alias("_lag"))
    )
    names = [f"p{p}_lag" for p in percents]
    wide = found.groupBy("run_id").agg(
        *[F.max(F.when(F.col("_percent") == p, F.col("_lag"))).alias(name) for p, name in zip(percents, names)]
    )
    return runs.join(wide, "run_id", "left").select("run_id", "started_at", "rows", "min_lag", *names, "max_lag")


def alternate_isbn_requests(edition_dump: DataFrame, history: DataFrame) -> DataFrame:
    """Second-chance lookups: the other ISBNs, never asked before, of live editions
    whose own ISBN the service answered without a match."""
    recs = current_edition_records(edition_dump, ["isbn_10", "isbn_13"]).where(
        has_isbn(F.col("isbn_10"), F.col("isbn_13"))
    )
    none = F.array().cast("array<string>")
    every = F.concat(F.coalesce("isbn_10", none), F.coalesce("isbn_13", none))
    cleaned = distinct_sorted(F.transform(every, lambda i: clean_first_isbn(F.array(i))))
    alternates = (
        recs.select("key", book_identifiers(F.col("isbn_10"), F.col("isbn_13"))[2], cleaned.alias("_all"))
        .join(unmatched_isbns(history).select("isbn"), "isbn", "left_semi")
        .select("key", "isbn", F.explode("_all").alias("alternate_isbn"))
        .where("alternate_isbn <> '' and alternate_isbn <> isbn")
    )
    tried = history.select(F.col("isbn").alias("alternate_isbn")).distinct()
    return alternates.join(tried, "alternate_isbn", "left_anti").select("key", "isbn", "alternate_isbn")


def _late_answers(arrivals: DataFrame, since, days: int) -> DataFrame:
    """Which history rows became readable after ``since`` (default: ``days`` days before
    the latest arrival)."""
    if since is None:
        since = arrivals.agg(F.max("ingested_at") - F.make_dt_interval(F.lit(days))).first()[0]
    return (
        arrivals.groupBy(*ARRIVAL_KEY).agg(F.min("ingested_at").alias("_at"))
        .where(F.col("_at") > F.lit(since))
        .select(*[F.col(c).alias(f"_{c}") for c in ARRIVAL_KEY])
    )


def _same_answer() -> list[Column]:
    return [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in ARRIVAL_KEY]


def earlier_history(history: DataFrame, arrivals: DataFrame, since=None, days: int = 14) -> DataFrame:
    """The history as it was readable at ``since``; rows without a logged arrival always were."""
    return history.join(_late_answers(arrivals, since, days), _same_answer(), "left_anti")


def changed_books(history: DataFrame, arrivals: DataFrame, since=None, days: int = 14) -> DataFrame:
    """The Silver books that answers readable only after ``since`` changed: ``isbn`` and its
    other columns before and after, as structs ``old`` and ``new`` (null: no such book).

    Only ISBNs with such an answer are built, once without and once with them.
    """
    late = _late_answers(arrivals, since, days)
    touched = late.select(F.col("_isbn").alias("isbn")).distinct()
    rows = history.join(touched, "isbn", "left_semi")
    fields = SILVER_COLUMNS[1:]
    old = silver_books(rows.join(late, _same_answer(), "left_anti")).select("isbn", F.struct(*fields).alias("old"))
    new = silver_books(rows).select("isbn", F.struct(*fields).alias("new"))
    return old.join(new, "isbn", "full").where(~F.col("old").eqNullSafe(F.col("new")))


def silver_change_feed(history: DataFrame, arrivals: DataFrame, since=None, days: int = 14) -> DataFrame:
    """Silver books added, changed or removed by the answers that became readable
    after ``since`` (default: ``days`` days before the latest arrival)."""
    differing = F.array_compact(
        F.array(*[F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in SILVER_COLUMNS[1:]])
    )
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return changed_books(history, arrivals, since, days).select(
        "isbn", change.alias("change"), F.when(change == "changed", differing).alias("changed_columns")
    )


def lookup_plan(requests: DataFrame, current: DataFrame, ratings: DataFrame, quota: int = 1000) -> DataFrame:
    """Spread the requested ISBNs over days of ``quota`` lookups, most-rated books first:
    isbn, ratings, place (from 1 without gaps) and day.

    An ISBN gathers the star ratings of all live editions that carry it.  Ratings are
    counted per edition before any join.  Ties go by ISBN.
    """
    per_edition = (
        ratings.where(star_rating(F.col("rating")).isNotNull() & F.col("edition_key").isNotNull())
        .groupBy(F.col("edition_key").alias("key"))
        .agg(F.count("*").alias("n"))
    )
    per_isbn = current.select("key", "isbn").join(per_edition, "key").groupBy("isbn").agg(F.sum("n").alias("n"))
    rated = requests.join(per_isbn, "isbn", "left").select("isbn", F.coalesce("n", F.lit(0)).cast("long").alias("ratings"))
    placed = numbered(rated, [F.desc("ratings"), F.asc("isbn")], "place")
    return placed.withColumn("day", (F.floor((F.col("place") - 1) / quota) + 1).cast("int"))
