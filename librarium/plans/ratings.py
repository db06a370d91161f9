"""Analytics over the Bronze ratings.

A valid rating is a Bronze row whose rating text is exactly '1'..'5'; identical
rows are distinct ratings.  One work draws a large share of all ratings, so
every job here aggregates by key with partial (map-side) aggregation before any
shuffle; windows run over already-aggregated rows (a work's months) or under a
rank/row-number limit that Spark applies per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import star_rating
from ..operators.sampling import stratified_sample
from ..operators.sketches import frequent_items
from ..operators.joins import spread_key
from ..operators.partitions import tasks_for
from ..operators.topn import top_n_with_ties


def with_stars(ratings: DataFrame) -> DataFrame:
    """Bronze ratings plus ``stars``: the int rating, null unless valid."""
    return ratings.withColumn("stars", star_rating(F.col("rating")))


def valid_ratings(ratings: DataFrame) -> DataFrame:
    return with_stars(ratings).where(F.col("stars").isNotNull())


def dated_ratings(ratings: DataFrame) -> DataFrame:
    return valid_ratings(ratings).where(F.col("date").isNotNull())


def work_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per work: all its lines, its valid ratings, their mean and date span."""
    rows = with_stars(ratings).where(F.col("work_key").isNotNull())
    valid = F.col("stars").isNotNull()
    return rows.groupBy("work_key").agg(
        F.count("*").alias("lines"),
        F.count("stars").alias("ratings"),
        F.avg("stars").alias("avg_rating"),
        F.min(F.when(valid, F.col("date"))).alias("first_date"),
        F.max(F.when(valid, F.col("date"))).alias("last_date"),
    )


def edition_rating_summary(ratings: DataFrame) -> DataFrame:
    """Per non-empty edition key: count and mean of its valid ratings and the
    number of distinct works they name."""
    rows = valid_ratings(ratings).where(F.col("edition_key").isNotNull() & (F.col("edition_key") != ""))
    return rows.groupBy("edition_key").agg(
        F.count("*").alias("ratings"),
        F.avg("stars").alias("avg_rating"),
        F.count_distinct("work_key").alias("works"),
    )


def rating_distribution_by_work(ratings: DataFrame) -> DataFrame:
    """Per work: valid ratings of each star value side by side, and their total."""
    rows = valid_ratings(ratings).where(F.col("work_key").isNotNull())
    stars = [F.count(F.when(F.col("stars") == s, 1)).alias(f"stars_{s}") for s in range(1, 6)]
    return rows.groupBy("work_key").agg(*stars, F.count("*").alias("total"))


def ratings_monthly(ratings: DataFrame) -> DataFrame:
    """Per calendar month with dated ratings: count, mean and distinct works."""
    rows = dated_ratings(ratings).withColumn("month", F.trunc("date", "month"))
    return rows.groupBy("month").agg(
        F.count("*").alias("ratings"),
        F.avg("stars").alias("avg_rating"),
        F.count_distinct("work_key").alias("works"),
    )


def ratings_rollup(ratings: DataFrame) -> DataFrame:
    """Counts and means per (year, month), per year and overall, in one result."""
    rows = dated_ratings(ratings).select(
        F.year("date").alias("year"), F.month("date").alias("month"), "stars"
    )
    level = (
        F.when(F.grouping_id() == 0, "month").when(F.grouping_id() == 1, "year").otherwise("total")
    )
    return rows.rollup("year", "month").agg(
        level.alias("level"), F.count("*").alias("ratings"), F.avg("stars").alias("avg_rating")
    ).select("level", "year", "month", "ratings", "avg_rating")


def work_trailing_year(ratings: DataFrame) -> DataFrame:
    """Per (work, month): ratings that month, and count and mean over that month
    and the eleven before it.  The window runs over a work's monthly totals."""
    monthly = (
        dated_ratings(ratings)
        .where(F.col("work_key").isNotNull())
        .groupBy("work_key", F.trunc("date", "month").alias("month"))
        .agg(F.count("*").alias("month_ratings"), F.sum("stars").alias("_sum"))
    )
    index = F.year("month") * 12 + F.month("month")
    trailing = Window.partitionBy("work_key").orderBy(index).rangeBetween(-11, 0)
    return monthly.select(
        "work_key",
        "month",
        "month_ratings",
        F.sum("month_ratings").over(trailing).alias("trailing_ratings"),
        (F.sum("_sum").over(trailing) / F.sum("month_ratings").over(trailing)).alias("trailing_avg"),
    )


def top_rated_works(ratings: DataFrame, k: int = 100, min_ratings: int = 20) -> DataFrame:
    """The k works with the best mean rating among those with at least
    ``min_ratings`` valid ratings (ties: more ratings, then key)."""
    per_work = (
        valid_ratings(ratings)
        .where(F.col("work_key").isNotNull())
        .groupBy("work_key")
        .agg(F.count("*").alias("ratings"), F.avg("stars").alias("avg_rating"))
        .where(F.col("ratings") >= min_ratings)
    )
    order = [F.col("avg_rating").desc(), F.col("ratings").desc(), F.col("work_key").asc()]
    top = per_work.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "work_key", "ratings", "avg_rating")


def work_rank_by_year(ratings: DataFrame, n: int = 10) -> DataFrame:
    """Per year, the works ranked n or better by dated rating count, ties kept."""
    per_year = (
        dated_ratings(ratings)
        .where(F.col("work_key").isNotNull())
        .groupBy(F.year("date").alias("year"), "work_key")
        .agg(F.count("*").alias("ratings"))
    )
    ranked = top_n_with_ties(per_year, ["year"], [F.col("ratings").desc()], n)
    return ranked.select("year", "work_key", "ratings", F.col("rank").cast("int").alias("rank"))


def ratings_enriched(ratings: DataFrame, current: DataFrame) -> DataFrame:
    """Every Bronze rating with the ISBN and title of its edition in the current
    catalog (null when the edition key is null, '' or unknown).

    Ratings without a usable edition key (often most of them) get a spread-out
    filler key that never matches, so they neither skip the single scan nor
    pile up in one shuffle partition; skewed real keys are split by adaptive
    execution.
    """
    editions = current.select(F.col("key").alias("_ek"), "isbn", "title")
    usable = F.col("edition_key").isNotNull() & (F.col("edition_key") != "")
    keyed = ratings.select("*", usable.alias("_usable"), spread_key(F.col("edition_key"), usable).alias("_jk"))
    joined = keyed.join(editions, (F.col("_jk") == F.col("_ek")) & F.col("_usable"), "left")
    return joined.select("work_key", "edition_key", "rating", "date", "isbn", "title")


def rating_source_comparison(ratings: DataFrame, current: DataFrame, books: DataFrame) -> DataFrame:
    """Per Silver ISBN with a service rating and dump ratings: both means, the
    service count and their difference.  Ratings are summed per edition before
    joining the catalog."""
    per_edition = (
        valid_ratings(ratings)
        .where(F.col("edition_key").isNotNull() & (F.col("edition_key") != ""))
        .groupBy("edition_key")
        .agg(F.count("*").alias("_n"), F.sum("stars").alias("_s"))
    )
    editions = current.where(F.col("isbn").isNotNull()).select(
        F.col("key").alias("edition_key"), "isbn"
    )
    per_isbn = (
        per_edition.join(editions, "edition_key")
        .groupBy("isbn")
        .agg(F.sum("_n").alias("dump_ratings"), F.sum("_s").alias("_s"))
    )
    service = books.where(F.col("average_rating").isNotNull()).select(
        "isbn", F.col("average_rating").alias("service_avg"), F.col("ratings_count").alias("service_count")
    )
    dump_avg = F.col("_s") / F.col("dump_ratings")
    return per_isbn.join(service, "isbn").select(
        "isbn",
        F.col("dump_ratings").cast("long").alias("dump_ratings"),
        dump_avg.alias("dump_avg"),
        "service_avg",
        "service_count",
        (dump_avg - F.col("service_avg")).alias("difference"),
    )


def approx_rating_quantiles_by_work(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per work: exact count and approximate quartiles (rank error <= n / accuracy)."""
    rows = valid_ratings(ratings).where(F.col("work_key").isNotNull())
    q = F.percentile_approx("stars", [0.25, 0.5, 0.75], accuracy)
    return rows.groupBy("work_key").agg(F.count("*").alias("ratings"), q.alias("_q")).select(
        "work_key",
        "ratings",
        F.get("_q", 0).cast("int").alias("p25"),
        F.get("_q", 1).cast("int").alias("p50"),
        F.get("_q", 2).cast("int").alias("p75"),
    )


def approx_distinct_works_monthly(ratings: DataFrame, lg_k: int = 16) -> DataFrame:
    """Per month: exact rating count and an HLL estimate of distinct works.

    The sketch (2^lg_k buckets, about 0.4% standard error at 16) keeps an exact
    coupon list while the cardinality is small, so small months are exact, and
    month sketches can be merged into any coarser period.
    """
    rows = dated_ratings(ratings).withColumn("month", F.trunc("date", "month"))
    return rows.groupBy("month").agg(
        F.count("*").alias("ratings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("work_key", lg_k)).alias("works"),
    )


def heavy_hitter_works(ratings: DataFrame, support: float = 0.01, error: float = 0.001) -> DataFrame:
    """Works with at least ``support`` of all valid keyed ratings, found from
    bounded per-partition summaries; estimates undercount by at most error * N / 2."""
    rows = valid_ratings(ratings).where(F.col("work_key").isNotNull())
    found = frequent_items(rows, "work_key", support, error)
    return found.select(F.col("item").alias("work_key"), F.col("estimate").alias("est_ratings"))


def ratings_sample_by_work(ratings: DataFrame, m: int = 50, seed: int = 7) -> DataFrame:
    """Up to m valid ratings per work, drawn uniformly without replacement."""
    rows = valid_ratings(ratings).where(F.col("work_key").isNotNull()).drop("stars")
    return stratified_sample(rows, ["work_key"], m, seed=seed, tasks=tasks_for(ratings)).select(
        "work_key", "edition_key", "rating", "date"
    )


def work_rating_trend(ratings: DataFrame) -> DataFrame:
    """Per work and month: rating count and mean against the same month a year earlier.

    A month without ratings gets a row if the work had some a year before, so a work that
    fell silent shows a fall to zero.  All years of one work and calendar month are dealt
    to the same task, where each year meets the one before it; a work with many ratings
    is still spread over twelve.
    """
    dated = dated_ratings(ratings)
    last = dated.agg(F.trunc(F.max("date"), "month")).first()[0]
    rows = dated.where(F.col("work_key").isNotNull()).select(
        "work_key", F.month("date").alias("_month"), F.year("date").alias("_year"), "stars"
    )
    yearly = (
        rows.repartition(tasks_for(ratings), "work_key", "_month")
        .groupBy("work_key", "_month", "_year")
        .agg(F.count("*").alias("_n"), F.sum("stars").alias("_s"))
    )
    years = Window.partitionBy("work_key", "_month").orderBy("_year")
    follows = F.lag("_year").over(years) == F.col("_year") - 1
    silent = F.coalesce(F.lead("_year").over(years) != F.col("_year") + 1, F.lit(True))
    zero = F.lit(0).cast("long")
    both = yearly.select(
        "work_key", F.make_date("_year", "_month", F.lit(1)).alias("_first"), "_n", "_s", silent.alias("_silent"),
        F.when(follows, F.lag("_n").over(years)).otherwise(zero).alias("_prior_n"),
        F.when(follows, F.lag("_s").over(years)).otherwise(zero).alias("_prior_s"),
    )
    own = F.struct(
        F.col("_first").alias("month"), F.col("_n").alias("ratings"), F.col("_s").alias("_sum"),
        F.col("_prior_n").alias("prior_ratings"), F.col("_prior_s").alias("_prior_sum"),
    )
    year_later = F.struct(
        F.add_months("_first", 12).alias("month"), zero.alias("ratings"), zero.alias("_sum"),
        F.col("_n").alias("prior_ratings"), F.col("_s").alias("_prior_sum"),
    )
    months = F.when(F.col("_silent"), F.array(own, year_later)).otherwise(F.array(own))
    totals = both.select("work_key", F.inline(months)).where(F.col("month") <= F.lit(last))
    mean = F.try_divide("_sum", "ratings")
    prior = F.try_divide("_prior_sum", "prior_ratings")
    return totals.select(
        "work_key", "month", "ratings", mean.alias("avg_rating"), "prior_ratings", prior.alias("prior_avg"),
        (F.col("ratings") - F.col("prior_ratings")).alias("ratings_change"), (mean - prior).alias("avg_change"),
    )
