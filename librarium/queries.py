"""Every query of the library as a function of (spark, table folder).

Each function reads the raw tables it needs from the folder (``edition_dump``,
``author_dump``, ``rating_dump``, ``lookup_responses``, one Parquet dataset
each), derives the intermediate layers with the plan functions, and returns
the result as a lazy DataFrame.  Nothing is written, except by the jobs that
exist to write (enrichment and the streams), which keep their output under
the session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .plans import bronze, catalog, enrich, gold, history, inferred, keywords, lookups, merged, ml, ratings, redirects, silver
from .plans.pipeline import Lake, Report, build_silver, rebuild, refresh_gold
from .sources.lake_table import LakeTable
from .sources.schemas import RESPONSE_SCHEMA
from .sources.sinks import scratch_path
from .sources.tables import (
    EDITION_DUMP,
    LOOKUP_ARRIVALS,
    LOOKUP_RESPONSES,
    LOOKUP_WORKERS,
    RATING_DUMP,
    RawTables,
    stream_source,
    table_path,
)


def _raw(spark: SparkSession, root: str) -> RawTables:
    return RawTables(spark, root)


def _books(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_books(_raw(spark, root).lookup_responses)


def _bronze_ratings(spark: SparkSession, root: str) -> DataFrame:
    return bronze.bronze_ratings(_raw(spark, root).rating_dump)


# Bronze ---------------------------------------------------------------------

def bronze_books(spark: SparkSession, root: str) -> DataFrame:
    """Bronze books: one row per edition line with an ISBN array; key, title and cleaned ISBNs."""
    return bronze.bronze_books(_raw(spark, root).edition_dump)


def bronze_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Bronze ratings: every ratings line split into work key, edition key, rating text and date."""
    return _bronze_ratings(spark, root)


def bronze_authors(spark: SparkSession, root: str) -> DataFrame:
    """Bronze authors: every author line that holds a JSON object, typed under the author schema."""
    return bronze.bronze_authors(_raw(spark, root).author_dump)


def edition_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Edition lines the Bronze ingest drops, with the reason (no_json, bad_json, no_isbn)."""
    return bronze.edition_quarantine(_raw(spark, root).edition_dump)


def rating_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Ratings lines that cannot give a usable rating, with the first failing test."""
    return bronze.rating_quarantine(_raw(spark, root).rating_dump)


# Live catalog -----------------------------------------------------------------

def edition_current(spark: SparkSession, root: str) -> DataFrame:
    """Live editions at their current revision across all dumps, deletes and redirects applied."""
    return catalog.edition_current(_raw(spark, root).edition_dump)


def edition_dump_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change feed of the latest edition dump: keys added, updated, deleted or redirected."""
    return catalog.edition_dump_changes(_raw(spark, root).edition_dump)


def author_current(spark: SparkSession, root: str) -> DataFrame:
    """Live authors at their current revision across all author dumps."""
    return catalog.author_current(_raw(spark, root).author_dump)


def shared_isbns(spark: SparkSession, root: str) -> DataFrame:
    """ISBNs held by two or more live editions, which make lookups ambiguous."""
    return catalog.shared_isbns(catalog.edition_current(_raw(spark, root).edition_dump))


def edition_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Edition lines repeated within the same dump, a sign of a faulty export."""
    return catalog.edition_exact_duplicates(_raw(spark, root).edition_dump)


def isbn_checksum_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct Bronze ISBN classified by shape and check digit."""
    return catalog.isbn_checksum_audit(bronze_books(spark, root))


def isbn_pair_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Whether each edition's ISBN-10 and ISBN-13 denote the same book."""
    return catalog.isbn_pair_consistency(bronze_books(spark, root))


def title_agreement(spark: SparkSession, root: str) -> DataFrame:
    """Catalog title against the looked-up title of the same ISBN, after normalization."""
    current = catalog.edition_current(_raw(spark, root).edition_dump)
    return catalog.title_agreement(current, _books(spark, root))


def orphan_author_refs(spark: SparkSession, root: str) -> DataFrame:
    """Author keys referenced by editions that have no current author record."""
    raw = _raw(spark, root)
    return catalog.orphan_author_refs(raw.edition_dump, catalog.author_current(raw.author_dump))


def orphan_rating_refs(spark: SparkSession, root: str) -> DataFrame:
    """Ratings that name works or editions missing from every edition dump."""
    return catalog.orphan_rating_refs(_bronze_ratings(spark, root), _raw(spark, root).edition_dump)


def publish_year_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Live editions per publication year read from the free-form publish date."""
    return catalog.publish_year_histogram(_raw(spark, root).edition_dump)


def author_bibliography(spark: SparkSession, root: str) -> DataFrame:
    """Per current author: live editions, distinct works and editions with an ISBN."""
    raw = _raw(spark, root)
    return catalog.author_bibliography(raw.author_dump, raw.edition_dump)


def work_edition_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per work: live editions, those with an ISBN, languages and publisher count."""
    return catalog.work_edition_summary(_raw(spark, root).edition_dump)


def publisher_edition_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher name: live editions and distinct works."""
    return catalog.publisher_edition_counts(_raw(spark, root).edition_dump)


def subject_counts(spark: SparkSession, root: str) -> DataFrame:
    """Live editions per subject heading."""
    return catalog.subject_counts(_raw(spark, root).edition_dump)


def coauthor_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of authors sharing live editions, with the number they share."""
    return catalog.coauthor_pairs(_raw(spark, root).edition_dump)


def coauthor_components(spark: SparkSession, root: str) -> DataFrame:
    """Co-authorship networks, each labelled by its least author key."""
    return catalog.coauthor_components(_raw(spark, root).edition_dump)


def edition_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Live editions clustered transitively by shared ISBN or shared work."""
    return catalog.edition_clusters(_raw(spark, root).edition_dump)


def author_alias_names(spark: SparkSession, root: str) -> DataFrame:
    """Every name an author is known by, with where it first comes from."""
    return catalog.author_alias_names(_raw(spark, root).author_dump)


def author_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Normalized names shared by two or more current author keys."""
    return catalog.author_name_collisions(_raw(spark, root).author_dump)


def enrichment_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per catalog language: live editions matched, unmatched, unsettled or never tried."""
    raw = _raw(spark, root)
    return catalog.enrichment_coverage(raw.edition_dump, raw.lookup_responses)


def approx_distinct_isbns_by_publisher(spark: SparkSession, root: str) -> DataFrame:
    """Per publisher: exact edition count and an HLL estimate of distinct ISBNs."""
    return catalog.approx_distinct_isbns_by_publisher(_raw(spark, root).edition_dump)


def edition_type_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Per declared edition field: records carrying another JSON type in its place."""
    return catalog.edition_type_anomalies(_raw(spark, root).edition_dump)


def near_duplicate_titles(spark: SparkSession, root: str) -> DataFrame:
    """Live editions whose titles are near copies (same normalized title) across works."""
    return catalog.near_duplicate_titles(_raw(spark, root).edition_dump)


def author_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per current author: works of their live editions and the ratings of those works."""
    raw = _raw(spark, root)
    return catalog.author_rating_summary(raw.author_dump, raw.edition_dump, _bronze_ratings(spark, root))


def redirect_targets(spark: SparkSession, root: str) -> DataFrame:
    """Where the redirects of merged edition and author keys end."""
    raw = _raw(spark, root)
    return redirects.redirect_targets(raw.edition_dump, raw.author_dump)


def reference_repair(spark: SparkSession, root: str) -> DataFrame:
    """Writes ratings and authorships whose merged editions and authors are replaced by the
    records that survive, under the checkpoint folder, and returns what was replaced."""
    raw, base = _raw(spark, root), scratch_path(spark, "repaired")
    return redirects.repair_references(
        raw.edition_dump, raw.author_dump, _bronze_ratings(spark, root),
        LakeTable(spark, f"{base}/ratings"), LakeTable(spark, f"{base}/authorships"),
    )


def book_master(spark: SparkSession, root: str) -> DataFrame:
    """Writes one merged record per live edition, from catalog, authors, lookup service and
    ratings, to a fresh table under the checkpoint folder, and returns the table."""
    raw, table = _raw(spark, root), LakeTable(spark, scratch_path(spark, "book-master"))
    table.replace(
        merged.book_master(raw.edition_dump, raw.author_dump, _bronze_ratings(spark, root), raw.lookup_responses)
    )
    return table.read()


def enrichment_gain(spark: SparkSession, root: str) -> DataFrame:
    """Per field: what the lookup service adds to the catalog, and where the two disagree."""
    raw = _raw(spark, root)
    return merged.enrichment_gain(raw.edition_dump, raw.lookup_responses)


# Lookup history ---------------------------------------------------------------

def _history(spark: SparkSession, root: str) -> DataFrame | None:
    """The stored lookup history; None, a cold start, where there is none yet."""
    return enrich.read_history(spark, table_path(root, LOOKUP_RESPONSES))


def pending_isbns(spark: SparkSession, root: str) -> DataFrame:
    """Bronze book rows whose ISBN still needs a lookup (never answered, or no 'kind')."""
    raw = _raw(spark, root)
    return history.pending_isbns(bronze.bronze_books(raw.edition_dump), _history(spark, root))


def pending_isbns_cold(spark: SparkSession, root: str) -> DataFrame:
    """Pending ISBNs when there is no lookup history at all: every Bronze book row."""
    return history.pending_isbns(bronze_books(spark, root), None)


def lookup_requests(spark: SparkSession, root: str) -> DataFrame:
    """The distinct non-null pending ISBNs one enrichment run must request."""
    raw = _raw(spark, root)
    return history.lookup_requests(bronze.bronze_books(raw.edition_dump), _history(spark, root))


def response_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest stored answer per ISBN with its run, time, counts and number of attempts."""
    return history.response_latest(_raw(spark, root).lookup_responses)


def lookup_run_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per lookup run: requests, outcomes and the span of fetch times."""
    return history.lookup_run_summary(_raw(spark, root).lookup_responses)


def retry_queue(spark: SparkSession, root: str) -> DataFrame:
    """ISBNs tried but not settled, with attempts, failures and the last try."""
    return history.retry_queue(_raw(spark, root).lookup_responses)


def stale_answers(spark: SparkSession, root: str) -> DataFrame:
    """Settled ISBNs whose stored answer is older than 30 days before the latest fetch."""
    return history.stale_answers(_raw(spark, root).lookup_responses)


def failure_holdback(spark: SparkSession, root: str) -> DataFrame:
    """ISBNs whose latest lookups failed three or more times in a row."""
    return history.failure_holdback(_raw(spark, root).lookup_responses)


def history_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The lookup history without exact repeated rows."""
    return history.history_compaction(_raw(spark, root).lookup_responses)


def response_schema_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Leaf paths of the JSON schema of all answer bodies against the declared one."""
    return history.response_schema_inferred(_raw(spark, root).lookup_responses, RESPONSE_SCHEMA)


def lookup_cost_per_isbn(spark: SparkSession, root: str) -> DataFrame:
    """Per settled ISBN: how many lookups it took to settle, and how the others ended."""
    return lookups.lookup_cost_per_isbn(_raw(spark, root).lookup_responses)


def lookup_latency(spark: SparkSession, root: str) -> DataFrame:
    """Per run: how long after its start its answers arrived."""
    raw = _raw(spark, root)
    return lookups.lookup_latency(raw.lookup_responses, raw.table(LOOKUP_WORKERS))


def alternate_isbn_requests(spark: SparkSession, root: str) -> DataFrame:
    """Untried other ISBNs of live editions whose own ISBN had no match."""
    raw = _raw(spark, root)
    return lookups.alternate_isbn_requests(raw.edition_dump, raw.lookup_responses)


def lookup_plan(spark: SparkSession, root: str) -> DataFrame:
    """Writes the pending lookups, spread over days of 1,000 with the most-rated books first,
    under the checkpoint folder, and returns the plan; rows of a day lie together."""
    past = _raw(spark, root).lookup_responses
    requests = lookup_requests(spark, root).join(history.failure_holdback(past).select("isbn"), "isbn", "left_anti")
    table = LakeTable(spark, scratch_path(spark, "lookup-plan"))
    table.replace(lookups.lookup_plan(requests, edition_current(spark, root), _bronze_ratings(spark, root)))
    return table.read()


# Silver ------------------------------------------------------------------------

def silver_books(spark: SparkSession, root: str) -> DataFrame:
    """Silver books: one typed row per ISBN from the first volume of its stored answer."""
    return _books(spark, root)


def flatten_responses(spark: SparkSession, root: str) -> DataFrame:
    """Every stored answer flattened to dot-named columns over all declared leaves."""
    return silver.flatten_responses(_raw(spark, root).lookup_responses)


def flatten_inferred(spark: SparkSession, root: str) -> DataFrame:
    """Writes all stored answers to a fresh wide table with a column for each path found
    in them, under the checkpoint folder, and returns the paths."""
    table = LakeTable(spark, scratch_path(spark, "wide_answers"))
    return inferred.flatten_inferred(_raw(spark, root).lookup_responses, table)


def volume_sale_access(spark: SparkSession, root: str) -> DataFrame:
    """Sale and access facts of the first volume of each matched stored answer."""
    return silver.volume_sale_access(_raw(spark, root).lookup_responses)


def volume_isbn_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """ISBNs whose stored answer's first volume does not list the requested ISBN."""
    return silver.volume_isbn_mismatch(_raw(spark, root).lookup_responses)


def unmatched_isbns(spark: SparkSession, root: str) -> DataFrame:
    """ISBNs answered with a 'kind' but no items."""
    return silver.unmatched_isbns(_raw(spark, root).lookup_responses)


def book_rating_history(spark: SparkSession, root: str) -> DataFrame:
    """Versions of each book's service rating, one per change (valid from / to)."""
    return silver.book_rating_history(_raw(spark, root).lookup_responses)


def ebook_price_summary(spark: SparkSession, root: str) -> DataFrame:
    """List and retail price statistics per sale country and currency."""
    return silver.ebook_price_summary(_raw(spark, root).lookup_responses)


def category_page_stats(spark: SparkSession, root: str) -> DataFrame:
    """Page-count statistics per service category, with the exact median."""
    return silver.category_page_stats(_books(spark, root))


def approx_median_pages_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median page count per service category."""
    return silver.approx_median_pages_by_category(_books(spark, root))


def category_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of service categories found on the same book, with the book count."""
    return silver.category_cooccurrence(_books(spark, root))


def category_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Per service category the 20 words that set its book descriptions apart."""
    return keywords.category_keywords(_books(spark, root))


def silver_books_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merges the history's runs one at a time, in run order, into a fresh Silver
    table under the checkpoint folder, and returns the merged table."""
    history_rows = _raw(spark, root).lookup_responses
    base = scratch_path(spark, "silver-merge")
    runs = sorted(r[0] for r in history_rows.select("run_id").distinct().collect())
    for run in runs:
        silver.merge_new_runs(history_rows.where(history_rows.run_id <= run), f"{base}/books", f"{base}/runs")
    return LakeTable(spark, f"{base}/books").read()


def silver_change_feed(spark: SparkSession, root: str) -> DataFrame:
    """Silver books added, changed or removed by the answers of the last 14 days."""
    raw = _raw(spark, root)
    return lookups.silver_change_feed(raw.lookup_responses, raw.table(LOOKUP_ARRIVALS))


# Gold ----------------------------------------------------------------------------

def authors_view(spark: SparkSession, root: str) -> DataFrame:
    """Gold authors view, counted over author x category pairs."""
    return gold.view_by_pairs(_books(spark, root), "authors")


def categories_view(spark: SparkSession, root: str) -> DataFrame:
    """Gold categories view, counted over author x category pairs."""
    return gold.view_by_pairs(_books(spark, root), "categories")


def languages_view(spark: SparkSession, root: str) -> DataFrame:
    """Gold languages view, counted over author x category pairs."""
    return gold.view_by_pairs(_books(spark, root), "languages")


def publishers_view(spark: SparkSession, root: str) -> DataFrame:
    """Gold publishers view, counted over author x category pairs."""
    return gold.view_by_pairs(_books(spark, root), "publishers")


def authors_view_by_book(spark: SparkSession, root: str) -> DataFrame:
    """Authors view that counts each book once per author."""
    return gold.view_by_book(_books(spark, root), "authors")


def categories_view_by_book(spark: SparkSession, root: str) -> DataFrame:
    """Categories view that counts each book once per category."""
    return gold.view_by_book(_books(spark, root), "categories")


def languages_view_by_book(spark: SparkSession, root: str) -> DataFrame:
    """Languages view that counts each book once per language."""
    return gold.view_by_book(_books(spark, root), "languages")


def publishers_view_by_book(spark: SparkSession, root: str) -> DataFrame:
    """Publishers view that counts each book once per publisher."""
    return gold.view_by_book(_books(spark, root), "publishers")


# Ratings ---------------------------------------------------------------------------

def work_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per work: lines, valid ratings, their mean and date span."""
    return ratings.work_rating_summary(_bronze_ratings(spark, root))


def edition_rating_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per edition: count and mean of valid ratings and the works they name."""
    return ratings.edition_rating_summary(_bronze_ratings(spark, root))


def rating_distribution_by_work(spark: SparkSession, root: str) -> DataFrame:
    """Per work: valid ratings of each star value side by side."""
    return ratings.rating_distribution_by_work(_bronze_ratings(spark, root))


def ratings_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month: dated valid ratings, their mean and distinct works."""
    return ratings.ratings_monthly(_bronze_ratings(spark, root))


def ratings_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Rating counts and means by year and month, with yearly subtotals and a total."""
    return ratings.ratings_rollup(_bronze_ratings(spark, root))


def work_trailing_year(spark: SparkSession, root: str) -> DataFrame:
    """Per work and month: ratings that month and over the trailing twelve months."""
    return ratings.work_trailing_year(_bronze_ratings(spark, root))


def work_rating_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per work and month: rating count and mean against the same month a year earlier."""
    return ratings.work_rating_trend(_bronze_ratings(spark, root))


def top_rated_works(spark: SparkSession, root: str) -> DataFrame:
    """The 100 best-rated works with at least 20 valid ratings."""
    return ratings.top_rated_works(_bronze_ratings(spark, root))


def work_rank_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per year, the works ranked 10 or better by rating count, ties kept."""
    return ratings.work_rank_by_year(_bronze_ratings(spark, root))


def ratings_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every rating with the ISBN and title of its edition in the live catalog."""
    current = catalog.edition_current(_raw(spark, root).edition_dump)
    return ratings.ratings_enriched(_bronze_ratings(spark, root), current)


def rating_source_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Per ISBN: dump ratings against the service's average rating and count."""
    current = catalog.edition_current(_raw(spark, root).edition_dump)
    return ratings.rating_source_comparison(_bronze_ratings(spark, root), current, _books(spark, root))


def approx_rating_quantiles_by_work(spark: SparkSession, root: str) -> DataFrame:
    """Per work: exact count and approximate quartiles of valid ratings."""
    return ratings.approx_rating_quantiles_by_work(_bronze_ratings(spark, root))


def approx_distinct_works_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Per month: exact rating count and an HLL estimate of distinct works."""
    return ratings.approx_distinct_works_monthly(_bronze_ratings(spark, root))


def heavy_hitter_works(spark: SparkSession, root: str) -> DataFrame:
    """Works drawing at least 1% of all valid ratings, from bounded summaries."""
    return ratings.heavy_hitter_works(_bronze_ratings(spark, root))


def ratings_sample_by_work(spark: SparkSession, root: str) -> DataFrame:
    """Up to 50 valid ratings per work, drawn uniformly without replacement."""
    return ratings.ratings_sample_by_work(_bronze_ratings(spark, root))


# Layer-writing jobs ---------------------------------------------------------------

def gold_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Writes Silver and the four Gold views into a fresh lake under the
    checkpoint folder and returns the views' union read back from it."""
    lake = Lake(scratch_path(spark, "lake"))
    report = Report()
    build_silver(_raw(spark, root).lookup_responses, lake, report)
    return refresh_gold(spark, lake, report)


def gold_merge(spark: SparkSession, root: str) -> DataFrame:
    """Writes the four Gold views as they were 14 days ago under the checkpoint folder,
    merges in the answers that arrived since, and returns the groups that differ."""
    raw, base = _raw(spark, root), scratch_path(spark, "gold")
    past, arrivals = raw.lookup_responses, raw.table(LOOKUP_ARRIVALS)
    # All four views read the books, so these are stored instead of parsed for each view.
    books = LakeTable(spark, f"{base}/books")
    books.replace(silver.silver_books(lookups.earlier_history(past, arrivals)))
    tables = {view: LakeTable(spark, f"{base}/{view}_view") for view in gold.VIEWS}
    for view, table in tables.items():
        table.replace(gold.view_by_pairs(books.read(), view))
    books.replace(silver.silver_books(past))
    return gold.merge_views(lookups.changed_books(past, arrivals), books.read(), tables)


def catalog_rebuild(spark: SparkSession, root: str) -> DataFrame:
    """Rebuilds every layer into a fresh lake under the checkpoint folder."""
    views, _ = rebuild(_raw(spark, root), Lake(scratch_path(spark, "lake")))
    return views


# Streams ---------------------------------------------------------------------------
# Each runs its stream over the whole table (available-now trigger) into a fresh
# folder under the checkpoint folder and returns the maintained table.

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:

    base = scratch_path(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


# Learned ----------------------------------------------------------------------------


def category_prediction(spark: SparkSession, root: str) -> DataFrame:
    """Predicted service category for live editions the service did not categorize."""
    return ml.category_prediction(_raw(spark, root).edition_dump, _books(spark, root))
