"""Benchmark decontamination with a positional inverted index, in SQL functions only.

Every run of ``window`` consecutive words of a benchmark item is a phrase query.  The
index holds, for the terms that queries start from, where they stand in the training
texts.  A query starts from its rarest term, the one with the shortest list; its next
rarest term must stand at the right distance, and then the whole phrase is compared.
Phrases therefore never meet the long lists of common words.  Proximity matches, with
a few words put between those of a phrase, start from the same lists.

The query side is broadcast only up to a checked number of rows; beyond it, Spark
joins the posting lists with it by term.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import documents, stored

#: What separates words: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Most rows of the query side that are broadcast.
BROADCAST_ROWS = 500_000


def words_of(text: Column) -> Column:
    # Splitting is several times faster than extracting matches from long texts.
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _small(df: DataFrame, name: str) -> DataFrame:
    """The table stored, and marked for broadcast if it has few enough rows."""
    table = stored(df, name)
    return F.broadcast(table) if table.count() <= BROADCAST_ROWS else table


def _postings(docs: DataFrame) -> DataFrame:
    """Each word of each text with its position; ``words`` stays at hand."""
    # The outer form keeps Spark from adding a filter that would split texts twice.
    placed = docs.select("key", words_of(F.col("text")).alias("words")).select(
        "key", "words", F.posexplode_outer("words").alias("at", "word")
    )
    return placed.withColumn("term", F.lower("word")).drop("word")


def phrase_queries(items: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """A row for each phrase of the items: its words and its two rarest terms."""
    split = items.select(
        F.col("item_id").cast("string").alias("item"), words_of(ascii_lower(F.col("text"))).alias("words")
    ).where(F.size("words") > 0).distinct()
    split = split.withColumn("item_key", F.xxhash64("item", "words"))
    terms = split.select("item_key", F.posexplode("words").alias("at", "word")).withColumn("term", F.lower("word"))
    wanted = _small(terms.select("term").distinct(), "terms")
    found = stored(_postings(docs).join(wanted, "term").groupBy("term").agg(F.count("*").alias("n")), "term_counts")
    ranked = terms.join(found, "term", "left").groupBy("item_key").agg(
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("terms")
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window, F.lit(0)))
    phrases = split.join(ranked, "item_key").select("item", "words", "terms", F.explode(starts).alias("start"))
    by_rarity = F.array_sort(
        F.transform(
            F.slice("terms", F.col("start") + 1, F.lit(window)),
            lambda t: F.struct(t["n"].alias("n"), (t["at"] - F.col("start")).alias("at"), t["term"].alias("term")),
        )
    )
    return phrases.withColumn("rare", by_rarity).where("rare[0].n > 0").select(
        "item",
        F.array_join(F.slice("words", F.col("start") + 1, F.lit(window)), " ").alias("phrase"),
        F.size("rare").alias("length"),
        F.col("rare")[0]["term"].alias("term"),
        F.col("rare")[0]["at"].alias("term_at"),
        F.coalesce(F.get("rare", F.lit(1)), F.get("rare", F.lit(0))).alias("second"),
    )


def find_phrases(docs: DataFrame, items: DataFrame, window: int = 13) -> DataFrame:
    """All places where a phrase of an item stands: ``key, item, start, length``."""
    queries = _small(phrase_queries(items, docs, window), "phrases")
    hits = _postings(docs).join(queries, "term").withColumn("start", F.col("at") - F.col("term_at"))
    hits = hits.where(F.lower(F.get("words", F.col("start") + F.col("second.at"))) == F.col("second.term"))
    hits = hits.where((F.col("start") >= 0) & (F.col("start") + F.col("length") <= F.size("words")))
    there = F.array_join(F.slice("words", F.col("start") + 1, F.col("length")), " ")
    return hits.where(ascii_lower(there) == F.col("phrase")).select("key", "item", "start", "length")


def _span(words: Column, phrase: Column) -> Column:
    """How many of the first words it takes to find all those of the phrase in order;
    null if they aren't all there."""
    seen = F.aggregate(
        words,
        F.struct(F.lit(0).alias("found"), F.lit(0).alias("span")),
        lambda so_far, word: F.when(so_far["found"] == F.size(phrase), so_far).otherwise(
            F.struct(
                (so_far["found"] + (ascii_lower(word) == F.get(phrase, so_far["found"])).cast("int")).alias("found"),
                (so_far["span"] + 1).alias("span"),
            )
        ),
    )
    return F.when(seen["found"] == F.size(phrase), seen["span"])


def find_near_phrases(docs: DataFrame, items: DataFrame, window: int = 13, slack: int = 2) -> DataFrame:
    """Places where a phrase of an item stands, with up to ``slack`` other words between
    its own: ``key, item, start, length``.

    ``docs`` has ``key`` and ``text``.  A place starts at the phrase's first word and is
    as short as it can be from there; exact matches are among them.  Null and empty texts
    and items have none, repeated rows the same ones, each once.
    """
    queries = _small(phrase_queries(items, docs, window), "phrases")
    earliest = F.col("at") - F.col("term_at") - slack
    hits = _postings(docs).join(queries, "term").withColumn(
        "start", F.explode(F.sequence(earliest, F.col("at") - F.col("term_at")))
    )
    first, here = F.substring_index("phrase", " ", 1), F.greatest(F.col("start"), F.lit(0))
    hits = hits.where((F.col("start") >= 0) & (ascii_lower(F.get("words", here)) == first))
    near = F.slice("words", here + 1, F.col("length") + slack)
    span = _span(near, F.split("phrase", " "))
    return hits.select("key", "item", "start", span.alias("length")).where("length is not null").distinct()


def find_contamination(
    docs: DataFrame, items: DataFrame, window: int = 13, share: int = 20, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Add ``n_words, n_hit, n_items, items_sha256, contaminated`` to every row.

    Words are runs of digits, letters a-z (A-Z lower-cased) and characters beyond
    ASCII.  A word is hit if it stands in an occurrence of ``window`` consecutive
    words of an item of ``items`` (``item_id, text``); an item with fewer words is one
    phrase, one without words none.  ``n_items`` counts the items that occur and
    ``items_sha256`` is the digest of their ids, sorted as text and joined by commas.
    A row is contaminated if it has a hit and at least one word in ``share`` is hit.

    Null and empty texts have no words and are clean.  Keys may be null or repeated,
    items may repeat, and null item ids are left out of the digest.  An empty table of
    items leaves every row clean.  Input columns with one of the new names are replaced.
    """
    added = ["n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    own = F.xxhash64(F.col(f"`{key}`"), F.col(f"`{text}`"))
    kept = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c not in added]).alias("row")
    places = find_phrases(docs.select(own.alias("key"), F.col(f"`{text}`").alias("text")), items, window)
    covered = F.flatten(
        F.transform("places", lambda p: F.sequence(p["start"], p["start"] + p["length"] - 1))
    )
    hits = (
        places.groupBy("key")
        .agg(F.collect_set(F.struct("start", "length")).alias("places"), F.collect_set("item").alias("items"))
        .select("key", F.size(F.array_distinct(covered)).cast("long").alias("hit"), "items")
    )
    counted = docs.select(kept, own.alias("key"), F.size(words_of(F.col(f"`{text}`"))).cast("long").alias("n"))
    names = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("hit", F.lit(0))
    return counted.join(hits, "key", "left").select(
        "row.*",
        F.col("n").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(names).cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort(names), ",").cast("binary"), 256).alias("items_sha256"),
        ((n_hit > 0) & (share * n_hit >= F.col("n"))).alias("contaminated"),
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that repeat 13-word phrases of benchmark items, and how much of them."""
    docs = documents(spark, root).select("doc_id", "text")
    return find_contamination(docs, read_table(spark, root, "benchmark")).drop("text")
