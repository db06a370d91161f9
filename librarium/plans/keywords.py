"""Words that set service categories apart in book descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.values import normalized_text
from ..sources.sinks import scratch_root


def distinct_words(text: Column) -> Column:
    """The runs of Unicode letters in a text, composed and lower-cased, each once."""
    return F.array_distinct(F.regexp_extract_all(normalized_text(text), F.lit(r"\p{L}+"), F.lit(0)))


def category_keywords(books: DataFrame, k: int = 20) -> DataFrame:
    """Per category the ``k`` words whose share of its books exceeds their share of all
    books the most: category, word, rank, books, score.

    Books without a description don't count; those without a category count among all.
    Equal scores go by word.  Ranking compares whole numbers, so equal fractions tie
    exactly.  All counts, those over all books included, come from one aggregation, in
    which the null category stands for all books.
    """
    scratch_root(books.sparkSession)
    groups = F.concat(
        F.array(F.lit(None).cast("string")),
        F.coalesce(F.array_distinct(F.array_compact("categories")), F.array().cast("array<string>")),
    )
    described = books.where("description is not null").select(
        groups.alias("groups"), distinct_words(F.col("description")).alias("words")
    )
    # The empty word stands for the book itself, so that sizes are counted along.
    counts = (
        described.select("groups", F.explode(F.concat(F.array(F.lit("")), "words")).alias("word"))
        .select("word", F.explode("groups").alias("category"))
        .groupBy("category", "word")
        .agg(F.count("*").alias("books"))
        .checkpoint()
    )
    sizes = counts.where("word = ''").select("category", F.col("books").alias("size"))
    everything = sizes.where("category is null").select(F.col("size").alias("total"))
    total = everything.first()
    overall = counts.where("category is null and word <> ''").select("word", F.col("books").alias("anywhere"))
    n = F.lit(total["total"] if total else 0)
    whole = lambda count: count.cast("decimal(19,0)")
    lead = whole(F.col("books")) * whole(n) - whole(F.col("anywhere")) * whole(F.col("size"))
    best = Window.partitionBy("category").orderBy(F.desc("lead"), "word")
    return (
        counts.where("category is not null and word <> ''")
        .join(overall, "word")
        .join(sizes, "category")
        .withColumn("lead", lead)
        .where("lead > 0")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("category", "word", "rank", "books", (F.col("books") / F.col("size") - F.col("anywhere") / n).alias("score"))
    )
