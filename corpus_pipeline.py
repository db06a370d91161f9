"""Clean a document corpus and pack it for language-model training.

Each stage reads what the one before it kept and writes a Parquet table.  Run
``run(spark, table_folder)``, or the stages one by one.  All stages but the last return
the columns they are given; only a stage that shortens texts changes ``text`` and
``n_chars``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from librarium.llm.contamination import find_contamination
from librarium.llm.jaccard import similar_documents
from librarium.llm.packing import pack_documents
from librarium.llm.substrings import remove_repeated_passages
from librarium.llm.tables import stored, unclashing
from librarium.llm.toxicity import score_toxicity, toxicity_model
from librarium.sources.tables import read_table


def set_apart(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text``, with all other columns in one, so that no operator's own
    columns clash with them."""
    others = [F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.struct(*others or [F.lit(None).alias("none")]).alias("others"))


def put_back(rows: DataFrame, columns: list[str], **new: Column) -> DataFrame:
    """The columns as they were before :func:`set_apart`, but for the ``new`` ones."""
    own = {"doc_id": F.col("doc_id"), "text": F.col("text")} | new
    return rows.select(*[own.get(c, F.col(f"others.`{c}`")).alias(c) for c in columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are rather not toxic."""
    scored = score_toxicity(set_apart(docs), toxicity_model(docs, read_table(spark, sf_dir, "labels")))
    return put_back(scored.where("predicted = 0"), docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row, that with the least id, of each group of near copies.

    Texts are near copies if at least 80 % of their runs of five words are shared,
    directly or by way of others.  Rows are told apart by id and text together, so of
    repeated rows one stays, whatever their id, and different texts may share an id."""
    key = unclashing(docs.columns, "row_key")
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    rows = keyed.select(F.col(key).alias("doc_id"), "text")
    groups = similar_documents(rows, n=5, percent=80).groupBy(F.col("doc_id").alias(key), "component_id")
    groups = groups.agg((F.count("*") > 1).alias("repeated"))
    ids = keyed.select(key, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", key).alias("place")).distinct()
    members = stored(groups.join(ids, key), "members")
    first = members.groupBy("component_id").agg(F.min("place").alias("first"))
    judged = members.join(first, "component_id").withColumn("stays", F.col("place") == F.col("first"))
    others = stored(judged.where("repeated or not stays").select(key, "stays"), "others")
    alone = keyed.join(others.select(key), key, "left_anti").select(docs.columns)
    repeated = others.where("stays").select(key)
    if repeated.isEmpty():
        return alone
    return alone.union(keyed.join(repeated, key, "left_semi").dropDuplicates([key]).select(docs.columns))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 35 or more words that occur more than once.

    Texts without such passages stay as they are, white space included."""
    cut = remove_repeated_passages(set_apart(docs))
    removed = F.col("n_removed") > 0
    new = {"text": F.when(removed, F.col("kept_text")).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        new["n_chars"] = F.when(removed, F.length("kept_text").cast("long")).otherwise(F.col("others.n_chars"))
    return put_back(cut, docs.columns, **new)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't consist of benchmark phrases to a twentieth or more."""
    marked = find_contamination(set_apart(docs), read_table(spark, sf_dir, "benchmark"))
    return put_back(marked.where("not contaminated"), docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens go in sequences of 4,096."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each to the table its predecessor wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
