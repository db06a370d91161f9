"""Follow merged catalog keys to the records that survive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..operators.joins import spread_key
from ..operators.latest import latest_per_key
from ..sources.lake_table import LakeTable
from ..sources.schemas import edition_fields
from ..sources.sinks import scratch_root
from .bronze import parse_records
from .catalog import current_edition_records


def _current(dump: DataFrame, entity: str) -> DataFrame:
    """Current record of each key, deleted and redirected ones included."""
    schema = edition_fields("key", "revision", "type").add("location", StringType())
    records = parse_records(dump, schema, keep=["line", "dump_date"]).where(F.col("key").isNotNull())
    order = ["revision", "dump_date", "line"]
    packed = records.select("key", *order, F.col("type.key").alias("kind"), "location")
    return latest_per_key(packed, ["key"], order, ["kind", "location"]).select(
        F.lit(entity).alias("entity"), "key", "kind", "location"
    )


def redirect_targets(edition_dump: DataFrame, author_dump: DataFrame) -> DataFrame:
    """Per redirected edition or author key: the key its redirects end at, their
    number, and whether that is live, deleted, missing or never reached (a loop).

    Each round doubles the redirects followed by every key, so long chains take few
    rounds; a key that moves on after more steps than there are redirects is in a loop.
    """
    scratch_root(edition_dump.sparkSession)
    current = _current(edition_dump, "edition").unionByName(_current(author_dump, "author")).checkpoint()
    links = current.where("kind = 'redirect'").select(
        "entity", "key", F.col("location").alias("target"), F.lit(1).cast("long").alias("hops")
    )
    redirects = links.count()
    while True:
        further = links.select("entity", *[F.col(c).alias(f"_{c}") for c in ("key", "target", "hops")])
        moves = F.col("_key").isNotNull()
        stepped = (
            links.withColumnRenamed("target", "_at")
            .join(further.withColumnRenamed("entity", "_entity"),
                  (F.col("entity") == F.col("_entity")) & (F.col("_at") == F.col("_key")), "left")
            .select("entity", "key", F.when(moves, F.col("_target")).otherwise(F.col("_at")).alias("target"),
                    (F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"), moves.alias("moves"))
            .checkpoint()
        )
        links = stepped.drop("moves")
        if stepped.where(F.col("moves") & (F.col("hops") <= redirects)).isEmpty():
            break
    ends = current.select("entity", F.col("key").alias("target"), F.coalesce("kind", F.lit("")).alias("kind"))
    loop = F.col("moves") & (F.col("hops") > redirects)
    status = (
        F.when(loop, "loop").when(F.col("kind").isNull(), "missing")
        .when(F.col("kind") == "delete", "deleted").otherwise("live")
    )
    reached = ~loop & F.col("target").isNotNull()
    return stepped.join(ends, ["entity", "target"], "left").select(
        "entity", "key", F.when(reached, F.col("target")).alias("target"),
        F.when(reached, F.col("hops")).alias("hops"), status.alias("status"),
    )


def _repairs(targets: DataFrame, entity: str) -> DataFrame:
    """Old and new key of each merged record that has a survivor."""
    live = targets.where((F.col("entity") == entity) & (F.col("status") == "live"))
    return live.select(F.col("key").alias("old_key"), F.col("target").alias("new_key"))


def _repaired(rows: DataFrame, column: str, repairs: DataFrame) -> DataFrame:
    """``rows`` with merged keys in ``column`` replaced; null and '' name no record."""
    usable = F.coalesce(F.col(column) != "", F.lit(False))
    keyed = rows.select("*", usable.alias("_usable"), spread_key(F.col(column), usable).alias("_jk"))
    found = keyed.join(repairs, (F.col("_jk") == F.col("old_key")) & F.col("_usable"), "left")
    return found.select(*[F.coalesce("new_key", c).alias(c) if c == column else c for c in rows.columns])


def repair_references(
    edition_dump: DataFrame, author_dump: DataFrame, ratings: DataFrame, ratings_table: LakeTable, authorships_table: LakeTable
) -> DataFrame:
    """Let ratings of merged editions, and editions of merged authors, count for the
    records that survive.

    Writes all ratings, and the distinct pairs of live edition and author key, with the
    merged keys replaced.  Returns what was replaced: source (ratings, authorships),
    old_key, new_key and the number of rows that held the old key.
    """
    targets = redirect_targets(edition_dump, author_dump).checkpoint()
    editions, authors = _repairs(targets, "edition"), _repairs(targets, "author")
    pairs = current_edition_records(edition_dump, ["authors"]).select(
        F.col("key").alias("edition_key"), F.explode(F.array_distinct(F.transform("authors", lambda a: a["key"]))).alias("author_key")
    ).where("author_key is not null").checkpoint()
    ratings_table.replace(_repaired(ratings, "edition_key", editions))
    authorships_table.replace(_repaired(pairs, "author_key", authors).distinct())

    def report(source: str, rows: DataFrame, column: str, repairs: DataFrame) -> DataFrame:
        held = rows.groupBy(F.col(column).alias("old_key")).agg(F.count("*").alias("repaired"))
        return held.join(repairs, "old_key").select(F.lit(source).alias("source"), "old_key", "new_key", "repaired")

    return report("ratings", ratings.where("edition_key <> ''"), "edition_key", editions).unionByName(
        report("authorships", pairs, "author_key", authors)
    )
