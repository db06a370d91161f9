"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

Leaves are digests of rows.  Each group's leaves, in key order, are reduced by
runs of eight consecutive nodes until one node is left, and the groups' last nodes
are reduced to the root in the same way.  A row's proof is the list of siblings on
its way to the root; with it, anyone can recompute the root from the row alone.

Proofs are found by pointer jumping: every inner node holds the siblings on a stretch
of its way up and a pointer to where that stretch ends.  Joining the nodes with
themselves doubles all stretches at once, so a tree of a billion rows takes four joins.
The rows themselves jump last, run by run, when their parents have reached the root.
Everything runs in SQL functions; texts never move, only their digests do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .tables import stored

#: Consecutive nodes that share a parent.
RUN = 8
#: The tree whose leaves are the groups' last nodes; groups are numbered from 0.
TOP = -1


def digest(*texts: Column) -> Column:
    """Lower-case hex SHA-256 of the texts' UTF-8 bytes one after the other."""
    return F.sha2(F.concat(*texts), 256)


def row_digest(*fields: Column) -> Column:
    """A leaf: each field as its UTF-8 byte count, ``:`` and text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return digest(
        *[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    )


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(step.before, node, step.after))


def path_digest(path: Column) -> Column:
    """Digest of all siblings on a path, from the leaf upwards and left to right."""
    return digest(F.array_join(F.transform(path, lambda step: F.concat(step.before, step.after)), ""))


def numbered(rows: DataFrame, name: str, *order: str) -> DataFrame:
    """Rows with their place ``at`` (from 0) in a total order, without one task seeing all.

    Spark sorts by ranges; the rows before each range are then added up, which takes
    one number for every range.
    """
    ranges = stored(rows.orderBy(*order).withColumn("spot", F.monotonically_increasing_id()), name)
    within = F.col("spot").bitwiseAND((1 << 33) - 1)
    sizes = ranges.groupBy(F.shiftright("spot", 33).alias("range")).agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("range")) - F.col("size")
    offsets = sizes.select("range", before.alias("before"))
    placed = ranges.withColumn("range", F.shiftright("spot", 33)).join(F.broadcast(offsets), "range")
    return placed.withColumn("at", F.col("before") + within).drop("range", "before", "spot")


def _runs(nodes: DataFrame, level: int) -> DataFrame:
    """Each run of nodes with its parent: ``tree, width, at, digest``, and the ``members``.

    A tree that has one node left hands it on unchanged until the others are as far.
    """
    member = F.struct("at", "digest", "kept")
    runs = nodes.groupBy("tree", "width", F.floor(F.col("at") / RUN).alias("parent")).agg(
        F.sort_array(F.collect_list(member)).alias("members")
    )
    digests = F.array_join("members.digest", "")
    return runs.select(
        "tree",
        F.col("width").alias("members_width"),
        F.ceil(F.col("width") / RUN).alias("width"),
        F.col("parent").alias("at"),
        F.when(F.col("width") == 1, F.col("members")[0].digest).otherwise(digest(digests)).alias("digest"),
        "members",
        F.lit(level).alias("level"),
    )


def _joined(runs: DataFrame, trees: int) -> DataFrame:
    """The groups' last nodes as leaves of the top tree."""
    return runs.select(
        F.lit(TOP).cast("long").alias("tree"), "members_width", F.lit(trees).cast("long").alias("width"),
        F.col("tree").alias("at"), "digest", "members", "level",
    )


def _members(runs: DataFrame, *more: str) -> DataFrame:
    """Members of runs, each with its siblings as the first ``path`` step."""
    digests = F.col("members.digest")
    before = F.array_join(F.slice(digests, F.lit(1), F.col("place")), "")
    after = F.array_join(F.slice(digests, F.col("place") + 2, F.lit(RUN)), "")
    step = F.array(F.struct(before.alias("before"), after.alias("after")))
    spread = runs.select("*", F.posexplode("members").alias("place", "member"))
    return spread.select("member", F.when(F.col("members_width") == 1, F.slice(step, 1, 0)).otherwise(step).alias("path"), *more)


def _node(level: str | Column, tree: str, at: str) -> Column:
    return F.struct(F.col(level).alias("level") if isinstance(level, str) else level.alias("level"), F.col(tree).alias("tree"), F.col(at).alias("at"))


def _paths(links: DataFrame, height: int) -> DataFrame:
    """Every node's path to the root, from the paths to its parent ``up``."""
    distance = 1
    while distance < height:
        ahead = links.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("path").alias("further"))
        links = stored(
            links.join(ahead, "up", "left").select(
                "node", F.col("next").alias("up"), F.concat("path", F.coalesce("further", F.slice("path", 1, 0))).alias("path")
            ),
            "paths",
        )
        distance *= 2
    return links


def dataset_proofs(docs: DataFrame, fields: Sequence[str], group: str, key: str, **carried: Column) -> DataFrame:
    """Per row ``key, group, leaf, subroot, root, path`` and the ``carried`` columns.

    ``leaf`` is :func:`row_digest` of ``fields``; ``subroot`` is the last node of the
    row's group and ``root`` that of the dataset.  ``path`` has a step for each level
    with the digests ``before`` and ``after`` the row's own node, each as one text.
    ``folded(leaf, path)`` gives the root again, for this row and no other.

    A group's rows are in ascending order of ``key``, nulls first; rows with equal keys
    follow in order of their leaves, so repeated rows are leaves of their own with
    equal digests.  Groups are in bytewise order, null first.  Null fields differ from
    empty ones.  An empty table gives no rows.  Other columns of ``docs`` are ignored,
    whatever their names.
    """
    leaves = docs.select(
        F.col(f"`{group}`").alias("group"),
        F.col(f"`{key}`").alias("key"),
        row_digest(*[F.col(f"`{f}`") for f in fields]).alias("digest"),
        F.struct(*[c.alias(n) for n, c in carried.items()] or [F.lit(None).alias("nothing")]).alias("carried"),
    )
    leaves = numbered(leaves, "leaves", "group", "key", "digest")
    groups = leaves.groupBy("group").agg(F.min("at").alias("start"), F.count("*").alias("width"))
    groups = stored(numbered(groups, "groups", "start").withColumnRenamed("at", "tree"), "trees")
    trees, widest = groups.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(0))).first()

    known = groups.withColumnRenamed("group", "own")
    nodes = leaves.join(known, leaves.group.eqNullSafe(known.own)).select(
        "tree", "width", (F.col("at") - F.col("start")).alias("at"), "digest", F.struct("key", "group", "carried").alias("kept")
    )
    levels, subroots, in_groups = [], None, True
    while subroots is None or widest > 1:
        runs = _runs(nodes, len(levels))
        widest = -(-widest // RUN)
        if in_groups and widest <= 1:
            runs, widest, in_groups = _joined(runs, trees), trees, False
        levels.append(stored(runs, "runs"))
        nodes = levels[-1].select("tree", "width", "at", "digest", _node("level", "tree", "at").alias("kept"))
        if not in_groups and subroots is None:
            subroots = nodes.select(F.col("at").alias("group_tree"), F.col("digest").alias("subroot"))
    root = nodes.select(F.col("digest").alias("root"), F.col("kept").alias("node"))

    links = root.select("node", F.lit(None).cast(root.schema["node"].dataType).alias("up"), F.lit(None).cast(STEPS).alias("path"))
    links = links.withColumn("path", F.coalesce("path", F.array().cast(STEPS)))
    for runs in levels[1:]:
        up = _node("level", "tree", "at").alias("up")
        links = links.unionByName(_members(runs.withColumn("up", up), "up").select(F.col("member.kept").alias("node"), "up", "path"))
    above = _paths(links, len(levels)).select("node", F.col("path").alias("above"))

    rows = _members(levels[0].withColumn("node", _node("level", "tree", "at")), "node").join(above, "node")
    rows = rows.select("member.*", F.concat("path", "above").alias("path"))
    tops = groups.select(F.col("group").alias("own"), F.col("tree").alias("group_tree")).join(subroots, "group_tree")
    tops = stored(tops.crossJoin(F.broadcast(root.select("root"))), "subroots")
    return rows.join(tops, F.col("kept.group").eqNullSafe(F.col("own"))).select(
        F.col("kept.key").alias(key), F.col("kept.group").alias(group), F.col("digest").alias("leaf"),
        "subroot", "root", "path", *[F.col(f"kept.carried.`{n}`") for n in carried],
    )


STEPS = "array<struct<before: string, after: string>>"
