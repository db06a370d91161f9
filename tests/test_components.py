"""Connected components against a brute-force union-find."""

from __future__ import annotations

from collections import defaultdict

from librarium import queries
from librarium.operators.components import connected_components
from librarium.plans.catalog import current_edition_records, edition_current
from librarium.sources.tables import RawTables


def _union_find(nodes, groups):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for members in groups:
        members = list(members)
        for m in members[1:]:
            a, b = find(members[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    label = defaultdict(list)
    for n in nodes:
        label[find(n)].append(n)
    return {n: min(ms) for ms in label.values() for n in ms}


def test_chain_and_isolated(spark):
    # A long chain (many rounds), a star and an isolated node.
    rows = [(f"n{i:03d}", f"h{i}") for i in range(30)] + [(f"n{i + 1:03d}", f"h{i}") for i in range(30)]
    rows += [("s1", "star"), ("s2", "star"), ("s3", "star")]
    members = spark.createDataFrame(rows, "node string, hub string")
    isolated = spark.createDataFrame([("lonely",)], "node string")
    got = {r["node"]: r["component"] for r in connected_components(members, isolated=isolated).collect()}
    assert got["n030"] == "n000" and got["s3"] == "s1" and got["lonely"] == "lonely"
    assert len(got) == 31 + 3 + 1


def test_edition_clusters(spark, tables):
    raw = RawTables(spark, tables["odd"])
    current = edition_current(raw.edition_dump, extra=["works"]).collect()
    groups = defaultdict(set)
    for r in current:
        if r["isbn"]:
            groups["i" + r["isbn"]].add(r["key"])
        for w in r["works"] or []:
            if w is not None and w["key"] is not None:
                groups["w" + w["key"]].add(r["key"])
    expect = _union_find([r["key"] for r in current], groups.values())
    got = {r["key"]: (r["cluster"], r["cluster_size"]) for r in queries.edition_clusters(spark, tables["odd"]).collect()}
    assert {k: c for k, (c, _) in got.items()} == expect
    sizes = defaultdict(int)
    for c in expect.values():
        sizes[c] += 1
    assert all(size == sizes[c] for c, size in got.values())


def test_coauthor_components(spark, tables):
    raw = RawTables(spark, tables["odd"])
    recs = current_edition_records(raw.edition_dump, ["authors"]).collect()
    groups = []
    nodes = set()
    for r in recs:
        keys = {a["key"] for a in (r["authors"] or []) if a is not None and a["key"] is not None}
        nodes |= keys
        if keys:
            groups.append(keys)
    expect = _union_find(sorted(nodes), groups)
    got = {r["author_key"]: r["component"] for r in queries.coauthor_components(spark, tables["odd"]).collect()}
    assert got == expect
