"""Dataset proofs and vector codes against brute force, on made-up rows."""

import hashlib
import random
from itertools import groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from librarium.llm.manifest import dataset_proofs, folded, path_digest
from librarium.llm.vector_codes import PartTrie, encode_vectors, fit_codebooks


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(fields):
    return sha("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def reduce_nodes(nodes, siblings):
    """The last node; ``siblings`` collects those of each node (a list of leaves) below it."""
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 8):
            run = nodes[i : i + 8]
            for node, leaves in run:
                for leaf in leaves:
                    siblings[leaf] += [d for d, other in run if other is not leaves]
            above.append((sha("".join(d for d, _ in run)), [x for _, leaves in run for x in leaves]))
        nodes = above
    return nodes[0]


@pytest.mark.parametrize("groups", [3, 11, 70])
def test_proofs_equal_brute_force(spark, groups):
    chance = random.Random(groups)
    sizes = {None: 1, "": 9, **{f"g{i}é": chance.choice([1, 2, 8, 65]) for i in range(groups - 2)}}
    sizes["g0é"] = 600
    rows = [(chance.randrange(900), g, chance.choice([None, "", "ab", "Übung"])) for g, n in sizes.items() for _ in range(n)]
    rows += rows[:3] + [(None, "g0é", "x"), (None, "g0é", None)]
    order = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(r)))
    siblings = {i: [] for i in range(len(order))}
    tops = []
    for _, members in groupby(enumerate(order), key=lambda ir: ir[1][1]):
        tops.append(reduce_nodes([(leaf_of(r), [i]) for i, r in members], siblings))
    subroot = {i: d for d, leaves in tops for i in leaves}
    root, _ = reduce_nodes(tops, siblings)
    expected = [(r[0], r[1], leaf_of(r), subroot[i], root, sha("".join(siblings[i])), root) for i, r in enumerate(order)]

    docs = spark.createDataFrame(rows, "id long, part string, text string").withColumn("digest", F.lit(1)).repartition(5)
    proofs = dataset_proofs(docs, ["id", "part", "text"], group="part", key="id")
    got = proofs.select("id", "part", "leaf", "subroot", "root", path_digest(F.col("path")), folded(F.col("leaf"), F.col("path")))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    docs = spark.createDataFrame([(i, "a", f"text {i}") for i in range(30)], "id long, part string, text string")
    proofs = dataset_proofs(docs, ["text"], "part", "id", other=F.sha2(F.concat("text", F.lit("!")), 256))
    assert proofs.where(folded(F.col("other"), F.col("path")) == F.col("root")).count() == 0


@pytest.mark.parametrize("rows", [[], [(1, None, "only")]])
def test_small_manifests(spark, rows):
    docs = spark.createDataFrame(rows, "id long, part string, text string")
    got = dataset_proofs(docs, ["text"], "part", "id").collect()
    assert [(r.leaf, r.subroot, r.root, r.path) for r in got] == [(leaf_of([r[2]]), leaf_of([r[2]]), leaf_of([r[2]]), []) for r in rows]


def test_no_part_depends_on_where_subtrees_end(monkeypatch):
    chance = np.random.default_rng(5)
    parts, book = chance.integers(-4, 4, (3000, 3)), chance.integers(-5, 5, (9, 3))
    distances = ((parts[:, None] - book) ** 2).sum(axis=2)
    for most in (1, 7, 5000):
        monkeypatch.setattr("librarium.llm.vector_codes.SUBTREE", most)
        trie = PartTrie(parts)
        codes, errors = trie.nearest(book)
        assert (codes[trie.leaf_of] == distances.argmin(axis=1)).all()
        assert (errors[trie.leaf_of] == distances.min(axis=1)).all()
    assert trie.times.sum() == len(parts) and len(trie.leaves) == len(np.unique(parts, axis=0))


def codes_by_hand(vectors, parts, entries, rounds):
    """Codes and errors of usable (key, components) pairs, one number at a time."""
    whole = sorted((k is None, k, [int(np.floor(256 * np.float32(x))) for x in v]) for k, v in vectors)
    width = len(whole[0][2]) // parts
    cut = [[v[i * width : (i + 1) * width] for i in range(parts)] for _, _, v in whole]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p, book in enumerate(books):
            own = [nearest(v[p], book)[1] for v in cut]
            for i in set(own):
                mine = [v[p] for v, o in zip(cut, own) if o == i]
                book[i] = [sum(x) // len(mine) for x in zip(*mine)]
    found = [[nearest(v[p], books[p]) for p in range(parts)] for v in cut]
    keys = [k for _, k, _ in whole]
    return [(k, "".join(f"{i:02x}" for _, i in f), sum(e for e, _ in f)) for k, f in zip(keys, found)], books


def test_codes_equal_brute_force(spark):
    chance = random.Random(2)
    good = [(i, [round(chance.gauss(0, 0.02), 3) for _ in range(8)]) for i in range(200)]
    good += good[:2] + [(900 + i, good[5][1]) for i in range(50)]
    bad = [(1000, None), (1001, [None] + [0.1] * 7), (1002, [float("nan")] * 8), (1003, [float("inf")] * 8), (-5, [0.5] * 4), (1004, [])]
    expected, books = codes_by_hand(good, 4, 16, 2)
    rows = spark.createDataFrame([(k, v, "x") for k, v in good + bad], "vec_id long, embedding array<float>, code string").repartition(4)
    codebooks = fit_codebooks(rows, parts=4, entries=16)
    assert codebooks.entries.tolist() == books
    got = encode_vectors(rows, codebooks)
    assert sorted(map(tuple, got.select("row.vec_id", "code", "error").collect())) == sorted(expected)
    assert {r.code for r in got.select("row.code").collect()} == {"x"}


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [None] * 16)]])
def test_no_usable_vector_gives_no_code(spark, rows):
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert encode_vectors(vectors, fit_codebooks(vectors)).count() == 0
