"""Near copies, repeated passages and benchmark phrases against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from librarium.llm.contamination import find_contamination, find_near_phrases
from librarium.llm.jaccard import _apart, parity_sketch, similar_documents
from librarium.llm.substrings import remove_repeated_passages

BLANKS = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def shingles(text, n):
    words = BLANKS.findall((text or "").lower())
    runs = {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}
    return runs or ({tuple(words)} if words else set())


def test_groups_equal_brute_force(docs, odd_rows):
    sets = {i: shingles(t, 4) for i, t in odd_rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = sorted(tuple(r) for r in similar_documents(docs).collect())
    assert got == sorted((i, len(sets[i]), group[i]) for i, _ in odd_rows)
    assert len(set(group.values())) < len(group)


def test_a_chain_of_near_copies_is_one_group(spark):
    words = [f"t{i}" for i in range(100)]
    rows = []
    for i in range(12):  # each one differs from the next in one more word
        rows.append((i, " ".join([f"new{j}" if j < 9 * i and j % 9 == 0 else w for j, w in enumerate(words)])))
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_repeated_rows_do_not_count_twice(spark):
    words = [f"t{i}" for i in range(100)]
    half = [*words[:70], *(f"other{i}" for i in range(30))]
    rows = [(1, " ".join(words))] * 3 + [(2, " ".join(half))] * 2
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id, r.component_id) for r in got) == [(1, 1)] * 3 + [(2, 2)] * 2


def test_sketches_differ_in_at_most_the_unshared_grams(spark):
    chance = np.random.default_rng(3)
    rows, unshared = [], []
    for size, more, less in [(1, 0, 0), (60, 9, 0), (64, 1, 3), (500, 40, 30), (1000, 60, 5), (5000, 0, 700)]:
        grams = chance.integers(0, 1 << 64, size + more, np.uint64, endpoint=False)
        a, b = np.unique(grams[:size]), np.unique(grams[less:])
        rows.append((parity_sketch(a).tolist(), parity_sketch(b).tolist()))
        unshared.append(len(np.setxor1d(a, b)))
    got = spark.createDataFrame(rows, "a array<long>, b array<long>").select(_apart(F.col("a"), F.col("b"))).collect()
    assert all(found <= most and (most - found) % 2 == 0 for (found,), most in zip(got, unshared))
    assert sum(found for (found,) in got) > sum(unshared) / 2


def test_passages_equal_brute_force(docs, odd_rows):
    window = 35
    texts = [BLANKS.findall(t or "") for _, t in odd_rows]
    seen = Counter(tuple(w[i : i + window]) for w in texts for i in range(len(w) - window + 1))
    expected = []
    for (doc, _), words in zip(odd_rows, texts):
        gone = {
            j for i in range(len(words) - window + 1) if seen[tuple(words[i : i + window])] > 1 for j in range(i, i + window)
        }
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        expected.append((doc, len(words), len(gone), kept, hashlib.sha256(kept.encode()).hexdigest()))
    out = remove_repeated_passages(docs, window)
    got = [(r.doc_id, r.n_words, r.n_removed, r.kept_text, r.kept_sha256) for r in out.collect()]
    assert sorted(got) == sorted(expected)
    assert set(docs.columns) < set(out.columns)


def test_phrases_equal_brute_force(spark, docs, odd_rows):
    items = [(1, "Word3 word4, word5 word6 word7 word8 word9 word10 word11 word12 word13 word14 word15 word16"),
             (20, "head two"), (3, None), (4, "--"), (20, "head two"), (None, "nowhere at all")]
    phrases = {}
    for item, text in items:
        words = ALPHANUMERIC.findall((text or "").lower())
        for i in range(max(1, len(words) - 12) if words else 0):
            phrases[tuple(words[i : i + 13])] = str(item)
    expected = []
    for doc, text in odd_rows:
        words, hit, found = ALPHANUMERIC.findall((text or "").lower()), set(), set()
        for phrase, item in phrases.items():
            for i in range(len(words)):
                if tuple(words[i : i + len(phrase)]) == phrase:
                    hit |= set(range(i, i + len(phrase)))
                    found.add(item)
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((doc, len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)))
    out = find_contamination(docs, spark.createDataFrame(items, "item_id long, text string"))
    names = ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert sorted(tuple(r) for r in out.select(names).collect()) == sorted(expected)
    assert sum(e[-1] for e in expected) == 2
    assert out.select("row", "key").columns == ["row", "key"]


def test_near_phrases_equal_brute_force(spark):
    chance = random.Random(5)
    texts = [" ".join(chance.choices(["a", "B", "c", "dd"], k=chance.randint(0, 30))) for _ in range(60)] + [None, "", "a b"]
    items = [(i, " ".join(chance.choices(["a", "b", "C", "dd"], k=k))) for i, k in enumerate([0, 2, 5, 6, 9])] + [(7, None)]

    def span(words, phrase):
        for length in range(len(phrase), len(phrase) + 3):
            rest = iter(words[:length])
            if len(words) >= length and words[0] == phrase[0] and all(w in rest for w in phrase):
                return length

    expected = set()
    for key, text in enumerate(texts):
        words = (text or "").lower().split()
        for item, content in items:
            own = (content or "").lower().split()
            for phrase in [own[i : i + 5] for i in range(max(1, len(own) - 4))] if own else []:
                expected |= {(key, str(item), at, n) for at in range(len(words)) if (n := span(words[at:], phrase))}
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "key long, text string")
    found = find_near_phrases(docs, spark.createDataFrame(items, "item_id long, text string"), window=5)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert any(n > 5 for *_, n in rows)
    assert "Python" not in found._jdf.queryExecution().toString() and "Arrow" not in found._jdf.queryExecution().toString()


def test_phrase_search_runs_no_python(docs):
    plan = find_contamination(docs, docs.selectExpr("doc_id as item_id", "text"))
    assert not re.search("Python|Pandas|Arrow", plan._jdf.queryExecution().executedPlan().toString())


def test_empty_tables(spark, docs, no_docs):
    assert similar_documents(no_docs).count() == 0
    assert remove_repeated_passages(no_docs).count() == 0
    no_items = spark.createDataFrame([], "item_id long, text string")
    assert find_contamination(no_docs, no_items).count() == 0
    assert find_contamination(docs, no_items).where("contaminated or n_hit > 0").count() == 0
