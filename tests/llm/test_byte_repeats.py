"""Suffix order and repeated byte strings against brute force, on made-up texts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from librarium.llm import byte_repeats, suffixes
from librarium.llm.byte_repeats import remove_repeated_bytes


@pytest.mark.parametrize("batch", [3, 1 << 19])
def test_suffix_order_equals_sorting(monkeypatch, batch):
    monkeypatch.setattr(suffixes, "BATCH", batch)
    chance = np.random.default_rng(batch)
    for turn in range(150):
        data = chance.integers(1, chance.integers(2, 6), chance.integers(1, 60))
        if turn % 3 == 0:
            data = np.concatenate([data, data[: len(data) // 2], data])
        data = np.append(data, 0).astype(np.uint8)
        order, common = suffixes.suffix_order(data, 1000)
        text = data.tobytes()
        expected = sorted(range(len(text)), key=lambda i: text[i:])
        shared = [0]
        for a, b in zip(expected, expected[1:]):
            shared.append(next(i for i in range(len(text)) if text[a + i] != text[b + i]))
        assert (order.tolist(), common.tolist()) == (expected, shared)


def by_hand(rows, window):
    texts = [(text or "").encode() for _, text in rows]
    seen = Counter(t[i : i + window] for t in texts for i in range(len(t) - window + 1))
    out = []
    for (doc, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - window + 1):
            if seen[text[i : i + window]] > 1:
                gone[i : i + window] = b"\1" * window
        kept = bytes(b for b, g in zip(text, gone) if not g)
        spans = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((doc, len(text), sum(gone), spans, kept, hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def result(rows):
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes", "kept_sha256"]
    return sorted(((*r[:4], bytes(r[4]), r[5]) for r in rows.select(names).collect()), key=str)


def test_repeats_equal_brute_force(spark, docs, odd_rows):
    assert result(remove_repeated_bytes(docs)) == by_hand(odd_rows, 400)
    assert set(docs.columns) < set(remove_repeated_bytes(docs).columns)


def test_edges_periods_and_long_texts(spark, monkeypatch):
    """Passages of just under, at and over the window, in changing surroundings."""
    monkeypatch.setattr(byte_repeats, "PIECE", 700)
    chance = random.Random(4)

    def noise(n):
        return "".join(chance.choices("abcdefgh é", k=n))

    passage = noise(900)
    rows = [(i, noise(i * 7) + passage[i : i + 95 + i] + noise(50)) for i in range(20)]
    rows += [(50, "x" * 2000), (51, "xy" * 300), (52, passage + noise(3000) + passage[:300]), (53, "\0" * 130), (None, passage)]
    frame = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = result(remove_repeated_bytes(frame, 100))
    assert got == by_hand(rows, 100)
    assert 0 < sum(r[2] for r in got) < sum(r[1] for r in got)


def test_an_empty_table_stays_empty(no_docs):
    assert remove_repeated_bytes(no_docs).count() == 0
