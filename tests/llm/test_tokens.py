"""Token counts, packing and fingerprints."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from librarium.llm.fingerprints import compare_neighbours, fingerprints, likeness
from librarium.llm.packing import pack_documents, plan_layouts
from librarium.llm.pretokens import IdCache, PreTokenizer, read_tokenizer
from librarium.llm.token_counts import count_tokens


def tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


TRICKY = [
    "don't 'surely we'll  go \n\n now'S ", "a  b\t c\n", " '' 's '", "x<|endoftext|>y", "１２ 3½ Σας İ", "été \u0085 \x1c",
    "한국어 가", "tabs\t\tand   spaces   ", "", "!?'re,'d", "͸ unassigned",
]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_library(name, odd_rows):
    texts = TRICKY + [t or "" for _, t in odd_rows]
    ids, bounds = IdCache(PreTokenizer(read_tokenizer(tokenizer(name)))).encode(texts)
    library = Tokenizer.from_file(tokenizer(name))
    for i, text in enumerate(texts):
        assert ids[bounds[i] : bounds[i + 1]].tolist() == library.encode(text, add_special_tokens=False).ids, text


def test_counts(docs, no_docs, odd_rows):
    path = tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = count_tokens(docs, path).select("doc_id", "n_bytes", "n_tokens", "over_limit", "row").collect()
    expected = []
    for i, text in odd_rows:
        n = len(library.encode(text or "", add_special_tokens=False))
        expected.append((i, len((text or "").encode()), n, n > 512, "x"))
    assert sorted(map(tuple, got)) == sorted(expected)
    assert count_tokens(no_docs, path).count() == 0


def test_packing_is_gapless_and_complete(docs, no_docs, odd_rows):
    path, capacity = tokenizer("word_bpe_49k.json"), 256
    rows = pack_documents(docs, path, capacity, with_ids=True).collect()
    library, sequences, tokens = Tokenizer.from_file(path), defaultdict(list), 0
    texts = dict(odd_rows)
    for r in rows:
        whole = [*library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 1]
        part = whole[r.start : r.start + r.length]
        assert r.ids == part and r.start == r.piece * capacity
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
        sequences[r.sequence_id].append((r.offset, r.length))
        tokens += r.length
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert len(sequences) <= -(-tokens // capacity) + 1
    assert pack_documents(no_docs, path).count() == 0


@pytest.mark.parametrize("lengths", [[10] * 7, [1] * 33, [6, 6, 4, 3, 3, 2, 1, 1], [7, 7, 7], []])
def test_layouts_use_every_piece_once(lengths):
    counts = np.bincount(lengths, minlength=11) if lengths else np.zeros(11, int)
    used = np.zeros(11, int)
    for items, times in plan_layouts(counts, 10):
        assert sum(size * n for size, n in items) <= 10
        for size, n in items:
            used[size] += n * times
    assert (used == counts).all()


def test_neighbours(docs, no_docs, odd_rows):
    got = {r.doc_id: r for r in compare_neighbours(docs.dropDuplicates(["doc_id"])).collect()}
    texts = [t or "" for _, t in odd_rows[:-1]]
    assert len(got) == len(texts)
    prints = fingerprints(texts)
    for i, text in enumerate(texts):
        following = texts[(i + 1) % len(texts)]
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert got[i].n_chars == len(text)
        assert got[i].near_edited == likeness(prints[i : i + 1], fingerprints([edited]))[0]
        assert got[i].near_next == likeness(prints[i : i + 1], fingerprints([following]))[0]
    assert got[3].fingerprint == got[9].fingerprint
    assert compare_neighbours(no_docs).count() == 0


def test_likeness_falls_with_edits_and_with_order():
    words = [f"word{i}" for i in range(400)]
    text, few, many = " ".join(words), " ".join([*words[:390], *words[:10]]), " ".join([*words[:200], *words[:200]])
    swapped = " ".join(words[200:] + words[:200])
    own, small, large, moved = fingerprints([text, few, many, swapped])[:, None]
    assert 1 > likeness(own, small)[0] > likeness(own, large)[0] > 0
    assert likeness(own, moved)[0] < 0.8
