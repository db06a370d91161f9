"""Splitting texts into a tokenizer's pre-tokens in bulk, and caching their ids.

The tokenizers library encodes each pre-token (a word with its leading space, a
number, a run of punctuation) on its own, so a text's ids are those of its
pre-tokens in a row.  Here whole blocks of texts are split at once with numpy, and
only pre-tokens not seen lately go through the library.  Texts with anything this
split does not model exactly (special-token strings, unassigned characters, text
that Unicode normalization would change) are encoded whole by the library.
"""

from __future__ import annotations

import json
import os
import unicodedata
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

from .words import range_hashes

OTHER, LETTER, NUMBER, SPACE = range(4)
#: Unicode White_Space, which is what \s stands for in the split patterns.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
CONTRACTIONS = ["'s", "'t", "'re", "'ve", "'m", "'ll", "'d"]

_BASE = np.uint64(0x9E3779B97F4A7C13)


@lru_cache(1)
def characters() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """By code point: class, lower case, whether the two are certain, and whether a
    text with it may not be in normal form C."""
    n = 0x110000
    kind, lower = np.zeros(n, np.uint8), np.arange(n, dtype=np.uint32)
    sure, composes = np.ones(n, bool), np.zeros(n, bool)
    for c in range(n):
        char = chr(c)
        category = unicodedata.category(char)
        if category == "Cn" or category == "Cs":
            sure[c] = False
            continue
        kind[c] = {"L": LETTER, "N": NUMBER}.get(category[0], OTHER)
        if c >= 0x80:
            low = char.lower()
            lower[c] = ord(low) if len(low) == 1 else c
            sure[c] = len(low) == 1
            composes[c] = category[0] == "M" or 0x1100 <= c < 0x1200 or bool(unicodedata.decomposition(char)) and unicodedata.normalize("NFC", char) != char
        elif 0x41 <= c <= 0x5A:
            lower[c] = c + 32
    kind[WHITE_SPACE] = SPACE
    return kind, lower, sure, composes


class PreTokenizer:
    """Encodes texts like ``Tokenizer.encode(text, add_special_tokens=False)``.

    ``source`` is the content of a tokenizer file with byte-level pre-tokens that
    keep a leading space, or with lower-cased words and single digits.
    """

    def __init__(self, source: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_str(source)
        spec = json.loads(source)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.lower = bool(spec["normalizer"])

    def split(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Code points of all texts, starts and ends of the pre-tokens, and the
        first pre-token of each text (with the total at the end)."""
        kinds, lowered, _, _ = characters()
        chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
        n = len(chars)
        if self.lower:
            chars = lowered[chars]
        kind = kinds[chars]
        begins = np.ones(n + 4, bool)
        begins[1:n] = kind[1:] != kind[:-1]
        begins[bounds] = True
        ends_text = np.zeros(n + 4, bool)
        ends_text[bounds] = True
        if self.lower:
            begins[:n] |= kind == NUMBER
        else:
            # The last blank before other characters stands alone or joins them.
            last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~ends_text[1:n])
            begins[last] = True
            begins[last[chars[last] == 0x20] + 1] = False
        quotes = np.flatnonzero((chars == 0x27) & begins[:n])
        if len(quotes):
            padded = np.concatenate([chars, np.zeros(3, np.uint32)])
            for ending in CONTRACTIONS:
                size = len(ending)
                fits = np.ones(len(quotes), bool)
                for i in range(1, size):
                    fits &= (padded[quotes + i] == ord(ending[i])) & ~ends_text[quotes + i]
                begins[quotes[fits] + 1] = False
                begins[quotes[fits] + size] = True
        starts = np.flatnonzero(begins[:n])
        ends = np.append(starts[1:], n)
        if self.lower:
            words = kind[starts] != SPACE
            starts, ends = starts[words], ends[words]
        return chars, starts, ends, np.searchsorted(starts, bounds)

    def irregular(self, text: str) -> bool:
        """Whether the library has to encode the text as a whole."""
        if text.isascii():
            return any(s in text for s in self.special)
        _, _, sure, composes = characters()
        chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        return (
            not sure[chars].all()
            or any(s in text for s in self.special)
            or (self.lower and composes[chars].any() and not unicodedata.is_normalized("NFC", text))
        )

    def hashes(self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return range_hashes(_spread()[chars], starts, ends, _BASE)

    def pieces(self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        whole = chars.tobytes().decode("utf-32-le", "surrogatepass")
        return [whole[a:b] for a, b in zip(starts.tolist(), ends.tolist())]

    def encode(self, pieces: list[str]) -> list[list[int]]:
        return [e.ids for e in self.library.encode_batch_fast(pieces, add_special_tokens=False)]


@lru_cache(1)
def _spread() -> np.ndarray:
    from .words import mix

    return mix(np.arange(1, 0x110001, dtype=np.uint64))


class IdCache:
    """Ids of the pre-tokens a worker met lately, in a table of fixed size.

    Each pre-token has one slot by its hash; a newcomer replaces the old one.
    """

    SLOTS = 1 << 20
    MOST_IDS = 1 << 23

    def __init__(self, tokenizer: PreTokenizer):
        self.tokenizer = tokenizer
        self.clear()

    def clear(self) -> None:
        self.keys = np.zeros(self.SLOTS, np.uint64)
        self.at = np.zeros(self.SLOTS, np.int64)
        self.sizes = np.zeros(self.SLOTS, np.int64)
        self.ids = np.zeros(1 << 16, np.int32)
        self.used = 0

    def _add(self, found: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        total = int(sizes.sum())
        while self.used + total > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.used : self.used + total] = np.fromiter((i for f in found for i in f), np.int32, total)
        at = self.used + np.cumsum(sizes) - sizes
        self.used += total
        return at, sizes

    def lookup(self, chars, starts, ends, hashes) -> tuple[np.ndarray, np.ndarray]:
        """Where in ``ids`` each pre-token's ids are, and how many."""
        if self.used > self.MOST_IDS:
            self.clear()
        slots = (hashes & np.uint64(self.SLOTS - 1)).astype(np.int64)
        at, sizes = self.at[slots], self.sizes[slots]
        missed = np.flatnonzero(self.keys[slots] != hashes)
        if len(missed):
            new, first, inverse = np.unique(hashes[missed], return_index=True, return_inverse=True)
            first = missed[first]
            found = self.tokenizer.encode(self.tokenizer.pieces(chars, starts[first], ends[first]))
            new_at, new_sizes = self._add(found)
            at[missed], sizes[missed] = new_at[inverse], new_sizes[inverse]
            slots = (new & np.uint64(self.SLOTS - 1)).astype(np.int64)
            # One assignment through a single index keeps the three arrays in step.
            self.keys[slots] = new
            kept = self.keys[slots] == new
            self.at[slots[kept]], self.sizes[slots[kept]] = new_at[kept], new_sizes[kept]
        return at, sizes

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in a row, and the n + 1 bounds of each text's."""
        odd = {i: t for i, t in enumerate(texts) if self.tokenizer.irregular(t)}
        chars, starts, ends, first = self.tokenizer.split([("" if i in odd else t) for i, t in enumerate(texts)])
        at, sizes = self.lookup(chars, starts, ends, self.tokenizer.hashes(chars, starts, ends))
        done = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(at - done[:-1], sizes) + np.arange(done[-1])]
        bounds = done[first]
        if odd:
            parts = np.split(ids, bounds[1:-1])
            for i, encoded in zip(odd, self.tokenizer.encode(list(odd.values()))):
                parts[i] = np.array(encoded, np.int32)
            ids = np.concatenate(parts)
            bounds = np.concatenate([[0], np.cumsum([len(p) for p in parts])])
        return ids, bounds


def read_tokenizer(path: str) -> str:
    """The content of a tokenizer file, to be broadcast to the workers."""
    with open(path, encoding="utf-8") as file:
        return file.read()
