"""Toxicity scores from a learned lexicon, misspellings and context included.

Labelled texts give the lexicon: word stems, and whole words of up to three letters,
that occur almost only in toxic ones.  These and the stems' usual forms make a trie.
The trie is intersected with Levenshtein automata of distance one, so a word that is one
typo away from a listed form is found in the same single pass over its letters, unless
clean texts use that word too.  A window around each find tells quotation (inside quotes,
next to a reporting verb) from abuse, and a logistic model weighs the kinds of finds.  It
also learns from misspelled copies of the toxic texts, since real ones hold few typos.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .pretokens import LETTER, NUMBER, characters
from .tables import add_columns, column, documents, labelled_sample, stored, text_rows, with_columns
from .words import blocks

#: Verbs and nouns that report somebody else's words.
REPORTING = [
    "said", "says", "wrote", "writes", "called", "calls", "quoted", "quote", "cited", "word", "term",
    "sagte", "schrieb", "nannte", "zitat", "wort", "dit", "disait", "cite", "mot", "dijo", "escribe", "cita", "palabra",
]
#: Words on either side of a find that make up its context.
CONTEXT = 4
STEM_LENGTHS = range(4, 11)
FEATURES = ["direct", "quoted", "direct_typos", "quoted_typos", "any_direct", "density"]
LISTED_FINDS, TYPO_FINDS = [0, 1], [2, 3]

DEAD, START = 0, 1
NOTHING, TYPO, LISTED = 0, 1, 2


class LexiconAutomaton:
    """A trie of stems, forms and short words intersected with Levenshtein automata.

    States are sets of (trie node, edits so far) and are built when first reached.
    A stem accepts every word that begins with it; a form accepts words at most one
    insertion, deletion, substitution or swap of neighbours away; a short word accepts
    itself.  ``clean`` words are never taken for typos.
    """

    def __init__(self, stems: list[str], forms: list[str], short: list[str] = (), clean: list[str] = ()):
        self.children: list[dict[int, int]] = [{}]
        self.is_stem, self.is_form, self.is_short, self.is_clean = set(), set(), set(), set()
        letters = sorted({c for w in (*stems, *forms, *short, *clean) for c in w})
        self.symbols = np.zeros(0x110000, np.uint8 if len(letters) < 255 else np.uint16)
        self.symbols[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        lists = (stems, self.is_stem), (forms, self.is_form), (short, self.is_short), (clean, self.is_clean)
        for words, marked in lists:
            for word in words:
                node = 0
                for c in word:
                    symbol = int(self.symbols[ord(c)])
                    if symbol not in self.children[node]:
                        self.children[node][symbol] = len(self.children)
                        self.children.append({})
                    node = self.children[node][symbol]
                marked.add(node)
        self.width = len(letters) + 1
        # A node may wait for one letter, the first of two that were swapped.
        start = {0: 0} | {child: 1 for child in self.children[0].values()}
        self.sets: list[dict[int | tuple[int, int], int]] = [{}, start]
        self.known = {frozenset(): DEAD, frozenset(start.items()): START}
        self.accepts = [NOTHING, NOTHING]
        self.final = [True, False]
        self.next = np.full((1024, self.width), -1, np.int32)
        self.next[DEAD] = DEAD

    def _step(self, state: int, symbol: int) -> int:
        reached: dict[int | tuple[int, int], int] = {}

        def reach(node: int, edits: int) -> None:
            if edits < reached.get(node, 2):
                reached[node] = edits
                if not edits:
                    for child in self.children[node].values():  # a letter left out
                        reach(child, 1)

        for node, edits in self.sets[state].items():
            if isinstance(node, tuple):
                if node[1] == symbol:
                    reach(node[0], 1)
                continue
            if symbol in self.children[node]:
                reach(self.children[node][symbol], edits)
            if not edits:
                reach(node, 1)  # a letter too many
                for other, child in self.children[node].items():
                    reach(child, 1)  # another letter
                    if symbol in self.children[child]:
                        reached[self.children[child][symbol], other] = 1  # two swapped
        key = frozenset(reached.items())
        if key not in self.known:
            self.known[key] = len(self.sets)
            self.sets.append(reached)
            exact = {node for node, edits in reached.items() if not edits}
            self.final.append(bool(exact & self.is_stem))
            if exact & (self.is_stem | self.is_short):
                self.accepts.append(LISTED)
            else:
                near = not exact & self.is_clean and not self.is_form.isdisjoint(reached)
                self.accepts.append(TYPO if near else NOTHING)
            if len(self.sets) > len(self.next):
                self.next = np.concatenate([self.next, np.full_like(self.next, -1)])
        return self.known[key]

    def match(self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """NOTHING, TYPO or LISTED for each word chars[start:end]."""
        states = np.full(len(starts), START, np.int32)
        active, at = np.arange(len(starts)), 0
        while len(active):
            symbols = self.symbols[chars[starts[active] + at]]
            moved = self.next[states[active], symbols]
            if (moved < 0).any():
                new = moved < 0
                for state, symbol in set(zip(states[active[new]].tolist(), symbols[new].tolist())):
                    found = self._step(state, symbol)
                    self.next[state, symbol] = found
                moved = self.next[states[active], symbols]
            states[active] = moved
            at += 1
            active = active[~np.array(self.final)[moved] & (starts[active] + at < ends[active])]
        return np.array(self.accepts, np.int8)[states]


def find_terms(texts: list[str], automaton: LexiconAutomaton) -> np.ndarray:
    """The features of each text, one row for each."""
    kinds, lowered, *_ = characters()
    chars = lowered[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
    bounds = np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64)
    inside = np.zeros(len(chars) + 2, bool)
    inside[1:-1] = (kinds[chars] == LETTER) | (kinds[chars] == NUMBER)
    edge = np.zeros(len(chars) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    first = np.searchsorted(starts, bounds)
    found = automaton.match(chars, starts, ends)
    hits = np.flatnonzero(found)
    owner = np.searchsorted(first, hits, side="right") - 1

    opened = np.concatenate([[0], np.cumsum(np.isin(chars, [ord(c) for c in "“„«"]).astype(np.int32) - np.isin(chars, [ord(c) for c in "”»"]))])
    marks = np.concatenate([[0], np.cumsum(chars == ord('"'))])
    begin = bounds[owner]
    quoted = ((marks[starts[hits]] - marks[begin]) % 2 == 1) | (opened[starts[hits]] > opened[begin])
    for i in np.flatnonzero(~quoted):
        low, high = max(first[owner[i]], hits[i] - CONTEXT), min(first[owner[i] + 1], hits[i] + CONTEXT + 1)
        near = chars[starts[low] : ends[high - 1]].tobytes().decode("utf-32-le", "surrogatepass").split()
        quoted[i] = any(w.strip(".,:;!?") in _REPORTING for w in near)

    typo = found[hits] == TYPO
    n = len(texts)
    counts = [np.bincount(owner[kind], minlength=n) for kind in (~typo & ~quoted, ~typo & quoted, typo & ~quoted, typo & quoted)]
    density = (counts[0] + counts[2]) / np.maximum(1, np.diff(first))
    return np.stack([*map(np.log1p, counts), counts[0] + counts[2] > 0, np.minimum(1, 20 * density)], axis=1)


_REPORTING = frozenset(REPORTING)


@dataclass
class Lexicon:
    """What :class:`LexiconAutomaton` is built from."""

    stems: list[str]
    forms: list[str]
    short: list[str]
    clean: list[str]

    def automaton(self) -> LexiconAutomaton:
        return LexiconAutomaton(self.stems, self.forms, self.short, self.clean)


@dataclass
class ToxicityModel:
    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.bias, -30, 30)))


def _begins(word: Column) -> Column:
    """The stems a word has: its first letters, or for a short word all of it."""
    lengths = F.array(*map(F.lit, STEM_LENGTHS))
    return F.when(F.length(word) < STEM_LENGTHS[0], F.array(word)).otherwise(
        F.transform(lengths, lambda n: F.substring(word, F.lit(1), n))
    )


def _near_words(words: DataFrame, lexicon: Lexicon) -> list[str]:
    """Those of the words (column ``word``) that the lexicon takes for typos."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = column(batch, "word")
            if len(found):
                texts = found.to_pylist()
                ends = np.cumsum([len(t) for t in texts])
                chars = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
                near = automaton.match(chars, np.append(0, ends[:-1]), ends) == TYPO
                yield pa.RecordBatch.from_arrays([found.filter(pa.array(near))], names=["word"])

    return sorted(r.word for r in words.mapInArrow(run, "word string").collect())


def learn_lexicon(labelled: DataFrame, purity: float, support: float) -> Lexicon:
    """All terms of the labelled sample that are toxic enough.

    A stem is in at least the share ``support`` of the toxic texts, in four, and in so
    many that less than one stem would be in only toxic texts by chance; and of all texts
    with it the share ``purity`` is toxic.  Of nested stems the shortest one stays.  Words of up to three letters count whole.  Words of two or more clean texts
    are listed as clean if they are a typo away from a form.
    """
    n_toxic, n_texts = labelled.agg(F.count_if(F.col("toxic") == 1), F.count("*")).first()
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    texts = labelled.select("toxic", F.filter(words, lambda w: w.rlike(r"^\p{L}+$|^.{4}")).alias("words"))

    def counted(label: int, name: str) -> DataFrame:
        begins = F.array_distinct(F.flatten(F.transform("words", _begins)))
        stems = texts.where(F.col("toxic") == label).select(F.explode(begins).alias("stem"))
        return stems.groupBy("stem").agg(F.count("*").alias(name))

    toxic = stored(counted(1, "bad"), "stems")
    chance = math.log(max(1, toxic.count())) / math.log((n_texts + 1) / (n_toxic + 0.5))
    least = max(4, support * n_toxic, chance)
    known = toxic.where(F.col("bad") >= least).join(counted(0, "good"), "stem", "left").withColumn("good", F.coalesce("good", F.lit(0)))
    pure = known.where(F.col("bad") >= purity * (F.col("bad") + F.col("good"))).select("stem")
    every = {r.stem for r in pure.collect()}  # each is in a hundredth of a bounded sample
    short = sorted(s for s in every if len(s) < STEM_LENGTHS[0])
    nested = (any(s[:n] in every for n in range(STEM_LENGTHS[0], len(s))) for s in sorted(every))
    stems = [s for s, inside in zip(sorted(every), nested) if len(s) >= STEM_LENGTHS[0] and not inside]
    if not stems:
        return Lexicon([], [], short, [])

    def usual(label: int, times: float) -> DataFrame:
        found = texts.where(F.col("toxic") == label).select(F.explode("words").alias("word")).where(F.length("word") >= 4)
        return found.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= times)

    listed = F.split(F.lit(" ".join(stems)), " ")
    forms = usual(1, least).where((F.length("word") >= 5) & F.arrays_overlap(_begins(F.col("word")), listed))
    lexicon = Lexicon(stems, sorted(r.word for r in forms.collect()), short, [])
    lexicon.clean = _near_words(usual(0, 2).select("word"), lexicon)
    return lexicon


def with_misspelled(features: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows again, and those of toxic texts with finds as if each find had a typo."""
    copies = features[(toxic == 1) & features[:, LISTED_FINDS].any(axis=1)].copy()
    copies[:, TYPO_FINDS] = np.log1p(np.expm1(copies[:, TYPO_FINDS]) + np.expm1(copies[:, LISTED_FINDS]))
    copies[:, LISTED_FINDS] = 0
    return np.concatenate([features, copies]), np.concatenate([toxic, np.ones(len(copies))])


def _fit(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([penalty] * (x.shape[1] - 1) + [1e-3])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights[:-1], float(weights[-1])


def train_toxicity(
    labelled: DataFrame, most_rows: int = 10_000, purity: float = 0.9, support: float = 0.01
) -> ToxicityModel:
    """Learn from rows with ``text`` and ``toxic`` (0 or 1); null labels are left out.

    At most ``most_rows`` rows are used, picked evenly by a hash of the text.  Without
    any toxic rows the model scores every text alike, by the share of toxic rows.
    """
    rows = labelled.where("toxic is not null and text is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    rows = rows.withColumn("row_id", F.xxhash64("text", "toxic")).dropDuplicates(["row_id"])
    sample = stored(rows.orderBy("row_id").limit(most_rows), "labelled")
    lexicon = learn_lexicon(sample, purity, support)
    names = ", ".join(f"{n} double" for n in FEATURES)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for block in blocks(batches):
            found = find_terms(column(block, "text").to_pylist(), automaton)
            yield pa.RecordBatch.from_arrays([column(block, "toxic"), *map(pa.array, found.T)], names=["toxic", *FEATURES])

    table = sample.select("text", "toxic").mapInArrow(features, f"toxic int, {names}").toArrow()
    x = np.stack([table.column(n).to_numpy() for n in FEATURES], axis=1)
    known = with_misspelled(x, table.column("toxic").to_numpy().astype(float))
    weights, bias = _fit(*known) if len(x) else (np.zeros(len(FEATURES)), 0.0)
    return ToxicityModel(lexicon, weights, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5) to every row.

    Only the text counts.  Null and empty texts score like a text without any find.
    Input columns with one of the new names are replaced.
    """

    def run(schema):
        def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            automaton = model.lexicon.automaton()
            for block in blocks(batches):
                scores = model.scores(find_terms(column(block, "text").fill_null("").to_pylist(), automaton))
                yield with_columns(block, {"score": scores, "predicted": (scores >= 0.5).astype(np.int32)}, schema)

        return score

    return add_columns(text_rows(docs, text), run, "score double, predicted int", text)


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by their id, that no model learns from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def toxicity_model(docs: DataFrame, labels: DataFrame, most_rows: int = 10_000) -> ToxicityModel:
    """The model learnt from at most ``most_rows`` labelled documents that are not held out."""
    known = labels.where(~is_held_out() & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    return train_toxicity(labelled_sample(docs, known, most_rows), most_rows)


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is toxic, by a model learnt from the labelled ones."""
    docs = documents(spark, root).select("doc_id", "text")
    scored = score_toxicity(docs, toxicity_model(docs, read_table(spark, root, "labels")))
    return scored.select("doc_id", F.coalesce(is_held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
