"""Text quality on an ordered scale, by cumulative-link regression.

Ratings are grades 0, 1, ... in order.  One set of weights over hashed text features
gives each text a position; ordered thresholds cut the positions into grades.  The
chance of a grade of at least k is the logistic function of the position minus the
k-th threshold, so all grades share what is learnt about words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .tables import add_columns, column, documents, labelled_sample, stored, text_rows, with_columns
from .toxicity import is_held_out
from .words import Words, blocks, is_alphanumeric, is_blank_separated

#: Hash slots of the text features, as a power of two.
FEATURE_BITS = 18


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, slot and value of every feature: words, and the marks around them.

    Values are square roots of counts, scaled to length one for each text.
    """
    plain, marked = Words(texts, is_alphanumeric()), Words(texts, is_blank_separated())
    # What stands at the end of a blank-separated word tells lists, code and junk apart.
    tails = marked.data[marked.end - 1].astype(np.uint64) << np.uint64(8) | marked.data[np.maximum(marked.end - 2, 0)]
    rows = np.concatenate([np.repeat(np.arange(len(texts)), w.counts()) for w in (plain, marked)])
    slots = np.concatenate([
        plain.hashes(lower=True) >> np.uint64(64 - FEATURE_BITS),
        tails * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - FEATURE_BITS),
    ])
    cells, counts = np.unique(rows.astype(np.uint64) << np.uint64(FEATURE_BITS) | slots, return_counts=True)
    rows, values = (cells >> np.uint64(FEATURE_BITS)).astype(np.int64), np.sqrt(counts)
    norms = np.sqrt(np.bincount(rows, counts, minlength=len(texts)))
    return rows, (cells & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int64), values / norms[rows]


@dataclass
class OrdinalModel:
    """``weights`` by feature slot; ``thresholds`` ascending, one less than grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: pa.Array) -> np.ndarray:
        """The chance of a grade of at least 1, 2, ... for each text."""
        rows, slots, values = features(texts)
        position = np.bincount(rows, self.weights[slots] * values, minlength=len(texts))
        return _logistic(position[:, None] - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_ordinal(
    rows: np.ndarray, slots: np.ndarray, values: np.ndarray, grades: np.ndarray, n_grades: int,
    steps: int = 200, rate: float = 0.2, penalty: float = 1e-4,
) -> OrdinalModel:
    """Maximum likelihood by Adam; thresholds stay ordered as sums of positive gaps."""
    n, size = len(grades), 1 << FEATURE_BITS
    used, slots = np.unique(slots, return_inverse=True)
    shares = np.clip([(grades >= k).mean() for k in range(1, n_grades)], 0.01, 0.99)
    start = np.maximum.accumulate(-np.log(shares / (1 - shares)) + 1e-3 * np.arange(n_grades - 1))
    x = np.concatenate([np.zeros(len(used)), start[:1], np.log(np.maximum(1e-3, np.diff(start)))])
    first, second = np.zeros_like(x), np.zeros_like(x)
    own, everyone = grades.astype(int), np.arange(n)
    for step in range(1, steps + 1):
        weights, gaps = x[: len(used)], np.exp(np.clip(x[len(used) + 1 :], -10, 5))
        thresholds = np.concatenate([[-np.inf], x[len(used)] + np.concatenate([[0], np.cumsum(gaps)]), [np.inf]])
        position = np.bincount(rows, weights[slots] * values, minlength=n)
        # P(grade) = F(upper - position) - F(lower - position)
        upper, lower = (_logistic(np.clip(thresholds[own + i] - position, -30, 30)) for i in (1, 0))
        chance = np.maximum(upper - lower, 1e-9)
        du, dl = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        slope = np.zeros((n, n_grades + 1))
        slope[everyone, own + 1] -= du
        slope[everyone, own] += dl
        by_threshold = slope.mean(axis=0)[1:-1]
        gradient = np.concatenate([
            np.bincount(slots, ((du - dl) / n)[rows] * values, minlength=len(used)) + penalty * weights,
            [by_threshold.sum()],
            [by_threshold[i + 1 :].sum() * gaps[i] for i in range(n_grades - 2)],
        ])
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        x -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(size)
    weights[used] = x[: len(used)]
    gaps = np.exp(np.clip(x[len(used) + 1 :], -10, 5))
    return OrdinalModel(weights, x[len(used)] + np.concatenate([[0], np.cumsum(gaps)]))


def train_quality(rated: DataFrame, n_grades: int, most_rows: int = 8_000) -> OrdinalModel:
    """Learn from ``text`` and ``grade`` (0 to ``n_grades`` - 1); null grades are left out.

    At most ``most_rows`` rows are used, picked evenly by a hash of the text.  Without
    any ratings every text gets the same chances.
    """
    known = rated.where("grade is not null").select(F.col("text").cast("string").alias("text"), F.col("grade").cast("int").alias("grade"))
    sample = stored(known.orderBy(F.xxhash64("text", "grade")).limit(most_rows), "ratings")

    def table(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches):
            rows, slots, values = features(column(block, "text"))
            bounds = np.searchsorted(rows, np.arange(block.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(bounds, pa.array(v)) for v in (slots.astype(np.int32), values.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([column(block, "grade"), *lists], names=["grade", "slots", "values"])

    found = sample.mapInArrow(table, "grade int, slots array<int>, values array<float>").toArrow().combine_chunks()
    if not found.num_rows:
        return OrdinalModel(np.zeros(1 << FEATURE_BITS), np.zeros(n_grades - 1))
    slots, values = column(found, "slots"), column(found, "values")
    rows = np.repeat(np.arange(found.num_rows), slots.value_lengths().to_numpy())
    return fit_ordinal(
        rows, slots.flatten().to_numpy(), values.flatten().to_numpy(), column(found, "grade").to_numpy(), n_grades
    )


def grade_texts(docs: DataFrame, model: OrdinalModel, least: int = 1, text: str = "text") -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of a grade of at least ``least``)
    and ``keep`` (where that is 0.5 or more) to every row.

    Null and empty texts have no features and get the model's plain chances.  Rows keep
    their other columns, but those with one of the new names are replaced.
    """

    def run(schema):
        def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches):
                tails = model.tails(column(block, "text"))
                tail = tails[:, least - 1]
                yield with_columns(block, {"expected_grade": tails.sum(axis=1), "tail_probability": tail, "keep": tail >= 0.5}, schema)

        return grade

    return add_columns(text_rows(docs, text), run, "expected_grade double, tail_probability double, keep boolean", text)


def document_quality(spark: SparkSession, root: str, most_rows: int = 8_000) -> DataFrame:
    """Expected grade of each document: 0 poor, 1 well written but toxic, 2 good.

    Learnt from at most ``most_rows`` labelled documents that are not held out; ``keep`` marks those that
    are more likely than not to be well written."""
    docs = documents(spark, root).select("doc_id", "text")
    labels = read_table(spark, root, "labels").where(~is_held_out() & F.col("quality").isNotNull())
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    rated = labelled_sample(docs, labels.select("doc_id", grade.alias("grade")), most_rows)
    graded = grade_texts(docs, train_quality(rated, 3, most_rows))
    return graded.drop("text").withColumn("held_out", F.coalesce(is_held_out(), F.lit(False)))
