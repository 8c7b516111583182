"""Quality grades of documents by ordinal regression on hashed text.

A cumulative-link model gives every word a weight that all grades share, and orders the grades
by thresholds on the sum: P(grade >= k) = sigmoid(sum of weights - threshold k).  Next to its
words and their beginnings, a document has features for its style: how often it repeats itself, and its shares of
capitals and of characters that are neither letters nor spaces.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallybook.llm.words import groups, split_words

SLOTS = 1 << 18
_STYLES = 3 * 32  # the first slots: three measures in 32 steps
STEM_BYTES = 5  # words also count by their beginning, which compounds and inflections share
LEAST_DOCUMENTS = 5  # a feature in fewer rated documents gets no weight
LEAST_CHI_SQUARE = 20.0  # nor does one that is spread over the grades about as by chance
SAMPLE_ROWS = 10_000


@dataclass(frozen=True)
class GradeModel:
    weights: np.ndarray  # by slot
    thresholds: np.ndarray  # ascending; grade k or more lies above thresholds[k - 1]


def _features(texts: pa.Array) -> Iterator[np.ndarray]:
    """Distinct slots of each text."""
    words = split_words(texts, lower=True, letters=True)
    slot = lambda x: (x % np.uint64(SLOTS - _STYLES)).astype(np.int32) + _STYLES
    slots, stems = slot(words.hash), slot(~words.beginnings(STEM_BYTES))
    capitals = np.concatenate([[0], np.cumsum((words.data >= 65) & (words.data <= 90))])
    is_mark = (words.data > 32) & (words.data < 128) & ~((words.data | 32) >= 97) | (words.data > 122) & (words.data < 128)
    marks = np.concatenate([[0], np.cumsum(is_mark)])
    sizes = np.concatenate([[0], np.cumsum([len(x.as_buffer()) if x.is_valid else 0 for x in texts.cast(pa.large_binary())])])
    for k, (a, b) in enumerate(zip(words.first[:-1], words.first[1:], strict=True)):
        own = np.unique(slots[a:b])
        size = max(1, sizes[k + 1] - sizes[k])
        shares = [1 - len(own) / max(1, b - a)]
        shares += [(x[sizes[k + 1]] - x[sizes[k]]) / size for x in (capitals, marks)]
        # A share counts on a scale that is fine near zero, where ordinary texts lie.
        # Each step up to the share is a feature, so that neighbouring shares are judged alike.
        steps = [np.arange(32 * n, 32 * n + 1 + min(31, int(31 * share**0.5)), dtype=np.int32) for n, share in enumerate(shares)]
        yield np.concatenate([*steps, own, np.unique(stems[a:b])]) if b > a else own


def _rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in groups(batch, "text"):
            slots = pa.array([x.tobytes() for x in _features(part.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([part.column("grade"), slots], ["grade", "slots"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _telling(counts: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Features whose documents are spread over the grades otherwise than all documents are."""
    total = counts.sum(axis=0)
    expected = np.maximum(total * (share / max(1, share.sum()))[:, None], 1e-9)
    return (total >= LEAST_DOCUMENTS) & (((counts - expected) ** 2 / expected).sum(axis=0) >= LEAST_CHI_SQUARE)


def fit(grades: np.ndarray, slots: list[np.ndarray], levels: int, rounds: int = 150, penalty: float = 1e-4) -> GradeModel:
    """Maximum-likelihood weights and thresholds; every grade counts alike, however rare."""
    joined = lambda rows: np.concatenate([*rows, np.zeros(0, np.int32)])
    counts = [np.bincount(joined([x for x, g in zip(slots, grades, strict=True) if g == k]), minlength=SLOTS) for k in range(levels)]
    share = np.bincount(grades, minlength=levels)
    telling = _telling(np.array(counts), share)
    slots = [x[telling[x]] for x in slots]
    flat = joined(slots)
    row = np.repeat(np.arange(len(slots), dtype=np.int32), [len(x) for x in slots])
    used, flat = np.unique(flat, return_inverse=True)
    weight = (1 / np.maximum(share, 1))[grades] / max(1, (share > 0).sum())

    w, t = np.zeros(len(used)), np.linspace(-1, 1, levels - 1)
    moments = [np.zeros((2, len(used))), np.zeros((2, levels - 1))]
    reached = grades[:, None] >= np.arange(levels)  # column k: grade k or more
    for step in range(1, rounds + 1):
        score = np.bincount(row, w[flat], minlength=len(slots))
        above = np.column_stack([np.ones(len(slots)), _sigmoid(score[:, None] - t), np.zeros(len(slots))])
        at = np.arange(len(slots))
        upper, lower = above[at, grades], above[at, grades + 1]
        chance = np.maximum(upper - lower, 1e-9)
        # d log P(grade) / d score, and its parts for the two thresholds around the grade.
        up, down = upper * (1 - upper) / chance * weight, lower * (1 - lower) / chance * weight
        slope = np.zeros(levels + 1)
        slope += np.bincount(grades, up, minlength=levels + 1)
        slope -= np.bincount(grades + 1, down, minlength=levels + 1)
        gradients = [penalty * w - np.bincount(flat, (up - down)[row], minlength=len(used)), slope[1:levels]]
        for x, g, m in zip((w, t), gradients, moments, strict=True):
            m[0] += 0.1 * (g - m[0])
            m[1] += 0.01 * (g * g - m[1])
            x -= 0.1 * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-6)
        t.sort()
    weights = np.zeros(SLOTS, dtype=np.float32)
    weights[used] = w
    return GradeModel(weights, t)


def fit_grades(docs: DataFrame, ratings: DataFrame, levels: int, sample_rows: int = SAMPLE_ROWS) -> GradeModel:
    """Fit a model to rated documents.

    ``ratings`` has ``doc_id`` and ``grade`` (0 to ``levels`` - 1; other grades are ignored).  At
    most ``sample_rows`` documents take part, chosen by a hash of their id; their features, a few
    kilobytes each, are fitted on the driver.  If a document has several ratings, the lowest counts.
    Without ratings every weight is zero.
    """
    usable = ratings.filter(F.col("doc_id").isNotNull() & F.col("grade").between(0, levels - 1))
    chosen = usable.groupBy("doc_id").agg(F.min("grade").cast("int").alias("grade")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("grade", "text").mapInArrow(_rated, "grade int, slots binary").toArrow()
    slots = [np.frombuffer(x.as_py(), dtype=np.int32) for x in rows.column("slots")]
    return fit(rows.column("grade").to_numpy().astype(np.int64), slots, levels)


def grade_documents(docs: DataFrame, model: GradeModel) -> DataFrame:
    """Expected grade and tail probabilities of every document.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  A null text or one
    without letters has no features and gets the grade that the thresholds alone imply.

    Returns one row per row of ``docs``: ``doc_id, expected_grade, at_least``, where
    ``at_least[k]`` is the probability of grade k + 1 or more.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch, "text"):
                score = np.array([model.weights[x].sum(dtype=np.float64) for x in _features(part.column("text"))])
                tails = _sigmoid(score[:, None] - model.thresholds)
                lists = pa.array(list(tails), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(tails.sum(axis=1)), lists], ["doc_id", "expected_grade", "at_least"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, expected_grade double, at_least array<double>")


def keep_graded(docs: DataFrame, model: GradeModel, grade: int, least: float) -> DataFrame:
    """The rows of ``docs``, all columns, whose probability of ``grade`` or more is at least ``least``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in groups(batch, "text"):
                score = np.array([model.weights[x].sum(dtype=np.float64) for x in _features(part.column("text"))])
                yield part.filter(pa.array(_sigmoid(score - model.thresholds[grade - 1]) >= least))

    return docs.mapInArrow(run, docs.schema)


# Grades made of two yes-or-no ratings: harmful documents below poor ones, good ones on top.
HARMFUL, POOR, GOOD = 0, 1, 2


def combined_grade(quality: Column, toxic: Column) -> Column:
    """One grade of the ratings ``quality`` and ``toxic`` (0 or 1); null if neither tells."""
    return F.when(toxic == 1, HARMFUL).when(quality == 0, POOR).when(quality == 1, GOOD)
