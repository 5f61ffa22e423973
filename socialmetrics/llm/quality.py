"""Grade documents with an ordinal regression on graded ratings.

A text is described by hashed features: its words, their shapes (capitals,
marks, digits) and how often a word repeats the one before it. One vector of
weights gives each text a position on a line, shared by all grades, and ordered
thresholds cut the line into grades (a cumulative logit model). From it follow
the expected grade and the probability of reaching a given grade.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmetrics.llm.shared import add_columns, labelled_sample

#: Hashed features; also the length of the weight vector.
FEATURES = 1 << 16
#: Labelled documents that the model is fitted on, at most.
SAMPLE = 3000
#: Letters of the longest texts among them; their features go to the driver.
LONGEST = 50_000
STEPS = 150
RIDGE = 1e-5
#: Words whose weight a task keeps before it starts anew.
KNOWN = 500_000

REPEAT = zlib.crc32(b"repeats the word before") % FEATURES
LETTERS, DIGITS = re.compile(r"[^\W\d_]+"), re.compile(r"\d+")
SAME = re.compile(r"([^Xx9])\1+")


def shape(word: str) -> str:
    """``x`` for letters, ``X`` for capitals, ``9`` for digits, marks once."""
    word = LETTERS.sub(lambda run: "X" if run[0].isupper() else "x", word)
    return SAME.sub(r"\1", DIGITS.sub("9", word))[:8]


def word_features(word: str) -> tuple[int, int]:
    return (
        zlib.crc32(b"w" + word.lower().encode("utf-8", "replace")) % FEATURES,
        zlib.crc32(b"s" + shape(word).encode("utf-8", "replace")) % FEATURES,
    )


def features(text: str | None) -> dict[int, float]:
    """Each feature's share of the words of a text; none for an empty one."""
    words = (text or "").split()
    counts: Counter = Counter()
    for word, n in Counter(words).items():
        for feature in word_features(word):
            counts[feature] += n
    counts[REPEAT] += sum(map(eq, words, words[1:]))
    return {feature: n / len(words) for feature, n in counts.items() if n}


@dataclass(frozen=True)
class GradeModel:
    """Shared weights, and one threshold between each grade and the next."""

    weights: np.ndarray
    thresholds: np.ndarray

    def reaches(self, position: float) -> np.ndarray:
        """Probability of grade 1 or more, 2 or more, and so on."""
        return _logistic(position - self.thresholds)


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_grades(texts: list[dict[int, float]], grades: np.ndarray, n_grades: int) -> GradeModel:
    """Fit by gradient steps of adapted size (Adam) on the penalised likelihood.

    Thresholds are a first one and positive distances, so they stay in order.
    """
    rows = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    columns = np.fromiter((feature for text in texts for feature in text), np.int64, len(rows))
    values = np.fromiter((share for text in texts for share in text.values()), np.float64, len(rows))
    weights = np.zeros(FEATURES + n_grades - 1)  # then the first threshold and the logarithms of distances
    first, second = np.zeros_like(weights), np.zeros_like(weights)

    def thresholds() -> np.ndarray:
        tail = weights[FEATURES:]
        return tail[0] + np.r_[0, np.exp(tail[1:]).cumsum()]

    for step in range(1, STEPS + 1):
        position = np.bincount(rows, weights[columns] * values, len(texts))
        passed = np.c_[np.ones(len(texts)), _logistic(position[:, None] - thresholds()), np.zeros(len(texts))]
        slope = passed * (1 - passed)
        own = np.arange(len(texts))
        likelihood = np.maximum(passed[own, grades] - passed[own, grades + 1], 1e-12)
        lower, upper = slope[own, grades] / likelihood, slope[own, grades + 1] / likelihood
        pull = (lower - upper) / len(texts)  # derivative of the log-likelihood by position
        by_threshold = np.zeros(n_grades - 1)
        np.add.at(by_threshold, grades[grades > 0] - 1, -lower[grades > 0] / len(texts))
        np.add.at(by_threshold, grades[grades < n_grades - 1], upper[grades < n_grades - 1] / len(texts))
        after = by_threshold[::-1].cumsum()[::-1]
        gradient = np.r_[
            np.bincount(columns, pull[rows] * values, FEATURES) - RIDGE * weights[:FEATURES],
            after[0],
            after[1:] * np.exp(weights[FEATURES + 1 :]),
        ]
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient**2
        weights += 0.3 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return GradeModel(weights[:FEATURES].astype(np.float32), thresholds())


def train_grades(docs: DataFrame, ratings: DataFrame, sample: int = SAMPLE) -> GradeModel:
    """Fit on the texts of at most ``sample`` rated documents.

    ``ratings`` has ``doc_id`` and ``grade``, an integer from 0 up; rows with a NULL
    are left out. If all have one grade, every text gets it. Without any, a text
    reaches grade 1 with probability 0.5.
    """
    rated = labelled_sample(docs, ratings.where("grade is not null").select("doc_id", "grade"), sample)
    rated = rated.where(F.coalesce(F.length("text"), F.lit(0)) <= LONGEST)

    def make():
        def describe(texts):
            found = [features(text) for text in texts]
            return [list(one) for one in found], [list(one.values()) for one in found]

        return describe

    rows = add_columns(rated, make, "features array<int>, shares array<float>", ["text"])
    table = rows.select("features", "shares", "grade").toArrow()
    grades = table["grade"].to_numpy().astype(np.int64)
    if len(np.unique(grades)) < 2:
        highest = grades.max(initial=0)
        known = np.where(np.arange(max(1, highest)) < highest, -40.0, 40.0)  # reached for certain, or never
        return GradeModel(np.zeros(FEATURES, np.float32), known if len(grades) else np.zeros(1))
    texts = [dict(zip(a, b)) for a, b in zip(table["features"].to_pylist(), table["shares"].to_pylist())]
    return fit_grades(texts, grades, int(grades.max()) + 1)


class WordWeights(dict):
    """The summed weights of a word's features, kept once computed."""

    def __init__(self, weights: np.ndarray):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= KNOWN:
            self.clear()
        self[word] = weight = float(sum(self.weights[feature] for feature in word_features(word)))
        return weight


def with_grades(docs: DataFrame, model: GradeModel) -> DataFrame:
    """``docs`` with a struct ``graded``: ``expected_grade``, and ``reaches``, the
    probabilities of grade 1 or more, 2 or more, and so on. NULL and empty texts
    stand at position 0 of the model's line. A column ``graded`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        weight = WordWeights(model.weights).__getitem__
        repeat = float(model.weights[REPEAT])

        def grade(text: str | None) -> dict:
            words = (text or "").split()
            total = sum(map(weight, words)) + repeat * sum(map(eq, words, words[1:]))
            reaches = model.reaches(total / max(1, len(words)))
            return {"expected_grade": float(reaches.sum()), "reaches": reaches.tolist()}

        return lambda texts: (list(map(grade, texts)),)

    return add_columns(docs.drop("graded"), make, "graded struct<expected_grade: double, reaches: array<double>>", ["text"])


def grade_documents(docs: DataFrame, ratings: DataFrame, least: int = 1, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``expected_grade``, ``tail_probability`` (of grade ``least`` or
    more) and ``kept`` (that probability is 0.5 or more) per document. An empty
    table gives an empty result; repeated rows give repeated rows."""
    graded = with_grades(docs.select("doc_id", "text"), train_grades(docs, ratings, sample))
    tail = F.col("graded.reaches")[least - 1]
    return graded.select("doc_id", "graded.expected_grade", tail.alias("tail_probability"), (tail >= 0.5).alias("kept"))


def without_poor_documents(docs: DataFrame, ratings: DataFrame, least: int = 1, sample: int = SAMPLE) -> DataFrame:
    """The documents likelier than not to reach grade ``least``, with all their columns.

    NULL and empty texts are judged as the model's middle position. Repeated rows all
    stay or all go; an empty table gives an empty result.
    """
    whole = docs.select(F.struct("*").alias("doc"), "text")
    return with_grades(whole, train_grades(docs, ratings, sample)).where(F.col("graded.reaches")[least - 1] >= 0.5).select("doc.*")
