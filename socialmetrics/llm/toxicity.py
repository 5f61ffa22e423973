"""Find toxic passages as maximum-scoring segments of a text.

Every word has a score: the logarithm of its odds in toxic against other
documents, with the word frequencies of the whole corpus as Dirichlet prior, so
rare words need evidence. Other words cost a little. One linear scan finds all
maximal segments of positive total. How high a segment scores by chance in a
clean text of the same length follows an extreme-value distribution, and so do
the best segments of toxic texts; both turn the best segment of a text into the
probability that it is toxic.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from socialmetrics.llm.shared import add_columns, labelled_sample, words

#: Labelled documents that scores are learnt from, at most.
SAMPLE = 8000
#: Bytes of the word beginnings that stand in for words too rare to score.
BEGINNINGS = (6, 5, 4)
#: Weight of the prior, in words per class.
PRIOR_WORDS = 10_000.0
#: Standard errors by which log-odds must differ from 0 to count.
EVIDENCE = 4.0
#: Least log-odds that count, whatever the evidence.
LEAST = 2.5
#: What a word without evidence costs, so that a segment ends.
COST = 0.05
#: Chance segments per text below which a passage is reported.
SIGNIFICANT = 0.001
KNOWN = 500_000


def terms(word: bytes) -> list[bytes]:
    """A word and its beginnings, the most specific first."""
    return [word + b"$", *[word[:n] for n in BEGINNINGS if len(word) >= n]]


@dataclass(frozen=True)
class ToxicityModel:
    """Scores by term, and the extreme-value parameters of clean texts."""

    scores: dict[bytes, float]
    decay: float  # how fast high scores become rare in clean texts
    rate: float  # segments per word of clean texts
    centre: float  # of the logarithm of the best score in toxic texts
    width: float
    clean_odds: float


class WordScores(dict):
    """A word's score by its most specific term with evidence, else 0."""

    def __init__(self, scores: dict[bytes, float]):
        super().__init__()
        self.scores = scores

    def __missing__(self, word: bytes) -> float:
        if len(self) >= KNOWN:
            self.clear()
        self[word] = score = next((self.scores[term] for term in terms(word) if term in self.scores), 0.0)
        return score


def maximal_segments(scored: list[tuple[int, float]], cost: float = COST) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (start, end, score) of a text in linear time.

    ``scored`` has the position and score of the words with evidence, in order;
    every word between them costs ``cost``. Segments are disjoint, and none can be
    made longer or shorter without losing score.
    """
    # of each candidate: start, end, sum up to its start, sum up to its end, and the
    # last candidate before it with a smaller sum up to its start
    found: list[tuple[int, int, float, float, int]] = []
    total, at = 0.0, 0
    for position, score in scored:
        total -= (position - at) * cost
        at = position + 1
        if score <= 0:
            total += score
            continue
        start, left, total, k = position, total, total + score, len(found) - 1
        while True:
            while k >= 0 and found[k][2] >= left:  # what lies between is never looked at again
                k = found[k][4]
            if k < 0 or found[k][3] >= total:
                break
            start, _, left, _, before = found[k]
            del found[k:]
            k = before
        found.append((start, at, left, total, k))
    return [(start, end, right - left) for start, end, left, right, _ in found]


def segments_of(text_words: list[bytes], scores: WordScores) -> list[tuple[int, int, float]]:
    values = map(scores.__getitem__, text_words)
    return maximal_segments([(position, value) for position, value in enumerate(values) if value])


def _distinct_contexts(docs: DataFrame) -> DataFrame:
    """Each word once for every pair of neighbours it has among texts of the same
    label. Copies of a text and repeated words thus add no evidence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = set()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                around = [b"", *words(text), b""]
                seen.update(
                    (word, toxic, zlib.crc32(after, zlib.crc32(before)))
                    for before, word, after in zip(around, around[1:], around[2:])
                )
            rows = list(zip(*seen)) or [[], [], []]
            arrays = [pa.array(rows[0], pa.binary()).cast(pa.string()), pa.array(rows[1], pa.int32()), pa.array(rows[2], pa.int64())]
            yield pa.RecordBatch.from_arrays(arrays, names=["text", "toxic", "around"])

    return docs.select("text", "toxic").mapInArrow(run, "text string, toxic int, around bigint").distinct()


def _count_terms(docs: DataFrame, wanted=None) -> DataFrame:
    """Occurrences of each term by ``toxic``; only of ``wanted`` ones if given."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keep = None if wanted is None else wanted.value
        for batch in batches:
            by_label: dict = {}
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                by_label.setdefault(toxic, Counter()).update(words(text))
            for toxic, counts in by_label.items():
                sums: Counter = Counter()
                for word, n in counts.items():
                    for term in terms(word):
                        if keep is None or term in keep:
                            sums[term] += n
                sums[b""] = sum(counts.values())
                columns = [list(sums), [toxic] * len(sums), list(sums.values())]
                types = [pa.binary(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(values, kind) for values, kind in zip(columns, types)], names=["term", "toxic", "n"]
                )

    return docs.mapInArrow(run, "term binary, toxic int, n bigint").groupBy("term", "toxic").agg(F.sum("n").alias("n"))


def train_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn from the texts of at most ``sample`` documents labelled 0 or 1 in
    ``labels.toxic``; the prior counts the words of all ``docs``. Without documents of
    both kinds nothing can be learnt, and every text scores 0."""
    spark = docs.sparkSession
    labels = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int"))
    texts = labelled_sample(docs, labels, sample)
    by_class = _count_terms(_distinct_contexts(texts)).groupBy("term").pivot("toxic", [0, 1]).sum("n").na.fill(0)
    by_class = by_class.withColumnsRenamed({"0": "clean", "1": "toxic"})
    n_clean, n_toxic = (by_class.where(F.length("term") == 0).select("clean", "toxic").first() or (0, 0))[:2]
    if not n_clean or not n_toxic:
        return ToxicityModel({}, 1.0, 1.0, 0.0, 1.0, math.inf)
    # Without a prior, a term's evidence can only be larger: what fails here fails anyway.
    odds = F.log((F.col("toxic") + 0.5) / n_toxic) - F.log((F.col("clean") + 0.5) / n_clean)
    error = F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("clean") + 0.5))
    likely = by_class.where((F.length("term") > 0) & (F.abs(odds) >= F.greatest(F.lit(LEAST), EVIDENCE * error))).toPandas()
    rows = {bytes(term): (clean, toxic) for term, clean, toxic in likely.itertuples(index=False)}
    everywhere = _count_terms(docs.select("text", F.lit(0).alias("toxic")), spark.sparkContext.broadcast(frozenset(rows)))
    background = {bytes(row.term): row.n for row in everywhere.collect()}
    all_words = background.get(b"", 1)

    scores, chance = {}, {}
    for term, (clean, toxic) in rows.items():
        prior = PRIOR_WORDS * max(background.get(term, 0), 1) / all_words
        a, b = toxic + prior, clean + prior
        odds_ratio = math.log(a / (n_toxic + PRIOR_WORDS - a)) - math.log(b / (n_clean + PRIOR_WORDS - b))
        if abs(odds_ratio) >= max(LEAST, EVIDENCE * math.sqrt(1 / a + 1 / b)):
            scores[term] = odds_ratio
            chance[term] = b / (n_clean + PRIOR_WORDS)
    decay = _decay(np.array(list(scores.values())), np.array(list(chance.values())))
    scanned = with_segments(texts, ToxicityModel(scores, decay, 1.0, 0.0, 1.0, 1.0))
    height = F.log1p("best")
    n, n_words, hits, _, _ = _summary(scanned.where("toxic = 0"), height)
    n_toxic, _, _, mean, spread = _summary(scanned.where("toxic = 1 and best > 0"), height)
    width = max(0.1, (spread or 0.0) * math.sqrt(6) / math.pi)  # moments of the extreme-value distribution
    centre = (mean or 1.0) - 0.5772 * width
    return ToxicityModel(scores, decay, (hits + 0.5) / (n_words + 1), centre, width, n / max(n_toxic, 1))


def _summary(scanned: DataFrame, height: Column):
    hits = F.count_if(F.col("best") > 0)
    return scanned.agg(F.count("*"), F.coalesce(F.sum("n_words"), F.lit(0)), hits, F.avg(height), F.stddev(height)).first()


def _decay(scores: np.ndarray, chance: np.ndarray) -> float:
    """The positive root of the mean of exp(x * score) = 1 over clean words."""
    low, high = 0.01, 10.0
    rest = max(0.0, 1 - chance.sum())
    for _ in range(60):
        middle = (low + high) / 2
        mean = (chance * np.exp(np.minimum(middle * scores, 500))).sum() + rest * math.exp(-middle * COST)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def with_segments(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with ``n_words``, ``best`` (the highest segment score, or 0) and
    ``passages``: first word, word after the last, and score of each passage that
    a clean text of this length would hold by chance less than 0.001 times."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        model = shared.value
        scores = WordScores(model.scores)

        def scan(texts):
            sizes, best, passages = [], [], []
            for text in texts:
                text_words = words(text)
                found = segments_of(text_words, scores)
                least = math.log(model.rate * (len(text_words) + 1) / SIGNIFICANT) / model.decay
                sizes.append(len(text_words))
                best.append(max((score for _, _, score in found), default=0.0))
                passages.append([{"start": a, "end": b, "score": c} for a, b, c in found if c >= least])
            return sizes, best, passages

        return scan

    added = "n_words bigint, best double, passages array<struct<start: int, end: int, score: double>>"
    return add_columns(docs, make, added, ["text"])


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1), ``predicted`` and ``passages`` per document.

    ``labels`` holds the labels to learn from: ``doc_id`` and ``toxic``, 0 or 1; other
    values are left out. NULL and empty texts have no passage and a low score.
    Repeated rows give repeated rows; an empty table gives an empty result. Labels that
    don't mark both toxic and other documents give the score 0 throughout.
    """
    model = train_toxicity(docs, labels, sample)
    scanned = with_segments(docs.select("doc_id", "text"), model).drop("text")
    # chance that a clean text has a segment as high, and a toxic one none higher
    by_chance = model.rate * (F.col("n_words") + 1) * F.exp(-model.decay * F.col("best"))
    clean = F.when(F.col("best") > 0, -F.expm1(-by_chance)).otherwise(1.0)
    toxic = F.exp(-F.exp((model.centre - F.log1p("best")) / model.width))
    scored = scanned.withColumn("score", toxic / (toxic + model.clean_odds * clean))
    return scored.select("doc_id", "score", (F.col("score") >= threshold).cast("int").alias("predicted"), "passages")
