"""Rank documents for text queries by their words.

Each task builds inverted lists for blocks of documents. For a query, the short lists
are summed into accumulators, term by term. The accumulators then act as one more
list beside the long ones, with a highest score of its own. Documents are scored
against all of them, but only those that can still pass the worst of the best documents
so far; long lists that can't lift a document over it are merely looked up.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from socialmetrics.llm.shared import words
from socialmetrics.session import checkpointed, new_work_dir

#: Query text that is searched for at a time, in bytes.
QUERY_BYTES = 4 << 20
#: Documents whose inverted lists are in memory at a time.
BLOCK = 4096
#: A list is short if it holds at most this share of the documents of a block.
SHORT = 1 / 32
#: Words are weighed against a document of average length by these parts of a hundred.
LENGTH_SHARE = 90
#: Stands for a document without an id, which comes last among equals.
NO_ID = np.iinfo(np.int64).max


def word_weight(documents: int, holding: int) -> int:
    """How much a word tells that ``holding`` of all ``documents`` hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def length_norm(n_words: int, documents: int, all_words: int) -> int:
    """100 for a document of average length, more for longer ones."""
    return 100 - LENGTH_SHARE + LENGTH_SHARE * n_words * documents // all_words


class InvertedBlock:
    """Inverted lists of some documents: per word, their places and what it adds."""

    def __init__(self, doc: np.ndarray, word: np.ndarray, added: np.ndarray, n_docs: int, n_words: int):
        order = np.argsort(word, kind="stable")
        self.doc, self.added, self.n_docs = doc[order], added[order], n_docs
        self.cuts = np.searchsorted(word[order], np.arange(n_words + 1))
        self.highest = np.zeros(n_words, np.int64)
        np.maximum.at(self.highest, word, added)

    def entries(self, word: int) -> tuple[np.ndarray, np.ndarray]:
        own = slice(self.cuts[word], self.cuts[word + 1])
        return self.doc[own], self.added[own]

    def search(self, query: np.ndarray, least: int, short: float = SHORT) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of all documents that score ``least`` or more (and above 0)."""
        sizes = self.cuts[query + 1] - self.cuts[query]
        is_short = sizes <= short * self.n_docs
        scores = np.zeros(self.n_docs, np.int64)
        for word in query[is_short & (sizes > 0)]:
            doc, added = self.entries(word)
            scores[doc] += added
        # the accumulators and each long list, the highest score last
        lists = [(int(scores.max(initial=0)), -1), *[(int(self.highest[word]), int(word)) for word in query[~is_short]]]
        lists.sort()
        bounds = np.cumsum([bound for bound, _ in lists])
        # a document in none of the lists from ``needed`` on stays below ``least``
        needed = int(np.searchsorted(bounds, max(least, 1)))
        looked_up = lists[:needed]
        accumulated = scores
        if any(word == -1 for _, word in looked_up):
            scores = np.zeros(self.n_docs, np.int64)
        for _, word in lists[needed:]:
            if word >= 0:
                doc, added = self.entries(word)
                scores[doc] += added
        found = np.flatnonzero(scores)
        scores = scores[found]
        for k in range(needed - 1, -1, -1):
            possible = scores + bounds[k] >= least
            found, scores = found[possible], scores[possible]
            word = lists[k][1]
            if word < 0:
                scores = scores + accumulated[found]
            elif len(found):
                doc, added = self.entries(word)
                at = np.minimum(np.searchsorted(doc, found), len(doc) - 1)
                scores = scores + np.where(doc[at] == found, added[at], 0)
        good = (scores >= least) & (scores > 0)
        return found[good], scores[good]


def _postings(docs: DataFrame, words_asked) -> DataFrame:
    """``doc_id``, ``n_words`` and the asked words with their occurrences, for every
    document with a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = words_asked.value.get
        for batch in batches:
            n_words, asked, times, cuts = [], [], [], [0]
            for text in batch.column("text").to_pylist():
                of_text = words(text)
                n_words.append(len(of_text))
                for word, n in Counter(of_text).items():
                    k = number(word)
                    if k is not None:
                        asked.append(k)
                        times.append(n)
                cuts.append(len(asked))
            lists = [pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(one, pa.int32())) for one in (asked, times)]
            rows = pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), *lists], names=["doc_id", "n_words", "asked", "times"]
            )
            yield rows.filter(pa.array([n > 0 for n in n_words], pa.bool_()))

    rows = docs.select(F.col("doc_id").cast("bigint"), "text")
    return rows.mapInArrow(run, "doc_id bigint, n_words bigint, asked array<int>, times array<int>")


def _best(doc_id: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((doc_id, -score))[:k]
    return doc_id[order], score[order]


def _search_block(docs: DataFrame, items: list[set[bytes]], k: int, block: int) -> DataFrame:
    """``item`` (its place in ``items``), ``doc_id`` and ``score`` of the best of each task."""
    spark = docs.sparkSession
    vocabulary = {word: n for n, word in enumerate(sorted(set().union(*items)))}
    path = new_work_dir(spark, "postings")
    _postings(docs, spark.sparkContext.broadcast(vocabulary)).write.parquet(path)
    postings = spark.read.parquet(path)
    documents, all_words = postings.agg(F.count("*"), F.sum("n_words")).first()
    holding = dict(postings.select(F.explode("asked").alias("word")).groupBy("word").count().collect())
    weights = np.array([word_weight(documents, holding.get(n, 0)) for n in range(len(vocabulary))], np.int64)
    queries = [np.array([vocabulary[word] for word in item], np.int64) for item in items]
    shared = spark.sparkContext.broadcast((weights, queries))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = shared.value
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(queries)
        for batch in batches:
            for at in range(0, batch.num_rows, block):
                part = batch.slice(at, block)
                asked, times = part.column("asked"), part.column("times")
                word, n = asked.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
                doc = np.repeat(np.arange(part.num_rows), asked.value_lengths().to_numpy())
                norms = [length_norm(size, documents, all_words) for size in part.column("n_words").to_pylist()]
                added = weights[word] * (1_000_000_000 * n // (1000 * n + 8 * np.array(norms, np.int64)[doc]))
                lists = InvertedBlock(doc, word, added, part.num_rows, len(weights))
                ids = part.column("doc_id").fill_null(NO_ID).to_numpy()
                for item, query in enumerate(queries):
                    doc_id, score = best[item]
                    found, scores = lists.search(query, int(score[-1]) if len(score) == k else 1)
                    if len(found):
                        best[item] = _best(np.r_[doc_id, ids[found]], np.r_[score, scores], k)
        item = np.repeat(np.arange(len(best)), [len(score) for _, score in best])
        doc_id, score = (np.concatenate([none, *part]) for part in zip(*best)) if best else (none, none)
        ids = pa.array(doc_id, mask=doc_id == NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), ids, pa.array(score)], names=["item", "doc_id", "score"])

    return postings.mapInArrow(run, "item int, doc_id bigint, score bigint")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10, query_bytes: int = QUERY_BYTES, block: int = BLOCK) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents per item.

    All words of an item's ``text`` count, once each; rows with the same ``item_id`` are
    one item. A word adds more to a document the rarer it is among all documents, the
    more often it occurs there, and the shorter the document is. Equal scores are
    ranked by ``doc_id``. Documents that share no word with an item aren't returned,
    nor are items without a word. Empty tables give an empty result.
    """
    spark = docs.sparkSession
    texts = items.where("text is not null").groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = checkpointed(texts.withColumn("part", F.pmod(F.xxhash64("item_id"), F.lit(size // query_bytes + 1))))
    item_id = StructField("item_id", items.schema["item_id"].dataType)
    results = spark.createDataFrame([], StructType([item_id, *StructType.fromDDL("rank int, doc_id bigint, score bigint").fields]))
    best_first = Window.partitionBy("item").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    for part in range(size // query_bytes + 1):
        asked = [(row.item_id, set(words(row.text))) for row in texts.where(F.col("part") == part).collect()]
        asked = [one for one in asked if one[1]]
        if not asked:
            continue
        found = _search_block(docs, [one for _, one in asked], k, block)
        ranked = found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
        names = spark.createDataFrame([(n, one[0]) for n, one in enumerate(asked)], StructType([*StructType.fromDDL("item int").fields, item_id]))
        results = results.unionByName(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    return results
