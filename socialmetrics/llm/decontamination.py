"""Find passages of benchmark items in documents, in one scan per text.

Benchmark and document texts are normalised to words. Every distinct word of the
benchmark gets one character of an alphabet of its own, so a window of words is
a short string, and one Aho-Corasick automaton holds all windows. A document is
written in the same alphabet, with one filler for all other words, and scanned
once; the position of a match is the position of its words, which lead back to
offsets in the original text.
"""

from __future__ import annotations

import re
import uuid

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from socialmetrics.llm.shared import add_columns, words
from socialmetrics.session import checkpointed

#: Words of an item that form one window; a shorter item is one window.
WINDOW = 10
#: Benchmark text per automaton, in bytes. A larger benchmark is scanned for in
#: several passes, so the memory of a task doesn't depend on its size. So much text
#: holds fewer than a million different words, and there are 1.1 million characters.
BLOCK_BYTES = 4 << 20

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
FILLER = "\0"


class Matcher:
    """The automaton over the windows of some benchmark items."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.letters: dict[bytes, str] = {}
        found: dict[str, set[str]] = {}
        for item_id, text in items:
            coded = "".join([self.letters.setdefault(word, self._letter(len(self.letters))) for word in words(text)])
            for at in range(max(1, len(coded) - window + 1) if coded else 0):
                found.setdefault(coded[at : at + window], set()).add(item_id)
        self.automaton = ahocorasick.Automaton()
        for passage, ids in found.items():
            self.automaton.add_word(passage, (len(passage), sorted(ids)))
        if found:
            self.automaton.make_automaton()
        self.empty = not found

    @staticmethod
    def _letter(n: int) -> str:
        """The n-th character after the filler, without surrogates."""
        return chr(n + 1 if n + 1 < 0xD800 else n + 1 + 0x800)

    def scan(self, text_words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged ranges of hit words, and the ids of items with hits."""
        if self.empty or not text_words:
            return [], set()
        letter = self.letters.get
        coded = "".join([letter(word, FILLER) for word in text_words])
        spans: list[tuple[int, int]] = []
        ids: set[str] = set()
        for last, (length, items) in self.automaton.iter(coded):
            spans.append((last - length + 1, last + 1))
            ids.update(items)
        return merged(spans), ids


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Half-open ranges with overlapping and touching ones joined."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def original_spans(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Word ranges as character offsets in the original text."""
    if not spans:
        return []
    places = [match.span() for match in WORD.finditer(text.translate(LOWER))]
    return [(places[start][0], places[end - 1][1]) for start, end in spans]


LOWER = {code: code + 32 for code in range(65, 91)}


def _benchmark_blocks(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """The items, divided by a hash into blocks of about ``block_bytes``."""
    items = benchmark.where("text is not null and item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = size // block_bytes + 1
    if n == 1:
        return [items]
    items = checkpointed(items.withColumn("block", F.pmod(F.xxhash64("item_id", "text"), F.lit(n))))
    return [items.where(F.col("block") == k).drop("block") for k in range(n)]


FOUND = "n_words bigint, hit_words array<array<int>>, hit_spans array<array<int>>, items array<string>"


def _scanned(docs: DataFrame, benchmark: DataFrame, window: int, block_bytes: int) -> DataFrame:
    """``rest`` (the other columns), ``text`` and ``found`` of every document."""
    rest = [name for name in docs.columns if name != "text"]
    found = docs.select(F.struct(*rest).alias("rest"), "text", F.lit(None).cast(f"struct<{FOUND}>").alias("found"))
    blocks = _benchmark_blocks(benchmark, block_bytes)
    for k, block in enumerate(blocks):
        items = docs.sparkSession.sparkContext.broadcast([(row.item_id, row.text) for row in block.collect()])
        found = add_columns(found, _scanner(items, window), f"more struct<{FOUND}>", ["text", "found"])
        found = found.select("rest", "text", F.col("more").alias("found"))
        if k + 1 < len(blocks):  # one automaton in memory at a time
            found = checkpointed(found)
    return found


_matchers: dict[str, Matcher] = {}


def _matcher(key: str, items, window: int) -> Matcher:
    """The automaton of one scan; a Python worker keeps it over its tasks."""
    if key not in _matchers:
        _matchers.clear()
        _matchers[key] = Matcher(items.value, window)
    return _matchers[key]


def _scanner(items, window: int):
    key = uuid.uuid4().hex

    def make():
        matcher = _matcher(key, items, window)

        def scan(text: str | None, before: dict | None) -> dict:
            text_words = words(text)
            spans, ids = matcher.scan(text_words)
            if before:
                spans = merged([*spans, *map(tuple, before["hit_words"])])
                ids = ids.union(before["items"])
            return {
                "n_words": len(text_words),
                "hit_words": spans,
                "hit_spans": original_spans(text, spans),
                "items": sorted(ids),
            }

        return lambda texts, found: (list(map(scan, texts, found)),)

    return make


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """``docs`` with the benchmark passages that each text contains.

    Adds ``n_words``; ``hit_words``, disjoint ranges of hit words; ``hit_spans``,
    the same ranges as character offsets in the original text; and ``items``, the
    sorted ids of items of which a window occurs. A word is hit when it lies in
    an occurrence of any window of ``window`` consecutive words of an item.

    A NULL or empty text has no words and no hits. An item without words or
    without an id has no window. Repeated items change nothing; repeated
    documents give repeated rows. Input columns with one of the added names are
    replaced. An empty benchmark hits nothing.
    """
    found = _scanned(docs, benchmark, window, block_bytes)
    added = ["n_words", "hit_words", "hit_spans", "items"]
    kept = [F.col("text") if name == "text" else F.col("rest")[name].alias(name) for name in docs.columns if name not in added]
    return found.select(*kept, *[F.col("found")[name].alias(name) for name in added])


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (hit words),
    ``n_items`` and ``items_sha256`` (SHA-256 of the item ids, sorted as strings
    and joined by commas), ``contaminated`` and ``hit_spans``."""
    found = find_benchmark_passages(docs.select("doc_id", "text"), benchmark, window)
    n_hit = F.aggregate("hit_words", F.lit(0), lambda total, span: total + span[1] - span[0]).cast("bigint")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
        "hit_spans",
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that contain no benchmark passage, with their columns."""
    found = _scanned(docs, benchmark, window, BLOCK_BYTES).where(F.size("found.hit_words") == 0)
    return found.select(*[F.col("text") if name == "text" else F.col("rest")[name].alias(name) for name in docs.columns])
