"""Exact token counts from a tokenizer compiled to a counting transducer.

The tokenizer splits a text at white space into pieces, a piece into words, and a
word into the tokens of byte-pair merges. A deterministic transducer reads a word
letter by letter, and each transition carries the number of tokens it adds to (or
takes from) the count. A state holds the last letters that can still become part of
a longer token, and the token that ends before each of them; nothing else of what
was read matters. So states are finitely many, and words with different beginnings
share them. States and transitions are compiled when a text first needs them.

A long text is cut into chunks that different tasks read. White space returns the
transducer to its start state from any state. Chunks end in a blank, so the map of
a chunk from states to states and counts is one number, maps compose by addition,
and a prefix scan over the chunks of a text gives the tokens before each of them.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from socialmetrics.llm.encoder import PLAIN, WORDS, byte_letters, pieces
from socialmetrics.llm.shared import add_columns

#: States, and counted pieces, that a task keeps before it starts anew.
COMPILED = 300_000
#: Letters of the longest pieces whose counts are kept.
KEPT = 100
#: Letters of a text that one task reads, up to the next blank.
CHUNK = 1 << 20
BLANK = re.compile(r"[ \n]")


def text_chunks(text: str, size: int = CHUNK) -> Iterator[str]:
    """The text in chunks that end after a blank; their tokens are those of the text."""
    start = 0
    while len(text) - start > size and (blank := BLANK.search(text, start + size)):
        yield text[start : blank.end()]
        start = blank.end()
    yield text[start:]


class Merges:
    """The merges of a byte-pair tokenizer, and which tokens can stand side by side."""

    def __init__(self, pairs: list[tuple[str, str]]):
        self.rank = {pair: n for n, pair in enumerate(pairs)}
        #: How each token that merges can make came about: rank, left, right.
        self.made: dict[str, tuple[int, str, str]] = {}
        for n, (left, right) in enumerate(pairs):
            self.made.setdefault(left + right, (n, left, right))
        self.follows: dict[tuple[str, str], bool] = {}
        # merging never leaves a token whose parts would have merged otherwise
        self.made = {token: by for token, by in self.made.items() if self._apart(by[1], by[2], by[0])}

    def can_follow(self, left: str, right: str) -> bool:
        """Whether merging the letters of both tokens leaves the two tokens."""
        known = self.follows.get((left, right))
        if known is None:
            if len(self.follows) >= COMPILED:
                self.follows.clear()
            known = self.follows[left, right] = self._apart(left, right, len(self.rank) + 1)
        return known

    def _apart(self, left: str, right: str, limit: int) -> bool:
        """The merges that made both tokens are undone from the last to the first. At
        each step, the parts that touch must not have a merge of their own that would
        have come earlier; of equal merges the leftmost comes first."""
        while self.rank.get((left, right), limit) >= limit:
            a, b = self.made.get(left), self.made.get(right)
            if a is None and b is None:
                return True
            if b is None or (a is not None and a[0] > b[0]):
                limit, left = a[0], a[2]
            else:
                limit, right = b[0] + 1, b[1]
        return False


#: Letters that can still become part of a longer token and, before each of them and
#: after the last, the token that ends there and its number, counted from the last.
State = tuple[str, tuple[tuple[str, int], ...]]
START: State = ("", (("", 0),))


class Transducer:
    """Counts the tokens of a word letter by letter."""

    def __init__(self, merges: Merges, end: str):
        self.merges, self.end = merges, end
        plain = {token.removesuffix(end) if end else token for token in merges.made}
        #: What a token can begin with, without being complete.
        self.beginnings = {token[:k] for token in plain for k in range(len(token) + bool(end))}
        self.restart(START)

    def restart(self, state: State) -> int:
        """Forget all states but the given one and the start."""
        self.states: list[State] = []
        self.numbers: dict[State, int] = {}
        self.arcs: list[dict[str, tuple[int, int]]] = []  # letter: next state, tokens
        self.ends: list[dict[str, int]] = []  # last letter of the word: tokens
        self.number(START)
        return self.number(state)

    def number(self, state: State) -> int:
        known = self.numbers.get(state)
        if known is None:
            known = self.numbers[state] = len(self.states)
            self.states.append(state)
            self.arcs.append({})
            self.ends.append({})
        return known

    def count(self, letters: str) -> int:
        """The tokens of a word, given in the letters of the vocabulary."""
        at = total = 0
        for letter in letters[:-1]:
            arc = self.arcs[at].get(letter)
            if arc is None:
                if len(self.states) >= COMPILED:
                    at = self.restart(self.states[at])
                arc = self.arcs[at][letter] = self.compile(self.states[at], letter)
            at, tokens = arc
            total += tokens
        tokens = self.ends[at].get(letters[-1])
        if tokens is None:
            tokens = self.ends[at][letters[-1]] = self.last_token(self.states[at], letters[-1], self.end)[1]
        return total + tokens

    def last_token(self, state: State, letter: str, end: str) -> tuple[str, int]:
        """The token that ends in ``letter``, and the tokens that reading it adds: of all
        tokens that the last letters form, merging leaves the one that can stand beside
        the token before it."""
        letters, path = state
        for (before, number), k in zip(path, range(len(letters))):
            token = letters[k:] + letter + end
            if token in self.merges.made and (not before or self.merges.can_follow(before, token)):
                return token, number + 1
        return letter + end, path[-1][1] + 1

    def compile(self, state: State, letter: str) -> tuple[int, int]:
        token, tokens = self.last_token(state, letter, "")
        letters, path = state[0] + letter, (*state[1], (token, tokens))
        k = next(k for k in range(len(letters) + 1) if letters[k:] in self.beginnings)
        return self.number((letters[k:], tuple((one, number - tokens) for one, number in path[k:]))), tokens


class PieceCounter(dict):
    """Tokens by piece of text, counted when first seen."""

    def __init__(self, path: str):
        super().__init__()
        self.library = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.specials = [token.content for token in self.library.get_added_tokens_decoder().values()]
        merges = Merges([tuple(pair.split(" ")) if isinstance(pair, str) else tuple(pair) for pair in model["merges"]])
        self.transducer = Transducer(merges, model["end_of_word_suffix"] or "")
        self.letters = dict(enumerate(byte_letters()))

    def __missing__(self, piece: str) -> int:
        if len(self) >= COMPILED:
            self.clear()
        if piece.isascii() and piece.isalpha():
            count = self.word_count(piece.lower())
        elif PLAIN.fullmatch(piece) and not any(special in piece for special in self.specials):
            count = sum(map(self.word_count, WORDS.findall(unicodedata.normalize("NFC", piece).lower())))
        else:
            count = len(self.library.encode(piece, add_special_tokens=False).ids)
        if len(piece) <= KEPT:
            self[piece] = count
        return count

    def word_count(self, word: str) -> int:
        return self.transducer.count(word.encode("utf-8").decode("latin-1").translate(self.letters))

    def text_count(self, text: str | None) -> int:
        """Tokens of a text; NULL has none."""
        return sum(map(self.__getitem__, pieces(text, self.specials))) if text else 0


_counters: dict[str, PieceCounter] = {}


def piece_counter(path: str) -> PieceCounter:
    """The counter of a tokenizer file; a Python worker keeps it over tasks."""
    if path not in _counters:
        _counters[path] = PieceCounter(path)
    return _counters[path]


def _counted(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """``texts`` with ``n_tokens`` in place of ``text``."""

    def make():
        count = piece_counter(tokenizer_path).text_count
        return lambda texts: (list(map(count, texts)),)

    return add_columns(texts, make, "n_tokens bigint", ["text"], drops=("text",))


def chunk_counts(texts: DataFrame, tokenizer_path: str, chunk: int = CHUNK) -> DataFrame:
    """Each text in chunks of about ``chunk`` letters: ``place`` of the chunk in its text,
    ``start`` (the tokens of the text before it) and ``n_tokens``.

    ``texts`` has ``text`` and ``row``, a number that tells the texts apart; other columns
    come along. Chunks are dealt over all tasks, so many tasks share one very long
    text. A run without any blank stays in one chunk.
    """
    kept = [field for field in texts.schema.fields if field.name != "text"]
    target = StructType([*kept, *StructType.fromDDL("place int, text string").fields])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, text in enumerate(batch.column("text").to_pylist()):
                own = [batch.column(field.name).slice(row, 1) for field in kept]
                for place, part in enumerate(text_chunks(text or "", chunk)):
                    columns = [*own, pa.array([place], pa.int32()), pa.array([part], pa.string())]
                    yield pa.RecordBatch.from_arrays(columns, names=target.names)

    chunks = texts.mapInArrow(cut, target).repartition("row", "place")
    before = Window.partitionBy("row").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    return _counted(chunks, tokenizer_path).withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048, chunk: int = CHUNK) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` per document.

    Counts equal those of the library for the tokenizer file, a byte-level BPE
    with word ends, without added begin or end tokens. The file must be readable
    under the same path on every executor. A NULL text counts as empty: 0 bytes,
    0 tokens. Texts of more than ``chunk`` letters are shared by several tasks. Repeated
    rows give repeated rows; columns besides ``doc_id`` and ``text`` are ignored. An
    empty table gives an empty result.
    """
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    texts = docs.select("doc_id", "text", n_bytes.alias("n_bytes"))
    is_long = F.coalesce(F.length("text") > chunk, F.lit(False))
    by_chunk = chunk_counts(texts.where(is_long).withColumn("row", F.monotonically_increasing_id()), tokenizer_path, chunk)
    long = by_chunk.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_bytes").alias("n_bytes"), F.max(F.col("start") + F.col("n_tokens")).alias("n_tokens")
    )
    counted = _counted(texts.where(~is_long), tokenizer_path).unionByName(long.drop("row"))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
