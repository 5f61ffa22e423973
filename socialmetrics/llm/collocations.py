"""Find phrases whose words occur together more often than by chance, per language.

Counting every phrase of up to five words would produce more rows than the texts have
words, and nearly all of them are rare. So a first pass counts words and pairs of
words by hash and keeps the frequent ones in a bitmap of fixed size. A second pass
follows each word as far as its pairs are frequent. What it reads goes into an
automaton that counts: its transitions are words, and each carries how often the
phrase up to it occurred. Every task builds one from its sorted phrases; they are
united by ranges of beginnings, adding up the counts. The parts of a phrase are then
looked up among the united counts.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from socialmetrics.session import checkpointed

#: Words of the longest phrases.
LONGEST = 5
#: Text that a task splits into words at a time, and text per range of beginnings, in bytes.
BLOCK_BYTES = 8 << 20
RANGE_BYTES = 64 << 20
#: Bits of the bitmap of frequent words and pairs. In a larger corpus more rare pairs
#: pass by chance; they are counted in full and cost time, but change no result.
BITMAP_BITS = 27
#: Transitions that a task holds before it passes its automata on.
HELD = 2_000_000
#: Known words of a task before it starts anew.
KNOWN = 500_000

#: Ends a piece; no byte of a text in UTF-8.
BREAK = b"\xff"
#: Maps A-Z to a-z and the marks and line ends that phrases don't reach over to a break.
NORMAL = bytes(
    BREAK[0] if chr(code) in ".,;:!?\n\v\f\r" else code + 32 if 65 <= code <= 90 else code for code in range(256)
)


class Vocabulary(dict):
    """Numbers of words in the order in which they are first seen, and their hashes."""

    def __init__(self):
        super().__init__({BREAK: 0})
        self.hashes = array("Q", [0])

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.hashes.append(xxhash.xxh3_64_intdigest(word))
        return number

    def read(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Numbers and hashes of the words of a normalised text, 0 for a break."""
        found = text.replace(BREAK, b" \xff ").split()
        numbers = np.fromiter(map(self.__getitem__, found), np.int64, len(found))
        return numbers, np.frombuffer(self.hashes, np.uint64)[numbers]


def text_blocks(batches: Iterator[pa.RecordBatch], size: int = BLOCK_BYTES) -> Iterator[tuple[str, bytes]]:
    """Normalised texts by language, joined by breaks into blocks of about ``size`` bytes.
    A longer text is cut at a break."""
    held: dict[str, list[bytes]] = {}
    n = 0
    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary())):
            text = (text.as_py() or b"").translate(NORMAL)
            while len(text) > size and (cut := text.find(BREAK, size)) >= 0:
                yield lang, text[:cut]
                text = text[cut + 1 :]
            held.setdefault(lang, []).append(text)
            n += len(text)
            if n >= size:
                yield from ((lang, BREAK.join(texts)) for lang, texts in held.items())
                held, n = {}, 0
    yield from ((lang, BREAK.join(texts)) for lang, texts in held.items())


def phrase_keys(hashes: np.ndarray, lang: str) -> tuple[np.ndarray, np.ndarray]:
    """A key for each word and for each pair of a word and the next; 0 at breaks."""
    seed = np.uint64(xxhash.xxh3_64_intdigest(lang.encode()) | 1)
    words = hashes * seed
    pairs = (words[:-1] ^ (words[:-1] >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words[1:]
    pairs[(hashes[:-1] == 0) | (hashes[1:] == 0)] = 0
    return words, pairs


def _in_bitmap(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the place of a key, its first bits, is marked."""
    places = (keys >> np.uint64(64 - BITMAP_BITS)).astype(np.int64)
    return (bits[places >> 3] >> (places & 7) & 1).astype(bool) & (keys != 0)


def _frequent(texts: DataFrame, least: int) -> DataFrame:
    """``place`` in the bitmap of each frequent word and pair, and ``n`` words by ``lang``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary()
        for lang, text in text_blocks(batches):
            if len(vocabulary) > KNOWN:
                vocabulary = Vocabulary()
            numbers, hashes = vocabulary.read(text)
            keys, n = np.unique(np.concatenate(phrase_keys(hashes, lang)), return_counts=True)
            keys, n = keys[keys != 0], n[keys != 0]
            langs = pa.array([lang, *[None] * len(keys)], pa.string())
            columns = [langs, pa.array(np.r_[0, keys.view(np.int64)]), pa.array(np.r_[np.count_nonzero(numbers), n])]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "key", "n"])

    sums = texts.mapInArrow(count, "lang string, key bigint, n bigint").groupBy("lang", "key").agg(F.sum("n").alias("n"))
    place = F.shiftrightunsigned("key", 64 - BITMAP_BITS) + 1  # bitmap functions count from 1
    return checkpointed(sums.where((F.col("n") >= least) | F.col("lang").isNotNull()).select("lang", place.alias("place"), "n"))


def _bitmap(places: DataFrame) -> np.ndarray:
    """A bitmap of the places; its size is fixed, however many there are."""
    buckets = places.groupBy(F.bitmap_bucket_number("place").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits")
    )
    bits = np.zeros(1 << (BITMAP_BITS - 3), np.uint8)
    for row in buckets.collect():
        bits[(row.bucket - 1) * len(row.bits) : row.bucket * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


class CountAutomaton:
    """Phrases as paths from a start, level by level.

    Of each transition, a level has the transition before it (0 on the first level), its
    word, and how often the phrase up to it occurred.
    """

    def __init__(self, words: list[bytes], levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        self.words, self.levels = words, levels
        self.size = sum(len(n) for _, _, n in levels)

    @classmethod
    def build(cls, words: list[bytes], numbers: np.ndarray, lengths: np.ndarray) -> CountAutomaton:
        """From the phrases that start at each word, ``lengths`` words long. Sorting them
        one word at a time brings those with the same beginning together."""
        at, before, levels = np.flatnonzero(lengths), np.zeros(np.count_nonzero(lengths), np.int64), []
        for k in range(int(lengths.max(initial=0))):
            going = lengths[at] > k
            at, before = at[going], before[going]
            found, before, n = np.unique(before << 32 | numbers[at + k], return_inverse=True, return_counts=True)
            levels.append((found >> 32, found & 0xFFFFFFFF, n))
        return cls(words, levels).with_own_words()

    def with_own_words(self) -> CountAutomaton:
        """The same phrases, without the words that none of them holds."""
        used = np.unique(np.concatenate([word for _, word, _ in self.levels]))
        levels = [(before, np.searchsorted(used, word), n) for before, word, n in self.levels]
        return CountAutomaton([self.words[number] for number in used], levels)

    @classmethod
    def union(cls, automata: list[CountAutomaton]) -> CountAutomaton:
        """The phrases of all automata with their counts added up."""
        words: dict[bytes, int] = {}
        renamed = [np.array([words.setdefault(word, len(words)) for word in one.words], np.int64) for one in automata]
        merged, levels = [np.zeros(1, np.int64)] * len(automata), []
        for k in range(max((len(one.levels) for one in automata), default=0)):
            own = [one.levels[k] if k < len(one.levels) else (np.empty(0, np.int64),) * 3 for one in automata]
            keys = [to[before] << 32 | names[word] for (before, word, _), to, names in zip(own, merged, renamed)]
            found, places = np.unique(np.concatenate(keys), return_inverse=True)
            total = np.zeros(len(found), np.int64)
            np.add.at(total, places, np.concatenate([n for _, _, n in own]))
            levels.append((found >> 32, found & 0xFFFFFFFF, total))
            merged = np.split(places, np.cumsum([len(one) for one in keys])[:-1])
        return cls(list(words), levels)

    def split(self, ranges: int) -> Iterator[tuple[int, CountAutomaton]]:
        """Parts by a hash of the first two words, so that a word which starts very many
        phrases is spread. A single word counts in the part of its own hash."""
        hashes = np.array([xxhash.xxh3_64_intdigest(word) for word in self.words], np.uint64)
        (_, word, n), *deeper = self.levels
        own = hashes[word] % np.uint64(ranges)
        parts = [own]
        for k, (before, next_word, _) in enumerate(deeper):
            parts.append((hashes[word[before]] * np.uint64(31) + hashes[next_word]) % np.uint64(ranges) if k == 0 else parts[-1][before])
        for part in np.unique(np.concatenate(parts[:2])):
            first = own == part
            if deeper:
                first[deeper[0][0][parts[1] == part]] = True
            kept, levels = first, [(np.zeros(np.count_nonzero(first), np.int64), word[first], np.where(own == part, n, 0)[first])]
            for (before, next_word, times), parts_of in zip(deeper, parts[1:]):
                places, kept = np.cumsum(kept) - 1, parts_of == part
                levels.append((places[before[kept]], next_word[kept], times[kept]))
            yield int(part), CountAutomaton(self.words, levels).with_own_words()

    def frequent(self, least: int) -> Iterator[tuple[bytes, int, int]]:
        """Phrase, number of words and count of all that occur ``least`` times or more."""
        names: dict[int, bytes] = {0: b""}
        for k, (before, word, n) in enumerate(self.levels):
            found = np.flatnonzero((n >= least) | (k == 0))
            longer = {}
            for at, one, by, times in zip(found.tolist(), word[found].tolist(), before[found].tolist(), n[found].tolist()):
                if by in names:
                    longer[at] = phrase = names[by] + b" " + self.words[one] if k else self.words[one]
                    if times >= least:
                        yield phrase, k + 1, times
            names = longer

    def to_row(self) -> list:
        flat = [np.concatenate([level[k] for level in self.levels]) for k in range(3)]
        return [self.words, [len(n) for _, _, n in self.levels], *flat]

    @classmethod
    def from_row(cls, words: list[bytes], sizes: list[int], *flat: np.ndarray) -> CountAutomaton:
        cuts = np.cumsum(sizes)[:-1]
        return cls(words, list(zip(*[np.split(one, cuts) for one in flat])))


AUTOMATON = "words array<binary>, sizes array<int>, before array<bigint>, word array<bigint>, n array<bigint>"


def _automata(texts: DataFrame, bitmap, ranges: int) -> DataFrame:
    """The automata of all tasks by ``lang`` and ``range`` of beginnings."""
    types = [pa.list_(pa.binary()), pa.list_(pa.int32()), *[pa.list_(pa.int64())] * 3]
    names = ["lang", "range", "words", "sizes", "before", "word", "n"]

    def passed_on(held: dict[str, list[CountAutomaton]]) -> Iterator[pa.RecordBatch]:
        for lang, automata in held.items():
            for part, one in CountAutomaton.union(automata).split(ranges):
                arrays = [pa.array([value], kind) for value, kind in zip(one.to_row(), types)]
                yield pa.RecordBatch.from_arrays([pa.array([lang]), pa.array([part], pa.int64()), *arrays], names=names)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = bitmap.value
        vocabulary, held, size = Vocabulary(), {}, 0
        for lang, text in text_blocks(batches):
            if len(vocabulary) > KNOWN:
                vocabulary = Vocabulary()
            numbers, hashes = vocabulary.read(text)
            words, pairs = (_in_bitmap(bits, keys) for keys in phrase_keys(hashes, lang))
            lengths = words.astype(np.int64)
            reached = words
            for k in range(1, LONGEST):  # the phrase goes on while its pairs are frequent
                reached = reached[:-1] & pairs[k - 1 :]
                lengths[: len(reached)] += reached
            if lengths.any():
                one = CountAutomaton.build(list(vocabulary), numbers, lengths)
                held.setdefault(lang, []).append(one)
                size += one.size
            if size > HELD:
                yield from passed_on(held)
                held, size = {}, 0
        yield from passed_on(held)

    return texts.mapInArrow(build, f"lang string, range bigint, {AUTOMATON}")


def phrase_counts(docs: DataFrame, least: int = 100) -> tuple[DataFrame, DataFrame]:
    """``lang``, ``phrase``, ``size`` (in words) and ``n`` of all phrases of up to five words that
    occur ``least`` times or more; and ``n``, all words, by ``lang``."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    found = _frequent(texts, least)
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(found.where("lang is null")))

    def unite(table: pa.Table) -> pa.Table:
        columns = [table[name].to_pylist() for name in ("words", "sizes")]
        columns += [[one.values.to_numpy() for one in table[name]] for name in ("before", "word", "n")]
        united = CountAutomaton.union([CountAutomaton.from_row(*row) for row in zip(*columns)])
        phrases = list(zip(*united.frequent(least))) or [[], [], []]
        lang = pa.array([table["lang"][0].as_py()] * len(phrases[0]), pa.string())
        phrase = pa.array(phrases[0], pa.binary()).cast(pa.string())
        arrays = [lang, phrase, pa.array(phrases[1], pa.int32()), pa.array(phrases[2], pa.int64())]
        return pa.Table.from_arrays(arrays, names=["lang", "phrase", "size", "n"])

    automata = _automata(texts, bitmap, size // RANGE_BYTES + 1)
    phrases = automata.groupBy("lang", "range").applyInArrow(unite, "lang string, phrase string, size int, n bigint")
    return checkpointed(phrases), found.where("lang is not null").select("lang", "n")


def collocations(docs: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to five words per language: ``lang``, ``rank``, ``phrase``,
    ``a`` (its count), ``l`` and ``r`` (those of its parts), ``n`` (all words) and ``score``.

    Phrases lie within marks and lines, and differ only in more than the case of A-Z.
    The score is 1000 times the count over the count expected if both parts were
    independent; the cut into two parts that gives the lowest score counts. Phrases that
    never occur outside one longer phrase are left out. All counts are exact. A NULL
    language is ``und``; a NULL text is empty. Repeated rows count each. An empty table
    gives an empty result.
    """
    phrases, totals = phrase_counts(docs, least)
    words = F.split("phrase", " ")
    longer = phrases.where("size > 1")
    places = F.explode(F.sequence(F.lit(1), F.col("size") - 1))
    cuts = longer.select("lang", "phrase", "size", F.col("n").alias("a"), words.alias("words"), places.alias("k"))
    ends = {"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, F.col("size"))}
    cuts = cuts.select("lang", "phrase", "a", "k", *[F.array_join(part, " ").alias(name) for name, part in ends.items()])
    parts = phrases.select("lang", F.col("phrase").alias("part"), "n")
    first = parts.withColumnsRenamed({"part": "first", "n": "l"})
    rest = parts.withColumnsRenamed({"part": "rest", "n": "r"})
    exact = {name: F.col(name).cast("decimal(18,0)") for name in ("a", "n", "l", "r")}
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, "lang")
    scored = scored.withColumns({f"{name}_": value for name, value in exact.items()})
    scored = scored.withColumn("score", F.expr("(a_ * n_ * 1000bd) div (l_ * r_)"))
    lowest = F.min(F.struct("score", "k", "l", "r", "n"))
    scored = scored.groupBy("lang", "phrase", "a").agg(lowest.alias("cut"))

    # a phrase as frequent as a longer one is as frequent as one with a single word more
    without_one = F.array(*[F.slice(words, F.lit(start), F.col("size") - 1) for start in (1, 2)])
    inner = longer.where("size > 2").select("lang", F.col("n").alias("a"), F.explode(without_one).alias("words"))
    inner = inner.select("lang", F.array_join("words", " ").alias("phrase"), "a").distinct()
    scored = scored.join(inner, ["lang", "phrase", "a"], "left_anti")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order).cast("bigint")).where(F.col("rank") <= best)
    return ranked.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "cut.n", "cut.score")
