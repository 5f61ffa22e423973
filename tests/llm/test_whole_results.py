"""Whole results of corpus operators against brute force, on texts made up for the tests."""

import hashlib
import math
import os
import random
import re
import struct
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from socialmetrics.llm import collocations, decontamination, lexical_search, line_chunks, packing, quality, toxicity

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {code: code + 32 for code in range(65, 91)}
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, n: int, letters: str = "aeiou") -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice("bdklmnrst") + rng.choice(letters) + rng.choice(("", "n", "s", "ta")) for _ in range(n))


def words_of(text):
    return WORDS.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def texts():
    """Short and long texts, copies, NULL and empty ones, repeated rows, odd white space."""
    found = [prose(n, 5 + 40 * (n % 7)) + (". " if n % 3 else "\n") + prose(n % 5, 60) for n in range(60)]
    found += [None, "", " \t ", "Ä1 é\x0bB", prose(99, 6000), found[0], found[0].upper()]
    return [(n, text, ("de", "en", None)[n % 3], f"s{n % 2}", 1) for n, text in enumerate(found)] * 2


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, SCHEMA)


def test_every_token_lies_in_one_sequence(docs, texts, path):
    rows = packing.pack_documents(docs, path, 1, length=64, group_bytes=20_000).collect()
    library = Tokenizer.from_file(path)
    ids = {doc: [*library.encode(text or "", add_special_tokens=False).ids, 1] for doc, text, *_ in texts}
    pieces = Counter((row.doc_id, row.start, tuple(row.token_ids)) for row in rows)
    expected = Counter((doc, at, tuple(one[at : at + 64])) for doc, one in ids.items() for at in range(0, len(one), 64) for _ in (0, 1))
    assert pieces == expected and all(row.doc_tokens == len(ids[row.doc_id]) for row in rows)
    by_sequence = defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, len(row.token_ids)))
    for places in by_sequence.values():
        ends = [0, *[at + n for at, n in sorted(places)]]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 64
    assert 64 * len(by_sequence) < 1.05 * sum(n for places in by_sequence.values() for _, n in places)
    assert packing.pack_documents(docs.limit(0), path, 1).count() == 0
    first = packing.pack_documents(docs.where("doc_id = 3"), path, 1).first()
    assert (first.length, first.ids_crc32) == (len(ids[3]), zlib.crc32(struct.pack(f"<{len(ids[3])}I", *ids[3])))


def test_first_fit_takes_the_first_sequence_with_room():
    sizes = np.array(sorted(random.Random(4).choices(range(1, 101), k=500), reverse=True))
    room, expected = [], []
    for size in sizes:
        at = next((n for n, left in enumerate(room) if left >= size), len(room))
        room += [100] if at == len(room) else []
        room[at] -= size
        expected.append(at)
    assert packing.first_fit(sizes, 100).tolist() == expected


@pytest.mark.parametrize("short", [0.0, 0.2, 1.0])
def test_search_equals_brute_force(spark, docs, texts, monkeypatch, short):
    monkeypatch.setattr(lexical_search.InvertedBlock.search, "__defaults__", (short,))
    items = [(1, prose(1, 12)), (2, "BAN ban, dos"), (2, "lita"), (3, None), (4, "..."), (5, "neverseen"), (1, prose(1, 12))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    counted = [(doc, Counter(words_of(text))) for doc, text, *_ in texts if words_of(text)]
    n_all, length = len(counted), sum(one.total() for _, one in counted)
    holding = Counter(word for _, one in counted for word in one)
    asked = defaultdict(set)
    for item, text in items:
        asked[item].update(words_of(text))
    expected = []
    for item, words in asked.items():
        scores = []
        for doc, one in counted:
            norm = 10 + 90 * one.total() * n_all // length
            weight = {word: math.floor(1000 * math.log((2 * n_all + 2) / (2 * holding[word] + 1))) for word in words}
            scores.append((-sum(weight[word] * (10**9 * one[word] // (1000 * one[word] + 8 * norm)) for word in words if one[word]), doc))
        best = [one for one in sorted(scores) if one[0] < 0][:10]
        expected += [(item, rank + 1, doc, -score) for rank, (score, doc) in enumerate(best)]
    for settings in ({}, {"block": 7, "query_bytes": 40}):
        found = lexical_search.search_documents(docs.repartition(3), benchmark, **settings)
        assert sorted(map(tuple, found.collect())) == sorted(expected)
    assert lexical_search.search_documents(docs.limit(0), benchmark).count() == 0
    assert lexical_search.search_documents(docs, benchmark.limit(0)).count() == 0


def test_collocations_equal_brute_force(docs, texts, monkeypatch):
    monkeypatch.setattr(collocations, "RANGE_BYTES", 5000)  # many ranges
    counts, n_words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            n_words[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(zip(*[words[j:] for j in range(k)]))
    expected = []
    for lang, found in counts.items():
        often = {phrase: n for phrase, n in found.items() if n >= 8}
        within = {part for phrase, n in often.items() for k in range(2, len(phrase)) for j in range(len(phrase) - k + 1) for part in [phrase[j : j + k]] if n >= often[part]}
        rows = []
        for phrase, n in often.items():
            if len(phrase) > 1 and phrase not in within:
                score, k = min((1000 * n * n_words[lang] // (found[phrase[:k]] * found[phrase[k:]]), k) for k in range(1, len(phrase)))
                rows.append((-score, -n, " ".join(phrase), found[phrase[:k]], found[phrase[k:]]))
        expected += [(lang, rank + 1, phrase, -n, left, right, n_words[lang], -score) for rank, (score, n, phrase, left, right) in enumerate(sorted(rows)[:40])]
    assert len(expected) > 60
    assert sorted(map(tuple, collocations.collocations(docs, 8, 40).collect())) == sorted(expected)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_contamination_report_equals_brute_force(spark, docs, texts):
    items = [(n, " ".join(words_of(texts[n][1])[3 : 3 + size])) for n, size in ((2, 30), (5, 10), (9, 4), (64, 12))]
    items += [(70, "Nowhere to be found"), (71, None), (72, "")]
    rows = {row.doc_id: row for row in decontamination.contamination_report(docs, spark.createDataFrame(items, "item_id int, text string")).collect()}
    for doc, text, *_ in texts:
        words, hit, ids = words_of(text), set(), set()
        for item, passage in items:
            asked = words_of(passage)
            size = min(10, len(asked))
            windows = {tuple(asked[k : k + size]) for k in range(len(asked) - size + 1)} if asked else set()
            for k in range(len(words) - size + 1):
                if size and tuple(words[k : k + size]) in windows:
                    hit.update(range(k, k + size))
                    ids.add(str(item))
        digest = hashlib.sha256(",".join(sorted(ids)).encode()).hexdigest()
        row = rows[doc]
        assert (row.n_words, row.n_hit, row.n_items, row.items_sha256, row.contaminated) == (len(words), len(hit), len(ids), digest, bool(hit))


def test_passages_of_enough_words_go_and_common_short_lines_stay(spark):
    passages = [[prose(500 + 10 * n + k, 14) for k in range(2 + n)] for n in range(12)]
    rows = []
    for copy in range(3):
        for n, lines in enumerate(passages):
            own = [prose(9000 + 100 * copy + n, 15), "}", "}", *lines, "end", "}", "}", prose(7000 + 100 * copy + n, 15)]
            rows.append((100 * copy + n, "\n".join(own)))
    found = line_chunks.without_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string"))
    for row in found.collect():
        lines = passages[row.doc_id % 100]
        left = row.text.split("\n")
        assert left[0] == rows[[doc for doc, _ in rows].index(row.doc_id)][1].split("\n")[0]
        if row.doc_id < 100:
            assert set(lines) <= set(left)
        elif 14 * len(lines) >= line_chunks.LEAST_WITHOUT_CHUNK:
            assert not set(lines) & set(left)
    short = spark.createDataFrame([(n, f"{prose(n, 9)}\n}}\n}}\n{prose(60 + n, 9)}") for n in range(9)], "doc_id long, text string")
    assert all(row.removed == [] for row in line_chunks.without_repeated_chunks(short).collect())


def test_cuts_follow_the_content():
    lines = [random.Random(n).getrandbits(64) for n in range(400)]
    inner = {cut for cut in line_chunks.chunk_cuts(lines)}
    moved = {cut - 5 for cut in line_chunks.chunk_cuts([1, 2, 3, 4, 5, *lines])}
    assert len(inner & moved) > 0.8 * len(inner)


def test_toxicity_scores_on_texts_left_out_of_training(spark):
    def text(n):
        words, rng = prose(n, 80).split(), random.Random(n)
        if n % 5 == 0:  # a passage in which every second word is an insult
            words[30:54:2] = rng.choices(["grump", "zwack", "bork", "fnord"], k=12)
        return " ".join(words)

    docs = spark.createDataFrame([(n, text(n)) for n in range(900)] + [(1000, None), (1001, "")], "doc_id long, text string")
    labels = docs.where("doc_id < 600").selectExpr("doc_id", "cast(doc_id % 5 = 0 as int) toxic")
    rows = {row.doc_id: row for row in toxicity.score_toxicity(docs, labels).collect()}
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows.values())
    assert all(rows[n].predicted == (n % 5 == 0) for n in range(600, 900))
    assert rows[1000].score == rows[1001].score < 0.3 and rows[600].passages and not rows[601].passages
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0
    assert {row.score for row in toxicity.score_toxicity(docs, labels.limit(0)).collect()} == {0.0}


def test_segment_search_takes_linear_time():
    def seconds(n):
        start = time.process_time()
        toxicity.maximal_segments([(100 * k, 2.0 + k % 3) for k in range(n)])
        return time.process_time() - start

    seconds(1000)
    assert seconds(64_000) < 40 * max(seconds(8000), 1e-3)


def test_grades_without_ratings(spark, docs):
    ratings = spark.createDataFrame([(n, n % 2 + 1) for n in range(20)], "doc_id long, grade int")
    assert quality.grade_documents(docs.limit(0), ratings).count() == 0
    assert quality.grade_documents(docs, ratings.limit(0)).where("kept").count() == docs.count()
    for grade in (0, 2):
        alike = ratings.selectExpr("doc_id", f"{grade} grade")
        assert {row.kept for row in quality.grade_documents(docs, alike).collect()} == {grade > 0}


def test_pipeline_from_documents_to_token_files(spark, tmp_path):
    rows = [(n, prose(n, 150).upper() + "!!" if n % 4 == 0 else prose(n, 150), "en", f"src{n % 3}", 1, "own") for n in range(240)]
    rows += [(1000 + n, *rows[n][1:]) for n in (1, 2, 3)] + [(2000, None, None, None, None, None)]
    benchmark = [(7, " ".join(rows[5][1].split()[20:50]))]
    docs = spark.createDataFrame(rows, SCHEMA + ", domain string")
    for name, docs_used in (("full", docs), ("empty", docs.limit(0))):
        folder = str(tmp_path / name)
        docs_used.write.parquet(f"{folder}/documents.parquet")
        docs_used.selectExpr("doc_id", "cast(doc_id % 4 > 0 as int) quality", "0 toxic").where("doc_id < 200").write.parquet(f"{folder}/labels.parquet")
        spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    found = {row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path / "full")).collect()}
    assert len(found) > 100 and not found & {5, 1001, 1002, 1003} and not any(doc % 4 == 0 for doc in found - {2000})
    kept = corpus_pipeline.mix(spark, docs, str(tmp_path / "full"))
    assert kept.columns == docs.columns and {row.domain for row in kept.collect()} <= {"own", None}
    assert corpus_pipeline.run(spark, str(tmp_path / "empty")).count() == 0
