"""Corpus operators against brute force on small texts made up for the tests."""

import os
import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from socialmetrics.llm import decontamination, line_chunks, mixing, quality, simhash, toxicity
from socialmetrics.llm.components import connected_components

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "ta") for b in ("ba", "do", "fi", "gu", "ze")]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 120)
    texts = [base, base, base + " ende", prose(2, 90), None, "", "  ", "ein", prose(3, 3000), base.upper()]
    rows = [(n, text, "en", "a", 7) for n, text in enumerate(texts)] + [(3, prose(2, 90), "en", "a", 7), (None, "ein", None, None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(one.encode(), 42) for one in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_equal_brute_force(docs):
    rows = simhash.near_duplicate_groups(docs, entry_size=2).collect()
    assert len(rows) == 12
    texts = {row.doc_id: row.text for row in docs.collect() if row.doc_id is not None}
    prints = {doc: reference_fingerprint(text) for doc, text in texts.items()}
    assert all(int(row.fingerprint, 16) == prints[row.doc_id] for row in rows if row.doc_id is not None)
    group = {doc: doc for doc in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 4:
                    group[a] = group[b] = min(group[a], group[b])
    assert all(row.component_id == group[row.doc_id] for row in rows if row.doc_id is not None)
    kept = simhash.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect() if row.doc_id is not None) == sorted(set(group.values()))


@pytest.mark.parametrize("distance", [1, 3, 4])
def test_covering_masks_leave_out_any_few_positions(distance):
    masks = simhash.covering_masks((1 << 64) - 1, distance)
    for seed in range(500):
        touched = sum(1 << bit for bit in random.Random(seed).sample(range(64), distance))
        assert any(mask & touched == 0 for mask in masks)


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(5, 5), (None, 3), (101, 100)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    assert {row.node: row.component for row in found} == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 130), 100)}


def test_benchmark_passages(spark, docs):
    item = " ".join(prose(1, 120).split()[20:40])
    items = [(1, item), (2, "Nicht Da!"), (3, None), (None, prose(2, 20)), (4, "EIN"), (1, item)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1 << 20, 64):  # one automaton, and several
        found = decontamination.find_benchmark_passages(docs, benchmark, block_bytes=block)
        rows = {row.doc_id: row for row in found.collect()}
        assert rows[0]["items"] == rows[9]["items"] == ["1"] and rows[0].hit_words == [[20, 40]]
        start, end = rows[9].hit_spans[0]
        assert rows[9].text[start:end] == item.upper()
        assert rows[7]["items"] == ["4"] and rows[4].n_words == 0 and rows[3].hit_words == []
    clean = decontamination.without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns and {row.doc_id for row in clean.collect()} == {3, 4, 5, 6, 8}
    assert decontamination.without_benchmark_passages(docs, benchmark.limit(0)).count() == 12


def test_shortages_go_to_siblings_first():
    tokens = {("a", "x"): 10, ("a", "y"): 100, ("b", "x"): 100}
    mixture = mixing.Mixture(("domain", "source"), {}, share=100 / 210)
    given = mixing.budgets(tokens, mixture)
    assert given == pytest.approx({("a", "x"): 10, ("a", "y"): 40, ("b", "x"): 50})
    assert mixing.budgets(tokens, mixing.Mixture(("d", "s"), {("b",): 0}, share=1.0))[("b", "x")] == 0


def test_mixture_takes_a_seeded_prefix_of_each_source(spark):
    rows = [(n, prose(n, 10), "big" if n % 4 else "small", 1) for n in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int")
    plan = {
        seed: mixing.mixture_plan(docs, mixing.Mixture(("source",), {}, share=0.8, max_epochs=2, seed=seed)).collect()
        for seed in (1, 2)
    }
    for found in plan.values():
        by_source = {s: sum(row.n_tokens * row.copies for row in found if row.source == s) for s in ("big", "small")}
        assert by_source == {"big": 1600, "small": 1600} or all(abs(n - 1600) <= 10 for n in by_source.values())
    assert {row.doc_id for row in plan[1]} != {row.doc_id for row in plan[2]}
    once = mixing.mixed(docs, mixing.Mixture(("source",), {}, share=0.5))
    assert once.columns == docs.columns and once.count() == once.select("doc_id").distinct().count()
    assert mixing.mixture_plan(docs.limit(0), mixing.Mixture(("source",), {}, share=0.5)).count() == 0


def test_mixture_weighs_sources_by_the_tokens_of_the_tokenizer(spark):
    # made-up texts of ten words each: one token a word, and many
    texts = {"short": "the " * 10, "long": "xqzvkjwq " * 10}
    rows = [(n, texts[source], source) for n, source in enumerate(["short", "long"] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    size = {source: len(Tokenizer.from_file(path).encode(text).ids) for source, text in texts.items()}
    assert size["long"] > 2 * size["short"]
    mixture = mixing.Mixture(("source",), {}, share=0.2)
    taken = {source: 0 for source in texts}
    for row in mixing.mixture_plan(docs, mixture, path).collect():
        assert row.n_tokens == size[row.source]
        taken[row.source] += row.n_tokens
    assert abs(taken["short"] - taken["long"]) <= size["long"]
    mixed = mixing.mixed(docs, mixture, path)
    assert mixed.columns == docs.columns and mixed.where("source = 'long'").count() * size["long"] == taken["long"]


def test_repeated_passages_keep_their_first_occurrence(spark):
    lines = [prose(100 + n, 12) for n in range(12)]
    rows = [(n, "\n".join([prose(n, 9), *lines, "", prose(50 + n, 9)])) for n in range(6)]
    rows += [(10, None), (11, ""), (12, lines[0]), (None, prose(77, 5))]
    found = {row.doc_id: row for row in line_chunks.without_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert len(found) == 10 and found[0].text == rows[0][1] and found[10].text is None and found[12].text == lines[0]
    for n in range(1, 6):
        assert found[n].text.startswith(prose(n, 9)) and found[n].text.endswith(prose(50 + n, 9))
        assert len(found[n].removed) >= 8


def test_short_passages_inside_texts_go_from_first_to_last_line(spark):
    passages = [[prose(1000 + 10 * n + k, 25) for k in range(2 + n % 2)] for n in range(20)]
    rows = [
        (copy * 100 + n, "\n".join([prose(5000 + copy * 100 + n, 9), *lines, prose(7000 + copy * 100 + n, 9)]))
        for n, lines in enumerate(passages)
        for copy in (0, 1)
    ]
    passages_of_words = {300: "ja", 301: prose(9000, 25)}  # the same line four times
    rows += [(doc, "\n".join([line] * 4)) for doc, line in passages_of_words.items()]
    cleaned = line_chunks.without_repeated_chunks(spark.createDataFrame(rows, "doc_id long, text string"))
    removed = {row.doc_id: row.removed for row in cleaned.collect()}
    for n, lines in enumerate(passages):
        assert removed[n] == [] and removed[100 + n] == list(range(1, 1 + len(lines)))
    assert removed[300] == [] and removed[301] == [2, 3]  # few words stay


def test_ordered_grades_on_texts_left_out_of_training(spark):
    def text(n):  # made-up texts: poor ones shout, middling ones contain a marker word
        words = prose(n, 60)
        return (words.upper() + "!!", words.replace("kaba", "mangel") + " mangel", words)[n % 3]

    docs = spark.createDataFrame([(n, text(n)) for n in range(300)] + [(900, None)], "doc_id long, text string")
    ratings = docs.where("doc_id < 200").select("doc_id", (F.col("doc_id") % 3).cast("int").alias("grade"))
    rows = quality.grade_documents(docs, ratings).where("doc_id between 200 and 299").collect()
    assert all(row.kept == (row.doc_id % 3 > 0) for row in rows)
    mean = [sum(row.expected_grade for row in rows if row.doc_id % 3 == k) / 33 for k in range(3)]
    assert mean[0] < mean[1] < mean[2]


def test_maximal_segments_equal_brute_force():
    def whole(values):  # the highest segment first, then what lies left and right of it
        spans = [(sum(values[a:b]), a - b, -a) for a in range(len(values)) for b in range(a + 1, len(values) + 1)]
        score, size, start = max(spans, default=(0, 0, 0))
        if score <= 1e-9:
            return []
        a, b = -start, -start - size
        return whole(values[:a]) + [(a, b, score)] + [(b + c, b + d, s) for c, d, s in whole(values[b:])]

    for seed in range(200):
        rng = random.Random(seed)
        values = [rng.choice([0, 0, 0, rng.uniform(0.5, 3), rng.uniform(-3, -0.5)]) for _ in range(20)]
        found = toxicity.maximal_segments([(n, value) for n, value in enumerate(values) if value], cost=0.2)
        expected = whole([value or -0.2 for value in values])
        assert [one[:2] for one in found] == [one[:2] for one in expected]
        assert [one[2] for one in found] == pytest.approx([one[2] for one in expected])
