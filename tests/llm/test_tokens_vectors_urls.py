"""Token counts and files against the library, vectors and URL lists by hand."""

import os
import struct
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from socialmetrics.llm import encoder, token_counts, token_files, url_lists, vector_dedup
from socialmetrics.session import new_work_dir

TEXTS = [
    "Don't we'll I'LL <|endoftext|>x a<|startoftext|> 12345 x²½ ÄÖ ß İ Σς ﬁ 日本語 áb _foo_bar__",
    "x\x1cy\x85 z... .,. a., b.\n\nc,\td. it's'd '' 's", "", None, "hahaha, hahahaha. " * 400, "x.\t", "THE END!! é. ŉ ª µ",
    "<|ENDOFTEXT|> A<|EndOfText|>b, <|endoftext|><|ENDOFTEXT|> É<|ENDOFTEXT|>.",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(9 - n, text, "en") for n, text in enumerate(TEXTS)], "doc_id long, text string, lang string")


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_counts_and_files_equal_the_library(spark, docs, path):
    library = Tokenizer.from_file(path)
    ids = {9 - n: library.encode(text or "", add_special_tokens=False).ids for n, text in enumerate(TEXTS)}
    counts = {row.doc_id: row for row in token_counts.count_tokens(docs, path, limit=100).collect()}
    assert {doc: row.n_tokens for doc, row in counts.items()} == {doc: len(one) for doc, one in ids.items()}
    assert counts[5].over_limit and counts[6].n_bytes == 0
    out = new_work_dir(spark, "tokens")
    token_files.write_token_files(docs, out, path, 2)
    found, start = {row.doc_id: row for row in token_files.token_index(spark, out).collect()}, 0
    for doc in sorted(ids):
        written = [*ids[doc], 2]
        crc = zlib.crc32(struct.pack(f"<{len(written)}I", *written))
        assert (found[doc].start, found[doc].n_tokens, found[doc].ids_crc32) == (start, len(written), crc)
        start += len(written)


def test_long_runs_are_counted_with_few_states(path, monkeypatch):
    library = Tokenizer.from_file(path)
    letters = np.random.default_rng(1)
    for kept in (token_counts.COMPILED, 500):  # the second starts anew within a run
        monkeypatch.setattr(token_counts, "COMPILED", kept)
        counter = token_counts.PieceCounter(path)
        for alphabet in ("acgt", "etaoinshr"):  # made-up runs without blanks
            run = "".join(letters.choice(list(alphabet), 20_000))
            assert counter.text_count(run) == len(library.encode(run, add_special_tokens=False).ids)
        assert len(counter.transducer.states) <= min(kept + 1, 40_000) and not counter


def test_words_with_different_beginnings_share_states(path):
    transducer = token_counts.PieceCounter(path).transducer
    before = [transducer.count(word) and len(transducer.states) for word in ("qqqxzing", "vvvxzing", "vvvxzings")]
    assert before[1] - before[0] < before[0] - 1 and before[2] - before[1] <= 1


def test_chunks_of_long_texts_add_up(spark, docs, path):
    library = Tokenizer.from_file(path)
    whole = {row.doc_id: row.n_tokens for row in token_counts.count_tokens(docs, path).collect()}
    assert whole == {row.doc_id: row.n_tokens for row in token_counts.count_tokens(docs, path, chunk=10).collect()}
    rows = docs.selectExpr("doc_id row", "text").where("text is not null")
    texts = {row.row: row.text for row in rows.collect()}
    for row in token_counts.chunk_counts(rows, path, 10).collect():
        before = "".join(list(token_counts.text_chunks(texts[row.row], 10))[: row.place])
        assert row.start == len(library.encode(before, add_special_tokens=False).ids)


def test_encoder_starts_anew_when_its_cache_is_full(docs, path):
    texts = [row.text for row in docs.collect()]
    small = encoder.PieceEncoder(path, cache_bytes=300)
    assert [small.encode([text])[0] for text in texts] == encoder.PieceEncoder(path).encode(texts)
    assert small.held < 20_000


def test_token_files_are_laid_out_for_selective_reads(spark, path):
    rows = spark.range(3000).selectExpr("id doc_id", "repeat(concat('wort ', id, ' '), 50) text", "'de' lang")
    out = new_work_dir(spark, "tokens")
    token_files.write_token_files(rows.coalesce(1), out, path, 2)
    file = next(name for name in sorted(os.listdir(out)) if name.endswith(".parquet"))
    group = pq.ParquetFile(os.path.join(out, file)).metadata.row_group(0)
    columns = {group.column(k).path_in_schema.split(".")[0]: group.column(k) for k in range(group.num_columns)}
    assert "DELTA_BINARY_PACKED" in columns["doc_id"].encodings and "RLE_DICTIONARY" in columns["token_ids"].encodings
    assert all(column.has_column_index and column.has_offset_index for name, column in columns.items() if name != "token_ids")
    one = spark.read.parquet(out).where("doc_id = 77").select("n_tokens")
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,77)" in plan and "token_ids" not in plan and one.count() == 1


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(12, 8))
    vectors = (centres[rng.integers(0, 12, 300)] + 0.25 * rng.normal(size=(300, 8))).astype(np.float32)
    vectors[200:240] = vectors[0]
    rows = [(n, vector.tolist(), n % 2) for n, vector in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 8, 1), (902, rows[0][1], None), (903, [float("nan")] * 8, 1), (904, [None] * 8, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = {row.vec_id: row for row in vector_dedup.near_duplicate_vectors(table, centroids=4, recall=1.0, block=50).collect()}
    unit = vector_dedup.unit(vectors.astype(np.float64))
    near = (unit @ unit.T >= 0.93) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2) & ~np.eye(300, dtype=bool)
    links = np.array([found[n].n_links for n in range(300)])
    assert (links <= near.sum(axis=1)).all() and links.sum() >= 0.97 * near.sum()
    assert all(found[n].n_links == 0 and found[n].kept for n in range(900, 905))
    group = np.arange(300)
    for _ in range(300):
        smaller = np.where(near | np.eye(300, dtype=bool), group, 300).min(axis=1)
        if (smaller == group).all():
            break
        group = smaller
    if links.sum() == near.sum():
        assert all(found[n].component_id == group[n] and found[n].kept == (group[n] == n) for n in range(300))
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_links_are_found_when_the_sample_holds_none(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "SAMPLE", 40)
    rng = np.random.default_rng(3)
    first = vector_dedup.unit(rng.normal(size=(1500, 16)))
    second = vector_dedup.unit(first + 0.36 * vector_dedup.unit(rng.normal(size=first.shape)))
    vectors = np.concatenate([first, second])
    table = spark.createDataFrame([(n, one.tolist(), 1) for n, one in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    links = sum(row.n_links for row in vector_dedup.near_duplicate_vectors(table, centroids=8).collect())
    assert links >= 0.97 * ((vectors @ vectors.T >= 0.93).sum() - len(vectors))


def test_vectors_of_every_length_are_searched(spark):
    rng = np.random.default_rng(9)
    rows = []
    for size in (16, 5, 40):  # made-up pairs of near vectors, most of 16 parts
        for n in range(200 if size == 16 else 10):
            one = rng.normal(size=size)
            rows += [(len(rows), one.tolist(), 1), (len(rows) + 1, (one + 0.01 * rng.normal(size=size)).tolist(), 1)]
    found = vector_dedup.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert all(row.n_links >= 1 and row.component_id <= row.vec_id - row.vec_id % 2 for row in found)
    assert sum(row.kept for row in found) <= len(rows) / 2


def test_large_groups_do_not_set_the_visits_alone():
    query, place, n = np.r_[np.arange(100), 7], np.r_[np.zeros(100, int), 40], np.r_[np.ones(100), 10_000]
    assert vector_dedup.visits_for(query, place, n, 0.98) == 1
    assert vector_dedup.visits_for(query, place, n, 1.0) == 41


def test_places_count_the_nearer_cells():
    rng = np.random.default_rng(2)
    index = vector_dedup.MultiIndex(vector_dedup.unit(rng.normal(size=(500, 6))), 5)
    queries = vector_dedup.unit(rng.normal(size=(20, 6)))
    for place in (0, 3, 24):
        cells = np.array([order[place] for order in index.cells(queries)])
        assert (index.places(queries, cells) == place).all()


def test_urls_are_checked_against_the_lists_of_their_time(spark):
    # made-up hosts and dates
    changes = [("ads", "Bad.example", "2024-01-01", True), ("ads", "bad.example", "2024-03-01", False), ("ads", "bad.example", "2024-06-01", True),
               ("spam", "shop.example/deals", "2024-01-01", True), ("spam", None, "2024-01-01", True), ("ads", "bad.example", "2024-01-01", True)]
    captures = [(1, "http://www.bad.example/x", "2024-02-01"), (2, "http://bad.example:80", "2024-03-01"), (3, "https://a@bad.example./", "2025-01-01"),
                (4, "http://notbad.example/", "2024-02-01"), (5, "http://shop.example/deals/1?q", "2024-02-01"), (6, "http://shop.example/dealsx", "2024-02-01"),
                (7, None, "2024-02-01"), (8, "http://bad.example/", None), (9, "http://bad.example/", "2023-12-31")]
    listed = spark.createDataFrame(changes, "list string, entry string, day string, listed boolean").selectExpr("list", "entry", "timestamp(day) changed_at", "listed")
    pages = spark.createDataFrame(captures, "id int, url string, day string").selectExpr("id", "url", "timestamp(day) fetched_at", "'old' lists", "1 host")
    found = {row.id: row.lists for row in url_lists.check_captures(pages, listed).collect()}
    assert found == {1: ["ads"], 2: [], 3: ["ads"], 4: [], 5: ["spam"], 6: [], 7: [], 8: [], 9: []}
    assert url_lists.check_captures(pages, listed.limit(0)).where("blocked").count() == 0


def test_captures_meet_only_the_entries_of_their_own_paths(spark):
    # made-up: one host with 20,000 listed paths, and a page under each
    changes = spark.range(20_000).selectExpr(
        "'spam' list", "concat('shop.example/a/', id) entry", "timestamp'2024-01-01' changed_at", "true listed"
    )
    pages = spark.range(20_000).selectExpr("concat('http://www.shop.example/a/', id, '/x') url", "timestamp'2024-02-01' fetched_at")
    checked = url_lists.check_captures(pages, changes)
    assert checked.where("blocked").count() == 20_000
    plan = checked._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join Inner" in line]
    assert joins and all("host" in line and "path" in line for line in joins)


def test_very_long_urls_are_checked_in_few_parts(spark):
    # made up: a path of 50,000 parts below a listed one
    changes = spark.sql("select 'spam' list, 'shop.example/a' entry, timestamp'2024-01-01' changed_at, true listed")
    pages = spark.sql("select concat('http://shop.example/a', repeat('/b', 50000)) url, timestamp'2024-02-01' fetched_at")
    assert url_lists.check_captures(pages, changes).select("lists").first().lists == ["spam"]
