"""The corpus operators as jobs over a data folder.

Each function takes a session and a folder with the tables ``documents``,
``benchmark``, ``labels`` and ``embeddings`` as Parquet, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmetrics.llm import (
    collocations,
    decontamination,
    lexical_search,
    line_chunks,
    mixing,
    packing,
    quality,
    simhash,
    token_counts,
    token_files,
    toxicity,
    vector_dedup,
)
from socialmetrics.llm.shared import read_table
from socialmetrics.session import new_work_dir

#: Half of the tokens from the general crawl, half from the other sources; within
#: each, languages by weight and their sources alike.
LANGUAGES = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}
DOMAINS = {"crawl": 0.5, "curated": 0.5}
CRAWL = ("src0",)
MIXTURE = mixing.Mixture(
    levels=("domain", "lang", "source"),
    weights={(domain,): weight for domain, weight in DOMAINS.items()}
    | {(domain, lang): weight for domain in DOMAINS for lang, weight in LANGUAGES.items()},
    share=0.8,
    max_epochs=4,
    other_weight=0.05,
)
#: The ids that end each document in token files and in packed sequences.
END_ID = 2
PACKED_END_ID = 1


def tokenizer_path() -> str:
    """The tokenizer file, in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def source_domain() -> Column:
    return F.when(F.col("source").isin(*CRAWL), "crawl").otherwise("curated")


def ratings(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 poor text, 1 readable but toxic, 2 good."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when(F.col("quality") == 1, 2)
    return labels.select("doc_id", grade.alias("grade"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents, and how often each, that make up the weighted mixture."""
    docs = read_table(spark, folder, "documents").withColumn("domain", source_domain())
    return mixing.mixture_plan(docs, MIXTURE, tokenizer_path())


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return decontamination.contamination_report(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.93 or more."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose fingerprints differ in at most 4 of 64 bits."""
    return simhash.near_duplicate_groups(read_table(spark, folder, "documents"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts, and which documents pass a context of 2,048 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_path())


def in_training(doc_id: str = "doc_id") -> Column:
    """Three quarters of the documents; the others measure accuracy."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 != 2


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and passages, learnt from the labels in training."""
    labels = read_table(spark, folder, "labels").where(in_training())
    scored = toxicity.score_toxicity(read_table(spark, folder, "documents"), labels)
    return scored.select("doc_id", (~in_training()).alias("held_out"), "score", "predicted", "passages")


def texts_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Texts without the passages of several lines that occur elsewhere before."""
    return line_chunks.without_repeated_chunks(read_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Expected grade of each document, and whether it is likely to be readable."""
    return quality.grade_documents(read_table(spark, folder, "documents"), ratings(read_table(spark, folder, "labels")))


def document_token_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents as token files and return where each one lies."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(read_table(spark, folder, "documents"), path, tokenizer_path(), END_ID)
    return token_files.token_index(spark, path)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of each document lie in training sequences of 2,048."""
    packed = packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path(), PACKED_END_ID)
    return packed.select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def documents_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, by its words."""
    return lexical_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
