"""From raw documents to a training set in token files, stage by stage.

Each stage takes (spark, docs, folder) and returns a DataFrame. It works on all
that the stage before it kept; all but the last return the columns of
``documents``. The folder holds the tables ``labels`` and ``benchmark``. NULL and empty
texts are documents like others: they are near copies of each other, and hold no
benchmark passage. An empty table passes through all stages.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from socialmetrics.llm import decontamination, mixing, quality, queries, simhash, token_files
from socialmetrics.llm.shared import read_table
from socialmetrics.session import new_work_dir


def keep_readable(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents likelier than not to be readable text."""
    return quality.without_poor_documents(docs, queries.ratings(read_table(spark, folder, "labels")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return simhash.keep_one_of_each_group(docs)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return decontamination.without_benchmark_passages(docs, read_table(spark, folder, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The weighted mixture of sources, each document once at most."""
    target = replace(queries.MIXTURE, max_epochs=1)
    columns = ["doc_id", "text", "lang", "source", queries.source_domain().alias("domain")]
    rows = docs.select(F.struct("*").alias("whole"), *columns)  # an own column named domain stays
    return mixing.mixed(rows, target, queries.tokenizer_path()).select("whole.*")


def write_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token files of the mixture, and where each document lies in them."""
    path = new_work_dir(spark, "training-tokens")
    token_files.write_token_files(docs, path, queries.tokenizer_path(), queries.END_ID)
    return token_files.token_index(spark, path)


STAGES = [
    ("quality", keep_readable),
    ("near copies", keep_one_copy),
    ("benchmarks", remove_benchmarks),
    ("mixture", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's result is written as Parquet
    and read again, so a lost executor never repeats an earlier stage."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        path = new_work_dir(spark, "corpus-stage")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
