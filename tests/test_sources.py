"""Readers: declared schemas, errors naming columns, NaN as NULL, formats."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from socialmetrics.catalogue import CASE_RECORD_COLUMNS
from socialmetrics.sources import (
    MissingColumnError,
    load_case_records,
    load_municipality_labels,
    load_population,
    read_source,
)
from tests import fixture


def test_missing_column_is_named(spark):
    facts = fixture.facts(spark).drop("N_Ertrag")
    with pytest.raises(MissingColumnError, match="N_Ertrag"):
        load_case_records(facts)
    with pytest.raises(MissingColumnError, match="Einwohnerzahl"):
        load_population(fixture.population(spark).drop("Einwohnerzahl"))


def test_extra_columns_dropped_and_types_declared(spark):
    facts = fixture.facts(spark).withColumn("extra", F.lit(1))
    loaded = load_case_records(facts)
    assert tuple(loaded.columns) == CASE_RECORD_COLUMNS
    assert loaded.count() == len(fixture.FACTS)


def test_nan_is_loaded_as_null(spark):
    raw = fixture.facts(spark).withColumn(
        "N_Aufwand", F.when(F.col("N_DossierNr") == 200, F.lit(float("nan"))).otherwise(F.col("N_Aufwand").cast("double"))
    )
    loaded = load_case_records(raw)
    nulls = loaded.where(F.col("N_Aufwand").isNull()).count()
    assert nulls == 1 + 3  # the NULL already in the fixture plus three dossier-200 rows
    assert dict(loaded.dtypes)["N_Aufwand"] == "decimal(18,2)"


def test_uncastable_value_fails_naming_the_column(spark):
    raw = fixture.facts(spark).withColumn("N_AzMonate", F.lit("twelve"))
    with pytest.raises(Exception, match="N_AzMonate"):
        load_case_records(raw).collect()


def test_csv_source_gives_the_same_rows(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    path = os.path.join(folder, "case_records.csv")
    fixture.facts(spark).write.option("header", "true").csv(path)
    from_csv = load_case_records(read_source(spark, path, "csv"))
    direct = load_case_records(fixture.facts(spark))
    assert sorted(map(repr, from_csv.collect())) == sorted(map(repr, direct.collect()))


def test_labels_by_position_and_trimmed(spark):
    register = spark.createDataFrame(
        [("AG", 1, 7, " \tNeu dorf\t ", "x"), ("AG", 1, 8, "A B ", "y"), ("AG", 1, None, "Leer", "z")],
        "a string, b int, number bigint, label string, e string",
    )
    rows = load_municipality_labels(register).collect()
    assert [tuple(r) for r in rows] == [(7, "Neu dorf"), (8, "A B"), (None, "Leer")]


def test_decomposed_names_stay_decomposed(spark):
    decomposed = "U\u0308berwil"
    register = spark.createDataFrame([("AG", 1, 3, decomposed)], "a string, b int, n bigint, name string")
    assert load_municipality_labels(register).first().GDENAME == decomposed
