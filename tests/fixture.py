"""A tiny hand-made data set with known answers (all rows are invented).

Twelve case records over four municipalities: a dossier with two persons, a
zero-expense row, a dossier in two municipalities, income above expense, a
dossier in both case types, a NULL dossier with zero divisors, NULL amounts, a
NULL expense, a row without population and a row without register entry.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from socialmetrics.catalogue import CASE_RECORD_COLUMNS, CASE_RECORD_SCHEMA, POPULATION_SCHEMA

EXPORTED = dt.datetime(2020, 3, 1, tzinfo=dt.timezone.utc)

# (year, municipality, dossier, months, expense, income, ordinary support, basic needs, housing)
FACTS = [
    (2018, 1, 100, 12, 12000, 2000, 10000, 6000, 3000),
    (2018, 1, 100, 6, 4000, 0, 4000, 2000, 1000),
    (2018, 1, 101, 0, 0, 500, 0, 0, 0),
    (2018, 2, 100, 6, 4000, 1000, 2000, 1000, 500),
    (2018, 2, 200, 12, 8000, 9000, 8000, 4000, 2000),
    (2018, 2, 200, 3, -100, 0, 0, 0, 0),
    (2018, 3, None, 0, 500, 0, 0, 0, 100),
    (2019, 1, 100, 12, 10000, None, 8000, 4000, None),
    (2019, 1, 102, 12, None, 0, 0, 0, 0),
    (2019, 2, 200, 10, 5000, 1000, 5000, 2500, 1250),
    (2019, 3, 300, 12, 7000, 0, 7000, 3000, 2000),
    (2018, 9, 900, 12, 9000, 0, 9000, 4000, 3000),
]

POPULATION = [
    (2017, 1, 990),
    (2018, 1, 1000),
    (2018, 2, 500),
    (2018, 3, 250),
    (2019, 1, 1100),
    (2019, 2, 500),
]

# Register sheet: number third, name fourth; one name padded with a tab and a space.
REGISTER = [
    ("AG", 1901, 1, "Zelgdorf"),
    ("AG", 1901, 2, "\tAubach "),
    ("AG", 1902, 3, "Überwil"),
    ("BE", 201, 4, "Leerau"),
]


def _money(v):
    return None if v is None else Decimal(v).quantize(Decimal("0.01"))


def fact_rows(rows=FACTS):
    out = []
    for year, nr, dossier, months, aufwand, ertrag, total_ou, gb, wohn in rows:
        values = dict.fromkeys(CASE_RECORD_COLUMNS, _money(0))
        values.update(
            N_Jahr=year,
            N_GemeindeNr=nr,
            N_DossierNr=dossier,
            N_AzMonate=months,
            N_Aufwand=_money(aufwand),
            N_Ertrag=_money(ertrag),
            N_TotalOU=_money(total_ou),
            N_GB=_money(gb),
            N_Wohnkosten=_money(wohn),
            exported_at=EXPORTED,
        )
        out.append(tuple(values[c] for c in CASE_RECORD_COLUMNS))
    return out


def facts(spark: SparkSession, rows=FACTS) -> DataFrame:
    return spark.createDataFrame(fact_rows(rows), CASE_RECORD_SCHEMA)


def population(spark: SparkSession, rows=POPULATION) -> DataFrame:
    return spark.createDataFrame(rows, POPULATION_SCHEMA)


def register(spark: SparkSession, rows=REGISTER) -> DataFrame:
    return spark.createDataFrame(rows, "GDEKT string, GDEBZNR int, GDENR bigint, GDENAME string")
