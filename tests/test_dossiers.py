"""Case files and export times, on made-up records with results worked out by hand."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from socialmetrics.operators import dossiers, quality, timeline
from tests import fixture


def day(year, month, date):
    return dt.datetime(year, month, date, tzinfo=dt.timezone.utc)


# year, municipality, dossier, months, expense, income, then support, needs and housing
RECORDS = [
    (2018, 1, 10, 12, 900, 100, 0, 0, 0),
    (2018, 1, 10, 6, 300, 0, 0, 0, 0),
    (2019, 2, 10, 12, 0, 50, 0, 0, 0),
    (2021, 2, 10, 3, 100, 0, 0, 0, 0),
    (2018, 1, 20, None, 500, 0, 0, 0, 0),
    (2018, 2, 20, 12, 500, 0, 0, 0, 0),
    (2019, 1, 30, 12, None, 0, 0, 0, 0),
    (2019, 1, None, 12, 700, 0, 0, 0, 0),
]


@pytest.fixture(scope="module")
def records(spark):
    return fixture.facts(spark, RECORDS)


def rows(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_history(records):
    history = dossiers.dossier_support_history(records)
    columns = ["N_DossierNr", "first_year", "last_year", "years", "max_persons", "rows", "person_months", "municipalities"]
    assert sorted(map(tuple, history.select(*columns).collect())) == [
        (10, 2018, 2021, 3, 2, 4, 33, 2),
        (20, 2018, 2018, 1, 2, 2, None, 2),
        (30, 2019, 2019, 1, 1, 1, 12, 1),
    ]
    assert {row.N_DossierNr: row.net for row in history.collect()} == {10: 1150, 20: 1000, 30: None}


def test_spells_end_at_a_gap(records):
    spells = dossiers.dossier_support_spells(records)
    assert rows(spells, "N_DossierNr", "spell_no", "spell_start", "spell_end", "years", "rows") == [
        (10, 1, 2018, 2019, 2, 3), (10, 2, 2021, 2021, 1, 1), (20, 1, 2018, 2018, 1, 2), (30, 1, 2019, 2019, 1, 1),
    ]


def test_moves_need_one_municipality_in_both_years(records):
    moves = dossiers.dossier_moves(records)
    assert rows(moves, "year", "from_municipality", "to_municipality", "dossiers") == [(2018, 1, 2, 1)]
    assert rows(dossiers.cross_municipality_dossiers(records), "N_Jahr", "N_DossierNr", "municipalities") == [(2018, 20, [1, 2])]


def test_transitions_between_case_types(records):
    flows = dossiers.dossier_case_type_transitions(records)
    assert rows(flows, "year", "from_type", "to_type", "dossiers") == [
        (2018, "SHDossier", "InkassoDossier", 1),
        (2018, "SHDossier", "exit", 1),
        (2018, "entry", "unknown", 1),
        (2019, "InkassoDossier", "exit", 1),
        (2019, "unknown", "exit", 1),
        (2020, "entry", "SHDossier", 1),
    ]


def test_export_times(records):
    early, late = day(2018, 12, 31), day(2019, 4, 2)
    exported = records.withColumn("exported_at", F.when(F.col("N_DossierNr") == 10, F.lit(early)).otherwise(F.lit(late)))
    arrivals = timeline.late_arrivals_by_year(exported.where("N_Jahr = 2018"))
    # 2 April is the 92nd day of the year, 91 days after its start
    assert rows(arrivals, "N_Jahr", "rows", "early_rows", "late_rows", "max_lag_days") == [(2018, 4, 2, 2, 91)]
    assert timeline.exported_by(exported, early).count() == 4
    assert timeline.exported_by(exported, early - dt.timedelta(seconds=1)).count() == 0


def test_copies_of_records(spark, records):
    repeated = records.union(records.where("N_DossierNr = 30 or N_DossierNr is null")).union(records.where("N_DossierNr = 30"))
    assert rows(quality.duplicate_record_report(repeated), "copies") == [(2,), (3,)]
    assert quality.duplicate_record_report(records).count() == 0
    labels = spark.createDataFrame([(1, "Aubach")], "N_GemeindeNr long, GDENAME string")
    report = quality.case_record_quality_report(repeated, fixture.population(spark), labels)
    found = {row.check: row["rows"] for row in report.collect()}
    assert len(found) == 11 and found["repeated_row"] == 3 and found["null_expense"] == 3 and found["null_months"] == 1
    assert found["unknown_municipality"] == 3 and found["nonpositive_expense"] == 1 and found["null_dossier"] == 2
    assert report.where("check = 'repeated_row'").first().share == pytest.approx(3 / 11)


def test_survival_of_support_spells(spark):
    # made-up files: 1 ends after two years, 2 after one, 3 still runs, 4 began before the data, 5 moves
    years = {1: (2019, 2020), 2: (2019,), 3: (2021, 2022), 4: (2018, 2019)}
    found = [(y, 1, dossier, 12, 100, 0, 0, 0, 0) for dossier, ys in years.items() for y in ys]
    found += [(2020, 1, 5, 12, 100, 0, 0, 0, 0), (2021, 2, 5, 12, None, 0, 0, 0, 0), (2022, 2, 2, 12, 0, 0, 0, 0, 0)]
    survival = dossiers.support_duration_survival(fixture.facts(spark, found + found[:3]))
    table = {(row.municipality_nr, row.years): (row.at_risk, row.ended, row.survival) for row in survival.collect()}
    assert table == {
        (1, 1): (4, 2, 0.5), (1, 2): (1, 1, 0.0), (2, 1): (1, 1, 0.0), (None, 1): (4, 1, 0.75), (None, 2): (2, 2, 0.0),
    }
    assert dossiers.support_duration_survival(fixture.facts(spark, [])).count() == 0


def test_expected_records_after_late_corrections(spark):
    made_up = [(2018, day(2019, 3, 31), 4), (2018, day(2019, 4, 1), 4), (2018, day(2020, 5, 1), 2), (2019, day(2020, 1, 1), 3),
               (2019, day(2021, 3, 1), 3), (2020, day(2021, 1, 1), 5), (2020, day(2021, 4, 1), 9), (None, day(2021, 1, 1), 1)]
    records = spark.createDataFrame([(year, at) for year, at, n in made_up for _ in range(n)], "N_Jahr int, exported_at timestamp")
    found = rows(timeline.late_correction_nowcast(records), "N_Jahr", "reported", "expected", "completeness")
    # by the first cutoff after a year's end 4 and 3 rows, by the second 8 and 6, by the third 10 of 8
    assert found == [(2018, 10, 10.0, 1.0), (2019, 6, 7.5, 0.8), (2020, 5, 12.5, 0.4)]
    assert timeline.late_correction_nowcast(records.limit(0)).count() == 0
