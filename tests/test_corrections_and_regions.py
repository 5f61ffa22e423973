"""Corrected records and support regions, on made-up records with planted answers."""

import datetime as dt
import random
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from socialmetrics.catalogue import CASE_RECORD_COLUMNS, CASE_RECORD_SCHEMA, LABEL_SCHEMA
from socialmetrics.operators.corrections import link_corrected_records
from socialmetrics.operators.regions import support_regions

UTC = dt.timezone.utc
ON_TIME, LATE, LATER = (dt.datetime(*day, tzinfo=UTC) for day in ((2020, 2, 1), (2020, 9, 1), (2021, 5, 1)))


def record(**values):
    row = dict.fromkeys(CASE_RECORD_COLUMNS, Decimal(0)) | {"N_Jahr": 2019, "N_GemeindeNr": 1, "N_AzMonate": 12} | values
    return tuple(row[name] for name in CASE_RECORD_COLUMNS)


def person(chance, dossier):
    """Made-up amounts: basic needs, often rent in steps, sometimes premiums and income."""
    amounts = {
        "N_GB": Decimal(chance.randrange(100_000, 1_200_000)) / 100,
        "N_Wohnkosten": Decimal(90 * chance.randrange(0, 12)),
        "N_KKPraemien": Decimal(chance.choice([0, 0, chance.randrange(5_000, 400_000)])) / 100,
        "N_Erwerbseinkommen": Decimal(chance.choice([0, 0, 0, chance.randrange(5_000, 900_000)])) / 100,
    }
    day = dt.datetime(2020, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=chance.randrange(5_000_000))
    return totals({**amounts, "N_DossierNr": dossier, "N_AzMonate": chance.randrange(1, 13), "exported_at": day})


def totals(row):
    return row | {"N_Aufwand": row["N_GB"] + row["N_Wohnkosten"] + row["N_KKPraemien"], "N_Ertrag": row["N_Erwerbseinkommen"]}


def test_planted_corrections_replace_what_they_correct(spark):
    chance = random.Random(5)
    people = [person(chance, dossier) for dossier in range(700) for _ in range(chance.choice([1, 1, 2, 3, 5]))]
    corrected = {}
    for number in chance.sample(range(len(people)), 120):
        changed = chance.choice(["N_Wohnkosten", "N_KKPraemien", "N_Erwerbseinkommen"])
        later = people[number] | {changed: people[number][changed] + 111, "exported_at": LATE + dt.timedelta(hours=number)}
        corrected[later["exported_at"]] = totals(later), people[number]
    # people who are reported late for the first time correct nobody
    new = [person(chance, dossier) | {"exported_at": LATER + dt.timedelta(hours=dossier)} for dossier in range(0, 700, 7)]
    rows = [record(**one) for one in people + new + [later for later, _ in corrected.values()]]
    found = link_corrected_records(spark.createDataFrame(rows + rows[:40], CASE_RECORD_SCHEMA)).collect()
    linked = [row for row in found if row.previous_exported_at]
    right = 0
    for row in linked:
        later, before = corrected.get(row.exported_at.astimezone(UTC), (None, None))
        right += before is not None and (row.previous_exported_at.astimezone(UTC), row.previous_Aufwand) == (before["exported_at"], before["N_Aufwand"])
    assert right >= 0.95 * len(corrected) and right >= 0.95 * len(linked)
    # nothing else goes, and repeated deliveries count once
    assert len(found) == len(rows) - len(linked)
    kept = {tuple(row)[: len(CASE_RECORD_COLUMNS) - 1] for row in found}
    assert all(record(**one)[:-1] in kept for one in new)


def test_corrections_of_corrections_and_odd_records(spark):
    chance = random.Random(6)
    first = person(chance, 1) | {"N_Wohnkosten": Decimal(900), "exported_at": ON_TIME}
    second = totals(first | {"N_Wohnkosten": Decimal(990), "exported_at": LATE})
    third = totals(second | {"N_Wohnkosten": Decimal(1080), "exported_at": LATER})
    others = [person(chance, dossier) for dossier in (1, 1, 2, 2, 3)]
    odd = [
        first | {"N_DossierNr": None, "exported_at": ON_TIME},
        first | {"N_DossierNr": None, "exported_at": LATE},
        second | {"N_Jahr": None},
        # equal amounts in other columns are two records
        dict.fromkeys(CASE_RECORD_COLUMNS) | {"N_GB": Decimal(5), "exported_at": ON_TIME},
        dict.fromkeys(CASE_RECORD_COLUMNS) | {"N_ALV": Decimal(5), "exported_at": ON_TIME},
    ]
    rows = [record(**one) for one in [first, second, third, *others, *odd]]
    found = link_corrected_records(spark.createDataFrame(rows, CASE_RECORD_SCHEMA)).collect()
    assert len(found) == len(rows) - 2
    (last,) = [row for row in found if row.previous_exported_at]
    assert last.exported_at.astimezone(UTC) == LATER and last.previous_Aufwand == second["N_Aufwand"]
    empty = link_corrected_records(spark.createDataFrame([], CASE_RECORD_SCHEMA))
    assert empty.collect() == [] and empty.columns[: len(CASE_RECORD_COLUMNS)] == list(CASE_RECORD_COLUMNS)


def moving(chance, places, moves):
    """Made-up case files that live in one municipality in 2019 and in another in 2020."""
    rows = []
    for dossier in range(moves):
        start = chance.choice(places)
        near = [one for one in places if one // 100 == start // 100 and one != start]
        end = chance.choice(near if chance.random() < 0.9 else [one for one in places if one != start])
        for year, place in ((2019, start), (2020, end)):
            rows.append(record(N_Jahr=year, N_GemeindeNr=place, N_DossierNr=dossier, exported_at=ON_TIME))
    return rows


def test_planted_regions_are_found_and_moves_counted(spark):
    places = [100 * region + k for region in (1, 2, 3, 4) for k in range(8)]
    rows = moving(random.Random(7), places, 1200)
    rows.append(record(N_Jahr=2019, N_GemeindeNr=101, N_DossierNr=9999, exported_at=ON_TIME))
    rows.append(record(N_Jahr=2020, N_GemeindeNr=999, N_DossierNr=9999, exported_at=ON_TIME))  # not in the register
    facts = spark.createDataFrame(rows, CASE_RECORD_SCHEMA)
    names = [(place, f"Ort {place}") for place in places]
    labels = spark.createDataFrame([*names, names[0], (500, "Ort 500")], LABEL_SCHEMA)
    found = {row.municipality_nr: row for row in support_regions(facts, labels).collect()}
    assert set(found) == {*places, 500}
    assert found[500].region is None
    assert all(found[place].region == place // 100 * 100 for place in places)
    inside, outside = Counter(), Counter()
    for start, end in zip(rows[:-2:2], rows[1:-2:2]):
        for place in (start[1], end[1]):
            (inside if start[1] // 100 == end[1] // 100 else outside)[place] += 1
    assert all((found[place].moves_inside, found[place].moves_outside) == (inside[place], outside[place]) for place in places)
    again = support_regions(facts.orderBy(F.desc("N_DossierNr")), labels).collect()
    assert {row.municipality_nr: row for row in again} == found


def test_regions_without_moves(spark):
    labels = spark.createDataFrame([(1, "Aubach")], LABEL_SCHEMA)
    (row,) = support_regions(spark.createDataFrame([], CASE_RECORD_SCHEMA), labels).collect()
    assert tuple(row) == (1, "Aubach", None, None, None)
