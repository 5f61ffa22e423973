"""Indicator values on the hand-made fixture, worked out by hand."""

import math

import pytest
from pyspark.sql import functions as F

from socialmetrics.catalogue import COMPONENT_NAMES
from socialmetrics.operators import comparisons, domains, indicators, selection
from socialmetrics.operators.enrich import enrich
from socialmetrics.sources import load_municipality_labels
from tests import fixture

SH, INK = "SHDossier", "InkassoDossier"


@pytest.fixture(scope="module")
def tables(spark):
    facts = fixture.facts(spark)
    pop = fixture.population(spark)
    labels = load_municipality_labels(fixture.register(spark))
    return facts, pop, labels


@pytest.fixture(scope="module")
def enriched(tables):
    return enrich(*tables)


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(float(a), float(b), rel_tol=1e-12)


def canon(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def by_key(rows, *keys):
    return {tuple(r[k] for k in keys): r for r in rows}


def test_enrichment_keeps_ten_rows_and_trims_names(enriched):
    rows = enriched.collect()
    assert len(rows) == 10
    assert {r.GDENAME for r in rows} == {"Zelgdorf", "Aubach", "Überwil"}
    assert sorted(r.case_type or "" for r in rows).count("") == 1


EXPECTED_A = {
    (2018, "Zelgdorf", SH): (1, 2, 2 / 1000, 18),
    (2018, "Zelgdorf", INK): (1, 1, 1 / 1000, 0),
    (2018, "Aubach", SH): (2, 2, 2 / 500, 18),
    (2018, "Aubach", INK): (1, 1, 1 / 500, 3),
    (2018, "Überwil", SH): (1, 1, 1 / 250, 0),
    (2018, "Alle", SH): (3, 5, 5 / 3250, 36),
    (2018, "Alle", INK): (2, 2, 2 / 1500, 3),
    (2019, "Zelgdorf", SH): (1, 1, 1 / 1100, 12),
    (2019, "Zelgdorf", None): (1, 1, 1 / 1100, 12),
    (2019, "Aubach", SH): (1, 1, 1 / 500, 10),
    (2019, "Alle", SH): (2, 2, 2 / 1600, 22),
    (2019, "Alle", None): (1, 1, 1 / 1100, 12),
}


def test_caseload_table(enriched):
    rows = indicators.caseload_wide_levels(enriched).collect()
    got = by_key(rows, "year", "municipality", "case_type")
    assert set(got) == set(EXPECTED_A)
    for key, (dossier, persons, rate, months) in EXPECTED_A.items():
        r = got[key]
        assert (r.Dossier, r.Personen, r.PUMt) == (dossier, persons, months), key
        assert close(r.Quote, rate), key
    assert all((r.municipality_nr is None) == (r.municipality == "Alle") for r in rows)
    long = indicators.caseload_long(indicators.caseload_wide_levels(enriched))
    assert long.count() == 48
    assert {r.name for r in long.collect()} == {"Dossier", "Personen", "Quote", "Personen-Monate"}


EXPECTED_B = {
    (2018, "Zelgdorf"): (1, 2, 18, 16000, 2000, 1 / 8, 14000, 7000, 7000 / 9),
    (2018, "Aubach"): (2, 2, 18, 12000, 10000, 5 / 6, 2000, 1000, 1000 / 9),
    (2018, "Überwil"): (1, 1, 0, 500, 0, 0.0, 500, 500, None),
    (2018, "Alle"): (3, 5, 36, 28500, 12000, 8 / 19, 16500, 3300, 1375 / 3),
    (2019, "Zelgdorf"): (1, 1, 12, 10000, None, None, None, None, None),
    (2019, "Aubach"): (1, 1, 10, 5000, 1000, 1 / 5, 4000, 4000, 400),
    (2019, "Alle"): (2, 2, 22, 15000, None, None, None, None, None),
}
COST_FIELDS = (
    "Dossier", "Personen", "PUMt", "Aufwand", "Ertrag", "Ertragsanteil", "Nettoaufwand",
    "NettoaufwandpP", "NettoaufwandpPm",
)


def test_cost_table(enriched):
    got = by_key(indicators.cost_wide_levels(enriched).collect(), "year", "municipality")
    assert set(got) == set(EXPECTED_B)
    for key, values in EXPECTED_B.items():
        for field, want in zip(COST_FIELDS, values):
            assert close(got[key][field], want), (key, field, got[key][field], want)
    long = indicators.cost_long(indicators.cost_wide_levels(enriched))
    assert long.count() == 63


EXPECTED_C = {
    (2018, "Zelgdorf"): (2000, 14000, 8 / 7, 1 / 7, 4 / 7, 2 / 7),
    (2018, "Aubach"): (1000, 10000, 6 / 5, 1.0, 1 / 2, 1 / 4),
    (2018, "Überwil"): (250, 0, None, None, None, None),
    (2018, "Alle"): (3250, 24000, 19 / 16, 1 / 2, 13 / 24, 11 / 40),
    (2019, "Zelgdorf"): (1100, 8000, 5 / 4, None, 1 / 2, None),
    (2019, "Aubach"): (500, 5000, 1.0, 1 / 5, 1 / 2, 1 / 4),
    (2019, "Alle"): (1600, 13000, 15 / 13, None, 1 / 2, None),
}


def test_component_table(enriched):
    shares = indicators.component_shares_from_sums(indicators.component_sums(enriched))
    rows = shares.collect()
    assert len(rows) == 7 * 34
    got = by_key(rows, "year", "municipality", "name")
    named = ("TotalAufwand", "TotalErtrag", "Grundbedarf", "Wohnkosten")
    for (year, muni), (pop, total_ou, *values) in EXPECTED_C.items():
        any_row = got[(year, muni, "IZU")]
        assert any_row.Einwohner == pop
        assert close(any_row.TotalOrdUnterstAufw, total_ou)
        for name, want in zip(named, values):
            assert close(got[(year, muni, name)].value, want), (year, muni, name)
        for name in set(COMPONENT_NAMES) - set(named) - {"TotalGrundversorgung"}:
            want = None if muni == "Überwil" else 0.0
            assert close(got[(year, muni, name)].value, want), (year, muni, name)
    order = []
    for r in rows:
        if r.municipality not in order:
            order.append(r.municipality)
    assert order == ["Alle", "Aubach", "Zelgdorf", "Überwil"]
    keys = [(r.municipality, r.name, r.year) for r in rows]
    assert keys == sorted(keys)


def test_corrected_rate(enriched):
    got = by_key(comparisons.assistance_rate_corrected(enriched).collect(), "year", "case_type")
    assert close(got[(2018, SH)].rate, 5 / 1750)
    assert close(got[(2018, INK)].rate, 2 / 1750)
    assert close(got[(2019, SH)].rate, 2 / 1600)
    assert close(got[(2019, None)].rate, 1 / 1600)


def test_domains(tables):
    facts, _, labels = tables
    years = [r.year for r in domains.year_domain(facts, labels).collect()]
    assert years == [2018, 2019]
    names = [r.municipality for r in domains.municipality_domain(facts, labels).collect()]
    assert names == ["Zelgdorf", "Aubach", "Überwil", "Alle"]


def test_empty_lists_select_nothing_with_same_schema(tables):
    full = selection.caseload_selection(*tables)
    for kwargs in ({"years": []}, {"municipalities": []}, {"case_types": []}, {"indicators": []}):
        chosen = selection.caseload_selection(*tables, **kwargs)
        assert chosen.count() == 0
        assert [(f.name, f.dataType) for f in chosen.schema] == [
            (f.name, f.dataType) for f in full.schema
        ]
    assert selection.cost_selection(*tables, indicators=[]).count() == 0
    assert selection.component_selection(*tables, years=[]).count() == 0


def test_municipality_filter_keeps_alle_values(tables):
    full = by_key(selection.cost_selection(*tables).collect(), "year", "municipality", "name")
    part = selection.cost_selection(*tables, municipalities=["Aubach", "Alle"]).collect()
    assert {r.municipality for r in part} == {"Aubach", "Alle"}
    for r in part:
        assert close(r.value, full[(r.year, r.municipality, r.name)].value)


def test_case_type_choices(tables):
    assert selection.caseload_selection(*tables, case_types=[SH, INK]).count() == 40
    assert selection.caseload_selection(*tables, case_types=[INK]).count() == 12
    assert selection.cost_selection(*tables, case_types=[INK]).count() == 63
    assert selection.component_selection(*tables, case_types=[INK]).count() == 238


def test_selection_values_match_exactly(tables):
    assert selection.caseload_selection(*tables, municipalities=["aubach"]).count() == 0
    assert selection.caseload_selection(*tables, municipalities=[" Aubach"]).count() == 0
    assert selection.caseload_selection(*tables, municipalities=["Aubach"]).count() == 12


def test_unlabelled_population_and_null_keys_change_nothing(spark, tables):
    facts, pop, labels = tables
    base = canon(indicators.cost_long(indicators.cost_wide_levels(enrich(facts, pop, labels))))
    more_pop = pop.unionByName(spark.createDataFrame([(2018, 9, 100), (2018, None, 5)], pop.schema))
    null_fact = fixture.facts(spark, [(2018, None, 100, 12, 1000, 0, 1000, 0, 0)])
    changed = enrich(facts.unionByName(null_fact), more_pop, labels)
    assert canon(indicators.cost_long(indicators.cost_wide_levels(changed))) == base


def test_no_facts_no_rows(spark, tables):
    _, pop, labels = tables
    empty = fixture.facts(spark, [])
    assert indicators.caseload_long(indicators.caseload_wide_levels(enrich(empty, pop, labels))).count() == 0
    assert indicators.cost_wide_levels(enrich(empty, pop, labels)).count() == 0


def test_repartitioning_changes_nothing(tables):
    facts, pop, labels = tables
    a = canon(indicators.cost_long(indicators.cost_wide_levels(enrich(facts, pop, labels))))
    shuffled = facts.repartition(5, F.rand(3))
    b = canon(indicators.cost_long(indicators.cost_wide_levels(enrich(shuffled, pop, labels))))
    assert a == b


def test_caseload_with_corrected_rate(enriched):
    rows = comparisons.caseload_with_corrected_rate(enriched).collect()
    got = by_key(rows, "year", "municipality", "case_type")
    assert set(got) == set(EXPECTED_A)
    corrected = {
        (2018, "Alle", SH): 5 / 1750,
        (2018, "Alle", INK): 2 / 1750,
        (2019, "Alle", SH): 2 / 1600,
        (2019, "Alle", None): 1 / 1600,
    }
    for key, (dossier, persons, rate, months) in EXPECTED_A.items():
        r = got[key]
        assert (r.Dossier, r.Personen, r.PUMt) == (dossier, persons, months)
        assert close(r.Quote, corrected.get(key, rate)), key
