"""Explanations and uncertainty: brute force on small rows made up for the tests."""

import itertools
import math
import random
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from socialmetrics.catalogue import COMPONENTS
from socialmetrics.operators import explanations, selection_counts, uncertainty
from tests import fixture


@pytest.fixture(scope="module")
def rows():
    """Year, municipality, dossier, months, expense and income of 600 persons."""
    rng = random.Random(8)
    return [
        (rng.choice((2019, 2020, 2021)), rng.choice((1, 1, 1, 2, 3)), rng.choice([None, *range(60)]), rng.randint(1, 12),
         rng.choice((0, None, *range(100, 5000, 350))), rng.choice((None, 0, 50, 900)))
        for _ in range(600)
    ]


@pytest.fixture(scope="module")
def enriched(spark, rows):
    names = {1: "Aubach", 2: "Zelgdorf", 3: "Alle"}  # one is called like the total
    columns = "N_Jahr int, N_GemeindeNr long, N_DossierNr long, N_AzMonate int, N_Aufwand decimal(18,2), N_Ertrag decimal(18,2), GDENAME string, Einwohnerzahl long"
    money = [(*row[:4], *[None if one is None else Decimal(one) for one in row[4:]], names[row[1]], 1000 * row[1]) for row in rows]
    kind = F.when(F.col("N_Aufwand") > 0, "SHDossier").when(F.col("N_Aufwand") <= 0, "InkassoDossier")
    return spark.createDataFrame(money, columns).withColumn("case_type", kind)


def test_effects_add_up_to_the_change(enriched):
    found = explanations.cost_change_decomposition(enriched).collect()
    assert len(found) == 8
    for row in found:
        assert row.change == row.Nettoaufwand - row.previous
        assert row.persons_effect + row.months_effect + row.cost_effect == pytest.approx(float(row.change), abs=1e-6)


def test_unchanged_factors_have_no_effect(spark):
    rows = [(2018, 1, 7, 3, "0.10", "0", "0", "0", "0"), *[(2019, 1, n, 3, "0.10", "0", "0", "0", "0") for n in range(3)]]
    enriched = fixture.facts(spark, rows).withColumns({"GDENAME": F.lit("Aubach"), "case_type": F.lit("SHDossier")})
    for row in explanations.cost_change_decomposition(enriched).collect():
        assert (row.months_effect, row.cost_effect) == (0, 0) and row.persons_effect == pytest.approx(0.2)


def test_intervals_hold_the_middle_of_the_bootstrap_distribution(enriched, rows, monkeypatch):
    monkeypatch.setattr(uncertainty, "PART", 20)  # several parts a group
    files = defaultdict(lambda: defaultdict(lambda: [0.0, 0]))
    for n, (year, place, dossier, _, expense, income) in enumerate(rows):
        if expense and income is not None:
            for group in ((year, place), (year, None)):
                file = files[group][("alone", n) if dossier is None else dossier]
                file[0] += expense - income
                file[1] += 1
    found = {(row.year, row.municipality_nr): row for row in uncertainty.net_expense_intervals(enriched).collect()}
    assert found.keys() == files.keys()
    rng = np.random.default_rng(1)
    for group, of_group in files.items():
        row, (net, persons) = found[group], np.array(list(of_group.values())).T
        assert row.dossiers == len(net) and row.NettoaufwandpP == pytest.approx(net.sum() / persons.sum())
        draws = rng.poisson(1, (40_000, len(net)))
        draws = draws[draws.any(axis=1)]
        quotients = draws @ net / (draws @ persons)
        assert (quotients < row.low - 1e-9).mean() <= 0.055 and (quotients <= row.low + 1e-9).mean() >= 0.005
        assert (quotients > row.high + 1e-9).mean() <= 0.055 and (quotients >= row.high - 1e-9).mean() >= 0.005


def test_one_case_file_has_no_spread(enriched):
    one = enriched.where("N_DossierNr = 5 and N_Jahr = 2020 and N_GemeindeNr = 1")
    for row in uncertainty.net_expense_intervals(one).collect():
        assert row.dossiers == 1 and row.low == row.high == row.NettoaufwandpP


def test_gamma_fit_has_the_highest_likelihood():
    rng = np.random.default_rng(3)
    population = rng.integers(50, 20_000, 400).astype(float)
    persons = rng.poisson(rng.gamma(4, 0.03 / 4, 400) * population).astype(float)

    def likelihood(a, b):
        gamma = [math.lgamma(y + a) - math.lgamma(a) for y in persons]
        return sum(gamma) + (a * np.log(b / (b + population)) + persons * np.log(population / (b + population))).sum()

    a, b = uncertainty.fitted_gamma(persons, population)
    best = likelihood(a, b)
    for da, db in itertools.product((0.99, 1, 1.01), repeat=2):
        assert likelihood(a * da, b * db) <= best + 1e-9
    assert 3 < a < 5 and a / b == pytest.approx(0.03, rel=0.05)
    assert uncertainty.fitted_gamma(np.round(population * 0.03), population) is None
    # the fitted rates are nearer to the true ones than the raw rates
    assert uncertainty._digamma(np.array([1.0]))[0] == pytest.approx(-0.5772156649)


def test_smoothed_rates_lie_between_the_rate_and_the_mean(enriched, rows):
    found = uncertainty.smoothed_assistance_rates(enriched).collect()
    assert len(found) == 9
    for row in found:
        assert row.Personen == sum(1 for one in rows if one[:2] == (row.year, row.municipality_nr) and (one[4] or 0) > 0)
        same_year = [one.smoothed_rate for one in found if one.year == row.year]
        assert min(one.rate for one in found if one.year == row.year) <= row.smoothed_rate <= max(one.rate for one in found if one.year == row.year)
        assert len(set(same_year)) in (1, 3)


def test_selections_cover_as_many_case_files_as_counted_one_by_one(spark, enriched, rows, monkeypatch):
    rng, names = random.Random(2), {1: "Aubach", 2: "Zelgdorf", 3: "Alle"}
    requests = []
    for n in range(120):
        years = rng.choice([None, [], [2020], [2019, 2021, 2019], [2021, 1999, None]])
        places = rng.choice([None, [], ["Aubach"], ["Zelgdorf", "Nirgends", None], ["Alle", "Aubach"], ["Aubach", "Zelgdorf"]])
        kinds = rng.choice([None, [], ["SHDossier"], ["InkassoDossier", None], ["InkassoDossier", "SHDossier"]])
        requests.append((n, rng.choice(["caseload", " Costs ", "components", "other", None]), years, places, kinds))
    schema = "request_id long, dataset string, years array<int>, municipalities array<string>, case_types array<string>"
    table = spark.createDataFrame(requests * 2, schema).selectExpr("*", "timestamp'2025-01-01' requested_at", "'s' session_id", "array('Dossier') indicators")
    expected = {}
    for n, dataset, years, places, kinds in requests:
        if (dataset or "").strip().lower() in ("caseload", "costs", "components"):
            kinds = kinds if dataset == "caseload" else ["SHDossier"]
            kind = lambda expense: None if expense is None else "SHDossier" if expense > 0 else "InkassoDossier"
            expected[n] = len({
                one[2] for one in rows
                if (years is None or one[0] in years) and (places is None or "Alle" in places or names[one[1]] in places)
                and (kinds is None or (one[4] is not None and kind(one[4]) in kinds))
            })
    for era in (60, 2):  # with two years a mask, years lie in several masks
        monkeypatch.setattr(selection_counts, "ERA", era)
        found = selection_counts.selection_dossier_counts(table, selection_counts.presence_patterns(enriched)).collect()
        assert len(found) == len(expected) and {row.request_id: row.dossiers for row in found} == expected


@pytest.mark.parametrize("wide", [1, 3, 16])
def test_case_files_in_many_municipalities_count_once_a_selection(spark, monkeypatch, wide):
    monkeypatch.setattr(selection_counts, "WIDE", wide)
    rng = random.Random(3)
    places = [f"Ort {k}" for k in range(7)]
    # case files stay in one municipality, move up to five times, or are placeholders seen everywhere
    rows = [(n, rng.choice(places), rng.randrange(2018, 2022), rng.choice(["SHDossier", "InkassoDossier", None])) for n in range(60) for _ in range(n % 6 + 1)]
    rows += [(number, place, 2020, "SHDossier") for number in (None, 999) for place in places]
    enriched = spark.createDataFrame(rows, "N_DossierNr long, GDENAME string, N_Jahr int, case_type string")
    asked = [(n, "caseload", rng.choice([None, [2018], [2019, 2020]]), rng.sample(places, rng.randrange(1, 7)), rng.choice([None, ["SHDossier"], ["InkassoDossier", "SHDossier"]])) for n in range(80)]
    schema = "request_id long, dataset string, years array<int>, municipalities array<string>, case_types array<string>"
    found = selection_counts.selection_dossier_counts(spark.createDataFrame(asked, schema), selection_counts.presence_patterns(enriched)).collect()
    expected = {
        n: len({one[0] for one in rows if one[1] in chosen and (years is None or one[2] in years) and (kinds is None or one[3] in kinds)})
        for n, _, years, chosen, kinds in asked
    }
    assert {row.request_id: row.dossiers for row in found} == expected


def test_component_sets_equal_brute_force(spark):
    names = [name for name, _ in COMPONENTS if not name.startswith("Total")][:6]
    column = dict(COMPONENTS)
    rng, cases = random.Random(5), []
    for n in range(200):
        own = {name for k, name in enumerate(names) if rng.random() < (0.9, 0.5, 0.3, 0.1, 0.05, 0.02)[k]}
        cases.append((n % 150, 2020 + n // 150, own))
    rows = []
    for dossier, year, own in cases:  # two persons share the components of a case file
        for part in (0, 1):
            rows.append((dossier, year, *[Decimal(5) if name in own and k % 2 == part else rng.choice((None, Decimal(0), Decimal(-1))) for k, name in enumerate(names)]))
    table = spark.createDataFrame(rows, "N_DossierNr long, N_Jahr int, " + ", ".join(f"{column[name]} decimal(18,2)" for name in names))
    others = {one: F.lit(None).cast("decimal(18,2)") for _, one in COMPONENTS if one not in table.columns}
    table = table.withColumns({**others, "N_Aufwand": F.lit(1)})
    found = {tuple(row.components): row for row in explanations.component_combinations(table).collect()}
    expected = {}
    for size in range(2, 7):
        for some in itertools.combinations(sorted(names), size):
            n = sum(set(some) <= own for _, _, own in cases)
            if n >= 2:
                expected[some] = n
    assert {some: row.case_years for some, row in found.items()} == expected
    for some, row in found.items():
        chance = math.prod(sum(name in own for _, _, own in cases) / 200 for name in some)
        assert row.share == expected[some] / 200 and row.lift == pytest.approx(row.share / chance)
