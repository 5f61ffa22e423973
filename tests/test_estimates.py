"""Approximate jobs against brute-force exact answers on real folders."""

import os

import pytest
from pyspark.sql import functions as F

from socialmetrics.operators import approximate, indicators
from socialmetrics.operators.enrich import enrich
from socialmetrics.sources import open_tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(spark, data_root, request):
    return open_tables(spark, os.path.join(data_root, request.param))


def test_dossier_estimates_within_five_percent(tables):
    enriched = enrich(tables.case_records, tables.population, tables.labels)
    exact = indicators.caseload_wide_levels(enriched)
    approx = approximate.approx_dossier_counts(enriched)
    keys = ["year", "municipality_nr", "municipality", "case_type"]
    joined = exact.join(approx, [exact[k].eqNullSafe(approx[k]) for k in keys], "full_outer")
    rows = joined.select(exact.Dossier, approx.dossiers_estimate, exact.Personen.alias("p1"),
                         approx.Personen.alias("p2")).collect()
    assert len(rows) == exact.count() == approx.count()
    for r in rows:
        assert r.Dossier is not None and r.dossiers_estimate is not None
        assert abs(r.dossiers_estimate - r.Dossier) <= 0.05 * r.Dossier
        assert r.p1 == r.p2


def test_quantiles_are_observed_values_within_rank_error(tables):
    enriched = enrich(tables.case_records, tables.population, tables.labels)
    result = approximate.approx_net_expense_quantiles(enriched).collect()
    xs = (
        enriched.where((F.col("N_Aufwand") > 0) & F.col("N_Ertrag").isNotNull())
        .select("N_Jahr", (F.col("N_Aufwand") - F.col("N_Ertrag")).cast("double").alias("x"))
        .collect()
    )
    by_year = {}
    for r in xs:
        by_year.setdefault(r.N_Jahr, []).append(r.x)
    for r in result:
        values = sorted(by_year[r.year])
        n = len(values)
        assert r.n == n
        assert r.value in values
        lo = values.index(r.value) + 1
        hi = n - values[::-1].index(r.value)
        target = r.q * n
        assert lo - 0.01 * n <= target + 1 and hi + 0.01 * n >= target - 1


def test_sampled_totals_near_exact_on_large_years(spark, data_root):
    t = open_tables(spark, os.path.join(data_root, "sf0.1"))
    enriched = enrich(t.case_records, t.population, t.labels)
    est = {r.year: r for r in approximate.sampled_cost_totals(enriched, 0.1, seed=11).collect()}
    social = enriched.where(F.col("N_Aufwand") > 0)
    exact = {
        r.N_Jahr: r
        for r in social.groupBy("N_Jahr").agg(
            F.sum(F.col("N_Aufwand").cast("double")).alias("a"),
            F.sum((F.col("N_Aufwand") - F.col("N_Ertrag")).cast("double")).alias("n"),
            F.count(F.lit(1)).alias("rows"),
        ).collect()
    }
    for year, r in est.items():
        assert 0.05 * exact[year].rows < r.sample_rows < 0.15 * exact[year].rows
        if r.sample_rows >= 10_000:
            assert abs(r.Aufwand_estimate - exact[year].a) <= 0.05 * abs(exact[year].a)
            assert abs(r.Nettoaufwand_estimate - exact[year].n) <= 0.10 * abs(exact[year].n)
