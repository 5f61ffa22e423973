"""Plan shape: broadcast joins, pushed filters, pruned columns, no Python UDF
in the indicator tables, size-checked broadcasts."""

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from socialmetrics import queries
from socialmetrics.operators import selection
from socialmetrics.operators.joins import bounded_broadcast
from socialmetrics.sources import open_tables


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", ["caseload_indicators", "cost_indicators", "component_shares"])
def test_indicator_tables_broadcast_dimensions_and_stay_in_the_jvm(spark, small_dir, job):
    plan = plan_text(getattr(queries, job)(spark, small_dir))
    # register and population are broadcast in both branches (sums and
    # distinct dossiers); the two aggregated branches meet in a join that
    # adaptive execution plans from their actual (small) sizes
    assert plan.count("BroadcastHashJoin") >= 4
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Expand" in plan


def test_social_assistance_filter_reaches_the_scan(spark, small_dir):
    plan = plan_text(queries.cost_wide(spark, small_dir))
    assert "GreaterThan(N_Aufwand,0.00)" in plan


def test_year_selection_reaches_the_scan_and_columns_are_pruned(spark, small_dir):
    t = open_tables(spark, small_dir)
    df = selection.cost_selection(
        t.case_records, t.population, t.labels, years=[2020], indicators=["Aufwand"]
    )
    plan = plan_text(df)
    assert "In(N_Jahr, [2020])" in plan or "EqualTo(N_Jahr,2020)" in plan
    assert "N_TotalGV" not in plan


def test_case_type_selection_reaches_the_scan(spark, small_dir):
    t = open_tables(spark, small_dir)
    df = selection.caseload_selection(t.case_records, t.population, t.labels, case_types=["SHDossier"], indicators=["Personen"])
    assert "GreaterThan(N_Aufwand,0.00)" in plan_text(df)


def test_totals_are_summed_from_municipality_rows(spark, small_dir):
    t = open_tables(spark, small_dir)
    df = selection.cost_selection(t.case_records, t.population, t.labels, indicators=["Aufwand"])
    nodes = plan_text(df).split("\n\n")
    # amounts are doubled for the two levels only after they were summed
    before = [nodes[k - 1] for k, node in enumerate(nodes) if ") Expand" in node and "N_Aufwand" in node]
    assert before and all(") HashAggregate" in node for node in before)


def test_copies_are_found_by_hash_first(spark, small_dir):
    plan = plan_text(queries.duplicate_record_report(spark, small_dir))
    assert "xxhash64" in plan and "LeftSemi" in plan


def test_bounded_broadcast_falls_back_above_the_bound(spark):
    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    joined_small = spark.range(100).withColumnRenamed("id", "k").join(bounded_broadcast(small, 50), "k")
    joined_big = spark.range(100).withColumnRenamed("id", "k").join(bounded_broadcast(big, 50), "k")
    assert "BroadcastHashJoin" in plan_text(joined_small)
    # no hint: the join strategy is left to the planner and adaptive execution
    assert "broadcast" not in plan_text(joined_big).lower().split("== physical plan ==")[0]
    assert joined_small.count() == 10 and joined_big.count() == 100


def test_top_k_is_limited_before_the_shuffle(spark, small_dir):
    plan = plan_text(queries.top_cost_dossiers(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_exact_distinct_count_shuffles_narrow_rows(spark, small_dir):
    plan = plan_text(queries.component_sums(spark, small_dir))
    # the (group, dossier) shuffle carries no money column
    for block in plan.split("Exchange")[1:]:
        if "N_DossierNr" in block.split("\n")[1]:
            assert "N_TotalOU" not in block.split("\n")[1]
