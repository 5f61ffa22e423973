"""Welfare caseload and cost indicators on Spark.

Joins person-level case records to municipality names and populations and
computes caseload, cost and cost-component indicators per year and
municipality, each with an all-municipality total, as Spark DataFrames.
"""
