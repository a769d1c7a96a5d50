"""Every job with a DuckDB reference statement returns the same rows as the statement."""

import pytest

from barsmith.plans import  reports
from tests.support import assert_same_rows, data_dir, duckdb_rows, spark_rows
# Jobs that write one folder per (day, ticker); run on the smallest scale to keep the suite short.
WRITE_HEAVY = {"refine_bars", "register_refined_table", "adjust_history"}


def test_ordered_reports_keep_their_order(spark):
    root = data_dir("sf0.01")
    summary = spark_rows(reports.ticker_summary(spark, root))[1]
    means = [r[1] for r in summary]
    assert means == sorted(means, key=lambda v: (v is None, -(v or 0)))
    view = spark_rows(reports.daily_view(spark, root))[1]
    assert [(r[0], r[1]) for r in view] == sorted((r[0], r[1]) for r in view)


def test_all_versions_refinement_matches_reference_sql_except_the_moving_average(spark):
    from barsmith.operators import bars, indicators
    from barsmith.plans.reference_sql import reference_sql
    from barsmith.sources import tables

    root = data_dir("sf0.01")
    expected = duckdb_rows(root, reference_sql("all_versions_fixed_columns"))
    refined = indicators.refine_all_versions(bars.valid_bars(tables.landed_bars(spark, root)))
    actual = spark_rows(refined.drop("media_movel_5d"))
    assert_same_rows(actual, expected)
