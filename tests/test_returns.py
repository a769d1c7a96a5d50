"""Analyses of returns that have no exact SQL, and blocks of tickers."""

from barsmith.operators import returns
from barsmith.plans import analysis, refinement
from tests.support import assert_same_rows, data_dir, duckdb_rows, spark_rows


def test_spans_of_months_are_counted_within_five_percent(spark):
    from barsmith.plans.reference_sql import reference_sql

    for scale in ("odd", "sf0.01"):
        root = data_dir(scale)
        months = reference_sql("refined_rows")
        _, exact = duckdb_rows(root, f"""
            WITH seen AS (SELECT DISTINCT ano_mes, ticker FROM ({months})), months AS (SELECT DISTINCT ano_mes FROM seen)
            SELECT a.ano_mes, b.ano_mes, count(DISTINCT ticker) FROM months a JOIN months b ON a.ano_mes <= b.ano_mes
            JOIN seen s ON s.ano_mes BETWEEN a.ano_mes AND b.ano_mes GROUP BY ALL""")
        _, found = spark_rows(analysis.active_tickers_any_period(spark, root))
        assert sorted(r[:2] for r in found) == sorted(r[:2] for r in exact)
        estimates = {r[:2]: r[2] for r in found}
        assert all(abs(estimates[r[:2]] - r[2]) <= 0.05 * r[2] for r in exact)


def test_partners_do_not_depend_on_blocks(spark):
    refined = refinement.refined_bars(spark, data_dir("sf0.01"))
    assert_same_rows(spark_rows(returns.similar_tickers(refined, block=4)), spark_rows(returns.similar_tickers(refined)))


def test_two_blocks_are_compared_once_for_both():
    import numpy as np
    import pyarrow as pa

    # Returns made up for the test.
    days, changes = list(range(80)), np.random.default_rng(1).normal(size=80)
    names, own = ["A", "B", "C"], [0, 0, 1]
    table = pa.table({"a": pa.array([0] * 3, pa.int32()), "b": pa.array([1] * 3, pa.int32()), "own": pa.array(own, pa.int32()), "ticker": names,
                      "days": pa.array([days] * 3, pa.list_(pa.int32())), "changes": [changes, -changes, changes]})
    found = returns._best_partners(table, 1, 60).to_pylist()
    assert [(r["ticker"], r["similar_ticker"], round(r["correlation"], 6)) for r in found] == [("A", "C", 1), ("B", "C", -1), ("C", "A", 1)]


def test_adjusted_rows_equal_their_sql_on_odd_and_larger_tables(spark):
    from barsmith.operators import indicators
    from barsmith.plans.reference_sql import reference_sql
    from barsmith.sources import tables

    for scale in ("odd", "sf0.01"):
        root = data_dir(scale)
        expected = duckdb_rows(root, reference_sql("adjusted_rows"))
        assert_same_rows(spark_rows(indicators.refine_adjusted(tables.landed_bars(spark, root))), expected, rel=1e-6, abs_=1.01e-4)
