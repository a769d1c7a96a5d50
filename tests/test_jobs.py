"""Jobs that keep folders or tables between runs, and reports over a stored table."""

from pyspark.sql import functions as F
from barsmith.plans import refinement, reports, storage
from barsmith.schemas import LANDED_BARS
from barsmith.sources import tables
from tests.support import assert_same_rows, data_dir, spark_rows


def test_stored_table_answers_reports_without_reading_the_landing(spark):
    root = data_dir("sf0.001")
    table = refinement.publish_refined(spark, refinement.refined_bars(spark, root), "stored_reports")
    for job in (reports.ticker_summary, reports.date_coverage, reports.price_series, reports.ticker_kpis):
        stored = job(spark, root, table=table)
        assert_same_rows(spark_rows(stored), spark_rows(job(spark, root)))
        assert not any("landed_bars" in f for f in stored.inputFiles())


def test_published_reports_equal_their_jobs(spark):
    root = data_dir("sf0.001")
    published = storage.publish_sql_reports(spark, root)
    for job in (reports.ticker_summary, reports.monthly_comparison, reports.daily_view, reports.latest_for_ticker):
        expected = job(spark, root)
        rows = published.where(published.report == job.__name__).select(expected.columns)
        assert_same_rows(spark_rows(rows), spark_rows(expected))


def test_published_table_replaces_its_earlier_content(spark):
    refined = refinement.refined_bars(spark, data_dir("sf0.001")).where("ano_mes = '2025-12'")
    for day in ("2025-12-29", "2025-12-30"):
        table = refinement.publish_refined(spark, refined.where(F.col("data_particao") == day), "replaced_table")
        rows = spark.table(table)
        assert {r.data_particao for r in rows.select("data_particao").collect()} == {day}
        assert all(day in f for f in rows.inputFiles())


def test_sql_over_the_registered_table_counts_each_month(spark):
    root = data_dir("sf0.001")
    refined = refinement.refined_bars(spark, root)
    expected = refined.groupBy("ano_mes").agg(
        F.count_distinct("ticker"), F.count_distinct("data_pregao"), F.avg((F.col("variacao_diaria_pct") > 0).cast("int")))
    found = refinement.query_refined_sql(spark, root).drop("widest_ticker")
    assert_same_rows(spark_rows(found), spark_rows(expected), check_names=False)


def test_approximate_monthly_counts_lie_within_five_percent(spark):
    root = data_dir("sf0.01")
    exact = dict(refinement.refined_bars(spark, root).groupBy("ano_mes").agg(F.count_distinct("ticker")).collect())
    found = dict(reports.approx_active_tickers_by_month(spark, root).select("ano_mes", "active_tickers").collect())
    assert set(found) == set(exact) and all(abs(found[m] - n) <= 0.05 * n for m, n in exact.items())


def test_dashboard_views_equal_their_reports(spark):
    root = data_dir("sf0.001")
    views = reports.dashboard_all_views(spark, root)
    volume = views.where("view = 'volume'").select("ticker", F.col("value").alias("volume_millions"))
    assert_same_rows(spark_rows(volume), spark_rows(reports.volume_totals(spark, root)))
    variation = views.where("view = 'variation'").select("ticker", F.col("value").alias("mean_variation"))
    assert_same_rows(spark_rows(variation), spark_rows(reports.mean_variation(spark, root)))
