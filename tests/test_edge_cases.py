"""Hand-made bars for the semantic corner cases of refinement and the reports.

All rows here are made up for the tests.
"""

import datetime as dt
import math

from pyspark.sql import functions as F

from barsmith import schemas
from barsmith.operators import arrivals, bars, grids, indicators, reports, revisions
from barsmith.sources import refined as refined_io
from barsmith.session import run_dir

NAN = float("nan")


def landed(spark, rows):
    """Rows of (date, open, high, low, close, volume, ticker, data_extracao)."""
    full = [(d, o, h, lo, c, v, t, e, (d or "")[:10] if d else d, None)
            for d, o, h, lo, c, v, t, e in rows]
    return spark.createDataFrame(full, schemas.LANDED_BARS)


def refine_rows(spark, rows):
    out = indicators.refine(bars.latest_bar_per_day(landed(spark, rows)))
    return {(r.ticker, r.data_pregao.isoformat()): r for r in out.collect()}


def test_warm_up_moving_average_counts_rows_across_month_end_and_gap(spark):
    days = ["2024-01-29", "2024-01-30", "2024-01-31", "2024-02-01", "2024-02-05", "2024-02-06"]
    rows = [(d, 10.0, 20.0, 5.0, 10.0 + i, 100, "AAA1", "2024-03-01 10:00:00")
            for i, d in enumerate(days)]
    out = refine_rows(spark, rows)
    assert [out[("AAA1", d)].media_movel_5d for d in days] == [10.0, 10.5, 11.0, 11.5, 12.0, 13.0]


def test_change_is_open_to_close_rounded_and_prices_unchanged(spark):
    out = refine_rows(spark, [("2024-01-02", 10.0, 12.0, 9.0, 11.0, 1, "AAA1", "2024-01-03 00:00:00"),
                              ("2024-01-03", 3.0, 4.5, 2.5, 4.0, 1, "AAA1", "2024-01-04 00:00:00")])
    assert out[("AAA1", "2024-01-02")].variacao_diaria_pct == 10.0
    row = out[("AAA1", "2024-01-03")]
    assert row.variacao_diaria_pct == 33.3333
    assert (row.preco_abertura, row.preco_fechamento) == (3.0, 4.0)
    assert row.amplitude_diaria == 2.0


def test_monthly_values_look_ahead_to_later_days(spark):
    out = refine_rows(spark, [("2024-01-02", 1.0, 30.0, 1.0, 10.0, 5, "AAA1", "x"),
                              ("2024-01-20", 1.0, 30.0, 1.0, 20.0, 7, "AAA1", "x")])
    first = out[("AAA1", "2024-01-02")]
    assert first.media_fechamento_mes == 15.0
    assert (first.volume_total_mes, first.qtd_pregoes_mes) == (12, 2)


def test_latest_extraction_wins_and_ties_break_on_volume_with_nan_highest(spark):
    rows = [("2024-01-02", 1.0, 2.0, 0.5, 1.5, 10, "AAA1", "2024-01-02 10:00:00"),
            ("2024-01-02 00:00:00", 1.0, 2.0, 0.5, 1.7, 10, "AAA1", "2024-01-03 10:00:00"),
            ("2024-01-03", 1.0, 2.0, 0.5, 1.1, None, "AAA1", "2024-01-04 10:00:00"),
            ("2024-01-03", 1.0, 2.0, 0.5, 1.2, 5, "AAA1", "2024-01-04 10:00:00"),
            ("2024-01-04", 1.0, 2.0, 0.5, 1.0, 5, "AAA1", "2024-01-05 10:00:00"),
            ("2024-01-04", 1.0, 2.0, 0.5, NAN, 5, "AAA1", "2024-01-05 10:00:00")]
    latest = {(r.ticker, r.data_pregao.isoformat()): r
              for r in bars.latest_bar_per_day(landed(spark, rows)).collect()}
    assert latest[("AAA1", "2024-01-02")].close == 1.7
    assert latest[("AAA1", "2024-01-03")].close == 1.2
    assert math.isnan(latest[("AAA1", "2024-01-04")].close)
    # An older version added later never changes the result.
    older = rows + [("2024-01-02", 9.0, 9.0, 9.0, 9.0, 99, "AAA1", "2023-12-31 00:00:00")]
    again = {(r.ticker, r.data_pregao.isoformat()): r.close
             for r in bars.latest_bar_per_day(landed(spark, older)).collect()}
    assert again[("AAA1", "2024-01-02")] == 1.7


def test_zero_or_null_open_keeps_row_with_null_change(spark):
    out = refine_rows(spark, [("2024-01-02", 0.0, 2.0, 1.0, 1.5, 1, "AAA1", "x"),
                              ("2024-01-03", None, 2.0, 1.0, 1.5, 1, "AAA1", "x")])
    assert out[("AAA1", "2024-01-02")].variacao_diaria_pct is None
    assert out[("AAA1", "2024-01-03")].variacao_diaria_pct is None


def test_invalid_rows_are_dropped_before_the_window_and_quarantined(spark):
    rows = [("NaT", 1.0, 1.0, 1.0, 1.0, 1, "AAA1", "x"),
            ("", 1.0, 1.0, 1.0, 1.0, 1, "AAA1", "x"),
            ("2024-02-30", 1.0, 1.0, 1.0, 1.0, 1, "AAA1", "x"),
            ("2024-01-02", 1.0, 1.0, 1.0, None, 1, "AAA1", "x"),
            ("2024-01-03", 1.0, 1.0, 1.0, NAN, 1, "AAA1", "x"),
            ("2024-01-04", 1.0, 1.0, 1.0, 2.0, 1, None, "x"),
            ("2024-01-05", 1.0, 1.0, 1.0, 4.0, 1, "AAA1", "x")]
    out = refine_rows(spark, rows)
    assert list(out) == [("AAA1", "2024-01-05")]
    assert out[("AAA1", "2024-01-05")].media_movel_5d == 4.0
    reasons = sorted(r.reason for r in bars.quarantine_invalid_bars(landed(spark, rows)).collect())
    assert reasons == ["bad_date", "bad_date", "bad_date", "no_close", "no_close", "no_ticker"]


def test_month_without_volumes_sums_to_null_but_counts_rows(spark):
    out = refine_rows(spark, [("2024-01-02", 1.0, 1.0, 1.0, 1.0, None, "AAA1", "x"),
                              ("2024-01-03", 1.0, 1.0, 1.0, 2.0, None, "AAA1", "x")])
    row = out[("AAA1", "2024-01-02")]
    assert row.volume_total_mes is None and row.qtd_pregoes_mes == 2


def test_nan_high_wins_the_monthly_maximum(spark):
    out = refine_rows(spark, [("2024-01-02", 1.0, NAN, 1.0, 1.0, 1, "AAA1", "x"),
                              ("2024-01-03", 1.0, 5.0, 1.0, 2.0, 1, "AAA1", "x")])
    assert math.isnan(out[("AAA1", "2024-01-03")].maximo_mes)


def test_period_direction_is_taken_after_rounding(spark):
    refined = indicators.refine(bars.latest_bar_per_day(landed(spark, [
        ("2024-01-03", 1.0, 1.0, 1.0, 999.99, 1, "AAA1", "x"),
        ("2024-01-02", 1.0, 1.0, 1.0, 1000.0, 1, "AAA1", "x")])))
    row = reports.period_performance(refined).collect()[0]
    assert (row.performance_pct, row.direction, row.last_close) == (0.0, "up", 999.99)


def test_series_grids_leave_gaps_null(spark):
    refined = indicators.refine(bars.latest_bar_per_day(landed(spark, [
        ("2024-01-02", 1.0, 2.0, 1.0, 1.0, 1, "AAA1", "x"),
        ("2024-01-03", 1.0, 2.0, 1.0, 2.0, 1, "AAA1", "x"),
        ("2024-01-03", 1.0, 3.0, 1.0, 3.0, 1, "BBB2", "x")])))
    grid = {(r.data_pregao.isoformat(), r.ticker): r.preco_fechamento
            for r in grids.price_series(refined).collect()}
    assert grid == {("2024-01-02", "AAA1"): 1.0, ("2024-01-03", "AAA1"): 2.0,
                    ("2024-01-02", "BBB2"): None, ("2024-01-03", "BBB2"): 3.0}
    ranges = {(r.label, r.ticker): r.amplitude_diaria
              for r in grids.recent_range_series(refined, 1).collect()}
    assert ranges == {("01-03", "AAA1"): 1.0, ("01-03", "BBB2"): 2.0}


def test_every_record_of_a_notification_is_used_and_bad_bodies_flagged(spark):
    # Made-up storage notifications.
    rec = '{"s3":{"bucket":{"name":"b"},"object":{"key":"%s"}}}'
    bodies = [("m1", '{"Records":[%s,%s]}' % (rec % "raw/data_particao=2024-01-02/ticker=AAA1/dados.parquet",
                                               rec % "refined/x.parquet")),
              ("m2", '{"Records":[%s]}' % (rec % "raw%2Fnot-decoded")),
              ("m3", '{"Records":[]}'),
              ("m4", '{"Records":[{"eventName":"x"}]}'),
              ("m5", '{"Records":[{"s3":'),
              ("m6", '{"Service":"test"}'),
              ("m7", '{"Records":[%s]}' % (rec % "raw/data_particao%3D2024-01-02/ticker%3DAAA1/f.parquet"))]
    events = spark.createDataFrame([(m, dt.datetime(2024, 1, 2, 22, 0), b) for m, b in bodies],
                                   schemas.ARRIVALS)
    rows = sorted((r.message_id, r.record_index, r.object_key, r.status)
                  for r in arrivals.arrival_raw_keys(events).collect())
    assert rows == [
        ("m1", 0, "raw/data_particao=2024-01-02/ticker=AAA1/dados.parquet", "ok"),
        ("m3", None, None, "malformed"), ("m4", 0, None, "malformed"),
        ("m5", None, None, "malformed"), ("m6", None, None, "malformed"),
        ("m7", 0, "raw/data_particao%3D2024-01-02/ticker%3DAAA1/f.parquet", "ok")]
    changed = arrivals.changed_partitions(arrivals.arrival_raw_keys(events)).collect()
    assert sorted((r.data_particao, r.ticker, r.files) for r in changed) == [("2024-01-02", "AAA1", 2)]


def test_revision_reaches_five_moving_averages_and_its_month(spark):
    days = [f"2024-01-{d:02d}" for d in (25, 26, 29, 30, 31)] + [
        f"2024-02-{d:02d}" for d in (1, 2, 5, 6, 7)]
    history = landed(spark, [(d, 1.0, 2.0, 1.0, 10.0, 1, "AAA1", "2024-02-08 00:00:00")
                             for d in days])
    revised = landed(spark, [("2024-01-31", 1.0, 2.0, 1.0, 15.0, 1, "AAA1", "2024-01-01 00:00:00")])
    before = indicators.refine(bars.latest_bar_per_day(history))
    after = revisions.restate_bars(history, revised)
    impact = revisions.revision_impact(before, after).collect()
    changed = sorted(r.data_pregao.isoformat() for r in impact)
    assert changed == days[:9]
    assert all(r.change == "changed" for r in impact)
    assert {r.data_pregao.isoformat(): r.close_after for r in impact}["2024-01-31"] == 15.0


def test_all_versions_refinement_keeps_every_copy(spark):
    rows = [("2024-01-02", 1.0, 1.0, 1.0, c, 10, "AAA1", f"2024-01-02 1{i}:00:00")
            for i, c in enumerate([1.0, 2.0, 3.0])] + [
            ("2024-01-03", 1.0, 1.0, 1.0, 4.0, 10, "AAA1", "2024-01-03 10:00:00")]
    out = indicators.refine_all_versions(bars.valid_bars(landed(spark, rows))).collect()
    assert len(out) == 4
    assert {r.qtd_pregoes_mes for r in out} == {4}
    assert {r.volume_total_mes for r in out} == {40}
    ma = sorted(r.media_movel_5d for r in out)
    assert ma == [1.0, 1.5, 2.0, 2.5]


def test_window_and_join_forms_of_refinement_agree(spark):
    from barsmith.sources import tables
    from tests.support import assert_same_rows, data_dir, spark_rows

    latest = bars.latest_bar_per_day(tables.landed_bars(spark, data_dir("sf0.01")))
    assert_same_rows(spark_rows(indicators.refine(latest)),
                     spark_rows(indicators.refine_with_join(latest)))


def test_lenient_casts_turn_bad_values_into_nulls(spark):
    # Made-up raw values of mixed quality.
    df = spark.createDataFrame([("2024-01-02", "1.5", "12.7", "QQQ1"), ("NaT", "x", "3", "QQQ1")],
                               "date string, close string, volume string, ticker string")
    out = bars.cast_bars(bars.rename_bars(df)).orderBy("volume_negociado").collect()
    assert [(r.data_pregao, r.preco_fechamento, r.volume_negociado) for r in out] == [
        (None, None, 3), (dt.date(2024, 1, 2), 1.5, 12)]


def test_register_twice_and_drop_keeps_the_files(spark):
    out = run_dir(spark, "catalog")
    rows = landed(spark, [("2024-01-02", 1.0, 2.0, 1.0, 1.5, 1, "AAA1", "x"),
                          ("2024-01-03", 1.0, 2.0, 1.0, 1.6, 1, "BBB2", "x")])
    refined_io.write_refined(indicators.refine(bars.latest_bar_per_day(rows)), f"{out}/refined")
    for _ in range(2):
        name = refined_io.register_table(spark, "catalog_test", "bars", f"{out}/refined",
                                         database_location=f"{out}/db")
    table = refined_io.read_table(spark, name)
    assert sorted((r.ticker, r.data_particao) for r in table.collect()) == [
        ("AAA1", "2024-01-02"), ("BBB2", "2024-01-03")]
    assert dict(table.dtypes)["data_particao"] == "string"
    refined_io.drop_table(spark, name)
    assert not spark.catalog.tableExists(name)
    assert refined_io.read_refined(spark, f"{out}/refined").count() == 2


def test_bad_notification_records_do_not_hide_good_ones(spark):
    from barsmith import schemas
    from barsmith.operators import arrivals

    good = '{"s3":{"bucket":{"name":"b"},"object":{"key":"raw/k"}}}'
    # Made-up notifications: one with a record that is no object, the others no valid JSON.
    rows = [("a", None, '{"Records":[7,%s]}' % good), ("b", None, '{"Records":[%s]} xyz' % good),
            ("c", None, '{"Records":[%s]},"x":1' % good), ("d", None, "{'Records':[%s]}" % good), ("e", None, '{"Records":[%s]},{}' % good)]
    got = arrivals.arrival_records(spark.createDataFrame(rows, schemas.ARRIVALS)).collect()
    assert sorted((r.message_id, r.record_index, r.object_key, r.status) for r in got if r.record_index is not None) == [
        ("a", 0, None, "malformed"), ("a", 1, "raw/k", "ok")]
    for bad in "bcde":
        assert [(r.status, r.object_key) for r in got if r.message_id == bad] == [("malformed", None)]


def test_least_body_of_the_earliest_copies_wins(spark):
    from barsmith import schemas
    from barsmith.operators import arrivals

    at = dt.datetime(2024, 1, 2)
    rows = [("a", at, "zzz"), ("a", at, "aaa"), ("a", at + dt.timedelta(1), "A")]  # made-up copies of one message
    assert [r.body for r in arrivals.dedupe_arrivals(spark.createDataFrame(rows, schemas.ARRIVALS)).collect()] == ["aaa"]


def test_one_reading_finds_the_same_impact_as_two_tables(spark):
    from barsmith.sources import tables
    from tests.support import assert_same_rows, data_dir, spark_rows

    for scale in ("odd", "sf0.001"):
        landed, revised = tables.landed_bars(spark, data_dir(scale)), tables.revised_bars(spark, data_dir(scale))
        before = indicators.refine(bars.latest_bar_per_day(landed))
        two = revisions.revision_impact(before, revisions.restate_bars(landed, revised))
        assert_same_rows(spark_rows(revisions.impact_of_revisions(landed, revised)), spark_rows(two))


def test_moving_averages_cross_ranges_of_any_length(spark):
    # Made-up bars, one a day, over more ranges than some of them have rows.
    days = [(dt.date(2024, 1, 1) + dt.timedelta(i)).isoformat() for i in range(25)]
    rows = landed(spark, [(d, 1.0, 1.0, 1.0, float(i * i), 1, t, "x") for t in ("AAA1", "BBB2") for i, d in enumerate(days)])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "23")
    try:
        got = indicators.refine_all_versions(bars.valid_bars(rows)).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    want = indicators.refine(bars.latest_bar_per_day(rows)).collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_sql_finds_empty_tickers_and_skips_other_partitions(spark):
    out = run_dir(spark, "empty_ticker")
    rows = landed(spark, [("2024-01-02", 1.0, 2.0, 1.0, 1.5, 1, t, "x") for t in ("", "AAA1")])
    refined_io.write_refined(indicators.refine(bars.latest_bar_per_day(rows)), f"{out}/refined")
    name = refined_io.register_table(spark, "empty_ticker", "bars", f"{out}/refined", database_location=f"{out}/db")
    assert spark.sql(f"SELECT count(DISTINCT ticker) AS n FROM {name}").first().n == 2
    one = spark.sql(f"SELECT preco_fechamento FROM {name} WHERE ticker = '' AND data_particao = '2024-01-02'")
    assert [r.preco_fechamento for r in one.collect()] == [1.5]
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "ticker" in plan.split("PartitionFilters: [")[1].split("]")[0]
