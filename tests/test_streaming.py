"""Streaming refresh: files landing in bursts and restarts give the full-rebuild table."""

import datetime as dt

from barsmith import schemas
from barsmith.operators import bars, indicators
from barsmith.session import run_dir
from barsmith.sources.refined import read_table
from barsmith.streaming import jobs
from barsmith.streaming.upsert import latest_of, open_state, upsert_latest


def bar_rows(spark, rows, with_dividends=True):
    full = [(d, o, h, lo, c, v, t, e, d[:10], None, None) for d, o, h, lo, c, v, t, e in rows]
    return spark.createDataFrame(full, schemas.REVISED_BARS)


def test_refresh_on_arrival_equals_full_rebuild_across_restarts(spark):
    out = run_dir(spark, "stream_test")
    landing = f"{out}/landing"
    # Made-up bars in three bursts; the third brings an older extraction and a newer bad close.
    bursts = [
        [("2024-01-02", 1.0, 2.0, 1.0, 1.5, 10, "AAA1", "2024-01-02 22:00:00"),
         ("2024-01-03", 1.0, 2.0, 1.0, 1.6, 10, "AAA1", "2024-01-03 22:00:00"),
         ("2024-01-02", 5.0, 6.0, 4.0, 5.5, 10, "BBB2", "2024-01-02 22:00:00")],
        [("2024-01-03", 1.0, 2.0, 1.0, 1.9, 12, "AAA1", "2024-01-04 22:00:00"),
         ("2024-01-04", 1.0, 2.0, 1.0, 1.7, 10, "AAA1", "2024-01-04 22:00:00")],
        [("2024-01-03", 1.0, 2.0, 1.0, 0.1, 99, "AAA1", "2024-01-01 00:00:00"),
         ("2024-01-02", 5.0, 6.0, 4.0, None, 10, "BBB2", "2024-01-05 00:00:00"),
         ("2024-01-05", 5.0, 6.0, 4.0, 5.0, 10, "BBB2", "2024-01-05 00:00:00")],
    ]
    everything = []
    for i, burst in enumerate(bursts):
        bar_rows(spark, burst).coalesce(1).write.parquet(f"{landing}/batch={i}")
        everything += burst
        qualified = jobs.refresh_on_arrival(spark, f"{landing}/*", out, "stream_test", "bars")
    qualified = jobs.refresh_on_arrival(spark, f"{landing}/*", out, "stream_test", "bars")
    got = sorted((r.ticker, r.data_pregao, r.preco_fechamento, r.media_movel_5d, r.qtd_pregoes_mes)
                 for r in read_table(spark, qualified).collect())
    rebuilt = indicators.refine(bars.latest_bar_per_day(bar_rows(spark, everything)))
    want = sorted((r.ticker, r.data_pregao, r.preco_fechamento, r.media_movel_5d, r.qtd_pregoes_mes)
                  for r in rebuilt.collect())
    assert got == want
    assert ("BBB2", dt.date(2024, 1, 2)) not in {(g[0], g[1]) for g in got}


def test_ticker_that_loses_its_only_valid_bar_disappears(spark):
    out = run_dir(spark, "stream_loss")
    # Made-up bars; the second burst makes the only bar of the numeric ticker invalid.
    bursts = [[("2024-01-02", 1.0, 2.0, 1.0, 1.5, 10, t, "2024-01-02 22:00:00") for t in ("0700", "0005")],
              [("2024-01-02", 1.0, 2.0, 1.0, None, 10, "0700", "2024-01-03 22:00:00")]]
    for i, burst in enumerate(bursts):
        bar_rows(spark, burst).coalesce(1).write.parquet(f"{out}/landing/batch={i}")
        qualified = jobs.refresh_on_arrival(spark, f"{out}/landing/*", out, "stream_loss", "bars")
        left = {r.ticker for r in read_table(spark, qualified).collect()}
        assert left == ({"0005"} if i else {"0005", "0700"})


def test_batch_that_stops_half_way_can_be_repeated(spark):
    out = run_dir(spark, "stream_stop")
    # Made-up bars: a history and one later revision.
    history = [("2024-01-02", 1.0, 2.0, 1.0, 1.5, 10, "AAA1", "2024-01-02 22:00:00")]
    revision = [("2024-01-02", 1.0, 2.0, 1.0, 1.9, 10, "AAA1", "2024-01-03 22:00:00")]
    table = jobs.start_refined_table(spark, out, "stream_stop", "bars", bar_rows(spark, history))
    upsert_latest(open_state(spark, out), bar_rows(spark, revision), "0-0")  # stops here
    assert [r.preco_fechamento for r in read_table(spark, table).collect()] == [1.5]
    for _ in range(2):
        jobs.RefinedRefresh(spark, out, table)(bar_rows(spark, revision), 0)
        assert [r.preco_fechamento for r in read_table(spark, table).collect()] == [1.9]


def test_log_grows_by_its_batches_and_merges_without_loss(spark):
    out = run_dir(spark, "batch_log")
    log = open_state(spark, out)
    # Made-up bars of three tickers; each batch brings one ticker's next day.
    for i in range(6):
        upsert_latest(log, bar_rows(spark, [(f"2024-01-0{i + 2}", 1.0, 2.0, 1.0, 1.5, i, f"T{i % 3}", "x")]), str(i))
        assert len(log.read().inputFiles()) == i + 1
    before = sorted(map(tuple, latest_of(log.read()).collect()))
    log.merge(latest_of, limit=6)
    assert log.read().select("batch").distinct().count() == 6
    log.merge(latest_of, limit=5)
    assert log.read().select("batch").distinct().count() == 1
    assert sorted(map(tuple, latest_of(log.read()).collect())) == before


def test_earliest_copy_of_a_message_wins_whenever_it_lands(spark):
    out = run_dir(spark, "dedupe")
    day = dt.datetime(2024, 1, 2)
    # Made-up deliveries: the second file brings older first copies.
    files = [[("a", 20), ("b", 30)], [("a", 1), ("c", 2), ("d", 3)]]
    for i, rows in enumerate(files):
        spark.createDataFrame([(m, day + dt.timedelta(days=d), "{}") for m, d in rows],
                              schemas.ARRIVALS).coalesce(1).write.parquet(f"{out}/landing/batch={i}")
        unique = jobs.dedupe_arrivals(spark, f"{out}/landing/*", f"{out}/copies", f"{out}/checkpoint")
    got = {r.message_id: (r.received_at - day).days for r in unique.collect()}
    assert got == {"a": 1, "b": 30, "c": 2, "d": 3}
