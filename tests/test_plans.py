"""Physical-plan checks: shuffles, pushdown, pruning and no Python in the hot path."""

from barsmith import schemas
from barsmith.plans import refinement, storage
from barsmith.sources import refined as refined_io
from barsmith.session import run_dir
from tests.support import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_refinement_has_two_exchanges_one_sort_for_both_windows_and_no_python(spark):
    text = plan(refinement.refined_bars(spark, data_dir("sf0.01")))
    assert text.count("Exchange hashpartitioning") == 2
    assert "hashpartitioning(ticker" in text
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_refined_folder_prunes_day_partitions(spark):
    out = run_dir(spark, "pruning")
    refined = refinement.refined_bars(spark, data_dir("sf0.001"))
    refined_io.write_refined(refined.where("ticker = 'QZIX11'"), f"{out}/refined")
    read = refined_io.read_refined(spark, f"{out}/refined").where("data_particao = '2025-12-30'")
    text = read._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(data_particao" in text
    assert read.count() <= 1


def test_revisions_are_compared_in_more_tasks_than_read_the_bars(spark):
    # Made-up bars of forty tickers; the second of each was revised.
    root = run_dir(spark, "impact")
    rows = [(f"2024-01-0{day}", 1.0, 2.0, 1.0, 1.5, 9, f"AAA{i}", "2024-02-01", f"2024-01-0{day}", None)
            for i in range(40) for day in (2, 3)]
    spark.createDataFrame(rows, schemas.LANDED_BARS).coalesce(1).write.parquet(f"{root}/landed_bars.parquet")
    revised = [(*row[:4], 1.7, *row[5:]) for row in rows[1::2]]
    spark.createDataFrame(revised, schemas.LANDED_BARS).coalesce(1).write.parquet(f"{root}/revised_bars.parquet")
    impact = storage.revision_impact(spark, root)
    assert impact.rdd.getNumPartitions() == 2 * storage.COMPARING_TASKS
    assert sorted((r.ticker, r.data_pregao.day) for r in impact.collect()) == sorted((r[6], d) for r in rows[::2] for d in (2, 3))
