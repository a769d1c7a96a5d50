"""barsmith: a Spark-native pipeline for daily market price bars.

Raw OHLCV bars land as partitioned Parquet; the refinement job keeps the latest
version of every ticker-day, derives the 5-session moving average, intraday
change, daily range and a monthly summary, writes the refined layer and
registers it as a catalog table. Report, dashboard, ingestion, storage and
streaming jobs are built on the same DataFrame operators.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
