"""Run parameters of the daily jobs and the dashboard's default views."""

# The index fund: the dashboard's single-ticker view and acceptance query.
DEFAULT_TICKER = "QZIX11"
# The daily run: trading day after the fetch window, and its extraction stamp.
AS_OF = "2025-12-31"
EXTRACTED_AT = "2026-01-01 22:00:00"
LOOKBACK_DAYS = 30
# Run dates that a catch-up makes good, oldest first.
MISSED_RUNS = ("2025-11-21", "2025-12-11", "2025-12-31")
# Extraction times of the feed runs that turned out faulty: from the first until before the second.
FAULTY_RUNS = ("2025-11-01 00:00:00", "2025-12-01 00:00:00")
# Catalog names of the refined table.
DATABASE = "barsmith"
REFINED_TABLE = "refined_bars"
