"""Sources and sinks: landed tables, the raw and refined layers, catalog and CSV export."""
