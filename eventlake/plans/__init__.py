"""Physical plans that write: the lake, catalog tables and the backfill."""
