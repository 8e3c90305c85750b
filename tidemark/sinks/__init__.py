"""Writers: Parquet folders, catalog tables, CSV exports and versioned tables."""
