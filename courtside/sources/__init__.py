"""Reading and writing tables: Parquet folders, raw CSV folders, stage tables and CSV exports."""
