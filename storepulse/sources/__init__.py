"""Data sources: Parquet tables, a folder of CSV exports and CSV files uploaded by the zones."""
