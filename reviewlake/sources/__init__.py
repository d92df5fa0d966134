"""Data sources and storage: landed CSV files, Parquet tables and the lake layout."""
