"""Jobs: each reads its tables from a folder of landed parquet tables and returns a DataFrame."""
