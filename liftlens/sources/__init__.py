"""Reading and writing: export schemas, raw CSV exports, curated Parquet tables and report files."""
