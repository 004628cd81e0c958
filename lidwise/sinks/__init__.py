"""Writers for named CSV and Excel exports, and for mutable Parquet tables."""
