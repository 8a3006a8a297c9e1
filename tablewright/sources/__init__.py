"""Where data comes from and goes to: Parquet tables, lossless CSV, text lines, JDBC, paced per-key fetches."""
