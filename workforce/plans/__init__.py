"""The library's queries: each is a function of (spark, data_dir) that reads
the named tables under ``data_dir`` and returns a DataFrame. Queries whose
result can be stated in SQL carry that SQL, for DuckDB over the same tables,
as a module-level constant named after what it computes."""
