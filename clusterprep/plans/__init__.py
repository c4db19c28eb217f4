"""End-to-end jobs. Each reads named Parquet tables from a folder given as an
argument and returns a DataFrame; jobs that write output put it in a fresh
folder below the shared ``spark.checkpoint.dir`` unless told where."""
