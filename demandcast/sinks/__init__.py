"""Writers: partitioned Parquet slices and delimited text."""
