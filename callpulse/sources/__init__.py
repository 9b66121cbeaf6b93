"""Table schemas, Parquet and CSV readers and writers, and staged CSV parsing."""
