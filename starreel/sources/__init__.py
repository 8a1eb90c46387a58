"""Table readers and writers for CSV exports, Parquet directories, stores and namespaces."""
