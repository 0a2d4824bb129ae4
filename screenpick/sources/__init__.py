"""Sources and sinks: Parquet tables, rating and score files, stored tables and scratch space."""
