"""Sources and sinks: Parquet tables, graph folders, CSV result files, embedded databases."""
