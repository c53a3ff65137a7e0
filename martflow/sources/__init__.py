"""Sources and sinks: Parquet tables, landing CSV lines, CSV export and JDBC."""
