"""Sources and sinks: Parquet tables, delivered CSV files, JDBC databases."""
