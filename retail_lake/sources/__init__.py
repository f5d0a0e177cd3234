"""Sources and sinks: dated raw CSV snapshots, trusted Parquet, catalog tables, JDBC."""
