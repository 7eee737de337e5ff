"""Sources and sinks: catalog tables, trip CSV files and JDBC tables."""
