"""Table sources and sinks: export folders, Parquet warehouses and JDBC databases."""
