"""Table sources and sinks: ERP exports in Parquet or CSV, and versioned table stores."""
