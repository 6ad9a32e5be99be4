"""Data sources and sinks: feed deliveries, Parquet extracts and stored tables."""
