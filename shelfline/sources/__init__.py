"""Sources and sinks: table readers, CSV and Parquet files, shared output locations."""
