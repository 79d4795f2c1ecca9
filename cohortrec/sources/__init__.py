"""Sources: declared schemas, table readers and the usage-feed ingest."""
