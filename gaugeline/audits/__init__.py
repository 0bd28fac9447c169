"""Read-only audits of how ingestion and promotion affect, or would affect, the data."""
