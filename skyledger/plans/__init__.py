"""Report payloads, the report catalog, the versioned report store, staging and the report jobs."""
