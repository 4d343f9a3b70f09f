"""File-level ingestion, validation and upsert jobs for delivered JSON files."""
