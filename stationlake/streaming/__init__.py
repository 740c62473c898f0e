"""Structured Streaming versions of the ingest jobs: export files are read as
they land and the warehouse tables are kept current."""
