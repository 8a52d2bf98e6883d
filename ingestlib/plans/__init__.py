"""Multi-table jobs: ingestion specs, parameter matrices and layers of derived tables."""
