"""Input schemas, CSV files, shared scratch space and persisted output tables."""
