"""Query execution utilities: lineage truncation, size estimation and scoped session settings."""
