"""Reports that are exported daily."""
