"""Policy statement ingestion, text scoring and market reaction analysis."""
