"""Structured Streaming jobs: publishing, loading, classifying and live dashboards."""
