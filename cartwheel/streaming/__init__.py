"""Long-running jobs: stream ingestion, the landing directory watcher and live tables."""
