"""Batch and streaming ingestion into the star schema: validation, enrichment and a shared loader."""
