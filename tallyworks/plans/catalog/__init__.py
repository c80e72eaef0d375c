"""Marketplace catalog: CSV ingestion, profiling, cleaning and incremental updates."""
