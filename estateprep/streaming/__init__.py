"""Restartable streaming ingestion and cleaning of landed listing files."""
