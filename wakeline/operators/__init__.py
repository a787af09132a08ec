"""Reusable DataFrame transformations for the ingestion jobs and analytics."""
