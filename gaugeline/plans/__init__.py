"""Batch jobs for ingestion, promotion and staging maintenance."""
