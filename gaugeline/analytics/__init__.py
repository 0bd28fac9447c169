"""Measurement analytics: statistics, sketches, unit histories and lightweight per-code models."""
