"""Reusable DataFrame transformations for jobs, audits and analyses."""
