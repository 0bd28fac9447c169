"""Structured Streaming versions of the jobs. All are checkpointed and resume after a restart."""
