"""Structured Streaming jobs that incrementally update a store as pages and records arrive."""
