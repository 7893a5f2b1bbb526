"""Batch jobs that ingest input data and persist their outputs."""
