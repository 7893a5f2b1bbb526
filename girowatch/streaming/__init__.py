"""Streaming jobs that consume the logs and keep their outputs up to date across restarts."""
