"""Data sources and sinks: keyed logs, text files, stored tables and scratch space."""
