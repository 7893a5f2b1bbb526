"""Batch and streaming jobs for alerts, balances and investigations on bank transfers."""
