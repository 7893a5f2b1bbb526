"""Models trained on transfers and analyst labels."""
