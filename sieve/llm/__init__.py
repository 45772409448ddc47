"""Text operators for preparing training data for language models."""
