"""Detect benchmark contamination in training documents, even when passages are reordered."""
