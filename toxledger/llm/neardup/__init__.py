"""Near-duplicate document detection based on the similarity of word shingle sets."""
