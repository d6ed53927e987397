"""Group embeddings with high cosine similarity using a pivot-permutation index."""
