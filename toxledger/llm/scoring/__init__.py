"""Score documents with count-based language models trained on a corpus."""
