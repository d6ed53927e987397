"""Rank all documents for each query in a query set by BM25, using exact integer arithmetic."""
