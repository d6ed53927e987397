"""Generic DataFrame operators with no trial-specific logic.

All are designed for skewed inputs, where a single key may account for a large share of the rows.
"""
